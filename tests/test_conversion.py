"""The channel mart on boundary rows, empty input and a population without clean rows."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tagwatch.config import AuditSettings
from tagwatch.operators import conversion as conv
from tagwatch.schema import EVENT_SCHEMA, MART_COLUMNS
from tests.events import EDGE_AS_OF, EDGE_ROWS, event, frame

S = AuditSettings.of(EDGE_AS_OF)


def D(x):
    return Decimal(x)


def test_edge_mart(spark):
    ev = frame(spark, [r for r, _, _ in EDGE_ROWS])
    rows = {r.source_medium: r for r in conv.channel_summary(ev, S).collect()}
    assert set(rows) == {"(null)", "a"}
    n, a = rows["(null)"], rows["a"]
    assert (n.quality_sessions, n.quality_purchases, n.quality_conversion_rate) == (0, 0, D("0"))
    assert (n.all_sessions, n.all_purchases, n.all_conversion_rate) == (1, 0, D("0"))
    assert (n.pct_quality_records, n.pct_all_records, n.pct_diff_quality_minus_all) == (D("0"), D("10.5263"), D("-10.5263"))
    assert (n.quality_records_by_source, n.all_records_by_source) == (0, 2)
    assert (a.quality_sessions, a.quality_purchases, a.quality_conversion_rate) == (1, 2, D("2"))
    assert (a.all_sessions, a.all_purchases, a.all_conversion_rate) == (1, 2, D("2"))
    assert (a.pct_quality_records, a.pct_all_records, a.pct_diff_quality_minus_all) == (D("100"), D("89.4737"), D("10.5263"))
    assert (a.quality_records_by_source, a.all_records_by_source) == (8, 17)
    assert str(a.updated_at) == EDGE_AS_OF


def test_mart_columns_and_types(spark):
    ev = frame(spark, [r for r, _, _ in EDGE_ROWS])
    mart = conv.channel_summary(ev, S)
    assert mart.columns == MART_COLUMNS
    types = dict(mart.dtypes)
    assert types["quality_conversion_rate"] == "decimal(18,6)"
    assert types["updated_at"] == "timestamp_ntz"


def test_empty_input_gives_empty_mart(spark):
    ev = spark.createDataFrame([], EVENT_SCHEMA)
    assert conv.channel_summary(ev, S).count() == 0


def test_no_clean_rows_gives_null_quality_share(spark):
    ev = frame(spark, [event(4, source_medium=None)])
    r = conv.channel_summary(ev, S).first()
    assert r.pct_quality_records is None and r.pct_diff_quality_minus_all is None
    assert r.pct_all_records == D("100")


def test_loose_labels_group_and_show_smallest_spelling(spark):
    ev = frame(spark, [event(1, source_medium="google / cpc"), event(2, source_medium="Google / CPC"),
                       event(3, source_medium="google / cpc "), event(4, source_medium=None),
                       event(5, source_medium="(NULL)")])
    rows = {r.source_medium: r.all_records for r in conv.record_counts(ev, S).collect()}
    assert rows == {"Google / CPC": 2, "google / cpc ": 1, "(NULL)": 2}


def test_shares_sum_to_one_hundred(spark, sf_mid):
    from tagwatch.sources.tables import read_events

    shares = conv.record_shares(read_events(spark, sf_mid), AuditSettings.of()).agg(
        F.sum("pct_quality_records").alias("q"), F.sum("pct_all_records").alias("a"), F.count("*").alias("n")).first()
    assert abs(shares.q - 100) <= Decimal("0.00005") * shares.n
    assert abs(shares.a - 100) <= Decimal("0.00005") * shares.n


def test_clean_counts_never_exceed_all_counts(spark, sf_mid):
    from tagwatch.sources.tables import read_events

    mart = conv.channel_summary(read_events(spark, sf_mid), AuditSettings.of())
    bad = mart.where((F.col("quality_records_by_source") > F.col("all_records_by_source"))
                     | (F.col("quality_sessions") > F.col("all_sessions")))
    assert bad.count() == 0


def test_ranking_positions(spark):
    ev = frame(spark, [r for r, _, _ in EDGE_ROWS])
    ranked = conv.channel_report(conv.channel_summary(ev, S)).orderBy("position").collect()
    assert [r.source_medium for r in ranked] == ["(null)", "a"]
    assert [r.position for r in ranked] == [1, 2]
