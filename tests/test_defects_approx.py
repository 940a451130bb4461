"""Defect planting and the approximate gauges."""

from __future__ import annotations

from pyspark.sql import functions as F

from tagwatch.config import AuditSettings
from tagwatch.operators import approx, defects, impact
from tagwatch.operators.rules import RowRule, default_rules
from tagwatch.sources.tables import read_events


def test_marks_exactly_k_and_do_not_depend_on_partitioning(spark, sf_small):
    ev = read_events(spark, sf_small)
    a = defects.mark_bad_rows(ev, 50, 42)
    assert a.where("is_bad").count() == 50 and a.count() == ev.count()
    b = defects.mark_bad_rows(ev.repartition(5), 50, 42)
    assert {r.id for r in a.where("is_bad").collect()} == {r.id for r in b.where("is_bad").collect()}
    assert defects.mark_bad_rows(ev.limit(10), 50, 42).where("is_bad").count() == 10


def test_injected_rows_fail_a_row_check_and_others_stay(spark, sf_small):
    s = AuditSettings.of()
    ev = read_events(spark, sf_small)
    marks = defects.mark_bad_rows(ev, 200, 7)
    out = defects.inject_defects(ev, marks, s, 7)
    assert out.count() == ev.count()
    rules = [r for r in default_rules(s) if isinstance(r, RowRule)]
    flagged = impact.flag_events(out, rules)
    bad_ids = {r.id for r in marks.where("is_bad").collect()}
    failing = {r.id for r in flagged.where("_bad").select("id").collect()}
    assert bad_ids <= failing
    unmarked = out.join(marks.where("NOT is_bad").select("id"), "id")
    assert unmarked.exceptAll(ev.join(marks.where("NOT is_bad").select("id"), "id")).count() == 0


def test_distinct_estimates_within_two_percent(spark, sf_mid):
    ev = read_events(spark, sf_mid)
    r = approx.distinct_event_ids(ev).first()
    exact = ev.select("event_id").where("event_id IS NOT NULL").distinct().count()
    assert abs(r.approx_distinct_ids - exact) <= 0.02 * exact
    assert r.row_count == ev.count()
    est = {x.source_medium: x.approx_sessions for x in approx.sessions_by_channel(ev, "UNICODE_CI_AI").collect()}
    from tagwatch.operators.labels import with_canonical_label

    labelled = with_canonical_label(ev.select("source_medium", "session_id"), "UNICODE_CI_AI", out="lab")
    exact_s = {x.lab: x.n for x in labelled.groupBy("lab").agg(F.countDistinct("session_id").alias("n")).collect()}
    assert set(est) == set(exact_s)
    for k, n in exact_s.items():
        assert abs(est[k] - n) <= 0.02 * n


def test_quantiles_are_data_values_within_rank_error(spark, sf_mid):
    s = AuditSettings.of()
    ev = read_events(spark, sf_mid)
    q = approx.value_quantiles(ev, s).collect()
    purchases = ev.where(F.lower("event_name") == "purchase").where("value > 0 AND value <= 1000000")
    for row in q:
        if row.currency is None:
            continue
        vals = sorted(r.value for r in purchases.where(F.lower("currency") == row.currency.lower()).collect())
        if not vals:
            continue
        n = len(vals)
        for frac, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            target = frac * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
