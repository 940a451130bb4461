"""Cheap approximate gauges for very large event tables.

HyperLogLog++ sketches (``approx_count_distinct``) and Greenwald-Khanna
quantile summaries (``percentile_approx``) are mergeable partial aggregates:
each task builds a fixed-size sketch and only sketches are shuffled, so the
cost does not grow with the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.config import PURCHASE, AuditSettings
from tagwatch.functions.joins import materialize
from tagwatch.functions.text import loose_eq, spelling_map
from tagwatch.operators.labels import LABEL, with_canonical_label, attach_canonical

# Relative standard deviation of the distinct-count sketches: about 0.5%, so
# results stay well inside a 2% error band.
DISTINCT_RSD = 0.005
# Log2 of the buckets of the per-channel sketches, which stay near exact for channels with few sessions.
SKETCH_PRECISION = 16
# Rank accuracy of the quantile summaries: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10000


def distinct_event_ids(ev: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact row counts and an estimate of distinct non-null event ids compared exactly."""
    return ev.agg(F.count(F.lit(1)).alias("row_count"),
                  F.count("event_id").alias("non_null_ids"),
                  F.approx_count_distinct("event_id", rsd).cast("double").alias("approx_distinct_ids"))


def sessions_by_channel(ev: DataFrame, collation: str, precision: int = SKETCH_PRECISION) -> DataFrame:
    """Per channel label: exact rows and an estimate of distinct non-null sessions."""
    p = with_canonical_label(ev.select("source_medium", "session_id"), collation, out="_label")
    return p.groupBy("_label").agg(F.count(F.lit(1)).alias("row_count"),
                                   F.hll_sketch_estimate(F.hll_sketch_agg("session_id", F.lit(precision))).cast("double")
                                   .alias("approx_sessions")) \
        .select(F.col("_label").alias(LABEL), "row_count", "approx_sessions")


def value_quantiles(ev: DataFrame, settings: AuditSettings, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of valid purchase values per loosely grouped currency."""
    s = settings
    purchase = F.coalesce(loose_eq("event_name", PURCHASE, s.collation), F.lit(False))
    valid = purchase & F.coalesce((F.col("value") > 0) & (F.col("value") <= F.lit(s.max_purchase_value)),
                                  F.lit(False))
    p = ev.where(valid).select("currency", "value")
    mapping = None
    if s.collation.upper() != "UTF8_BINARY":
        mapping = materialize(spelling_map(ev.where(purchase).select(F.col("currency").alias("_spelling")),
                                           "_spelling", s.collation))
    p = attach_canonical(p, F.col("currency"), s.collation, mapping, out="_currency")
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    return p.groupBy("_currency").agg(F.count(F.lit(1)).alias("purchases"), q.alias("_q")) \
        .select(F.col("_currency").alias("currency"), "purchases",
                *[F.col("_q")[i].cast("decimal(10,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
