"""Defect planting and approximate gauges over the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwatch.config import DEFAULT_AS_OF
from tagwatch.operators import approx, defects
from tagwatch.plans.context import JobContext


def defects_select(spark: SparkSession, data_dir: str, k: int = 50, seed: int = 42) -> DataFrame:
    """Mark exactly k events to corrupt, reproducibly from the seed."""
    ctx = JobContext.open(spark, data_dir, name="marks")
    return defects.mark_bad_rows(ctx.events(), k, seed)


def defects_inject(spark: SparkSession, data_dir: str, k: int = 50, seed: int = 42,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Corrupt the marked events so that every check has something to find."""
    ctx = JobContext.open(spark, data_dir, as_of, name="inject")
    ev = ctx.events()
    return defects.inject_defects(ev, defects.mark_bad_rows(ev, k, seed), ctx.settings, seed)


def approx_distinct_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct event ids against exact row counts."""
    return approx.distinct_event_ids(JobContext.open(spark, data_dir, name="approx").events())


def approx_sessions_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sessions per channel label."""
    ctx = JobContext.open(spark, data_dir, name="approx")
    return approx.sessions_by_channel(ctx.events(), ctx.settings.collation)


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of purchase value per currency."""
    ctx = JobContext.open(spark, data_dir, name="approx")
    return approx.value_quantiles(ctx.events(), ctx.settings)
