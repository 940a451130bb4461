"""Channel mart jobs: labels, the gate, conversion, shares and the stored mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.config import DEFAULT_AS_OF
from tagwatch.operators import conversion as conv
from tagwatch.operators.gate import quality_events
from tagwatch.operators.labels import with_channel_label
from tagwatch.plans.context import JobContext
from tagwatch.schema import MART_COLUMNS
from tagwatch.sources.store import SnapshotTable


def channel_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis columns with a missing channel labelled (null)."""
    return with_channel_label(JobContext.open(spark, data_dir, name="label").events())


def quality_gate(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The event rows fit for conversion analysis, unchanged."""
    ctx = JobContext.open(spark, data_dir, as_of, name="gate")
    return quality_events(ctx.events(), ctx.settings)


def channel_record_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Rows per channel label among gated rows and among all rows."""
    ctx = JobContext.open(spark, data_dir, as_of, name="counts")
    return conv.record_counts(ctx.events(), ctx.settings)


def record_totals(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total gated rows and total rows."""
    ctx = JobContext.open(spark, data_dir, as_of, name="totals")
    return conv.record_totals(ctx.events(), ctx.settings)


def session_flags(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per population, channel and session: page view and purchase flags."""
    ctx = JobContext.open(spark, data_dir, as_of, name="sessions")
    return conv.session_flags(ctx.events(), ctx.settings)


def session_funnel_by_channel(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions reaching page view, cart, checkout and purchase per channel, on gated and on all rows."""
    ctx = JobContext.open(spark, data_dir, as_of, name="funnel")
    return conv.session_funnel(ctx.events(), ctx.settings)


def conversion_quality(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions, purchasing sessions and conversion per channel on gated rows."""
    ctx = JobContext.open(spark, data_dir, as_of, name="conv-q")
    return conv.conversion(ctx.events(), ctx.settings, "quality")


def conversion_all(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sessions, purchasing sessions and conversion per channel on all rows with a session."""
    ctx = JobContext.open(spark, data_dir, as_of, name="conv-all")
    return conv.conversion(ctx.events(), ctx.settings, "all")


def channel_record_share(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each channel's percentage of gated and of all rows, and the gap in points."""
    ctx = JobContext.open(spark, data_dir, as_of, name="share")
    return conv.record_shares(ctx.events(), ctx.settings)


def channel_keys(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct channel labels of the gated and the whole populations together."""
    ctx = JobContext.open(spark, data_dir, as_of, name="keys")
    gated, every = conv.population_labels(ctx.events(), ctx.settings)
    return conv.channel_keys(gated, every)


def refresh_mart(ctx: JobContext, events: DataFrame | None = None) -> DataFrame:
    """Recompute the mart and publish it as a new snapshot; return the published rows."""
    mart = SnapshotTable(ctx.spark, ctx.path("channel_mart"))
    mart.publish(conv.channel_summary(events if events is not None else ctx.events(), ctx.settings))
    return mart.read().select(*MART_COLUMNS)


def channel_mart(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, work: str | None = None) -> DataFrame:
    """Refresh the stored channel mart in full and return it."""
    return refresh_mart(JobContext.open(spark, data_dir, as_of, work=work, name="mart"))


def channel_ranking(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, work: str | None = None) -> DataFrame:
    """Refresh the mart, then read it ranked by session volume."""
    return conv.channel_report(refresh_mart(JobContext.open(spark, data_dir, as_of, work=work,
                                                            name="ranking")))


def channel_mart_by_day(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        work: str | None = None) -> DataFrame:
    """The mart per event date, written partitioned by date and read back."""
    ctx = JobContext.open(spark, data_dir, as_of, work=work, name="mart-day")
    snap = SnapshotTable(spark, ctx.path("mart_by_day"))
    # Each writer task takes a contiguous range of dates, so every date folder gets one
    # file and the folders are created in parallel. A hash repartition on the date would
    # be absorbed into the per-date window's own exchange, which adaptive execution then
    # merges into a single task that creates every date folder in turn; a range
    # repartition is a shuffle of its own with the requested number of tasks.
    by_day = conv.channel_summary_by_day(ctx.events(), ctx.settings)
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    snap.publish(by_day.repartitionByRange(writers, "event_date"), partition_by=("event_date",))
    out = snap.read()
    return out.select("event_date", *[c for c in out.columns if c != "event_date"])
