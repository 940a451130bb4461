"""Jobs that look at visitors' timelines and at what stands out in the stored events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tagwatch.config import DEFAULT_AS_OF
from tagwatch.operators import journeys, outliers
from tagwatch.operators.rules import default_rules
from tagwatch.plans.context import JobContext
from tagwatch.sources.store import SnapshotTable


def sessions_build(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, gap: timedelta = timedelta(minutes=30),
                   work: str | None = None) -> DataFrame:
    """Rebuild all sessions from the visitors' timelines and replace the stored session table."""
    ctx = JobContext.open(spark, data_dir, as_of, work=work, name="sessions")
    table = SnapshotTable(spark, ctx.path("sessions"))
    table.publish(journeys.build_sessions(ctx.events(), ctx.settings, gap))
    return table.read()


def ordered_funnel(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, limit: timedelta = timedelta(hours=24)) -> DataFrame:
    """Visitors per channel that go from page view to purchase in order within the limit."""
    ctx = JobContext.open(spark, data_dir, as_of, name="funnel")
    return journeys.ordered_funnel(ctx.events(), ctx.settings, limit)


def double_fired_events(spark: SparkSession, data_dir: str, window: timedelta = timedelta(seconds=2)) -> DataFrame:
    """Events sent again within seconds under a new event id."""
    ctx = JobContext.open(spark, data_dir, name="double-fired")
    return journeys.double_fired(ctx.events(), ctx.settings.collation, window)


def outsized_keys(spark: SparkSession, data_dir: str, factor: int = 50) -> DataFrame:
    """Event ids, visitors and sessions that hold far more events than the average one."""
    ctx = JobContext.open(spark, data_dir, name="outsized")
    return outliers.outsized_keys(ctx.events(), ctx.settings.collation, factor)


def unusual_check_days(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days on which a check fails more or less often than is usual for the weekday."""
    ctx = JobContext.open(spark, data_dir, as_of, name="unusual-days")
    return outliers.unusual_days(ctx.events(), default_rules(ctx.settings))


def batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each landing batch strays from the stored events in channels, names and amounts."""
    ctx = JobContext.open(spark, data_dir, name="drift")
    return outliers.batch_drift(ctx.landing(), ctx.events(), ctx.settings.collation)


def visitor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors joined to persons by the transactions they share."""
    ctx = JobContext.open(spark, data_dir, name="links")
    return outliers.visitor_links(ctx.events(), ctx.settings)
