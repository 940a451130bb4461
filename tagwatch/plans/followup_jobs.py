"""Jobs that follow up an audit or look at visitors, and the nightly run of everything in order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.config import DEFAULT_AS_OF
from tagwatch.operators import followup, reports, visitors
from tagwatch.operators.rules import default_rules
from tagwatch.plans.audit_jobs import append_check_run
from tagwatch.plans.context import JobContext
from tagwatch.plans.load_jobs import load_lines
from tagwatch.plans.mart_jobs import refresh_mart
from tagwatch.sources import csvio


def tolerated_verdicts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 11 checks judged by the tolerance last stored for each in the check log."""
    ctx = JobContext.open(spark, data_dir, as_of, name="tolerated")
    return followup.tolerated_verdicts(ctx.events(), ctx.history(), default_rules(ctx.settings))


def logged_offenders(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every offender sampled in the check log, and whether it is still stored and still fails."""
    ctx = JobContext.open(spark, data_dir, as_of, name="offenders")
    return followup.logged_offenders(ctx.history(), ctx.events(), default_rules(ctx.settings))


def duplicate_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated event ids: one event sent again, or different events under a stuck id."""
    ctx = JobContext.open(spark, data_dir, name="causes")
    return followup.duplicate_causes(ctx.events(), ctx.settings.collation)


def purchase_attribution(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each clean purchase credited to the last channel that was not direct."""
    ctx = JobContext.open(spark, data_dir, as_of, name="attribution")
    return visitors.attribute_purchases(ctx.events(), ctx.settings)


def session_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session numbers that several visitors share."""
    ctx = JobContext.open(spark, data_dir, name="collisions")
    return visitors.session_collisions(ctx.events(), ctx.settings.collation)


def device_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mobile flags of events against the registered device type of their user agent."""
    ctx = JobContext.open(spark, data_dir, name="devices")
    return visitors.device_flags(ctx.events(), ctx.agents(), ctx.settings.collation)


def _exported(ctx: JobContext, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new CSV folder and read it back with its own types."""
    path = ctx.path(f"exports/{name}-{uuid.uuid4().hex[:8]}")
    csvio.export_csv(df, path)
    return csvio.read_export(ctx.spark, path, df.schema)


def mart_export(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, work: str | None = None) -> DataFrame:
    """Refresh the channel mart, export it as CSV and return it read back."""
    ctx = JobContext.open(spark, data_dir, as_of, work=work, name="mart-export")
    return _exported(ctx, refresh_mart(ctx), "channel_mart")


def summary_export(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Export the summary of the whole check log as CSV and return it read back."""
    ctx = JobContext.open(spark, data_dir, work=work, name="summary-export")
    return _exported(ctx, reports.summarize(ctx.history()), "qa_summary")


def nightly_refresh(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, work: str | None = None) -> DataFrame:
    """Load new lines, audit all events, refresh the mart, export log, summary and mart; return the new log rows.

    After a stop, run it again with the same ``work`` and ``as_of``: stored lines and a logged run
    are kept as they are, and the mart and the exports are written anew.
    """
    ctx = JobContext.open(spark, data_dir, as_of, work=work, name="nightly")
    load_lines(ctx, ctx.landing())
    events = ctx.event_table().read()
    stamp = F.lit(ctx.settings.as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    logged = ctx.check_log().appended()
    if logged is None or logged.where(F.col("run_at") == stamp).isEmpty():
        append_check_run(ctx, events=events)
    log = ctx.check_log().read()
    _exported(ctx, log, "qa_results")
    _exported(ctx, reports.summarize(log), "qa_summary")
    _exported(ctx, refresh_mart(ctx, events), "channel_mart")
    return log.where(F.col("run_at") == stamp)
