"""Audit jobs: the 11 checks, their verdicts and samples, and the check-log append."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.config import DEFAULT_AS_OF, LOOSE_COLLATION
from tagwatch.operators import arrival, checks, impact, reports
from tagwatch.operators.labels import with_canonical_label
from tagwatch.operators.rules import default_rules
from tagwatch.plans.context import JobContext
from tagwatch.schema import CHECK_LOG_COLUMNS


class RunAlreadyLogged(RuntimeError):
    """The check log already holds a run with this stamp."""


def _rules(ctx: JobContext):
    return default_rules(ctx.settings)


def run_single_check(spark: SparkSession, data_dir: str, check_name: str, as_of=DEFAULT_AS_OF,
                     collation: str = LOOSE_COLLATION) -> DataFrame:
    """One check alone: its verdict and its sample offenders as one row."""
    ctx = JobContext.open(spark, data_dir, as_of, collation=collation, name="check")
    rule = [r for r in _rules(ctx) if r.name == check_name]
    if not rule:
        raise KeyError(check_name)
    res = checks.check_results(ctx.events(), rule, ctx.settings.sample_size)
    return res.select("check_name", "severity", "threshold_violations", "violations", "status",
                      "sample_json")


def null_channel_check(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Events with no traffic channel."""
    return run_single_check(spark, data_dir, "NULL_source_medium", as_of)


def future_events_check(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Events stamped more than 24 hours after the audit time, furthest first."""
    return run_single_check(spark, data_dir, "FUTURE_events", as_of)


def event_name_check(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Event names outside the accepted list."""
    return run_single_check(spark, data_dir, "INVALID_event_name", as_of)


def duplicate_ids_check(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Surplus rows of repeated event ids, most repeated ids sampled."""
    return run_single_check(spark, data_dir, "DUP_event_id", as_of)


def purchase_txid_check(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Purchases without a transaction id."""
    return run_single_check(spark, data_dir, "PURCHASE_missing_txid", as_of)


def purchase_value_check(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Purchases with a missing, non-positive or oversized value."""
    return run_single_check(spark, data_dir, "PURCHASE_bad_value", as_of)


def currency_check(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Events whose currency is missing or not an accepted code."""
    return run_single_check(spark, data_dir, "INVALID_currency", as_of)


def purchase_items_check(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Purchases with a missing or out-of-range item count."""
    return run_single_check(spark, data_dir, "PURCHASE_bad_items", as_of)


def null_url_check(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Events without a page address."""
    return run_single_check(spark, data_dir, "NULL_page_location", as_of)


def malformed_url_check(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Page addresses starting with neither http:// nor https://."""
    return run_single_check(spark, data_dir, "MALFORMED_page_location", as_of)


def null_session_check(spark, data_dir, as_of=DEFAULT_AS_OF):
    """Events without a session."""
    return run_single_check(spark, data_dir, "NULL_session_id", as_of)


def check_verdicts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """PASS or FAIL for each of the 11 checks, one row per check even at zero."""
    ctx = JobContext.open(spark, data_dir, as_of, name="verdicts")
    return checks.verdicts(ctx.events(), _rules(ctx)).select(*checks.VERDICT_COLUMNS)


def check_samples(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top five offenders, as a JSON array, of every check that has violations."""
    ctx = JobContext.open(spark, data_dir, as_of, name="samples")
    return checks.samples(ctx.events(), _rules(ctx), ctx.settings.sample_size).select(
        "check_name", "sample_json")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loosely equal event ids occurring more than once, with their row counts."""
    ctx = JobContext.open(spark, data_dir, name="dups")
    return checks.duplicate_groups(ctx.events(), "event_id", ctx.settings.collation).select(
        "event_id", "count")


def append_check_run(ctx: JobContext, rules=None, events: DataFrame | None = None) -> DataFrame:
    """Run the checks (over ``events``, default: the folder's) and append one run stamped ``as_of`` to the check log; return the run.

    The run is refused if the log already holds the stamp. The 11 rows are
    written by one write job, so a failed run appends nothing; the returned
    rows are read back from the log.
    """
    log = ctx.check_log()
    stamp = F.lit(ctx.settings.as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    current = log.read()
    seen = current.where(F.col("run_at") == stamp).limit(1).count() > 0
    if seen:
        raise RunAlreadyLogged(f"the check log already holds a run at {ctx.settings.as_of}")
    last_id = current.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    rules = rules or _rules(ctx)
    run = checks.run_checks(ctx.events() if events is None else events, rules, ctx.settings.as_of.isoformat(sep=" "), int(last_id),
                            ctx.settings.sample_size)
    log.append(run.select(*CHECK_LOG_COLUMNS))
    return log.read().where(F.col("run_at") == stamp)


def check_suite(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, work: str | None = None) -> DataFrame:
    """Run the 11 checks under one stamp and append verdicts with samples to the check log."""
    ctx = JobContext.open(spark, data_dir, as_of, work=work, name="check-suite")
    return append_check_run(ctx)


def quality_check_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         work: str | None = None) -> DataFrame:
    """Run and log the checks, then read back the newest run ordered by severity and violations."""
    ctx = JobContext.open(spark, data_dir, as_of, work=work, name="check-report")
    append_check_run(ctx)
    return reports.latest_report(ctx.check_log().read())


def event_violations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per event and check it fails."""
    ctx = JobContext.open(spark, data_dir, as_of, name="violations")
    return impact.violations(ctx.events(), _rules(ctx))


def event_failures(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, work: str | None = None) -> DataFrame:
    """Quarantine view of bad events with their failed checks; written to a quarantine table."""
    ctx = JobContext.open(spark, data_dir, as_of, work=work, name="failures")
    out = impact.failures(ctx.events(), _rules(ctx))
    path = ctx.path("quarantine_events")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def events_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table without surplus copies of repeated event ids (lowest id kept)."""
    ctx = JobContext.open(spark, data_dir, name="dedup")
    return impact.deduplicate(ctx.events(), "event_id", ctx.settings.collation)


def check_suite_by_day(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 11 check counts per event date, zeros included."""
    ctx = JobContext.open(spark, data_dir, as_of, name="by-day")
    return checks.violations_by_day(ctx.events(), _rules(ctx))


def check_suite_by_channel(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 11 check counts per channel label, zeros included, to find which traffic source sends bad tags.

    Rules still see the raw channel (a missing channel fails its check); the
    canonical label is only the grouping key. A surplus duplicate is counted
    under its own channel.
    """
    ctx = JobContext.open(spark, data_dir, as_of, name="by-channel")
    labelled = with_canonical_label(ctx.events(), ctx.settings.collation, out="_channel")
    counts = checks.violations_by(labelled, _rules(ctx), ["_channel"])
    return counts.select(F.col("_channel").alias("source_medium"), "check_name", "violations")


def ingestion_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per event date and delay class (ingestion time minus device time), zeros included."""
    ctx = JobContext.open(spark, data_dir, name="delay")
    return arrival.delay_profile(ctx.events())


def quality_overview(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total events, bad events and percentage bad."""
    ctx = JobContext.open(spark, data_dir, as_of, name="overview")
    return impact.quality_overview(ctx.events(), _rules(ctx))


def calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """A date table from the first to the last event date."""
    ctx = JobContext.open(spark, data_dir, name="calendar")
    return impact.calendar(ctx.events())


def quality_by_day(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total and bad events per calendar day, days without events included."""
    ctx = JobContext.open(spark, data_dir, as_of, name="quality-day")
    return impact.quality_by_day(ctx.events(), _rules(ctx))


def quality_by_channel(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total and bad events per channel label."""
    ctx = JobContext.open(spark, data_dir, as_of, name="quality-channel")
    return impact.quality_by_channel(ctx.events(), _rules(ctx), ctx.settings.collation)


def quality_by_day_channel(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Total and bad events per event date and channel label."""
    ctx = JobContext.open(spark, data_dir, as_of, name="quality-day-channel")
    return impact.quality_by_day_channel(ctx.events(), _rules(ctx), ctx.settings.collation)


def financial_impact(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Purchase count and value per currency, in total and on bad events."""
    ctx = JobContext.open(spark, data_dir, as_of, name="financial")
    return impact.financial_impact(ctx.events(), _rules(ctx), ctx.settings)
