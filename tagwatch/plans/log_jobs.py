"""Jobs over the check-log history and the dashboard cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagwatch.operators import reports
from tagwatch.plans.context import JobContext
from tagwatch.schema import CHECK_LOG_SCHEMA
from tagwatch.sources import csvio


def qa_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks and total violations per run stamp, severity and status."""
    return reports.summarize(JobContext.open(spark, data_dir, name="qa").history())


def qa_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The check-log rows of the most recent run stamp."""
    return reports.latest_run(JobContext.open(spark, data_dir, name="qa").history())


def qa_latest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest run ordered by severity, then violations."""
    return reports.latest_report(JobContext.open(spark, data_dir, name="qa").history())


def qa_latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary of the latest run stamp in severity order."""
    return reports.latest_summary(JobContext.open(spark, data_dir, name="qa").history())


def check_history_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged result with the previous result of the same check and the change."""
    return reports.history_trend(JobContext.open(spark, data_dir, name="qa").history())


def check_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moments a check flipped between PASS and FAIL."""
    return reports.status_changes(JobContext.open(spark, data_dir, name="qa").history())


def qa_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each run stamp holds exactly one full set of the 11 checks."""
    return reports.run_completeness(JobContext.open(spark, data_dir, name="qa").history())


def kpi_logged_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct check-log rows."""
    return reports.logged_result_count(JobContext.open(spark, data_dir, name="kpi").history())


def kpi_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct stored events."""
    return reports.record_count(JobContext.open(spark, data_dir, name="kpi").events())


def kpi_logged_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct check-log rows over distinct events."""
    ctx = JobContext.open(spark, data_dir, name="kpi")
    return reports.logged_ratio(ctx.events(), ctx.history())


def csv_export(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Export the check log as CSV and return it read back with the log's types."""
    ctx = JobContext.open(spark, data_dir, work=work, name="csv-export")
    path = ctx.path("qa_results_csv")
    csvio.export_csv(ctx.history(), path)
    return csvio.read_export(spark, path, CHECK_LOG_SCHEMA)


def csv_import(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Read an export whose JSON cells have unescaped inner quotes, with explicit types."""
    ctx = JobContext.open(spark, data_dir, work=work, name="csv-import")
    path = ctx.path("qa_results_unescaped_csv")
    csvio.write_unescaped_export(ctx.history(), path)
    return csvio.read_unescaped_export(spark, path, CHECK_LOG_SCHEMA)
