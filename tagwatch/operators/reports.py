"""Reports over the check log: summaries, the latest run, history and run completeness.

The log holds one row per check per run, so these are small aggregates and
windows partitioned by check name; none of them touches the event table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.functions.severity import severity_rank

LOG_ORDER = ("run_at", "id")


def summarize(log: DataFrame) -> DataFrame:
    """Checks and total violations per run stamp, severity and status, as stored."""
    return log.groupBy("run_at", "severity", "status").agg(
        F.count(F.lit(1)).alias("checks"),
        F.coalesce(F.sum("violations"), F.lit(0)).cast("long").alias("total_violations"))


def latest_run(log: DataFrame) -> DataFrame:
    """Rows whose ``run_at`` equals the log's largest stamp (exact stamp only)."""
    latest = log.agg(F.max("run_at").alias("_latest"))
    return log.join(F.broadcast(latest), log["run_at"] == latest["_latest"]).select(*log.columns)


def latest_report(log: DataFrame) -> DataFrame:
    """The latest run ordered HIGH, MEDIUM, LOW, then violations desc, check name, id; with ``position``."""
    rows = latest_run(log)
    w = Window.orderBy(severity_rank("severity").desc(), F.col("violations").desc(),
                       F.col("check_name").asc(), F.col("id").asc())
    return rows.select(F.row_number().over(w).cast("int").alias("position"), *rows.columns)


def latest_summary(log: DataFrame) -> DataFrame:
    """The summary of the latest stamp ordered by severity rank, then FAIL before PASS; with ``position``."""
    rows = summarize(latest_run(log))
    w = Window.orderBy(severity_rank("severity").desc(),
                       F.when(F.col("status") == "FAIL", 0).otherwise(1), F.col("status"))
    return rows.select(F.row_number().over(w).cast("int").alias("position"), *rows.columns)


def history_trend(log: DataFrame) -> DataFrame:
    """Each logged result with the previous result of the same check and the change."""
    w = Window.partitionBy("check_name").orderBy(*LOG_ORDER)
    prev = F.lag("violations").over(w)
    return log.select("id", "run_at", "check_name", "violations", prev.alias("previous_violations")) \
        .withColumn("violations_change", F.col("violations") - F.col("previous_violations"))


def status_changes(log: DataFrame) -> DataFrame:
    """Rows whose logged status differs from the previous row of the same check."""
    w = Window.partitionBy("check_name").orderBy(*LOG_ORDER)
    return (log.select("id", "run_at", "check_name", F.lag("status").over(w).alias("previous_status"),
                       "status", "violations")
            .where(F.col("previous_status").isNotNull() & (F.col("previous_status") != F.col("status"))))


def run_completeness(log: DataFrame, expected_checks: int = 11) -> DataFrame:
    """Per stamp: rows, distinct checks, failures, violations and whether it is exactly one full run."""
    return log.groupBy("run_at").agg(
        F.count(F.lit(1)).alias("log_rows"),
        F.countDistinct("check_name").alias("distinct_checks"),
        F.count_if(F.col("status") == "FAIL").alias("failed"),
        F.coalesce(F.sum("violations"), F.lit(0)).cast("long").alias("total_violations")) \
        .withColumn("complete", (F.col("log_rows") == expected_checks)
                    & (F.col("distinct_checks") == expected_checks))


def logged_result_count(log: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Number of distinct log ids over all runs (the dashboard's "bad records" card).

    Log ids are unique keys, so counting non-null ids gives the distinct count
    without a shuffle; pass ``ids_unique=False`` for a table without that guarantee.
    """
    n = F.count("id") if ids_unique else F.countDistinct("id")
    return log.agg(n.cast("long").alias("logged_results"))


def record_count(ev: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Number of distinct event ids (stored events); ``id`` is the table's unique surrogate key."""
    n = F.count("id") if ids_unique else F.countDistinct("id")
    return ev.agg(n.cast("long").alias("records"))


def logged_ratio(ev: DataFrame, log: DataFrame, ids_unique: bool = True) -> DataFrame:
    """Distinct log rows over distinct events as a fraction; null when there are no events."""
    a = logged_result_count(log, ids_unique)
    b = record_count(ev, ids_unique)
    return a.crossJoin(b).select(
        "logged_results", "records",
        F.when(F.col("records") > 0, F.col("logged_results") / F.col("records")).cast("double").alias("ratio"))
