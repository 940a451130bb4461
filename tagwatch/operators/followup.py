"""Following up an audit: tolerated noise, logged offenders and the causes of repeated ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwatch.functions.joins import broadcast_if_small, materialize
from tagwatch.functions.text import LooseKeys
from tagwatch.operators import checks
from tagwatch.operators.rules import RowRule, Rule, UniqueRule


def tolerated_verdicts(ev: DataFrame, log: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The verdict of each rule by the tolerance of its newest log row; 0 for a rule never logged."""
    newest = (log.groupBy("check_name").agg(F.max(F.struct("run_at", "id", "threshold_violations")).alias("_row"))
              .select("check_name", F.col("_row.threshold_violations").alias("_tolerance")))
    tolerance = F.coalesce("_tolerance", F.lit(0)).cast("long")
    return (checks.violation_counts(ev, rules).drop("threshold_violations").join(newest, "check_name", "left")
            .select("check_name", "severity", tolerance.alias("threshold_violations"), "violations",
                    F.when(F.col("violations") <= tolerance, "PASS").otherwise("FAIL").alias("status")))


def duplicate_causes(ev: DataFrame, collation: str) -> DataFrame:
    """Whether the rows of a repeated event id are one event sent again or different events.

    Rows hold the same event when all columns but ``id``, ``event_id`` and ``ingested_at`` are
    equal. Only the rows of repeated ids are moved at full width, and equal ones are counted first, so a
    stuck id is spread over tasks by its contents.
    """
    same = [c for c in ev.columns if c not in ("id", "event_id", "ingested_at")]
    rows = ev.where(F.col("event_id").isNotNull()).select("event_id", *same)
    keys = LooseKeys(rows, "event_id", collation)
    repeated = materialize(checks.duplicate_groups(ev, "event_id", collation, keys).select("_key", "event_id"))
    repeated = broadcast_if_small(repeated, ["_key", "event_id"]).select("_key")
    events = (keys.add(rows, "_key").join(repeated, "_key", "left_semi").groupBy("_key", *same)
              .agg(F.min("event_id").alias("event_id"), F.count(F.lit(1)).alias("_rows")))
    return (events.groupBy("_key").agg(F.min("event_id").alias("event_id"), F.sum("_rows").alias("stored_rows"),
                                       F.count(F.lit(1)).alias("distinct_events"))
            .select("event_id", "stored_rows", "distinct_events",
                    F.when(F.col("distinct_events") == 1, "resent")
                    .when(F.col("distinct_events") == F.col("stored_rows"), "reused").otherwise("mixed").alias("cause")))


def logged_offenders(log: DataFrame, ev: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every sampled offender of the log, whether it is still stored and whether it still fails its check.

    Samples of a uniqueness rule name a key instead of a row: it is stored if any row has it and
    fails if several have. Only sampled rows and keys are looked up in the event table.
    """
    samples = F.from_json("sample_json", "array<struct<id: bigint, event_id: string>>")
    named = materialize(log.select(F.col("id").alias("log_id"), "check_name", F.posexplode(samples).alias("_at", "_sample"))
                        .select("log_id", (F.col("_at") + 1).alias("position"), "check_name",
                                F.col("_sample.id").alias("event_row"), F.col("_sample.event_id").alias("event_id")))
    by_key = [r for r in rules if isinstance(r, UniqueRule)]
    by_row = [r for r in rules if isinstance(r, RowRule)]

    wanted = named.where(F.col("event_row").isNotNull()).select(F.col("event_row").alias("id")).distinct()
    fails = [F.when(F.bool_or(r.flag), F.lit(r.name)) for r in by_row]
    rows = (ev.join(wanted, "id", "left_semi").groupBy("id").agg(F.array_compact(F.array(*fails)).alias("_fails"))
            .withColumnRenamed("id", "_row"))
    out = named.join(rows, named["event_row"] == rows["_row"], "left").select(
        *named.columns, F.col("_row").isNotNull().alias("still_stored"),
        F.coalesce(F.array_contains("_fails", F.col("check_name")), F.lit(False)).alias("still_failing"))
    for r in by_key:
        # The sampled text of a key is in ``event_id`` whatever the rule's column.
        stored = ev.where(F.col(r.column).isNotNull()).select(F.col(r.column).alias("event_id"))
        sampled = named.where(F.col("check_name") == r.name).select("event_id").distinct()
        keys = LooseKeys(stored.union(sampled), "event_id", r.collation)
        asked = materialize(keys.add(sampled, "_key"))
        found = (keys.add(stored, "_key").join(asked.select("_key").distinct(), "_key", "left_semi")
                 .groupBy("_key").agg(F.count(F.lit(1)).alias("_n")))
        counts = asked.join(found, "_key").select(F.col("event_id").alias("_asked"), "_n")
        mine = F.col("check_name") == r.name
        out = out.join(counts, mine & (F.col("event_id") == F.col("_asked")), "left").select(
            *named.columns,
            F.when(mine, F.col("_n").isNotNull()).otherwise(F.col("still_stored")).alias("still_stored"),
            F.when(mine, F.coalesce(F.col("_n") > 1, F.lit(False))).otherwise(F.col("still_failing")).alias("still_failing"))
    return out
