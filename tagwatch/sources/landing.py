"""Conforming raw landing lines to the event schema and assigning surrogate ids.

Landing lines come from the collector as text-ish records. ``conform_events``
turns each line into the fixed event schema and names the first column that
prevents storing it; nothing else about the values is changed, so check rules
still see the data as it was sent.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.config import parse_as_of
from tagwatch.schema import EVENT_TEXT_LIMITS

# Amount text: optional minus, digits, optionally a point and one or two digits.
VALUE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# Amounts must be below this absolute value to fit decimal(10,2).
VALUE_LIMIT = 100000000

# Order in which columns are tested; the first failure names the reject reason.
REJECT_ORDER = ("event_id", "event_ts", "user_pseudo_id", "event_name", "source_medium",
                "page_location", "transaction_id", "value", "currency", "user_agent")

LOAD_KEYS = ("batch_id", "line_no")
LOAD_ORDER = ("received_at", "batch_id", "line_no")
# Line numbers of a batch that are numbered together.
BLOCK_LINES = 100_000


def _too_long(c: str) -> Column:
    return F.coalesce(F.length(F.col(c)) > EVENT_TEXT_LIMITS[c], F.lit(False))


def parse_value(text: Column) -> tuple[Column, Column]:
    """(amount as decimal(10,2) or null, whether the text is invalid)."""
    t = F.trim(text)
    blank = t.isNull() | (t == "")
    shaped = t.rlike(VALUE_PATTERN)
    amount = t.try_cast("decimal(12,2)")
    fits = F.coalesce(F.abs(amount) < F.lit(VALUE_LIMIT), F.lit(False))
    valid = F.when(blank, F.lit(True)).otherwise(F.coalesce(shaped, F.lit(False)) & fits)
    value = F.when(~blank & valid, amount.cast("decimal(10,2)"))
    return value, ~valid


def conform_events(lines: DataFrame, as_of: str | datetime | None = None,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per landing line in the event schema plus ``reject_reason``.

    Defaults: a missing ``is_mobile`` is false, a missing ``event_date`` is the
    date of ``event_ts``, ``ingested_at`` is the load time ``as_of``.
    """
    when_loaded = parse_as_of(as_of).isoformat(sep=" ")
    value, value_bad = parse_value(F.col("value"))
    failing = {
        "event_id": _too_long("event_id"),
        "event_ts": F.col("event_ts").isNull(),
        "user_pseudo_id": F.col("user_pseudo_id").isNull() | _too_long("user_pseudo_id"),
        "event_name": F.col("event_name").isNull() | _too_long("event_name"),
        "source_medium": _too_long("source_medium"),
        "page_location": _too_long("page_location"),
        "transaction_id": _too_long("transaction_id"),
        "value": value_bad,
        "currency": _too_long("currency"),
        "user_agent": _too_long("user_agent"),
    }
    reason = F.lit(None).cast("string")
    for c in reversed(REJECT_ORDER):
        reason = F.when(failing[c], F.lit(c)).otherwise(reason)
    return lines.select(
        "batch_id", "line_no", "event_id", "event_ts",
        F.coalesce(F.col("event_date"), F.to_date("event_ts")).alias("event_date"),
        "user_pseudo_id", "session_id", "event_name", "source_medium", "page_location",
        "transaction_id", "items", value.alias("value"), "currency",
        F.coalesce(F.col("is_mobile"), F.lit(False)).alias("is_mobile"), "user_agent",
        F.lit(when_loaded).cast("timestamp_ntz").alias("ingested_at"),
        reason.alias("reject_reason"), *keep)


def accepted_lines(lines: DataFrame, as_of=None) -> DataFrame:
    """Conformed lines that can be stored, each (batch_id, line_no) once, with ``received_at``.

    Repeated lines are retried copies, identical in every column, so any copy
    may be kept.
    """
    conformed = conform_events(lines, as_of, keep=("received_at",))
    return conformed.where(F.col("reject_reason").isNull()).dropDuplicates(list(LOAD_KEYS)).drop(
        "reject_reason")


def assign_ids(rows: DataFrame, first_id: int, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Keep each (batch_id, line_no) once and number the lines ``first_id``, ... by ``LOAD_ORDER``.

    The lines are first counted per block of a batch. Running sums over those counts, within each hour
    and over the hours, tell where a block starts; its lines are numbered on from there. So the rows
    themselves are dealt once, in tasks sized by the data, and can be written without being kept first.
    """
    blocks = ["received_at", "batch_id", "_block"]
    lines = rows.withColumn("_block", F.expr(f"line_no DIV {block_lines}"))
    # Retried copies are equal, so any one of them may stay. The block as a further key lets one exchange serve all that follows.
    counts = (lines.select(*blocks, "line_no").distinct().groupBy(*blocks).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_hour", F.date_trunc("hour", "received_at")))
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = counts.groupBy("_hour").agg(F.sum("_n").alias("_n")).select(
        "_hour", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    inside = Window.partitionBy("_hour").orderBy(*blocks).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_inside", F.coalesce(F.sum("_n").over(inside), F.lit(0))).join(hours, "_hour").select(
        *blocks, (F.col("_earlier") + F.col("_inside") + first_id).alias("_start"))
    place = F.row_number().over(Window.partitionBy(*blocks).orderBy("line_no"))
    once = lines.repartition(*blocks).dropDuplicates([*blocks, "line_no"])
    return once.withColumn("_place", place).join(starts, blocks).withColumn(
        "id", (F.col("_start") + F.col("_place") - 1).cast("long")).drop("_block", "_place", "_start")


def batch_reject_summary(lines: DataFrame, as_of=None) -> DataFrame:
    """Per batch: lines received, repeated, accepted and rejected.

    ``accepted + rejected + repeated_lines = lines``; accepted and rejected count
    distinct line numbers.
    """
    per_line = conform_events(lines, as_of, keep=("received_at",)).groupBy("batch_id", "line_no").agg(
        F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("_copies"),
        F.bool_or(F.col("reject_reason").isNotNull()).alias("_rejected"))
    return per_line.groupBy("batch_id").agg(
        F.max("received_at").alias("received_at"), F.sum("_copies").alias("lines"),
        F.sum(F.col("_copies") - 1).alias("repeated_lines"),
        F.count_if(~F.col("_rejected")).alias("accepted"), F.count_if("_rejected").alias("rejected"))
