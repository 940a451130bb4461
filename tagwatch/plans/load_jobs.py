"""Loading landing lines into the event table, and merging the new rows into the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.config import DEFAULT_AS_OF
from tagwatch.functions.joins import materialize
from tagwatch.functions.text import spelling_map
from tagwatch.operators import checks
from tagwatch.operators import conversion as conv
from tagwatch.operators.labels import attach_canonical
from tagwatch.operators.rules import default_rules
from tagwatch.plans.context import JobContext
from tagwatch.schema import EVENT_COLUMNS, MART_COLUMNS
from tagwatch.sources import landing
from tagwatch.sources.store import AppendTable, SnapshotTable

LOADED_COLUMNS = ["batch_id", "line_no", *EVENT_COLUMNS]


def events_conform(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every landing line in the event schema with the reason it cannot be stored, if any."""
    ctx = JobContext.open(spark, data_dir, as_of, name="conform")
    return landing.conform_events(ctx.landing(), ctx.settings.as_of)


def batch_reject_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Per landing batch: received, repeated, accepted and rejected lines."""
    ctx = JobContext.open(spark, data_dir, as_of, name="batches")
    return landing.batch_reject_summary(ctx.landing(), ctx.settings.as_of)


def _without(lines: DataFrame, stored: DataFrame | None) -> DataFrame:
    """``lines`` whose (batch_id, line_no) is not stored yet."""
    keys = list(landing.LOAD_KEYS)
    return lines if stored is None else lines.join(stored.select(*keys), keys, "left_anti")


def load_lines(ctx: JobContext, lines: DataFrame) -> DataFrame:
    """Conform, quarantine rejects, append accepted lines with new ids; return this load's rows.

    A line that is stored or in quarantine already is skipped, also when the rest of
    its batch arrives later. Ids continue after the largest id of the event table. A load
    becomes visible as a whole once it is complete, so a stopped load leaves the table
    unchanged and its rerun stores every line once.
    """
    events = ctx.event_table()
    conformed = landing.conform_events(lines, ctx.settings.as_of, keep=("received_at",))
    rejected = (conformed.where(F.col("reject_reason").isNotNull()).dropDuplicates(list(landing.LOAD_KEYS))
                .drop("received_at"))
    quarantine = AppendTable(ctx.spark, rejected.schema, ctx.path("quarantine_lines"))
    quarantine.append(_without(rejected, quarantine.appended()))

    accepted = conformed.where(F.col("reject_reason").isNull()).drop("reject_reason")
    last_id = events.read().agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    numbered = landing.assign_ids(_without(accepted, events.appended()), int(last_id) + 1)
    # One file or few per date, of even size, however many tasks numbered the lines.
    events.append(numbered.select(*LOADED_COLUMNS).hint("rebalance", "event_date"))
    stamp = ctx.settings.as_of.isoformat(sep=" ")
    return (events.appended().where(F.col("ingested_at") == F.lit(stamp).cast("timestamp_ntz"))
            .select(*LOADED_COLUMNS))


def events_load(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, work: str | None = None) -> DataFrame:
    """Load the folder's landing lines into the event table with new surrogate ids."""
    ctx = JobContext.open(spark, data_dir, as_of, work=work, name="load")
    return load_lines(ctx, ctx.landing())


def landing_check_verdicts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The 11 check verdicts over the lines a load would store, before anything is written."""
    ctx = JobContext.open(spark, data_dir, as_of, name="landing-verdicts")
    rows = landing.accepted_lines(ctx.landing(), ctx.settings.as_of)
    # Ids only order sample offenders; the verdict counts do not depend on them.
    candidate = rows.withColumn("id", F.monotonically_increasing_id())
    return checks.verdicts(candidate, default_rules(ctx.settings)).select(*checks.VERDICT_COLUMNS)


SESSION_STATE_COLUMNS = ["label", "session_id", "rows_all", "rows_q", "pv_all", "pu_all", "pv_q", "pu_q"]


def _merge_sessions(old: DataFrame, new: DataFrame, collation: str) -> DataFrame:
    """Merge two session rollups; labels re-grouped so a new smaller spelling takes over."""
    both = old.select(*SESSION_STATE_COLUMNS).unionByName(new.select(*SESSION_STATE_COLUMNS))
    if collation.upper() != "UTF8_BINARY":
        mapping = materialize(spelling_map(both.select(F.col("label").alias("_spelling")),
                                           "_spelling", collation))
        both = attach_canonical(both, F.col("label"), collation, mapping, out="label")
    return both.groupBy("label", "session_id").agg(
        F.sum("rows_all").cast("long").alias("rows_all"), F.sum("rows_q").cast("long").alias("rows_q"),
        F.bool_or("pv_all").alias("pv_all"), F.bool_or("pu_all").alias("pu_all"),
        F.bool_or("pv_q").alias("pv_q"), F.bool_or("pu_q").alias("pu_q"))


def channel_mart_merge(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, work: str | None = None) -> DataFrame:
    """Load new landing lines, then bring the stored mart up to date by merging only the new rows.

    The mart keeps a session-level state (one row per channel and session with
    both populations' flags) together with the names of the loads already merged,
    published as one snapshot. New rows are rolled up to sessions and merged
    into that state, so a session seen before and after the load counts once;
    the mart is recomputed from the merged state, which is much smaller than the
    events. Because the merged loads are published atomically with the
    sessions, a rerun after a stop merges no load twice.
    """
    ctx = JobContext.open(spark, data_dir, as_of, work=work, name="mart-merge")
    state = SnapshotTable(spark, ctx.path("mart_sessions"))
    if state.current_path() is None:
        initial = conv.session_rollup(ctx.events(), ctx.settings).select(*SESSION_STATE_COLUMNS)
        state.publish(initial.withColumn("load", F.lit(None).cast("string")))
    load_lines(ctx, ctx.landing())
    current = state.read()
    merged = {r["load"] for r in current.where("load IS NOT NULL").select("load").collect()}
    events = ctx.event_table()
    loads = events.loads()
    fresh = events.appended([name for name in loads if name not in merged])
    sessions = current.where("load IS NULL").select(*SESSION_STATE_COLUMNS)
    if fresh is not None:
        new_sessions = conv.session_rollup(fresh.select(*EVENT_COLUMNS), ctx.settings)
        names = spark.createDataFrame([(None,) * len(STATE_TYPES) + (name,) for name in loads],
                                      ", ".join(f"{c} {t}" for c, t in zip([*SESSION_STATE_COLUMNS, "load"], [*STATE_TYPES, "string"])))
        state.publish(_merge_sessions(sessions, new_sessions, ctx.settings.collation)
                      .withColumn("load", F.lit(None).cast("string")).unionByName(names))
    sessions = state.read().where("load IS NULL")
    mart = SnapshotTable(spark, ctx.path("channel_mart"))
    mart.publish(conv.mart_from_channels(conv.channel_rollup(sessions), ctx.settings.as_of)
                 .select(*MART_COLUMNS))
    return mart.read().select(*MART_COLUMNS)


STATE_TYPES = ["string", "long", "long", "long", "boolean", "boolean", "boolean", "boolean"]
