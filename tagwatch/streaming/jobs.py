"""Streaming audit jobs over the event table and the landing lines.

Each job reads its table as a file stream, runs until the available files are
processed and returns its result. With ``available_now=False`` it keeps running
and returns the running query at once; the tables under its work folder hold the
result of every finished micro-batch. Loose key groups cannot be held in Spark's state store (it needs keys
that compare by bytes), so keyed state lives in small snapshot tables that
each micro-batch merges into; see ``BatchState``. The state is compact: per
loose event-id group, per (channel, session) or per date, never raw events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tagwatch.config import DEFAULT_AS_OF, AuditSettings
from tagwatch.functions.numeric import percent
from tagwatch.functions.text import loose
from tagwatch.operators import conversion as conv
from tagwatch.operators.checks import VERDICT_COLUMNS
from tagwatch.operators.rules import RowRule, UniqueRule, default_rules
from tagwatch.plans.load_jobs import SESSION_STATE_COLUMNS, _merge_sessions
from tagwatch.schema import EVENT_COLUMNS, LOADED_SCHEMA, MART_COLUMNS
from tagwatch.session import new_work_folder
from tagwatch.sources import landing
from tagwatch.sources.store import SnapshotTable, path_exists
from tagwatch.sources.tables import read_events
from tagwatch.streaming.sources import event_stream, landing_stream
from tagwatch.streaming.state import BatchState, has_batch, publish_batch


def _start(writer: DataStreamWriter, available_now: bool) -> StreamingQuery:
    """Start the stream; with ``available_now``, return once it has processed the files there are."""
    if not available_now:
        return writer.trigger(processingTime="1 minute").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint), available_now)


def _key_groups(df: DataFrame, collation: str) -> DataFrame:
    """Smallest spelling per loose event-id group of ``df``: ``(spelling)``."""
    return (df.where(F.col("event_id").isNotNull())
            .groupBy(loose("event_id", collation).alias("_k"))
            .agg(F.min("event_id").alias("spelling")).select("spelling"))


# ---------------------------------------------------------------- check verdicts

def stream_verdicts(spark: SparkSession, source: str, work: str, settings: AuditSettings,
                    max_files: int | None = None, available_now: bool = True) -> DataFrame | StreamingQuery:
    """Keep the 11 check verdicts current; return the verdict table after the run.

    State: the running count of each row check, the number of rows with an
    event id, and the loose event-id groups seen so far. Surplus duplicates
    are rows with an id minus distinct groups, whatever batch the copies came in.
    """
    rules = default_rules(settings)
    row_rules = [(i, r) for i, r in enumerate(rules, start=1) if isinstance(r, RowRule)]
    dup_pos = [i for i, r in enumerate(rules, start=1) if isinstance(r, UniqueRule)][0]
    state = BatchState(spark, f"{work}/state")
    verdict_table = SnapshotTable(spark, f"{work}/verdicts")
    collation = settings.collation

    def verdicts_of(st: DataFrame) -> DataFrame:
        counts = st.where("kind = 'count'").groupBy().pivot("position", list(range(0, len(rules) + 1))).agg(
            F.first("n"))
        keys = st.where("kind = 'key'").agg(F.count(F.lit(1)).alias("_keys"))
        both = counts.crossJoin(keys)
        entries = []
        for i, r in enumerate(rules, start=1):
            v = (F.col("0") - F.col("_keys")) if i == dup_pos else F.col(str(i))
            entries.append(F.struct(F.lit(r.name).alias("check_name"), F.lit(r.severity).alias("severity"),
                                    F.lit(r.threshold).cast("long").alias("threshold_violations"),
                                    F.coalesce(v, F.lit(0)).cast("long").alias("violations")))
        out = both.select(F.inline(F.array(*entries)))
        return out.withColumn("status", F.when(F.col("violations") <= F.col("threshold_violations"), "PASS")
                              .otherwise("FAIL")).select(*VERDICT_COLUMNS)

    def update(batch: DataFrame, batch_id: int):
        batch = batch.persist()
        counts = batch.agg(F.count("event_id").alias("c0"),
                           *[F.count_if(r.flag).alias(f"c{i}") for i, r in row_rules])
        batch_counts = counts.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("position"), F.col(f"c{i}").cast("long").alias("n"))
            for i in [0] + [i for i, _ in row_rules]])))
        batch_keys = _key_groups(batch, collation)
        old = state.read()
        if old is None:
            counts_new = batch_counts
            keys_new = batch_keys
        else:
            counts_new = (old.where("kind = 'count'").select("position", "n").unionByName(batch_counts)
                          .groupBy("position").agg(F.sum("n").cast("long").alias("n")))
            keys_new = _key_groups(old.where("kind = 'key'").select(F.col("spelling").alias("event_id"))
                                   .unionByName(batch_keys.select(F.col("spelling").alias("event_id"))), collation)
        st = (counts_new.select(F.lit("count").alias("kind"), "position", "n", F.lit(None).cast("string").alias("spelling"))
              .unionByName(keys_new.select(F.lit("key").alias("kind"), F.lit(None).cast("int").alias("position"),
                                           F.lit(None).cast("long").alias("n"), "spelling")))
        state.commit(st, batch_id)
        batch.unpersist()

    def handle(batch: DataFrame, batch_id: int):
        # The state and the output are published separately, so a replayed batch
        # publishes its output if only the state got through last time.
        if not state.is_done(batch_id):
            update(batch, batch_id)
        if not has_batch(verdict_table, batch_id):
            publish_batch(verdict_table, verdicts_of(state.read()), batch_id)

    query = _run(event_stream(spark, source, max_files), handle, f"{work}/checkpoint", available_now)
    if not available_now:
        return query
    return verdict_table.read()


# ---------------------------------------------------------------- quality by day

def stream_daily_quality(spark: SparkSession, source: str, work: str, settings: AuditSettings,
                         max_files: int | None = None, available_now: bool = True) -> DataFrame | StreamingQuery:
    """Keep daily total and bad-event counts current; return the daily table after the run.

    A row is bad when a row check fails or it is a surplus copy of a loose
    event-id group (any copy but the lowest id). Per date the state holds
    totals, rows failing a row check, and rows with an id that fail none; per
    group it holds the lowest id and whether that row is clean and on which
    date. Then bad(date) = row-bad + clean-with-id - groups whose lowest row
    is clean and on that date, which stays right when an older copy arrives late.
    """
    rules = default_rules(settings)
    row_bad = F.lit(False)
    for r in rules:
        if isinstance(r, RowRule):
            row_bad = row_bad | r.flag
    state = BatchState(spark, f"{work}/state")
    daily = SnapshotTable(spark, f"{work}/quality_by_day")
    collation = settings.collation

    def update(batch: DataFrame, batch_id: int):
        rows = batch.select("id", "event_id", "event_date", row_bad.alias("rb")).persist()
        days = rows.groupBy("event_date").agg(
            F.count(F.lit(1)).alias("total"), F.count_if("rb").alias("row_bad"),
            F.count_if(~F.col("rb") & F.col("event_id").isNotNull()).alias("clean_keyed"))
        groups = (rows.where(F.col("event_id").isNotNull())
                  .groupBy(loose("event_id", collation).alias("_k"))
                  .agg(F.min("event_id").alias("spelling"),
                       F.min_by(F.struct("id", F.col("rb").alias("min_rb"), F.col("event_date").alias("min_date")),
                                F.col("id")).alias("m"))
                  .select("spelling", F.col("m.id").alias("min_id"), "m.min_rb", "m.min_date"))
        old = state.read()
        if old is not None:
            days = (old.where("kind = 'day'").select("event_date", "total", "row_bad", "clean_keyed")
                    .unionByName(days).groupBy("event_date")
                    .agg(*[F.sum(c).cast("long").alias(c) for c in ("total", "row_bad", "clean_keyed")]))
            both = old.where("kind = 'group'").select("spelling", "min_id", "min_rb", "min_date").unionByName(groups)
            groups = (both.groupBy(loose("spelling", collation).alias("_k"))
                      .agg(F.min("spelling").alias("spelling"),
                           F.min_by(F.struct("min_id", "min_rb", "min_date"), F.col("min_id")).alias("m"))
                      .select("spelling", "m.min_id", "m.min_rb", "m.min_date"))
        nulls = {"total": "long", "row_bad": "long", "clean_keyed": "long", "spelling": "string",
                 "min_id": "long", "min_rb": "boolean", "min_date": "date", "event_date": "date"}

        def shape(df, kind):
            return df.select(F.lit(kind).alias("kind"), *[
                (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in nulls.items()])

        state.commit(shape(days, "day").unionByName(shape(groups, "group")), batch_id)
        rows.unpersist()

    def daily_of(st: DataFrame) -> DataFrame:
        clean_mins = (st.where("kind = 'group' AND NOT min_rb").groupBy(F.col("min_date").alias("event_date"))
                      .agg(F.count(F.lit(1)).alias("_clean_mins")))
        d = st.where("kind = 'day'").join(clean_mins, "event_date", "left")
        bad = (F.col("row_bad") + F.col("clean_keyed") - F.coalesce(F.col("_clean_mins"), F.lit(0))).cast("long")
        return d.select("event_date", F.col("total").alias("total_events"), bad.alias("bad_events"),
                        percent(bad, F.col("total")).alias("pct_bad"))

    def handle(batch: DataFrame, batch_id: int):
        # The state and the output are published separately, so a replayed batch
        # publishes its output if only the state got through last time.
        if not state.is_done(batch_id):
            update(batch, batch_id)
        if not has_batch(daily, batch_id):
            publish_batch(daily, daily_of(state.read()), batch_id)

    query = _run(event_stream(spark, source, max_files), handle, f"{work}/checkpoint", available_now)
    if not available_now:
        return query
    return daily.read()


# ---------------------------------------------------------------- channel mart

def stream_mart(spark: SparkSession, source: str, work: str, settings: AuditSettings,
                max_files: int | None = None, available_now: bool = True) -> DataFrame | StreamingQuery:
    """Maintain the channel mart from the stream; return the stored mart after the run.

    State: one row per (channel label, session) with both populations' row
    counts and page-view and purchase flags; sessions split across batches
    merge into one row, so each counts once.
    """
    state = BatchState(spark, f"{work}/state")
    mart = SnapshotTable(spark, f"{work}/channel_mart")

    def update(batch: DataFrame, batch_id: int):
        new = conv.session_rollup(batch, settings).select(*SESSION_STATE_COLUMNS)
        old = state.read()
        merged = new if old is None else _merge_sessions(old, new, settings.collation)
        state.commit(merged, batch_id)

    def handle(batch: DataFrame, batch_id: int):
        # The state and the output are published separately, so a replayed batch
        # publishes its output if only the state got through last time.
        if not state.is_done(batch_id):
            update(batch, batch_id)
        if not has_batch(mart, batch_id):
            publish_batch(mart, conv.mart_from_channels(conv.channel_rollup(state.read()), settings.as_of)
                          .select(*MART_COLUMNS), batch_id)

    query = _run(event_stream(spark, source, max_files), handle, f"{work}/checkpoint", available_now)
    if not available_now:
        return query
    return mart.read()


# ---------------------------------------------------------------- alerts

def stream_future(spark: SparkSession, source: str, work: str, hours: int = 24,
                  max_files: int | None = None, available_now: bool = True) -> DataFrame | StreamingQuery:
    """Append an alert for each event stamped more than ``hours`` after it arrived.

    Stateless: the Parquet sink and its checkpoint make the appends exactly once.
    """
    s = event_stream(spark, source, max_files)
    alerts = (s.where(F.col("event_ts") > F.col("ingested_at") + F.make_dt_interval(F.lit(0), F.lit(hours)))
              .select("id", "event_id", "event_ts", "ingested_at",
                      F.timestamp_diff("SECOND", F.col("ingested_at"), F.col("event_ts")).cast("long")
                      .alias("ahead_seconds")))
    path = f"{work}/future_alerts"
    w = (alerts.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint")
         .option("path", path))
    query = _start(w, available_now)
    if not available_now:
        return query
    if not path_exists(spark, f"{path}/_spark_metadata"):
        return spark.createDataFrame([], alerts.schema)
    return spark.read.parquet(path)


def stream_duplicates(spark: SparkSession, source: str, work: str, settings: AuditSettings,
                      max_files: int | None = None, available_now: bool = True) -> DataFrame | StreamingQuery:
    """Keep a table of surplus copies of loose event-id groups, each with its group's lowest id.

    State: per group its lowest id and that row's spelling, plus the current
    alerts. When a lower id arrives late, the former lowest row becomes an
    alert and the group's alerts point at the new original.
    """
    state = BatchState(spark, f"{work}/state")
    alerts_table = SnapshotTable(spark, f"{work}/duplicate_alerts")
    c = settings.collation
    cols = {"kind": "string", "spelling": "string", "min_id": "long", "min_event_id": "string",
            "id": "long", "event_id": "string", "original_id": "long"}

    def shape(df, kind):
        return df.select(*[(F.lit(kind) if n == "kind" else (F.col(n) if n in df.columns else F.lit(None)))
                           .cast(t).alias(n) for n, t in cols.items()])

    def update(batch: DataFrame, batch_id: int):
        rows = batch.where(F.col("event_id").isNotNull()).select("id", "event_id").persist()
        batch_groups = (rows.groupBy(loose("event_id", c).alias("_k"))
                        .agg(F.min("event_id").alias("spelling"),
                             F.min_by(F.struct(F.col("id").alias("min_id"), F.col("event_id").alias("min_event_id")),
                                      F.col("id")).alias("m"))
                        .select("spelling", "m.min_id", "m.min_event_id"))
        old = state.read()
        if old is None:
            old_groups = batch_groups.limit(0)
            old_alerts = rows.select("id", "event_id").withColumn("spelling", F.lit(None).cast("string")).limit(0)
        else:
            old_groups = old.where("kind = 'group'").select("spelling", "min_id", "min_event_id")
            old_alerts = old.where("kind = 'alert'").select("id", "event_id", "spelling")
        groups = (old_groups.unionByName(batch_groups).groupBy(loose("spelling", c).alias("_k"))
                  .agg(F.min("spelling").alias("spelling"),
                       F.min_by(F.struct("min_id", "min_event_id"), F.col("min_id")).alias("m"))
                  .select("spelling", "m.min_id", "m.min_event_id"))
        # Candidates: earlier alerts, this batch's rows and former group minimums.
        former_mins = old_groups.select(F.col("min_id").alias("id"), F.col("min_event_id").alias("event_id"))
        candidates = (old_alerts.select("id", "event_id").unionByName(rows.select("id", "event_id"))
                      .unionByName(former_mins))
        g = groups.select(F.col("spelling").alias("_gs"), F.col("min_id").alias("original_id"))
        alerts = (candidates.join(g, loose(candidates["event_id"], c) == loose(g["_gs"], c))
                  .where(F.col("id") > F.col("original_id"))
                  .dropDuplicates(["id"])
                  .select("id", "event_id", F.col("_gs").alias("spelling"), "original_id"))
        state.commit(shape(groups, "group").unionByName(shape(alerts, "alert")), batch_id)
        rows.unpersist()

    def handle(batch: DataFrame, batch_id: int):
        # The state and the output are published separately, so a replayed batch
        # publishes its output if only the state got through last time.
        if not state.is_done(batch_id):
            update(batch, batch_id)
        if not has_batch(alerts_table, batch_id):
            alerts = state.read().where("kind = 'alert'").select("id", "event_id", "original_id")
            publish_batch(alerts_table, alerts, batch_id)

    query = _run(event_stream(spark, source, max_files), handle, f"{work}/checkpoint", available_now)
    if not available_now:
        return query
    if not alerts_table.versions():
        return spark.createDataFrame([], "id bigint, event_id string, original_id bigint")
    return alerts_table.read()


# ---------------------------------------------------------------- landing ingest

LOADED = ["batch_id", "line_no", *EVENT_COLUMNS]


def stream_ingest(spark: SparkSession, source: str, events: DataFrame, work: str, settings: AuditSettings,
                  max_files: int | None = None, available_now: bool = True) -> DataFrame | StreamingQuery:
    """Conform landing lines as they arrive and append accepted ones to the event table.

    Rejected lines go to a quarantine table. Ids are larger than every stored
    id and grow with later micro-batches; ``ingested_at`` is the time the batch
    is stored. A line already stored or set aside (same batch_id and line_no) is
    skipped, so replaying a micro-batch that was written in part adds only its rest.
    """
    loaded_path = f"{work}/web_events"
    quarantine_path = f"{work}/quarantine_lines"
    base_max = events.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]

    def new_lines(lines: DataFrame, path: str) -> DataFrame:
        lines, keys = lines.dropDuplicates(list(landing.LOAD_KEYS)), list(landing.LOAD_KEYS)
        if not path_exists(spark, path):
            return lines
        return lines.join(spark.read.schema(LOADED_SCHEMA).parquet(path).select(*keys), keys, "left_anti")

    def handle(batch: DataFrame, batch_id: int):
        conformed = landing.conform_events(batch, settings.as_of, keep=("received_at",)).persist()
        (new_lines(conformed.where(F.col("reject_reason").isNotNull()), quarantine_path)
         .drop("received_at").write.mode("append").parquet(quarantine_path))
        accepted = new_lines(conformed.where(F.col("reject_reason").isNull()), loaded_path)
        last = base_max
        if path_exists(spark, loaded_path):
            prev = spark.read.schema(LOADED_SCHEMA).parquet(loaded_path)
            last = max(last, prev.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"])
        numbered = landing.assign_ids(accepted.drop("reject_reason"), int(last) + 1)
        stored_at = F.current_timestamp().cast("timestamp_ntz")
        (numbered.withColumn("ingested_at", F.date_trunc("second", stored_at).cast("timestamp_ntz"))
         .select(*LOADED).write.mode("append").partitionBy("event_date").parquet(loaded_path))
        conformed.unpersist()

    query = _run(landing_stream(spark, source, max_files), handle, f"{work}/checkpoint", available_now)
    if not available_now:
        return query
    if not path_exists(spark, loaded_path):
        return spark.createDataFrame([], LOADED_SCHEMA)
    return spark.read.schema(LOADED_SCHEMA).parquet(loaded_path).select(*LOADED)


# ---------------------------------------------------------------- registered jobs

def _settings(as_of) -> AuditSettings:
    return AuditSettings.of(as_of)


def stream_check_verdicts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          work: str | None = None, max_files: int | None = None) -> DataFrame:
    """The 11 check verdicts kept current from the event stream."""
    return stream_verdicts(spark, data_dir, work or new_work_folder(spark, "stream-verdicts"),
                           _settings(as_of), max_files)


def stream_quality_by_day(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                          work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily bad-event counts kept current from the event stream."""
    return stream_daily_quality(spark, data_dir, work or new_work_folder(spark, "stream-daily"),
                                _settings(as_of), max_files)


def stream_channel_mart(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                        work: str | None = None, max_files: int | None = None) -> DataFrame:
    """The channel mart maintained from the event stream."""
    return stream_mart(spark, data_dir, work or new_work_folder(spark, "stream-mart"), _settings(as_of), max_files)


def stream_future_alerts(spark: SparkSession, data_dir: str, work: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Events stamped more than 24 hours after they arrived, flagged as they arrive."""
    return stream_future(spark, data_dir, work or new_work_folder(spark, "stream-future"), 24, max_files)


def stream_duplicate_alerts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                            work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stored events repeating an event id already seen, with the group's original id."""
    return stream_duplicates(spark, data_dir, work or new_work_folder(spark, "stream-dups"),
                             _settings(as_of), max_files)


def stream_events_ingest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                         work: str | None = None, max_files: int | None = None) -> DataFrame:
    """Landing lines ingested continuously into the event table."""
    return stream_ingest(spark, data_dir, read_events(spark, data_dir),
                         work or new_work_folder(spark, "stream-ingest"), _settings(as_of), max_files)
