"""What visitors do over time: rebuilt sessions, the ordered funnel and tags that fire twice.

A single client may hold a large part of all events, so no step sorts all events of a visitor in one
task. Rows are dealt by visitor and stretch of time; what crosses a border is a summary or a copy of
the few rows next to it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.config import PAGE_VIEW, PURCHASE, AuditSettings
from tagwatch.functions.text import LooseKeys, loose_eq
from tagwatch.operators.gate import quality_events
from tagwatch.operators.labels import label_column

FUNNEL = ("page_view", "add_to_cart", "begin_checkout", "purchase")
# Microseconds of a stretch in which repeats of an action are looked for together.
STRETCH = 600_000_000


def micros(ts: Column) -> Column:
    """Microseconds of a zone-less timestamp since 1970, whatever the session's time zone."""
    seconds = F.datediff(ts, F.lit("1970-01-01").cast("date")).cast("long") * 86_400 + F.hour(ts) * 3_600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def distinct_events(ev: DataFrame) -> DataFrame:
    """Rows that are equal in every column but ``id`` and ``ingested_at`` once, with the lowest id."""
    same = [c for c in ev.columns if c not in ("id", "ingested_at")]
    return ev.groupBy(*same).agg(F.min("id").alias("id"))


def build_sessions(ev: DataFrame, settings: AuditSettings, gap: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Sessions from each visitor's own timeline: a new one starts wherever more than ``gap`` has passed.

    The events of an hour are joined to runs first; runs, few in number whatever the traffic, are
    then joined to sessions along the visitor's timeline.
    """
    s, wait = settings, F.lit(gap)
    cutoff = F.lit((s.as_of + timedelta(hours=s.future_tolerance_hours)).isoformat(sep=" ")).cast("timestamp_ntz")
    events = distinct_events(ev.where(F.col("event_ts") <= cutoff)).select(
        "id", "event_ts", "user_pseudo_id", label_column().alias("source_medium"), F.col("page_location").alias("landing_page"),
        F.coalesce(loose_eq("event_name", PAGE_VIEW, s.collation), F.lit(False)).alias("_view"),
        F.coalesce(loose_eq("event_name", PURCHASE, s.collation), F.lit(False)).alias("_purchase"),
        F.date_trunc("hour", "event_ts").alias("_hour"))
    events = LooseKeys(ev, "user_pseudo_id", s.collation).add(events, "_user")

    in_hour = Window.partitionBy("_user", "_hour").orderBy("event_ts", "id")
    parted = F.coalesce(F.col("event_ts") > F.lag("event_ts").over(in_hour) + wait, F.lit(False)).cast("int")
    first = F.min(F.struct("event_ts", "id", "source_medium", "landing_page")).alias("_first")
    runs = (events.withColumn("_parted", parted).withColumn("_run", F.sum("_parted").over(in_hour))
            .groupBy("_user", "_hour", "_run")
            .agg(first, F.max("event_ts").alias("ended_at"), F.min("user_pseudo_id").alias("user_pseudo_id"),
                 F.count(F.lit(1)).alias("events"), F.count_if("_view").alias("page_views"), F.count_if("_purchase").alias("purchases")))

    along = Window.partitionBy("_user").orderBy("_hour", "_run")
    starts = F.coalesce(F.col("_first.event_ts") > F.lag("ended_at").over(along) + wait, F.lit(True)).cast("int")
    spelling = F.min("user_pseudo_id").over(Window.partitionBy("_user"))
    return (runs.withColumn("_starts", starts).withColumn("session_no", F.sum("_starts").over(along))
            .withColumn("user_pseudo_id", spelling).groupBy("_user", "user_pseudo_id", "session_no")
            .agg(F.min("_first").alias("_first"), F.max("ended_at").alias("ended_at"),
                 *(F.sum(c).alias(c) for c in ("events", "page_views", "purchases")))
            .select("user_pseudo_id", "session_no", F.col("_first.event_ts").alias("started_at"), "ended_at",
                    "_first.source_medium", "_first.landing_page", "events", "page_views", "purchases"))


def ordered_funnel(ev: DataFrame, settings: AuditSettings, limit: timedelta = timedelta(hours=24)) -> DataFrame:
    """Visitors per channel whose page view is followed by cart, checkout and purchase in this order within ``limit``.

    Each step's earliest following one is found by running minima from the latest row backwards. Rows are
    dealt by visitor and stretches as long as the limit; later steps also serve the stretch before theirs.
    """
    s, span = settings, int(limit.total_seconds() * 1_000_000)
    gated = quality_events(ev, s)
    step = F.lit(None).cast("int")
    for i, name in enumerate(FUNNEL):
        step = F.when(loose_eq("event_name", name, s.collation), i).otherwise(step)
    rows = gated.select(label_column().alias("source_medium"), "user_pseudo_id", micros(F.col("event_ts")).alias("_at"), step.alias("_step"))
    rows = LooseKeys(gated, "user_pseudo_id", s.collation).add(rows, "_user")
    rows = LooseKeys(gated, "source_medium", s.collation).add(rows, "_channel")
    part = F.expr(f"_at DIV {span}")
    rows = (rows.groupBy("_user", "_at", "_step", F.when(F.col("_step") == 0, F.col("_channel")).alias("_channel"))
            .agg(F.min("source_medium").alias("source_medium"))
            .withColumn("_part", F.explode(F.when(F.col("_step") == 0, F.array(part)).otherwise(F.array(part, part - 1)))))

    later = Window.partitionBy("_user", "_part").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, -1)

    def soonest(column: str, of: int) -> Column:
        return F.min(F.when(F.col("_step") == of, F.col(column))).over(later)

    rows = rows.withColumn("_bought", soonest("_at", 3))
    rows = rows.withColumns({"_out": soonest("_at", 2), "_bought": F.when(F.col("_step") == 2, F.col("_bought")).otherwise(soonest("_bought", 2))})
    views = rows.withColumns({"_cart": soonest("_at", 1), "_out": soonest("_out", 1), "_bought": soonest("_bought", 1)}).where("_step = 0")
    reach = F.lit(1)
    for i, c in enumerate(("_cart", "_out", "_bought"), start=2):
        reach = F.when(F.col(c) <= F.col("_at") + span, i).otherwise(reach)
    visitors = (views.groupBy("_channel", "_user").agg(F.max(reach).alias("_reach"), F.min("source_medium").alias("source_medium")))
    return (visitors.groupBy("_channel").agg(F.min("source_medium").alias("source_medium"), *(
        F.count_if(F.col("_reach") >= i).alias(c) for i, c in enumerate(("viewed", "carted", "checked_out", "purchased"), start=1)))
        .drop("_channel"))


def double_fired(ev: DataFrame, collation: str, window: timedelta = timedelta(seconds=2)) -> DataFrame:
    """Events that repeat an action of the same visitor within ``window`` under another event id.

    ``earlier_id`` is the last such row before, by ``event_ts`` and ``id``. Rows near the end of a stretch of
    time also serve the next one, so that a client with very many equal rows is spread over tasks.
    """
    span = int(window.total_seconds() * 1_000_000)
    action = ["user_pseudo_id", "event_name", "page_location", "transaction_id", "items", "value", "currency"]
    rows = LooseKeys(ev, "event_id", collation).add(ev.select("id", "event_id", micros(F.col("event_ts")).alias("_at"), *action), "_event")
    own, reach = F.expr(f"_at DIV {STRETCH}"), F.expr(f"(_at + {span}) DIV {STRETCH}")
    rows = rows.drop("event_id").withColumn("_own", own).withColumn("_part", F.explode(F.sequence(own, reach)))

    order = Window.partitionBy(*action, "_part").orderBy("_at", "id")
    last = F.lag(F.struct("_at", "id", "_event")).over(order)
    # Of rows that share an event id, each has the same last row with another id.
    other = F.when(~F.coalesce(F.col("_event") == F.col("_last._event"), F.lit(False)), F.col("_last"))
    found = F.last(other, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (rows.withColumn("_last", last).withColumn("_other", found)
            .where(f"_part = _own AND _other._at >= _at - {span}").select("id", F.col("_other.id").alias("earlier_id"), "event_name"))
