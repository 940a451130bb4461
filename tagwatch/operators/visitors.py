"""Who the events come from: purchase attribution, shared session numbers and device flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.config import DIRECT_CHANNEL, AuditSettings
from tagwatch.functions.joins import materialize
from tagwatch.functions.text import LooseKeys, loose_eq
from tagwatch.operators.gate import quality_events
from tagwatch.operators.labels import label_column
from tagwatch.operators.rules import is_purchase


def attribute_purchases(ev: DataFrame, settings: AuditSettings) -> DataFrame:
    """Each gated purchase with the visitor's last row, up to itself, whose channel is not direct.

    Rows are ordered by ``event_ts``, then ``id``; without such a row the purchase earns itself.
    The search runs within a visitor's hour first. What earlier hours left over comes from one row
    per visitor and hour, so a visitor with very many rows is spread over tasks by hour.
    """
    gated = quality_events(ev, settings)
    rows = LooseKeys(gated, "user_pseudo_id", settings.collation).add(
        gated.select("id", "event_ts", "user_pseudo_id", "source_medium", is_purchase(settings).alias("_purchase")), "_user")
    direct = F.coalesce(loose_eq("source_medium", DIRECT_CHANNEL, settings.collation), F.lit(False))
    rows = rows.select("id", "event_ts", "source_medium", "_purchase", "_user", F.date_trunc("hour", "event_ts").alias("_hour"),
                       F.when(~direct, F.struct("event_ts", "id", "source_medium")).alias("_source"))

    in_hour = Window.partitionBy("_user", "_hour").orderBy("event_ts", "id").rowsBetween(Window.unboundedPreceding, 0)
    bought = rows.withColumn("_now", F.last("_source", ignorenulls=True).over(in_hour)).where("_purchase")
    before = Window.partitionBy("_user").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy("_user", "_hour").agg(F.max("_source").alias("_latest"))
            .select("_user", "_hour", F.last("_latest", ignorenulls=True).over(before).alias("_earlier")))
    own = F.struct("event_ts", "id", "source_medium")
    return (bought.join(hours, ["_user", "_hour"], "left")
            .withColumn("_credit", F.coalesce("_now", "_earlier", own))
            .select("id", "source_medium", F.col("_credit.id").alias("credited_id"),
                    F.col("_credit.source_medium").alias("credited_channel")))


def session_collisions(ev: DataFrame, collation: str) -> DataFrame:
    """Session numbers used by more than one visitor, with their visitors, channel labels and rows.

    Rows are first counted per session, visitor and label, so a session number that a broken tag
    repeats everywhere is collapsed inside each task before it is shuffled.
    """
    rows = ev.where(F.col("session_id").isNotNull()).select("session_id", "user_pseudo_id", label_column().alias("_label"))
    keyed = LooseKeys(rows, "user_pseudo_id", collation).add(rows, "_user")
    keyed = LooseKeys(rows, "_label", collation).add(keyed, "_channel")
    counted = keyed.groupBy("session_id", "_user", "_channel").agg(F.count(F.lit(1)).alias("_rows"))
    return (counted.groupBy("session_id")
            .agg(F.count_distinct("_user").alias("users"), F.count_distinct("_channel").alias("channels"),
                 F.sum("_rows").alias("events"))
            .where("users > 1"))


def device_flags(ev: DataFrame, register: DataFrame, collation: str) -> DataFrame:
    """Per user agent: its registered device type and the rows whose mobile flag contradicts it.

    The newest register entry decides, even if it names no type. Rows without a user agent form
    one group without a type.
    """
    agents = materialize(ev.groupBy("user_agent").agg(F.count(F.lit(1)).alias("events"),
                                                      F.count_if("is_mobile").alias("mobile_events")))
    entries = register.where(F.col("user_agent").isNotNull())
    keys = LooseKeys(agents.select("user_agent").union(entries.select("user_agent")), "user_agent", collation)
    seen = keys.add(agents, "_key").groupBy("_key").agg(
        F.min("user_agent").alias("user_agent"), F.sum("events").alias("events"), F.sum("mobile_events").alias("mobile_events"))
    newest = (keys.add(entries, "_key").groupBy("_key")
              .agg(F.max(F.struct("listed_at", "entry_id", "device_type")).alias("_entry"))
              .select("_key", F.lower("_entry.device_type").alias("device_type")))
    wrong = (F.when(F.col("device_type") == "mobile", F.col("events") - F.col("mobile_events"))
             .when(F.col("device_type").isNotNull(), F.col("mobile_events")))
    return seen.join(newest, "_key", "left").select("user_agent", "device_type", "events", "mobile_events",
                                                    wrong.alias("mismatches"))
