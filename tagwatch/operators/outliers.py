"""Values, days and batches that stand out: outsized keys, unusual check days, drifting batches, linked visitors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.config import PURCHASE, AuditSettings
from tagwatch.functions.graph import components
from tagwatch.functions.numeric import RATIO_SCALE, percent
from tagwatch.functions.text import LooseKeys, loose_eq
from tagwatch.operators.impact import flag_events
from tagwatch.operators.labels import label_column
from tagwatch.operators.rules import Rule
from tagwatch.schema import RATIO_TYPE
from tagwatch.sources.landing import parse_value

KEY_COLUMNS = ("event_id", "user_pseudo_id", "session_id")


def outsized_keys(ev: DataFrame, collation: str, factor: int = 50, columns: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Values that occur in more than ``factor`` times as many rows as their column's average value.

    Rows are counted per value inside each task before they are dealt, so a very common one stays small.
    """
    found = []
    for c in columns:
        rows = ev.where(F.col(c).isNotNull()).select(F.col(c).cast("string").alias("value"), "ingested_at")
        keyed = LooseKeys(rows, "value", collation).add(rows, "_key")
        values = keyed.groupBy("_key").agg(F.min("value").alias("value"), F.count(F.lit(1)).alias("events"),
                                           F.min("ingested_at").alias("first_seen"), F.max("ingested_at").alias("last_seen"))
        whole = values.agg(F.sum("events").cast("decimal(19,0)").alias("_rows"), F.count(F.lit(1)).cast("decimal(19,0)").alias("_values"))
        large = F.col("events").cast("decimal(19,0)") * F.col("_values") > F.col("_rows") * factor
        # The other side is one row.
        found.append(values.crossJoin(F.broadcast(whole)).where(large)
                     .select(F.lit(c).alias("column_name"), "value", "events", "first_seen", "last_seen"))
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _twice_median(values: Column) -> Column:
    """The sum of the middle two of a sorted array (the middle one twice, if their number is odd)."""
    n = F.size(values)
    return F.element_at(values, F.floor((n + 1) / 2).cast("int")) + F.element_at(values, F.floor(n / 2 + 1).cast("int"))


def unusual_days(ev: DataFrame, rules: Sequence[Rule], width: int = 3) -> DataFrame:
    """Per day of storage and check, its share of failing events against what is usual for the weekday.

    A day stands out if it lies more than ``width`` median deviations from the weekday's median. All
    shares are whole ten-thousandths of a percent, so medians and comparisons are exact.
    """
    flags = [(r.name, F.count_if(f"_f{i}")) for i, r in enumerate(rules, start=1)]
    days = flag_events(ev, rules, ["ingested_at"]).groupBy(F.to_date("ingested_at").alias("stored_on")).agg(
        F.count(F.lit(1)).alias("_n"), *(n.alias(f"_c{i}") for i, (_, n) in enumerate(flags, start=1)))
    checks = F.array(*(F.struct(F.lit(name).alias("check_name"), F.col(f"_c{i}").alias("_fails")) for i, (name, _) in enumerate(flags, start=1)))
    rows = (days.select("stored_on", "_n", F.inline(checks)).withColumn("pct", percent(F.col("_fails"), F.col("_n")))
            .withColumn("_unit", (F.col("pct") * 10**RATIO_SCALE).cast("long")))
    like = Window.partitionBy("check_name", F.dayofweek("stored_on"))  # one row per week
    rows = rows.withColumn("_usual", _twice_median(F.sort_array(F.collect_list("_unit").over(like))))
    rows = rows.withColumn("_off", F.abs(2 * F.col("_unit") - F.col("_usual")))
    rows = rows.withColumn("_spread", _twice_median(F.sort_array(F.collect_list("_off").over(like))))

    def share(c: str, parts: int) -> Column:
        return (F.col(c).cast("decimal(20,0)") / F.lit(parts * 10**RATIO_SCALE)).cast(RATIO_TYPE)

    return rows.select("stored_on", "check_name", "pct", share("_usual", 2).alias("usual_pct"), share("_spread", 4).alias("spread"),
                       (2 * F.col("_off") > width * F.col("_spread")).alias("unusual"))


def _label_drift(lines: DataFrame, ev: DataFrame, column: str, collation: str, out: str) -> DataFrame:
    """Half the summed differences between a batch's and the table's shares of each text."""
    both = lines.select(column).union(ev.select(column))
    keys = LooseKeys(both, column, collation)
    # A null is a text of its own beside all others.
    key = F.coalesce(F.concat(F.lit("="), F.col("_key")), F.lit("null")).alias("_key")
    stored = keys.add(ev.select(column), "_key").groupBy(key).agg(F.count(F.lit(1)).alias("_m"))
    total = stored.agg(F.sum("_m").alias("_all"))
    batch = keys.add(lines.select("batch_id", column), "_key").groupBy("batch_id", key).agg(F.count(F.lit(1)).alias("_n"))
    sizes = batch.groupBy("batch_id").agg(F.sum("_n").alias("_lines"))
    share = F.coalesce(F.col("_m"), F.lit(0)) / F.col("_all")
    return (batch.join(stored, "_key", "left").join(sizes, "batch_id").crossJoin(F.broadcast(total)).groupBy("batch_id")
            # Texts that the batch lacks differ by their whole share.
            .agg(((F.sum(F.abs(F.col("_n") / F.col("_lines") - share)) + 1 - F.sum(share)) / 2).alias(out)))


def _value_drift(lines: DataFrame, ev: DataFrame) -> DataFrame:
    """The largest difference between the shares of a batch's and the table's amounts up to any amount.

    It is reached at, or just below, an amount of the batch. The table's amounts are counted and summed
    up once: within ranges of amounts, and over the ranges.
    """
    own = lines.where("value IS NOT NULL").groupBy("batch_id", "value").agg(F.count(F.lit(1)).alias("_n"))
    stored = ev.where("value IS NOT NULL").groupBy("value").agg(F.count(F.lit(1)).alias("_m"))
    known = (stored.unionByName(own.select("value", F.lit(0).cast("long").alias("_m")).distinct()).groupBy("value").agg(F.sum("_m").alias("_m"))
             .withColumn("_range", F.floor(F.col("value") / 100)))
    ranges = known.groupBy("_range").agg(F.sum("_m").alias("_m"))
    # Ranges are far fewer than rows: at most two million, by the type of the amounts.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    base = ranges.select("_range", F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_base"), F.sum("_m").over(Window.partitionBy()).alias("_all"))
    inside = Window.partitionBy("_range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    upto = known.withColumn("_upto", F.sum("_m").over(inside)).join(base, "_range").select(
        "value", "_m", "_all", (F.col("_base") + F.col("_upto")).alias("_upto"))
    rising = Window.partitionBy("batch_id").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    mine, whole = F.sum("_n").over(rising), F.sum("_n").over(Window.partitionBy("batch_id"))
    at = F.abs(F.col("_mine") / F.col("_whole") - F.col("_upto") / F.col("_all"))
    below = F.abs((F.col("_mine") - F.col("_n")) / F.col("_whole") - (F.col("_upto") - F.col("_m")) / F.col("_all"))
    return (own.withColumn("_mine", mine).withColumn("_whole", whole).join(upto, "value").where("_all > 0")
            .groupBy("batch_id").agg(F.max(F.greatest(at, below)).alias("value_drift")))


def batch_drift(landing: DataFrame, ev: DataFrame, collation: str) -> DataFrame:
    """How far each landing batch strays from the stored events, from 0 (alike) to 1 (nothing in common)."""
    lines = landing.select("batch_id", "line_no", label_column().alias("source_medium"), "event_name",
                           parse_value(F.col("value"))[0].alias("value"))
    # Repeats are few. Dealing the lines first spares each reading task a sort of all that it read.
    lines = lines.repartition("batch_id", "line_no").dropDuplicates(["batch_id", "line_no"])
    stored = ev.select(label_column().alias("source_medium"), "event_name", "value")
    out = lines.groupBy("batch_id").agg(F.count(F.lit(1)).alias("lines"))
    for drift in (_label_drift(lines, stored, "source_medium", collation, "channel_drift"),
                  _label_drift(lines, stored, "event_name", collation, "name_drift"), _value_drift(lines, stored)):
        out = out.join(drift, "batch_id", "left")
    return out


def visitor_links(ev: DataFrame, settings: AuditSettings) -> DataFrame:
    """Every visitor with the person behind it: visitors that share a transaction, directly or through others, are one."""
    visitors = (LooseKeys(ev, "user_pseudo_id", settings.collation)
                .add(ev.select("user_pseudo_id", F.when(loose_eq("event_name", PURCHASE, settings.collation),
                                                        F.col("transaction_id")).alias("_bought")), "_user"))
    names = visitors.groupBy("_user").agg(F.min("user_pseudo_id").alias("user_pseudo_id"))
    bought = visitors.where(F.col("_bought").rlike(r"\P{IsWhite_Space}")).select("_user", "_bought").distinct()
    first = bought.groupBy("_bought").agg(F.min("_user").alias("b"))
    linked = components(bought.join(first, "_bought").select(F.col("_user").alias("a"), "b"))
    people = names.join(linked.withColumnRenamed("node", "_user"), "_user", "left").withColumn("root", F.coalesce("root", "_user"))
    persons = people.groupBy("root").agg(F.min("user_pseudo_id").alias("person_id"), F.count(F.lit(1)).alias("visitors"))
    return people.join(persons, "root").select("user_pseudo_id", "person_id", "visitors")
