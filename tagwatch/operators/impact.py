"""Linking events to the audit and measuring how much data is bad.

A bad event fails at least one check. Row checks are decided on the row
itself. For repeated event ids every copy except the one with the lowest
``id`` is blamed; the repeated groups are aggregated once, materialised, and
joined back to the rows on the loosely compared key (broadcast when measured
small, otherwise a shuffle join that adaptive execution splits on hot keys).
Measures do not need to know which rows are bad, only how many, so they subtract
the good rows instead (see ``weighted_events``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.config import PURCHASE, AuditSettings
from tagwatch.functions.joins import broadcast_if_small, materialize
from tagwatch.functions.numeric import percent
from tagwatch.functions.text import LooseKeys, loose_eq, spelling_map
from tagwatch.operators.checks import duplicate_groups, originals
from tagwatch.operators.labels import LABEL, attach_canonical, label_column, label_map
from tagwatch.operators.rules import Rule, RowRule, UniqueRule


def _flag_name(i: int) -> str:
    return f"_f{i}"


def flag_events(ev: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ("id",)) -> DataFrame:
    """``keep`` columns plus one boolean ``_f<position>`` per rule and ``_bad`` (any flag).

    Uniqueness rules flag every row of a repeated key except the lowest ``id``.
    """
    keep = list(dict.fromkeys(["id", *keep]))
    uniq = [(i, r) for i, r in enumerate(rules, start=1) if isinstance(r, UniqueRule)]
    key_cols = [r.column for _, r in uniq if r.column not in keep]
    row_flags = [r.flag.alias(_flag_name(i)) for i, r in enumerate(rules, start=1) if isinstance(r, RowRule)]
    out = ev.select(*[F.col(c) for c in keep + key_cols], *row_flags)
    for i, r in uniq:
        keys = LooseKeys(ev, r.column, r.collation)
        out = keys.add(out, f"_k{i}")
        groups = materialize(duplicate_groups(ev, r.column, r.collation, keys)
                             .select(F.col("_key").alias(f"_g{i}"), F.col("min_id").alias(f"_m{i}")))
        groups = broadcast_if_small(groups, [f"_g{i}"])
        out = (out.join(groups, out[f"_k{i}"] == groups[f"_g{i}"], "left")
               .withColumn(_flag_name(i), F.coalesce(F.col("id") > F.col(f"_m{i}"), F.lit(False)))
               .drop(f"_k{i}", f"_g{i}", f"_m{i}"))
    flags = [F.col(_flag_name(i)) for i in range(1, len(rules) + 1)]
    bad = F.lit(False)
    for f in flags:
        bad = bad | f
    return out.select(*keep, *flags, bad.alias("_bad"))


def violations(ev: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(id, check_name)``: one row per event and check it fails."""
    flagged = flag_events(ev, rules)
    names = F.filter(F.array(*[F.when(F.col(_flag_name(i)), F.lit(r.name))
                               for i, r in enumerate(rules, start=1)]), lambda x: x.isNotNull())
    return flagged.where("_bad").select("id", F.explode(names).alias("check_name"))


def failures(ev: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(id, failed_checks, checks_failed)`` for each bad event, checks in suite order."""
    flagged = flag_events(ev, rules)
    names = F.filter(F.array(*[F.when(F.col(_flag_name(i)), F.lit(r.name))
                               for i, r in enumerate(rules, start=1)]), lambda x: x.isNotNull())
    return flagged.where("_bad").select("id", names.alias("failed_checks")) \
        .select("id", "failed_checks", F.size("failed_checks").cast("int").alias("checks_failed"))


def deduplicate(ev: DataFrame, column: str = "event_id", collation: str = "UNICODE_CI_AI") -> DataFrame:
    """Rows with a null key, and for each loosely grouped key only its lowest ``id``; columns unchanged."""
    keys = LooseKeys(ev, column, collation)
    groups = materialize(duplicate_groups(ev, column, collation, keys)
                         .select(F.col("_key").alias("_g"), F.col("min_id").alias("_m")))
    groups = broadcast_if_small(groups, ["_g"])
    keyed = keys.add(ev, "_k")
    return (keyed.join(groups, keyed["_k"] == groups["_g"], "left")
            .where(F.col("_m").isNull() | (F.col("id") <= F.col("_m")))
            .select(*ev.columns))


def weighted_events(ev: DataFrame, rules: Sequence[Rule], keep: Sequence[str] = ()) -> DataFrame:
    """Rows of ``keep`` whose sums of ``_n`` and ``_bad`` count all events and the bad ones.

    Every row with a key counts as bad at first. Then the first row of each key is taken off
    again if it passes the row checks, which needs one aggregate by key and no join.
    """
    unique = [r for r in rules if isinstance(r, UniqueRule)]
    if len(unique) > 1:
        return flag_events(ev, rules, keep).select(*keep, F.lit(1).alias("_n"), F.col("_bad").cast("int").alias("_bad"))
    fails = F.lit(False)
    for r in rules:
        if isinstance(r, RowRule):
            fails = fails | r.flag
    columns = list(dict.fromkeys(["id", *[r.column for r in unique], *keep]))
    rows = ev.select(*columns, fails.alias("_fails"))
    bad = F.col("_fails")
    for r in unique:
        bad = bad | F.col(r.column).isNotNull()
    out = rows.select(*keep, F.lit(1).alias("_n"), bad.cast("int").alias("_bad"))
    for r in unique:
        good = originals(rows, r, [*keep, "_fails"]).where(~F.col("_fails"))
        out = out.unionByName(good.select(*keep, F.lit(0).alias("_n"), F.lit(-1).alias("_bad")))
    return out


def _counts() -> list[Column]:
    return [F.sum("_n").alias("total_events"), F.sum("_bad").alias("bad_events")]


def _pct(bad: Column, total: Column) -> Column:
    return percent(bad, total)


def quality_overview(ev: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Total events, bad events and percentage bad (null on an empty table)."""
    counted = weighted_events(ev, rules).agg(F.count_if(F.col("_n") == 1).alias("total_events"),
                                             F.coalesce(F.sum("_bad"), F.lit(0)).alias("bad_events"))
    return counted.select("total_events", "bad_events",
                          _pct(F.col("bad_events"), F.col("total_events")).alias("pct_bad"))


def calendar(ev: DataFrame, day: str = "event_date") -> DataFrame:
    """One row per date from the first to the last event date, with year, month and day."""
    bounds = ev.agg(F.min(day).alias("lo"), F.max(day).alias("hi")).where(F.col("lo").isNotNull())
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    return days.select("calendar_date", F.year("calendar_date").alias("year"),
                       F.month("calendar_date").alias("month"),
                       F.dayofmonth("calendar_date").alias("day"))


def quality_by_day(ev: DataFrame, rules: Sequence[Rule], day: str = "event_date") -> DataFrame:
    """Total and bad events per calendar day; days without events give 0, 0 and null."""
    per_day = weighted_events(ev, rules, [day]).groupBy(day).agg(*_counts())
    cal = calendar(ev, day).select(F.col("calendar_date").alias(day))
    joined = cal.join(per_day, day, "left")
    total = F.coalesce(F.col("total_events"), F.lit(0)).cast("long")
    bad = F.coalesce(F.col("bad_events"), F.lit(0)).cast("long")
    return joined.select(day, total.alias("total_events"), bad.alias("bad_events"),
                         _pct(bad, total).alias("pct_bad"))


def _labelled_counts(ev: DataFrame, rules: Sequence[Rule], collation: str, keep: Sequence[str]) -> DataFrame:
    flagged = weighted_events(ev, rules, ["source_medium", *keep])
    mapping = None if collation.upper() == "UTF8_BINARY" else label_map(ev, collation)
    return attach_canonical(flagged, label_column(), collation, mapping, out="_label")


def quality_by_channel(ev: DataFrame, rules: Sequence[Rule], collation: str) -> DataFrame:
    """Total and bad events per channel label."""
    f = _labelled_counts(ev, rules, collation, ())
    return f.groupBy("_label").agg(*_counts()) \
        .select(F.col("_label").alias(LABEL), "total_events", "bad_events",
                _pct(F.col("bad_events"), F.col("total_events")).alias("pct_bad"))


def quality_by_day_channel(ev: DataFrame, rules: Sequence[Rule], collation: str,
                           day: str = "event_date") -> DataFrame:
    """Total and bad events per (date, channel label) with at least one event."""
    f = _labelled_counts(ev, rules, collation, (day,))
    return f.groupBy(day, "_label").agg(*_counts()) \
        .select(day, F.col("_label").alias(LABEL), "total_events", "bad_events",
                _pct(F.col("bad_events"), F.col("total_events")).alias("pct_bad"))


def financial_impact(ev: DataFrame, rules: Sequence[Rule], settings: AuditSettings) -> DataFrame:
    """Purchase count and value per loosely grouped currency, in total and on bad events.

    Values that are missing, non-positive or above the purchase ceiling are
    counted but not summed. There is no conversion between currencies.
    """
    s = settings
    purchase = F.coalesce(loose_eq("event_name", PURCHASE, s.collation), F.lit(False))
    p = weighted_events(ev, rules, ["currency", "value", "event_name"]).where(purchase)
    cur_map = None
    if s.collation.upper() != "UTF8_BINARY":
        cur_map = materialize(spelling_map(ev.where(purchase).select(F.col("currency").alias("_spelling")),
                                           "_spelling", s.collation))
    p = attach_canonical(p, F.col("currency"), s.collation, cur_map, out="_currency")
    ok = F.coalesce((F.col("value") > 0) & (F.col("value") <= F.lit(s.max_purchase_value)), F.lit(False))
    money = "decimal(20,2)"
    return p.groupBy("_currency").agg(
        F.sum("_n").alias("purchases"),
        F.coalesce(F.sum(F.when(ok, F.col("value") * F.col("_n"))), F.lit(0)).cast(money).alias("purchase_value"),
        F.sum("_bad").alias("bad_purchases"),
        F.coalesce(F.sum(F.when(ok, F.col("value") * F.col("_bad"))), F.lit(0)).cast(money)
        .alias("bad_purchase_value")) \
        .select(F.col("_currency").alias("currency"), "purchases", "purchase_value", "bad_purchases",
                "bad_purchase_value")
