"""Running the quality checks: verdicts, sample offenders, duplicate groups, the suite.

Plan shape, whatever the number of rules:

* verdicts: one scan with a single global aggregate of ``count_if`` per row
  rule (partial counts per task, a one-row final merge), plus one aggregate
  over the loosely grouped event ids for each uniqueness rule;
* samples: the same scan explodes each offending row into (rule, sort key)
  pairs and keeps the top ``k`` per rule with a ranked window whose limit
  Spark applies per task before the shuffle, so at most ``k`` rows per rule
  and task cross the network; JSON text is built only for the kept rows;
* duplicate samples: the top ``k`` groups of the same grouped event ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.config import AuditSettings
from tagwatch.functions.jsonfmt import json_array, json_object, sample_timestamp
from tagwatch.functions.text import LooseKeys
from tagwatch.operators.rules import Rule, RowRule, UniqueRule, default_rules

VERDICT_COLUMNS = ["check_name", "severity", "threshold_violations", "violations", "status"]


def _status(violations: Column, threshold: Column) -> Column:
    return F.when(violations <= threshold, F.lit("PASS")).otherwise(F.lit("FAIL"))


def duplicate_groups(ev: DataFrame, column: str = "event_id", collation: str = "UNICODE_CI_AI",
                     keys: LooseKeys | None = None) -> DataFrame:
    """Loosely equal non-null keys occurring more than once: ``(_key, column, count, min_id)``.

    ``column`` holds the group's smallest spelling in code-point order and
    ``min_id`` its lowest ``id`` (the original row); ``_key`` is the group's
    byte key (see ``LooseKeys``), so this is a hash aggregate whose partial
    step collapses hot keys inside each task before the shuffle.
    """
    keys = keys or LooseKeys(ev, column, collation)
    rows = keys.add(ev.where(F.col(column).isNotNull()).select("id", column), "_key")
    return (rows.groupBy("_key")
            .agg(F.min(F.col(column)).alias(column), F.count(F.lit(1)).alias("count"),
                 F.min("id").alias("min_id"))
            .where(F.col("count") > 1))


def _groups_for(ev: DataFrame, rules: Sequence[Rule], groups: dict | None) -> dict:
    if groups is not None:
        return groups
    return {i: duplicate_groups(ev, r.column, r.collation) for i, r in _unique_rules(rules)}


def _row_rules(rules: Sequence[Rule]) -> list[tuple[int, RowRule]]:
    return [(i, r) for i, r in enumerate(rules, start=1) if isinstance(r, RowRule)]


def _unique_rules(rules: Sequence[Rule]) -> list[tuple[int, UniqueRule]]:
    return [(i, r) for i, r in enumerate(rules, start=1) if isinstance(r, UniqueRule)]


def violation_counts(ev: DataFrame, rules: Sequence[Rule], groups: dict | None = None) -> DataFrame:
    """``(position, check_name, severity, threshold_violations, violations)``, one row per rule."""
    rows = _row_rules(rules)
    uniq = _unique_rules(rules)
    groups = _groups_for(ev, rules, groups)
    counts = ev.agg(*[F.count_if(r.flag).alias(f"_v{i}") for i, r in rows]) if rows else None
    for i, r in uniq:
        # Reads the same group columns as the sample branch, so both share one shuffle.
        surplus = F.when(F.col(r.column).isNotNull(), F.col("count") - 1)
        dup = groups[i].agg(F.coalesce(F.sum(surplus), F.lit(0)).cast("long").alias(f"_v{i}"))
        counts = dup if counts is None else counts.crossJoin(dup)
    entries = [F.struct(F.lit(i).alias("position"), F.lit(r.name).alias("check_name"),
                        F.lit(r.severity).alias("severity"),
                        F.lit(r.threshold).cast("long").alias("threshold_violations"),
                        F.col(f"_v{i}").cast("long").alias("violations"))
               for i, r in enumerate(rules, start=1)]
    return counts.select(F.inline(F.array(*entries)))


def verdicts(ev: DataFrame, rules: Sequence[Rule], groups: dict | None = None) -> DataFrame:
    """PASS or FAIL per rule: one row per rule, zeros included."""
    v = violation_counts(ev, rules, groups)
    return v.select("position", "check_name", "severity", "threshold_violations", "violations",
                    _status(F.col("violations"), F.col("threshold_violations")).alias("status"))


def _row_samples(ev: DataFrame, rules: Sequence[tuple[int, RowRule]], k: int) -> DataFrame | None:
    if not rules:
        return None
    fields = sorted({f for _, r in rules for f in r.sample_fields} | {"id"})
    order_cols = sorted({r.sample_order for _, r in rules if r.sample_order})
    hits = F.filter(F.array(*[
        F.when(r.flag, F.struct(F.lit(i).alias("position"),
                                (F.col(r.sample_order) if r.sample_order else
                                 F.lit(None).cast("timestamp_ntz")).alias("order_ts")))
        for i, r in rules]), lambda h: h.isNotNull())
    cols = sorted(set(fields) | set(order_cols))
    exploded = ev.select(*cols, F.explode(hits).alias("_hit")).select(
        *cols, F.col("_hit.position").alias("position"), F.col("_hit.order_ts").alias("order_ts"))
    w = Window.partitionBy("position").orderBy(F.col("order_ts").desc_nulls_last(), F.col("id").desc())
    top = exploded.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    text = None
    for i, r in rules:
        obj = json_object(*[(f, sample_timestamp(f) if f in r.timestamp_fields else F.col(f))
                            for f in r.sample_fields])
        text = F.when(F.col("position") == i, obj) if text is None else text.when(F.col("position") == i, obj)
    return (top.select("position", "rank", text.alias("obj"))
            .groupBy("position")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "obj"))).alias("objs"))
            .select("position", json_array(F.transform("objs", lambda o: o["obj"])).alias("sample_json")))


def _unique_samples(groups: DataFrame, i: int, r: UniqueRule, k: int) -> DataFrame:
    top = (groups
           .orderBy(F.col("count").desc(), F.col(r.column).asc()).limit(k))
    objs = F.sort_array(F.collect_list(F.struct(
        (-F.col("count")).alias("neg"), F.col(r.column).alias("key"),
        json_object((r.column, F.col(r.column)), ("count", F.col("count"))).alias("obj"))))
    return (top.agg(objs.alias("objs"))
            .where(F.size("objs") > 0)
            .select(F.lit(i).alias("position"),
                    json_array(F.transform("objs", lambda o: o["obj"])).alias("sample_json")))


def samples(ev: DataFrame, rules: Sequence[Rule], k: int = 5, groups: dict | None = None) -> DataFrame:
    """``(position, check_name, sample_json)`` for each rule with at least one offender.

    Row rules keep their ``k`` offenders with the highest ``id`` (or latest
    order column, then highest ``id``); uniqueness rules keep their ``k``
    most repeated keys, ties by key in code-point order.
    """
    parts = []
    groups = _groups_for(ev, rules, groups)
    rs = _row_samples(ev, _row_rules(rules), k)
    if rs is not None:
        parts.append(rs)
    for i, r in _unique_rules(rules):
        parts.append(_unique_samples(groups[i], i, r, k))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    names = F.array(*[F.lit(r.name) for r in rules])
    return out.select("position", F.element_at(names, F.col("position")).alias("check_name"),
                      "sample_json")


def check_results(ev: DataFrame, rules: Sequence[Rule], k: int = 5) -> DataFrame:
    """Verdicts with samples: ``(position, check_name, severity, threshold_violations, violations, status, sample_json)``.

    ``sample_json`` is null when a check has no violations.
    """
    groups = _groups_for(ev, rules, None)
    v = verdicts(ev, rules, groups)
    s = samples(ev, rules, k, groups).select("position", "sample_json")
    return (v.join(s, "position", "left")
            .select("position", "check_name", "severity", "threshold_violations", "violations",
                    "status", F.when(F.col("violations") > 0, F.col("sample_json")).alias("sample_json")))


def run_checks(ev: DataFrame, rules: Sequence[Rule], as_of, first_id: Column | int = 0,
               k: int = 5) -> DataFrame:
    """Rows in the check-log schema for one run stamped ``as_of``.

    ``id`` is ``first_id`` plus the rule's position (1 for the first rule).
    """
    res = check_results(ev, rules, k)
    desc = F.element_at(F.array(*[F.lit(r.description) for r in rules]), F.col("position"))
    base = first_id if isinstance(first_id, Column) else F.lit(first_id)
    return res.select(
        (base.cast("long") + F.col("position")).alias("id"),
        F.lit(str(as_of)).cast("timestamp_ntz").alias("run_at"),
        "check_name",
        desc.alias("description"),
        "severity", "threshold_violations", "violations", "status", "sample_json")


def originals(ev: DataFrame, r: UniqueRule, columns: Sequence[str]) -> DataFrame:
    """``columns`` of the row with the lowest ``id`` for every loosely grouped key; all other rows are surplus.

    One aggregate finds them, so surplus rows can be counted by subtraction, without joining groups back to rows.
    """
    wanted = list(dict.fromkeys(["id", r.column, *columns]))
    rows = LooseKeys(ev, r.column, r.collation).add(ev.where(F.col(r.column).isNotNull()).select(*wanted), "_key")
    first = rows.groupBy("_key").agg(F.min(F.struct(*wanted)).alias("_first"))
    return first.select(*[F.col("_first")[c].alias(c) for c in columns])


def violations_by(ev: DataFrame, rules: Sequence[Rule], keys: Sequence[str]) -> DataFrame:
    """``(*keys, check_name, violations)`` for each key combination present and each rule, zeros included.

    Row rules are counted in one grouped aggregate whose partial counts are
    combined inside each task, so a key holding most rows costs no more than
    any other. A surplus duplicate is counted under its own key values, not
    under those of the original row.
    """
    keys = list(keys)
    rows = _row_rules(rules)
    uniq = _unique_rules(rules)
    per_key = ev.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"),
                                    *[F.count_if(r.flag).alias(f"_v{i}") for i, r in rows],
                                    *[F.count(r.column).alias(f"_v{i}") for i, r in uniq])
    for i, r in uniq:
        d = (originals(ev, r, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("_kept"))
             .select(*[F.col(k).alias(f"_k{j}") for j, k in enumerate(keys)], "_kept"))
        on = [per_key[k].eqNullSafe(d[f"_k{j}"]) for j, k in enumerate(keys)]
        per_key = (per_key.join(d, on, "left").withColumn(f"_v{i}", F.col(f"_v{i}") - F.coalesce("_kept", F.lit(0)))
                   .drop("_kept", *[f"_k{j}" for j in range(len(keys))]))
    entries = [F.struct(F.lit(i).alias("position"), F.lit(r.name).alias("check_name"),
                        F.coalesce(F.col(f"_v{i}"), F.lit(0)).cast("long").alias("violations"))
               for i, r in enumerate(rules, start=1)]
    return per_key.select(*keys, F.inline(F.array(*entries))).select(*keys, "check_name", "violations")


def violations_by_day(ev: DataFrame, rules: Sequence[Rule], day: str = "event_date") -> DataFrame:
    """``(event_date, check_name, violations)`` for each date present and each rule, zeros included."""
    return violations_by(ev, rules, [day])


def suite(settings: AuditSettings | None = None) -> list[Rule]:
    return default_rules(settings or AuditSettings.of())
