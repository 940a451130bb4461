"""Channel conversion on gated rows and on all rows, and the channel mart.

Plan: one scan labels each row, evaluates the gate and the page-view and
purchase tests, and aggregates by (channel, session) with both populations
side by side as conditional aggregates. That is the only shuffle that grows
with the data; partial aggregation absorbs hot keys such as the null session
or a monitoring session inside each task. A second, small aggregation rolls
sessions up to channels, and population totals come from a window over the
per-channel rows. Nothing is cached and no event-sized side is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwatch.config import PAGE_VIEW, PURCHASE, AuditSettings
from tagwatch.functions.numeric import half_up_ratio, percent
from tagwatch.functions.text import loose_eq
from tagwatch.operators.gate import is_quality
from tagwatch.operators.labels import LABEL, label_map, with_canonical_label
from tagwatch.schema import MART_COLUMNS, RATIO_TYPE


def _flag(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def _prepared(ev: DataFrame, settings: AuditSettings, keys: Sequence[str] = (),
              mapping: DataFrame | None = None) -> DataFrame:
    """Rows reduced to (keys, label, session, is_quality, page view, purchase)."""
    s = settings
    flagged = ev.select(
        *keys, "source_medium", "session_id",
        is_quality(s).alias("q"),
        _flag(loose_eq("event_name", PAGE_VIEW, s.collation)).alias("pv"),
        _flag(loose_eq("event_name", PURCHASE, s.collation)).alias("pu"))
    labelled = with_canonical_label(flagged, s.collation, mapping=mapping, out="label")
    return labelled.select(*keys, "label", "session_id", "q", "pv", "pu")


def session_rollup(ev: DataFrame, settings: AuditSettings, keys: Sequence[str] = (),
                   mapping: DataFrame | None = None) -> DataFrame:
    """One row per (keys, label, session_id), null session included, with both populations' flags."""
    p = _prepared(ev, settings, keys, mapping)
    return p.groupBy(*keys, "label", "session_id").agg(
        F.count(F.lit(1)).alias("rows_all"),
        F.count_if(F.col("q")).alias("rows_q"),
        F.bool_or(F.col("pv")).alias("pv_all"),
        F.bool_or(F.col("pu")).alias("pu_all"),
        F.bool_or(F.col("q") & F.col("pv")).alias("pv_q"),
        F.bool_or(F.col("q") & F.col("pu")).alias("pu_q"))


def channel_rollup(sessions: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, label): record counts and session counts for both populations."""
    has = F.col("session_id").isNotNull()
    return sessions.groupBy(*keys, "label").agg(
        F.sum("rows_q").cast("long").alias("quality_records"),
        F.sum("rows_all").cast("long").alias("all_records"),
        F.count_if(has & F.col("pv_q")).alias("quality_sessions"),
        F.count_if(has & F.col("pu_q")).alias("quality_purchases"),
        F.count_if(has & F.col("pv_all")).alias("all_sessions"),
        F.count_if(has & F.col("pu_all")).alias("all_purchases"),
        F.count_if(has & (F.col("rows_q") > 0)).alias("_quality_session_rows"),
        F.count_if(has).alias("_all_session_rows"))


def _mart_columns(channels: DataFrame, keys: Sequence[str], updated_at: Column | None) -> DataFrame:
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    total_q = F.sum("quality_records").over(w)
    total_all = F.sum("all_records").over(w)
    pct_q = percent(F.col("quality_records"), total_q)
    pct_all = percent(F.col("all_records"), total_all)
    cols = [*keys, F.col("label").alias("source_medium"),
            "quality_sessions", "quality_purchases",
            half_up_ratio(F.col("quality_purchases"), F.col("quality_sessions"),
                          zero_when_empty=True).alias("quality_conversion_rate"),
            "all_sessions", "all_purchases",
            half_up_ratio(F.col("all_purchases"), F.col("all_sessions"),
                          zero_when_empty=True).alias("all_conversion_rate"),
            pct_q.alias("pct_quality_records"),
            pct_all.alias("pct_all_records"),
            (pct_q - pct_all).cast(RATIO_TYPE).alias("pct_diff_quality_minus_all"),
            F.col("quality_records").alias("quality_records_by_source"),
            F.col("all_records").alias("all_records_by_source")]
    if updated_at is not None:
        cols.append(updated_at.alias("updated_at"))
    return channels.select(*cols)


def mart_from_channels(channels: DataFrame, as_of=None, keys: Sequence[str] = ()) -> DataFrame:
    """The mart columns from per-channel counts (see ``channel_rollup``)."""
    upd = F.lit(str(as_of)).cast("timestamp_ntz") if as_of is not None else None
    return _mart_columns(channels, keys, upd)


def channel_summary(ev: DataFrame, settings: AuditSettings) -> DataFrame:
    """The channel mart: one row per channel label of any event, both populations side by side."""
    channels = channel_rollup(session_rollup(ev, settings))
    return mart_from_channels(channels, settings.as_of).select(*MART_COLUMNS)


def channel_summary_by_day(ev: DataFrame, settings: AuditSettings, day: str = "event_date") -> DataFrame:
    """The mart computed separately for each date: sessions and shares within the date."""
    mapping = None if settings.collation.upper() == "UTF8_BINARY" else label_map(ev, settings.collation)
    channels = channel_rollup(session_rollup(ev, settings, keys=(day,), mapping=mapping), keys=(day,))
    return mart_from_channels(channels, None, keys=(day,)).select(day, *MART_COLUMNS[:-1])


def channel_report(mart: DataFrame) -> DataFrame:
    """The mart ranked by session volume: ``position`` 1..n by all_sessions desc, then label."""
    w = Window.orderBy(F.col("all_sessions").desc(), F.col("source_medium").asc())
    return mart.select(F.row_number().over(w).cast("int").alias("position"), *mart.columns)


def record_counts(ev: DataFrame, settings: AuditSettings) -> DataFrame:
    """Rows per channel label among gated rows and among all rows."""
    s = settings
    p = with_canonical_label(ev.select("source_medium", is_quality(s).alias("q")), s.collation,
                             out="label")
    return p.groupBy("label").agg(F.count_if("q").alias("quality_records"),
                                  F.count(F.lit(1)).alias("all_records")) \
        .select(F.col("label").alias(LABEL), "quality_records", "all_records")


def record_totals(ev: DataFrame, settings: AuditSettings) -> DataFrame:
    """Total gated rows and total rows; 0 and 0 on empty input."""
    return ev.agg(F.count_if(is_quality(settings)).alias("quality_records"),
                  F.count(F.lit(1)).alias("all_records"))


def record_shares(ev: DataFrame, settings: AuditSettings) -> DataFrame:
    """Each label's percentage of gated rows and of all rows, and the difference in points."""
    counts = record_counts(ev, settings)
    w = Window.partitionBy()
    pct_q = percent(F.col("quality_records"), F.sum("quality_records").over(w))
    pct_all = percent(F.col("all_records"), F.sum("all_records").over(w))
    return counts.select(LABEL, pct_q.alias("pct_quality_records"), pct_all.alias("pct_all_records"),
                         (pct_q - pct_all).cast(RATIO_TYPE).alias("pct_diff_quality_minus_all"))


def session_flags(ev: DataFrame, settings: AuditSettings) -> DataFrame:
    """Per population and (label, session): whether the session had a page view and a purchase."""
    sessions = session_rollup(ev, settings).where(F.col("session_id").isNotNull())
    pops = F.filter(F.array(
        F.when(F.col("rows_q") > 0, F.struct(F.lit("quality").alias("population"),
                                             F.col("pv_q").alias("has_page_view"),
                                             F.col("pu_q").alias("has_purchase"))),
        F.struct(F.lit("all").alias("population"), F.col("pv_all").alias("has_page_view"),
                 F.col("pu_all").alias("has_purchase"))), lambda x: x.isNotNull())
    return sessions.select(F.col("label").alias(LABEL), "session_id", F.explode(pops).alias("p")) \
        .select("p.population", LABEL, "session_id", "p.has_page_view", "p.has_purchase")


def conversion(ev: DataFrame, settings: AuditSettings, population: str) -> DataFrame:
    """Sessions with a page view, sessions with a purchase and their ratio per label.

    ``population`` is ``quality`` (labels with any gated row) or ``all``
    (labels with any row that has a session). The ratio may exceed 1.
    """
    ch = channel_rollup(session_rollup(ev, settings))
    if population == "quality":
        ch = ch.where(F.col("quality_records") > 0)
        sess, pur = "quality_sessions", "quality_purchases"
    elif population == "all":
        ch = ch.where(F.col("_all_session_rows") > 0)
        sess, pur = "all_sessions", "all_purchases"
    else:
        raise ValueError("population is 'quality' or 'all'")
    return ch.select(F.col("label").alias(LABEL), F.col(sess).alias("sessions"),
                     F.col(pur).alias("purchases"),
                     half_up_ratio(F.col(pur), F.col(sess), zero_when_empty=True).alias("conversion_rate"))


def channel_keys(a: DataFrame, b: DataFrame, column: str = LABEL) -> DataFrame:
    """Distinct union of two label sets."""
    return a.select(column).unionByName(b.select(column)).distinct()


def population_labels(ev: DataFrame, settings: AuditSettings) -> tuple[DataFrame, DataFrame]:
    """Canonical labels of gated rows and of all rows (canonical over all rows)."""
    s = settings
    mapping = None if s.collation.upper() == "UTF8_BINARY" else label_map(ev, s.collation)
    p = with_canonical_label(ev.select("source_medium", is_quality(s).alias("q")), s.collation,
                             mapping=mapping, out=LABEL)
    return (p.where("q").select(LABEL).distinct(), p.select(LABEL).distinct())


def session_funnel(ev: DataFrame, settings: AuditSettings) -> DataFrame:
    """Sessions reaching each tag step per channel label, on gated rows and on all rows.

    Columns: ``population``, ``source_medium``, ``sessions`` and one
    ``<step>_sessions`` count per accepted event name, in the settings' order.
    A step counts when the session has any row of it; the order in which
    steps happened is not imposed, so a purchase without a recorded cart is
    still a purchase. ``sessions`` is the number of sessions of the label
    with at least one row in the population; the quality row of a label is
    left out when it has no gated session. Rows without a session are left
    out. Like the mart, this is one aggregate by (label, session), whose
    partial counts absorb hot sessions, and a small roll-up to labels.
    """
    s = settings
    steps = list(s.valid_event_names)
    mapping = None if s.collation.upper() == "UTF8_BINARY" else label_map(ev, s.collation)
    flagged = ev.select("source_medium", "session_id", is_quality(s).alias("q"),
                        *[_flag(loose_eq("event_name", name, s.collation)).alias(f"_s{i}")
                          for i, name in enumerate(steps)])
    labelled = with_canonical_label(flagged, s.collation, mapping=mapping, out="label") \
        .where(F.col("session_id").isNotNull())
    sessions = labelled.groupBy("label", "session_id").agg(
        F.bool_or("q").alias("any_q"),
        *[F.bool_or(f"_s{i}").alias(f"_a{i}") for i in range(len(steps))],
        *[F.bool_or(F.col("q") & F.col(f"_s{i}")).alias(f"_q{i}") for i in range(len(steps))])
    per_label = sessions.groupBy("label").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if("any_q").alias("_quality"),
        *[F.count_if(f"_a{i}").alias(f"_a{i}") for i in range(len(steps))],
        *[F.count_if(f"_q{i}").alias(f"_q{i}") for i in range(len(steps))])

    def population(name: str, total: str, prefix: str) -> Column:
        return F.struct(F.lit(name).alias("population"), F.col(total).alias("sessions"),
                        *[F.col(f"{prefix}{i}").alias(f"{step}_sessions") for i, step in enumerate(steps)])

    rows = F.filter(F.array(F.when(F.col("_quality") > 0, population("quality", "_quality", "_q")),
                            population("all", "_all", "_a")), lambda x: x.isNotNull())
    return per_label.select(F.col("label").alias(LABEL), F.explode(rows).alias("p")).select(
        "p.population", LABEL, "p.sessions", *[f"p.{step}_sessions" for step in steps])
