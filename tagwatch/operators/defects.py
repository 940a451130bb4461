"""Planting known defects in an event table, to prove that every check finds them.

Every draw is a hash of (seed, purpose, id), so the marks and the corruption
depend only on the seed and the ids: the same input gives the same rows
however Spark splits the work, and a lost task recomputes identical values.
"""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.config import AuditSettings, PURCHASE
from tagwatch.functions.text import loose_eq

# Share of marked rows that each further kind of defect hits.
DEFECT_SHARE = 0.35
# Marked rows per repeated event id, roughly.
ROWS_PER_SHARED_ID = 8


def bad_names(s: AuditSettings) -> list[str]:
    """Names that are surely not accepted: the accepted ones spelt backwards."""
    return [n[::-1] for n in s.valid_event_names]


def bad_currencies(s: AuditSettings) -> list[str | None]:
    """A missing code, and accepted codes one letter too long."""
    return [None, *[c + c[-1] for c in s.valid_currencies]]


def bad_addresses(s: AuditSettings) -> list[str | None]:
    """A missing address, and addresses whose scheme lost its colon."""
    return [None, *[p.replace(":", "") + "shop.example" for p in s.url_prefixes]]


def past_limits(most: int, step: str) -> list[str | None]:
    """Missing, just below the smallest, and just above the largest allowed amount."""
    return [None, "0", str(Decimal(most) + Decimal(step))]


def _draw(seed: int, purpose: str) -> Column:
    """A uniform draw in [0, 1) from (seed, purpose, id)."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), F.col("id"))
    return F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30)


def _pick(seed: int, purpose: str, options) -> Column:
    idx = F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose + ":pick"), F.col("id")), F.lit(len(options)))
    arr = F.array(*[F.lit(o).cast("string") for o in options])
    return F.element_at(arr, (idx + 1).cast("int"))


def mark_bad_rows(ev: DataFrame, k: int = 50, seed: int = 42) -> DataFrame:
    """``(id, is_bad)`` with exactly ``min(k, rows)`` rows marked.

    Rows are ranked by a seeded hash of their id (ties by id) and the first
    ``k`` are marked. Each task keeps only its own best ``k`` before they are
    merged, so at most ``k`` ids per task move before the marks are joined back.
    """
    score = F.xxhash64(F.lit(seed), F.lit("mark"), F.col("id"))
    chosen = ev.select("id", score.alias("_s")).orderBy("_s", "id").limit(k).select(
        F.col("id").alias("_id"), F.lit(True).alias("_m"))
    j = ev.select("id").join(chosen, F.col("id") == F.col("_id"), "left")
    return j.select("id", F.coalesce(F.col("_m"), F.lit(False)).alias("is_bad"))


def inject_defects(ev: DataFrame, marks: DataFrame, settings: AuditSettings, seed: int = 42) -> DataFrame:
    """Corrupt the marked rows; unmarked rows pass through unchanged.

    Every marked row gets at least one row-check defect: purchases get a
    broken transaction id, value or item count half of the time and an
    invalid name otherwise; other rows always get an invalid name. On top,
    independent draws drop the channel, spoil the currency, break
    the address, drop the session, move the time past the audit tolerance
    and give the row an event id shared with a few others.
    """
    s = settings
    bad = F.col("_bad")
    is_purchase = F.coalesce(loose_eq("event_name", PURCHASE, s.collation), F.lit(False))
    corrupt_purchase = bad & is_purchase & (_draw(seed, "purchase") < 0.5)
    future_base = (s.as_of + timedelta(hours=s.future_tolerance_hours + 48)).isoformat(sep=" ")
    future_ts = (F.lit(future_base).cast("timestamp_ntz")
                 + F.make_dt_interval(F.lit(0), F.lit(0), (F.pmod(F.xxhash64(F.lit(seed), F.lit("mins"), F.col("id")),
                                                              F.lit(600)) + 1).cast("int")))
    go_future = bad & (_draw(seed, "future") < DEFECT_SHARE)
    # As many shared ids as keep their groups small, however many rows are marked.
    groups = F.lit(max(1, marks.where("is_bad").count() // ROWS_PER_SHARED_ID))
    shared_id = F.concat(F.lit(f"defect-{seed}-"), F.pmod(F.xxhash64(F.lit(seed), F.lit("pool"), F.col("id")), groups).cast("string"))
    which_purchase_field = F.pmod(F.xxhash64(F.lit(seed), F.lit("pfield"), F.col("id")), F.lit(3))
    marked = marks.where("is_bad").select(F.col("id").alias("_mid"), F.lit(True).alias("_bad"))
    joined = ev.join(marked,
                     F.col("id") == F.col("_mid"), "left").withColumn("_bad", F.coalesce(bad, F.lit(False)))
    out = joined.withColumns({
        "event_name": F.when(bad & ~corrupt_purchase, _pick(seed, "name", bad_names(s)))
        .otherwise(F.col("event_name")),
        "transaction_id": F.when(corrupt_purchase & (which_purchase_field == 0), F.lit(None).cast("string"))
        .otherwise(F.col("transaction_id")),
        "value": F.when(corrupt_purchase & (which_purchase_field == 1),
                        _pick(seed, "value", past_limits(s.max_purchase_value, "0.01")).cast("decimal(10,2)"))
        .otherwise(F.col("value")),
        "items": F.when(corrupt_purchase & (which_purchase_field == 2),
                        _pick(seed, "items", past_limits(s.max_purchase_items, "1")).cast("int"))
        .otherwise(F.col("items")),
        "source_medium": F.when(bad & (_draw(seed, "channel") < DEFECT_SHARE), F.lit(None).cast("string"))
        .otherwise(F.col("source_medium")),
        "currency": F.when(bad & (_draw(seed, "currency") < DEFECT_SHARE), _pick(seed, "currency", bad_currencies(s)))
        .otherwise(F.col("currency")),
        "page_location": F.when(bad & (_draw(seed, "url") < DEFECT_SHARE), _pick(seed, "url", bad_addresses(s)))
        .otherwise(F.col("page_location")),
        "session_id": F.when(bad & (_draw(seed, "session") < DEFECT_SHARE), F.lit(None).cast("long"))
        .otherwise(F.col("session_id")),
        "event_ts": F.when(go_future, future_ts).otherwise(F.col("event_ts")),
        "event_id": F.when(bad & (_draw(seed, "shared") < DEFECT_SHARE), shared_id).otherwise(F.col("event_id")),
    })
    out = out.withColumn("event_date", F.when(go_future, F.to_date("event_ts")).otherwise(F.col("event_date")))
    return out.select(*ev.columns)
