"""The quality gate of the conversion analysis.

The gate decides which rows are fit for measuring conversion. It is its own
definition and deliberately differs from "passes every check": repeated event
ids pass, purchase values above the check's ceiling and item counts above 1000
pass, currency is only tested on purchases, and a channel spelled ``(null)`` is
rejected just like a missing one.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwatch.config import NULL_CHANNEL_LABEL, AuditSettings
from tagwatch.functions.text import loose_eq, loose_in, loose_startswith_any
from tagwatch.operators.labels import label_column
from tagwatch.operators.rules import is_purchase


def _true(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_quality(settings: AuditSettings) -> Column:
    """True on rows that pass the gate; never null."""
    s = settings
    cutoff = (s.as_of + timedelta(hours=s.future_tolerance_hours)).isoformat(sep=" ")
    purchase = is_purchase(s)
    purchase_ok = (
        (F.coalesce(F.col("transaction_id"), F.lit("")) != F.lit(""))
        & _true(F.col("value") > 0)
        & _true(loose_in("currency", s.valid_currencies, s.collation))
        & _true(F.col("items") > 0)
    )
    return (
        F.col("session_id").isNotNull()
        & _true(F.col("event_ts") <= F.lit(cutoff).cast("timestamp_ntz"))
        & _true(loose_in("event_name", s.valid_event_names, s.collation))
        & ~_true(loose_eq(label_column(), NULL_CHANNEL_LABEL, s.collation))
        & _true(loose_startswith_any("page_location", s.url_prefixes, s.collation))
        & (~purchase | purchase_ok)
    )


def quality_events(ev: DataFrame, settings: AuditSettings) -> DataFrame:
    """The rows that pass the gate, unchanged."""
    return ev.where(is_quality(settings))
