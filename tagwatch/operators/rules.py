"""Quality rules and the default suite of 11 event checks.

A row rule is a boolean ``Column`` that is true on an offending row, plus the
fields and order of its sample offenders. The builders below make rules for any
event-like table; ``default_rules`` is the suite that the audit logs, in the
order it is logged. Flags are null-safe: a rule never yields null. A rule passes with
up to ``threshold`` violations, none by default.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagwatch.config import AuditSettings, PURCHASE
from tagwatch.functions.text import loose_eq, loose_in, loose_startswith_any


@dataclass(frozen=True)
class RowRule:
    """A check evaluated on each row independently."""

    name: str
    description: str
    severity: str
    flag: Column
    sample_fields: tuple[str, ...]
    # Samples are ordered by this timestamp column descending (if set), then id descending.
    sample_order: str | None = None
    threshold: int = 0
    # Columns whose sample values are timestamps, rendered as text.
    timestamp_fields: tuple[str, ...] = field(default=())


@dataclass(frozen=True)
class UniqueRule:
    """A check that counts surplus rows of repeated keys, compared loosely."""

    name: str
    description: str
    severity: str
    column: str
    collation: str
    threshold: int = 0


Rule = RowRule | UniqueRule


def _col(c: str) -> Column:
    return F.col(c)


def not_null(name: str, column: str, severity: str, sample_fields: Sequence[str],
             description: str | None = None, threshold: int = 0) -> RowRule:
    return RowRule(name, description or f"{column} is missing", severity,
                   _col(column).isNull(), tuple(sample_fields), threshold=threshold)


def not_future(name: str, column: str, as_of, hours: int, severity: str,
               sample_fields: Sequence[str], description: str | None = None, threshold: int = 0) -> RowRule:
    cutoff = (as_of + timedelta(hours=hours)).isoformat(sep=" ")
    flag = F.coalesce(_col(column) > F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    return RowRule(name, description or f"{column} more than {hours} hours after the audit time",
                   severity, flag, tuple(sample_fields), sample_order=column,
                   threshold=threshold, timestamp_fields=(column,))


def accepted_values(name: str, column: str, values: Sequence[str], collation: str, severity: str,
                    sample_fields: Sequence[str], when: Column | None = None,
                    description: str | None = None, threshold: int = 0) -> RowRule:
    """Offending when the value is null or not loosely one of ``values``."""
    bad = ~F.coalesce(loose_in(column, values, collation), F.lit(False))
    flag = bad if when is None else (when & bad)
    return RowRule(name, description or f"{column} outside the accepted values", severity,
                   flag, tuple(sample_fields), threshold=threshold)


def not_blank(name: str, column: str, severity: str, sample_fields: Sequence[str],
              when: Column | None = None, description: str | None = None, threshold: int = 0) -> RowRule:
    """Offending when the value is null or the empty string (no trimming)."""
    bad = F.coalesce(_col(column), F.lit("")) == F.lit("")
    flag = bad if when is None else (when & bad)
    return RowRule(name, description or f"{column} is missing or empty", severity, flag,
                   tuple(sample_fields), threshold=threshold)


def in_range(name: str, column: str, gt, le, severity: str, sample_fields: Sequence[str],
             when: Column | None = None, description: str | None = None, threshold: int = 0) -> RowRule:
    """Offending when the value is null, not above ``gt`` or above ``le``."""
    ok = F.coalesce((_col(column) > F.lit(gt)) & (_col(column) <= F.lit(le)), F.lit(False))
    flag = ~ok if when is None else (when & ~ok)
    return RowRule(name, description or f"{column} missing or outside ({gt}, {le}]", severity,
                   flag, tuple(sample_fields), threshold=threshold)


def has_prefix(name: str, column: str, prefixes: Sequence[str], collation: str, severity: str,
               sample_fields: Sequence[str], description: str | None = None, threshold: int = 0) -> RowRule:
    """Offending when a non-null value begins with none of the prefixes."""
    starts = loose_startswith_any(column, prefixes, collation)
    flag = _col(column).isNotNull() & ~F.coalesce(starts, F.lit(False))
    return RowRule(name, description or f"{column} does not start with an accepted prefix",
                   severity, flag, tuple(sample_fields), threshold=threshold)


def unique(name: str, column: str, collation: str, severity: str,
           description: str | None = None, threshold: int = 0) -> UniqueRule:
    return UniqueRule(name, description or f"surplus rows of repeated {column}", severity,
                      column, collation, threshold)


def is_purchase(settings: AuditSettings) -> Column:
    return F.coalesce(loose_eq("event_name", PURCHASE, settings.collation), F.lit(False))


def default_rules(settings: AuditSettings) -> list[Rule]:
    """The audit's 11 checks, in logged order."""
    s = settings
    purchase = is_purchase(s)
    return [
        not_null("NULL_source_medium", "source_medium", "MEDIUM", ("id", "event_id", "event_name"),
                 "Events without a traffic channel (source_medium is null)"),
        not_future("FUTURE_events", "event_ts", s.as_of, s.future_tolerance_hours, "HIGH",
                   ("id", "event_id", "event_ts"),
                   f"Events stamped more than {s.future_tolerance_hours} hours after the audit time"),
        accepted_values("INVALID_event_name", "event_name", s.valid_event_names, s.collation,
                        "MEDIUM", ("id", "event_name"),
                        description="Event name outside the accepted list"),
        unique("DUP_event_id", "event_id", s.collation, "HIGH",
               "Surplus rows of repeated event ids (sum of count - 1)"),
        not_blank("PURCHASE_missing_txid", "transaction_id", "HIGH", ("id", "event_id"),
                  when=purchase, description="Purchases without a transaction id"),
        in_range("PURCHASE_bad_value", "value", 0, s.max_purchase_value, "HIGH", ("id", "value"),
                 when=purchase,
                 description=f"Purchases with a missing, non-positive or above {s.max_purchase_value} value"),
        accepted_values("INVALID_currency", "currency", s.valid_currencies, s.collation, "MEDIUM",
                        ("id", "currency"), description="Currency missing or not an accepted code"),
        in_range("PURCHASE_bad_items", "items", 0, s.max_purchase_items, "MEDIUM", ("id", "items"),
                 when=purchase,
                 description=f"Purchases with a missing, non-positive or above {s.max_purchase_items} item count"),
        not_null("NULL_page_location", "page_location", "LOW", ("id",),
                 "Events without a page address"),
        has_prefix("MALFORMED_page_location", "page_location", s.url_prefixes, s.collation, "MEDIUM",
                   ("id", "page_location"),
                   description="Page address starts with neither http:// nor https://"),
        not_null("NULL_session_id", "session_id", "LOW", ("id", "event_name"),
                 "Events without a session"),
    ]


def check_names(rules: Sequence[Rule]) -> list[str]:
    return [r.name for r in rules]
