"""Domain constants and run parameters shared by every job."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

# Event names that count as valid tag events.
VALID_EVENT_NAMES = ("page_view", "add_to_cart", "begin_checkout", "purchase")

# Currency codes accepted on events.
VALID_CURRENCIES = ("BRL", "USD", "EUR")

# Page addresses must start with one of these schemes.
URL_PREFIXES = ("http://", "https://")

# Label given to events whose channel (source_medium) is missing.
NULL_CHANNEL_LABEL = "(null)"

# Channel of visits that no campaign or site sent.
DIRECT_CHANNEL = "direct / (none)"

PAGE_VIEW = "page_view"
PURCHASE = "purchase"

# Purchase value must be above 0 and at most this amount.
MAX_PURCHASE_VALUE = 1000000
# Purchase item count must be above 0 and at most this many.
MAX_PURCHASE_ITEMS = 1000

# Events may be stamped at most this many hours after the audit time.
FUTURE_TOLERANCE_HOURS = 24

# Offending rows kept per check in the log.
SAMPLE_SIZE = 5

# Default audit time of the jobs.
DEFAULT_AS_OF = "2024-06-01 00:00:00"

# Collation that defines "loose" text equality: Unicode root collation at
# primary strength (case and accents ignored, white space significant).
LOOSE_COLLATION = "UNICODE_CI_AI"
# Exact byte comparison; a faster choice for data known to be normalised.
BINARY_COLLATION = "UTF8_BINARY"

# Severities from most to least serious.
SEVERITY_ORDER = ("HIGH", "MEDIUM", "LOW")


def parse_as_of(as_of: str | datetime | None) -> datetime:
    """Return the audit time as a naive datetime (UTC wall clock)."""
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, datetime):
        return as_of.replace(tzinfo=None)
    return datetime.fromisoformat(str(as_of))


@dataclass(frozen=True)
class AuditSettings:
    """Parameters of one audit: the audit time and the text comparison rules."""

    as_of: datetime = field(default_factory=lambda: parse_as_of(None))
    collation: str = LOOSE_COLLATION
    valid_event_names: tuple[str, ...] = VALID_EVENT_NAMES
    valid_currencies: tuple[str, ...] = VALID_CURRENCIES
    url_prefixes: tuple[str, ...] = URL_PREFIXES
    future_tolerance_hours: int = FUTURE_TOLERANCE_HOURS
    max_purchase_value: int = MAX_PURCHASE_VALUE
    max_purchase_items: int = MAX_PURCHASE_ITEMS
    sample_size: int = SAMPLE_SIZE

    @classmethod
    def of(cls, as_of: str | datetime | None = None, **kw) -> "AuditSettings":
        return cls(as_of=parse_as_of(as_of), **kw)
