"""An audit of 300 events from checks to log summary and channel mart, and rules with a tolerance."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal

import pytest

from tagwatch.config import AuditSettings
from tagwatch.operators import checks, conversion, reports, rules
from tests.events import BASE_TS, EDGE_AS_OF, event, frame, purchase

S = AuditSettings.of(EDGE_AS_OF)
# Rows, sessions with a page view and sessions with a purchase of each channel with clean events.
CHANNELS = {"direct / (none)": (45, 10, 11), "email / mkt": (59, 16, 16), "facebook / cpc": (48, 9, 14),
            "google / cpc": (43, 8, 10), "referral / partner": (55, 13, 20)}


@pytest.fixture(scope="module")
def events(spark):
    """250 clean events and 50 broken ones, all made up for the test, each in a session of its own."""
    rows = []
    for channel, (n, views, purchases) in CHANNELS.items():
        for k in range(n):
            i = len(rows) + 1
            make = purchase if views <= k < views + purchases else event
            name = {} if k < views + purchases else {"event_name": "add_to_cart"}
            rows.append(make(i, session_id=i, source_medium=channel, **name))
    for k in range(50):
        i = len(rows) + 1
        rows.append(event(
            i, event_name="random_event", currency="BRLZ", source_medium=None if k < 31 else "unknown / ???",
            page_location=None if k < 10 else "just-text", session_id=None if k < 10 else i,
            event_ts=BASE_TS + timedelta(days=40 if k < 20 else 0), event_id="stuck" if k < 11 else f"e{i}"))
    return frame(spark, rows)


def test_log_and_summary(events):
    log = checks.run_checks(events, rules.default_rules(S), S.as_of).cache()
    found = log.orderBy("id").collect()
    assert [r.violations for r in found] == [31, 20, 50, 10, 0, 0, 50, 0, 10, 40, 10]
    assert all((r.status == "PASS") == (r.violations == 0) == (r.sample_json is None) for r in found)
    got = {(r.severity, r.status, r.checks, r.total_violations) for r in reports.summarize(log).collect()}
    assert got == {("HIGH", "FAIL", 2, 30), ("HIGH", "PASS", 2, 0), ("MEDIUM", "FAIL", 4, 171), ("MEDIUM", "PASS", 1, 0),
                   ("LOW", "FAIL", 2, 20)}


def test_mart(events):
    got = {r.source_medium: tuple(r)[1:-1] for r in conversion.channel_summary(events, S).collect()}
    expected = {
        "(null)": (0, 0, "0", 0, 0, "0", "0", "10.3333", "-10.3333", 0, 31),
        "direct / (none)": (10, 11, "1.1", 10, 11, "1.1", "18", "15", "3", 45, 45),
        "email / mkt": (16, 16, "1", 16, 16, "1", "23.6", "19.6667", "3.9333", 59, 59),
        "facebook / cpc": (9, 14, "1.5556", 9, 14, "1.5556", "19.2", "16", "3.2", 48, 48),
        "google / cpc": (8, 10, "1.25", 8, 10, "1.25", "17.2", "14.3333", "2.8667", 43, 43),
        "referral / partner": (13, 20, "1.5385", 13, 20, "1.5385", "22", "18.3333", "3.6667", 55, 55),
        "unknown / ???": (0, 0, "0", 0, 0, "0", "0", "6.3333", "-6.3333", 0, 19)}
    assert got == {c: tuple(Decimal(x) if isinstance(x, str) else x for x in row) for c, row in expected.items()}


def test_rules_pass_up_to_their_tolerance(events):
    fields = ("id",)

    def suite(more):
        return [rules.not_null("channel", "source_medium", "LOW", fields, threshold=31 + more),
                rules.not_future("time", "event_ts", S.as_of, 24, "LOW", fields, threshold=20 + more),
                rules.accepted_values("currency", "currency", ["BRL"], S.collation, "LOW", fields, threshold=50 + more),
                rules.not_blank("page", "page_location", "LOW", fields, threshold=10 + more),
                rules.in_range("session", "session_id", 0, 1000, "LOW", fields, threshold=10 + more),
                rules.has_prefix("address", "page_location", ["https://"], S.collation, "LOW", fields, threshold=40 + more),
                rules.unique("event", "event_id", S.collation, "LOW", threshold=10 + more)]

    assert {r.status for r in checks.verdicts(events, suite(0)).collect()} == {"PASS"}
    assert {r.status for r in checks.verdicts(events, suite(-1)).collect()} == {"FAIL"}
