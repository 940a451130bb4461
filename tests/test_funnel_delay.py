"""The session funnel and the ingestion-delay profile on small hand-built rows."""

from __future__ import annotations

from datetime import datetime, timedelta

from tagwatch.config import AuditSettings
from tagwatch.operators import arrival
from tagwatch.operators import conversion as conv
from tests.events import BASE_TS, event, frame, purchase

S = AuditSettings.of("2024-01-31 00:00:00")


def test_funnel_counts_steps_without_order(spark):
    rows = [
        # Session 1 buys without a recorded cart or checkout step.
        event(1), purchase(2),
        # Session 2 goes through every step, names spelled loosely.
        event(3, session_id=2), event(4, session_id=2, event_name="ADD_TO_CART"),
        event(5, session_id=2, event_name="Begin_Checkout"), purchase(6, session_id=2),
        # Session 3 only fails the gate (bad address), so it counts in "all" alone.
        event(7, session_id=3, page_location="ftp://x"),
        # No session: left out of both populations.
        purchase(8, session_id=None),
        # A channel whose only session has no gated row.
        event(9, session_id=4, source_medium=None),
        # The same session under a loosely equal spelling joins the same label,
        # whose canonical spelling is the smallest in code-point order ("A").
        event(10, session_id=2, source_medium="A", event_name="add_to_cart"),
    ]
    got = {(r.population, r.source_medium): r for r in conv.session_funnel(frame(spark, rows), S).collect()}
    assert set(got) == {("quality", "A"), ("all", "A"), ("all", "(null)")}
    q, a, n = got[("quality", "A")], got[("all", "A")], got[("all", "(null)")]
    assert (q.sessions, q.page_view_sessions, q.add_to_cart_sessions, q.begin_checkout_sessions,
            q.purchase_sessions) == (2, 2, 1, 1, 2)
    assert (a.sessions, a.page_view_sessions, a.add_to_cart_sessions, a.begin_checkout_sessions,
            a.purchase_sessions) == (3, 3, 1, 1, 2)
    assert (n.sessions, n.page_view_sessions, n.purchase_sessions) == (1, 1, 0)


def test_funnel_empty(spark):
    assert conv.session_funnel(frame(spark, []), S).count() == 0


def test_delay_classes_are_exact_at_their_bounds(spark):
    def at(i, seconds, micros=0):
        return event(i, ingested_at=BASE_TS + timedelta(seconds=seconds, microseconds=micros))

    rows = [at(1, 0, -1), at(2, 0), at(3, 59, 999999), at(4, 60), at(5, 3599), at(6, 3600),
            at(7, 86400), at(8, 604799), at(9, 604800), at(10, -10 * 86400),
            event(11, event_ts=datetime(2024, 1, 16, 0, 0), ingested_at=datetime(2024, 1, 16, 0, 0, 30))]
    got = {(str(r.event_date), r.delay_class): r.events
           for r in arrival.delay_profile(frame(spark, rows)).collect()}
    assert got == {
        ("2024-01-15", "early"): 2, ("2024-01-15", "under_1m"): 2, ("2024-01-15", "1m_to_1h"): 2,
        ("2024-01-15", "1h_to_1d"): 1, ("2024-01-15", "1d_to_7d"): 2, ("2024-01-15", "over_7d"): 1,
        ("2024-01-16", "early"): 0, ("2024-01-16", "under_1m"): 1, ("2024-01-16", "1m_to_1h"): 0,
        ("2024-01-16", "1h_to_1d"): 0, ("2024-01-16", "1d_to_7d"): 0, ("2024-01-16", "over_7d"): 0,
    }


def test_delay_classes_cover_every_delay_once():
    bounds = arrival.DELAY_CLASSES
    assert bounds[0][1] is None and bounds[-1][2] is None
    for (_, _, hi), (_, lo, _) in zip(bounds, bounds[1:]):
        assert hi == lo
