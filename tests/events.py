"""Small event tables built by the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from tagwatch.schema import EVENT_SCHEMA

BASE_TS = datetime(2024, 1, 15, 12, 0, 0)


def event(id_, **over):
    row = {
        "id": id_, "event_id": f"e{id_}", "event_ts": BASE_TS, "event_date": BASE_TS.date(),
        "user_pseudo_id": "u1", "session_id": 1, "event_name": "page_view", "source_medium": "a",
        "page_location": "https://x", "transaction_id": None, "items": None, "value": None,
        "currency": "BRL", "is_mobile": False, "user_agent": "agent", "ingested_at": BASE_TS,
    }
    row.update(over)
    if "event_ts" in over and "event_date" not in over:
        row["event_date"] = over["event_ts"].date()
    return row


def purchase(id_, **over):
    base = {"event_name": "purchase", "transaction_id": "t", "items": 1, "value": Decimal("10.00")}
    base.update(over)
    return event(id_, **base)


def frame(spark, rows):
    cols = [f.name for f in EVENT_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], EVENT_SCHEMA)


# The boundary and null cases of the checks and the gate, with the checks each
# row fails and whether it passes the gate, at audit time 2024-01-31 00:00:00.
EDGE_AS_OF = "2024-01-31 00:00:00"
EDGE_ROWS = [
    (event(1), set(), True),
    (purchase(2), set(), True),
    (purchase(3, session_id=2), set(), True),
    (event(4, source_medium=None), {"NULL_source_medium"}, False),
    (event(5, source_medium="(null)"), set(), False),
    (event(6, event_ts=datetime(2024, 2, 1, 0, 0, 0)), set(), True),
    (event(7, event_ts=datetime(2024, 2, 1, 0, 0, 0, 1)), {"FUTURE_events"}, False),
    (event(8, event_name="signup"), {"INVALID_event_name"}, False),
    (event(9, event_id="e1"), {"DUP_event_id"}, True),
    (purchase(10, transaction_id=""), {"PURCHASE_missing_txid"}, False),
    (purchase(11, value=Decimal("0.00")), {"PURCHASE_bad_value"}, False),
    (purchase(12, value=Decimal("1000000.00"), items=1000), set(), True),
    (purchase(13, value=Decimal("1000000.01"), items=1001), {"PURCHASE_bad_value", "PURCHASE_bad_items"}, True),
    (event(14, currency=None), {"INVALID_currency"}, True),
    (purchase(15, currency="R$"), {"INVALID_currency"}, False),
    (event(16, page_location=None), {"NULL_page_location"}, False),
    (event(17, page_location=""), {"MALFORMED_page_location"}, False),
    (event(18, session_id=None), {"NULL_session_id"}, False),
    (purchase(19, transaction_id=None, value=None, items=None),
     {"PURCHASE_missing_txid", "PURCHASE_bad_value", "PURCHASE_bad_items"}, False),
]
