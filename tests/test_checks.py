"""The checks on boundary rows, loose text, empty input and sample order."""

from __future__ import annotations

import json
from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from tagwatch.config import AuditSettings
from tagwatch.operators import checks, impact
from tagwatch.operators.gate import quality_events
from tagwatch.operators.rules import default_rules
from tagwatch.schema import EVENT_SCHEMA
from tests.events import EDGE_AS_OF, EDGE_ROWS, event, frame, purchase


def settings(**kw):
    return AuditSettings.of(EDGE_AS_OF, **kw)


def test_edge_rows_fail_the_expected_checks(spark):
    ev = frame(spark, [r for r, _, _ in EDGE_ROWS])
    got = {}
    for row in impact.violations(ev, default_rules(settings())).collect():
        got.setdefault(row.id, set()).add(row.check_name)
    for r, fails, _ in EDGE_ROWS:
        assert got.get(r["id"], set()) == fails, r["id"]


def test_edge_rows_gate(spark):
    ev = frame(spark, [r for r, _, _ in EDGE_ROWS])
    kept = {r.id for r in quality_events(ev, settings()).select("id").collect()}
    assert kept == {r["id"] for r, _, ok in EDGE_ROWS if ok}


def test_verdict_counts_equal_violation_rows(spark):
    ev = frame(spark, [r for r, _, _ in EDGE_ROWS])
    rules = default_rules(settings())
    v = {r.check_name: r.violations for r in checks.verdicts(ev, rules).collect()}
    per = Counter(r.check_name for r in impact.violations(ev, rules).collect())
    assert len(v) == 11
    for name, n in v.items():
        assert per.get(name, 0) == n, name


def test_loose_text_default_and_binary(spark):
    rows = [purchase(1, event_name="Púrchase", currency="brl", page_location="HTTP://x"),
            event(2, currency="BRL ")]
    ev = frame(spark, rows)
    loose = {r.check_name: r.violations for r in checks.verdicts(ev, default_rules(settings())).collect()}
    assert loose["INVALID_event_name"] == 0
    assert loose["INVALID_currency"] == 1
    assert loose["MALFORMED_page_location"] == 0
    exact = {r.check_name: r.violations
             for r in checks.verdicts(ev, default_rules(settings(collation="UTF8_BINARY"))).collect()}
    assert exact["INVALID_event_name"] == 1
    assert exact["INVALID_currency"] == 2
    assert exact["MALFORMED_page_location"] == 1


def test_trailing_white_space_counts(spark):
    ev = frame(spark, [event(1, event_name="purchase "), event(2, event_name="add_to_cart\t"),
                       event(3, event_name="PAGE_VIEW")])
    v = {r.check_name: r.violations for r in checks.verdicts(ev, default_rules(settings())).collect()}
    assert v["INVALID_event_name"] == 2


def test_empty_input_gives_eleven_passes(spark):
    ev = spark.createDataFrame([], EVENT_SCHEMA)
    res = checks.check_results(ev, default_rules(settings())).collect()
    assert len(res) == 11
    assert all(r.status == "PASS" and r.violations == 0 and r.sample_json is None for r in res)


def test_samples_keep_five_in_order_with_ties(spark):
    ts = datetime(2024, 3, 1)
    rows = [event(i, event_ts=ts) for i in range(1, 8)] + [event(8, event_ts=datetime(2024, 4, 1))]
    ev = frame(spark, rows)
    res = {r.check_name: r for r in checks.check_results(ev, default_rules(settings())).collect()}
    fut = json.loads(res["FUTURE_events"].sample_json)
    assert [o["id"] for o in fut] == [8, 7, 6, 5, 4]
    assert fut[0]["event_ts"] == "2024-04-01 00:00:00.000000"
    assert set(fut[0]) == {"id", "event_id", "event_ts"}


def test_duplicate_samples_by_count_then_spelling(spark):
    rows = ([event(i, event_id="B") for i in range(1, 4)] + [event(i, event_id="a") for i in range(4, 7)]
            + [event(7, event_id="A"), event(8, event_id="c"), event(9, event_id="c"), event(10, event_id=None)])
    ev = frame(spark, rows)
    res = {r.check_name: r for r in checks.check_results(ev, default_rules(settings())).collect()}
    dup = res["DUP_event_id"]
    # "a" and "A" form one loose group of four; "B" three; "c" two.
    assert dup.violations == 3 + 2 + 1
    assert json.loads(dup.sample_json) == [{"event_id": "A", "count": 4}, {"event_id": "B", "count": 3},
                                          {"event_id": "c", "count": 2}]


def test_null_values_are_kept_in_samples(spark):
    ev = frame(spark, [event(1, source_medium=None, event_id=None)])
    res = {r.check_name: r for r in checks.check_results(ev, default_rules(settings())).collect()}
    assert json.loads(res["NULL_source_medium"].sample_json) == [{"id": 1, "event_id": None, "event_name": "page_view"}]


def test_results_do_not_depend_on_partitioning(spark):
    ev = frame(spark, [r for r, _, _ in EDGE_ROWS])
    rules = default_rules(settings())
    a = sorted(tuple(r) for r in checks.check_results(ev, rules).collect())
    b = sorted(tuple(r) for r in checks.check_results(ev.repartition(7, F.col("id")), rules).collect())
    assert a == b
