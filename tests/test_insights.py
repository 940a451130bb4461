"""Jobs on timelines and outliers against their DuckDB statements, and on small rows built here."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest

from tagwatch.config import AuditSettings
from tagwatch.functions.graph import components
from tagwatch.operators import journeys, outliers
from tagwatch.plans import insight_jobs
from tagwatch.plans.insight_sql import INSIGHTS
from tests.compare import assert_same, duck
from tests.conftest import data_root
from tests.events import BASE_TS, event, frame, purchase

S = AuditSettings.of("2024-01-31 00:00:00")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(INSIGHTS))
def test_job_matches_reference(spark, name, folder):
    path = os.path.join(data_root(), folder)
    assert_same(getattr(insight_jobs, name)(spark, path), duck(path), INSIGHTS[name])


def at(minutes=0.0, **over):
    return {"event_ts": BASE_TS + timedelta(minutes=minutes), **over}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_sessions_part_only_after_more_than_the_gap(spark):
    ev = frame(spark, [event(1, **at(0)), event(2, **at(30)), event(3, **at(60.0001), source_medium=None), purchase(4, **at(65), user_pseudo_id="U1"),
                       event(5, **at(65), user_pseudo_id="u2"), event(6, event_id="e1", **at(0))])
    got = [(r["user_pseudo_id"], r["session_no"], r["source_medium"], r["events"], r["page_views"], r["purchases"])
           for r in journeys.build_sessions(ev, S).collect()]
    assert sorted(got) == [("U1", 1, "a", 2, 2, 0), ("U1", 2, "(null)", 2, 1, 1), ("u2", 1, "a", 1, 1, 0)]
    assert journeys.build_sessions(ev.limit(0), S).count() == 0


def test_funnel_across_a_border_of_days_and_in_order_only(spark):
    names = ["page_view", "add_to_cart", "begin_checkout"]
    late = [event(i + 1, event_name=n, **at(700 + 10 * i)) for i, n in enumerate(names)]  # from before to after midnight
    back = [event(i + 11, event_name=n, user_pseudo_id="u2", **at(-i)) for i, n in enumerate(names)]
    same_time = [event(i + 21, event_name=n, user_pseudo_id="u3", **at(0)) for i, n in enumerate(names)]
    ev = frame(spark, [*late, purchase(4, **at(700 + 1440)), *back, *same_time, purchase(30, user_pseudo_id="u3", **at(5))])
    assert rows(journeys.ordered_funnel(ev, S)) == [("a", 3, 1, 1, 1)]


def test_double_fires_in_chains_and_beside_resent_copies(spark):
    second = 1 / 60
    ev = frame(spark, [event(1), event(2, **at(2 * second)), event(3, event_id="E2", **at(3 * second)), event(4, **at(5 * second)),
                       event(5, event_id=None, **at(20)), event(6, event_id=None, **at(20)), event(7, **at(7.01 * second))])
    assert rows(journeys.double_fired(ev, S.collation)) == [(2, 1, "page_view"), (4, 3, "page_view"), (6, 5, "page_view")]


def test_long_chains_of_shared_transactions_are_one_person(spark):
    chain = [purchase(2 * i + k, user_pseudo_id=f"u{i + k:03}", transaction_id=f"t{i}") for i in range(40) for k in (0, 1)]
    ev = frame(spark, [*chain, purchase(900, user_pseudo_id="x", transaction_id=" "), purchase(901, user_pseudo_id="y", transaction_id=" ")])
    got = rows(outliers.visitor_links(ev, S))
    assert got == [*((f"u{i:03}", "u000", 41) for i in range(41)), ("x", "x", 1), ("y", "y", 1)]


def test_components_of_random_graphs(spark):
    import random

    rng = random.Random(3)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(5, 5)]
    root = {n: n for e in edges for n in e if e[0] != e[1]}
    for _ in range(300):
        for a, b in edges:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    got = components(spark.createDataFrame(edges, "a long, b long"))
    assert rows(got) == sorted(root.items(), key=repr)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
