"""Plan shape: no Python in the hot path, a bounded number of scans, no unpartitioned window over events."""

from __future__ import annotations

import glob
import os

from tagwatch.config import LOOSE_COLLATION, AuditSettings
from tagwatch.functions import joins
from tagwatch.functions.text import LooseKeys
from tagwatch.operators import checks, conversion
from tagwatch.operators.rules import default_rules
from tagwatch.plans import mart_jobs
from tagwatch.sources.tables import read_events


import re


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _final_scans(df) -> set[str]:
    """Distinct scans of the plan as executed (adaptive execution reuses equal stages)."""
    df.collect()
    plan = _plan(df)
    assert "isFinalPlan=true" in plan
    return {re.sub(r"#\d+L?", "", line.strip().lstrip(":+- ")) for line in plan.splitlines() if "FileScan parquet" in line}


def test_check_suite_scans_the_events_three_times(spark, sf_small):
    ev = read_events(spark, sf_small)
    s = AuditSettings.of()
    res = checks.check_results(ev, default_rules(s))
    plan = _plan(res)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert len(_final_scans(res)) <= 3
    more = default_rules(s) + [r for r in default_rules(s) if r.name.startswith("NULL_")]
    assert len(_final_scans(checks.check_results(ev, more))) <= 3


def test_mart_has_one_event_sized_shuffle_and_no_python(spark, sf_small):
    ev = read_events(spark, sf_small)
    mart = conversion.channel_summary(ev, AuditSettings.of())
    plan = _plan(mart)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    # Loosely grouped labels are mapped to plain strings first, so every aggregate hashes plain keys.
    assert "SortAggregate" not in plan
    assert plan.count("FileScan parquet") == 1


def test_top_k_is_limited_before_the_shuffle(spark, sf_small):
    ev = read_events(spark, sf_small)
    plan = _plan(checks.samples(ev, default_rules(AuditSettings.of())))
    assert "WindowGroupLimit" in plan


def test_per_day_mart_writes_one_file_per_date_from_parallel_tasks(spark, sf_mid, work_dir):
    out = mart_jobs.channel_mart_by_day(spark, sf_mid, work=work_dir)
    dates = out.select("event_date").distinct().count()
    folders = glob.glob(os.path.join(work_dir, "mart_by_day", "v=*", "event_date=*"))
    assert len(folders) == dates
    for f in folders:
        assert len(glob.glob(os.path.join(f, "*.parquet"))) == 1, f


def test_repeated_texts_are_joined_to_other_spellings_once(spark, monkeypatch):
    kept, keep = [], joins.materialize
    monkeypatch.setattr(joins, "materialize", lambda df: kept.append(df) or keep(df))
    rows = spark.createDataFrame([("Cafe",)] * 500 + [("cafe",), ("caf\u00e9",), ("\u00fcber",), ("tea",), (None,)], "name string")
    keys = LooseKeys(rows, "name", LOOSE_COLLATION).add(rows)
    assert keys.where("_key = 'cafe'").count() == 502
    assert keys.select("_key").distinct().count() == 4
    # One row per text, not per event, goes to the join on collated text.
    assert "HashAggregate(keys=[_a#" in _plan(kept[-1])
