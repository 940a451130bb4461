"""Streaming jobs end where the batch jobs are, across micro-batches and restarts.

The event table is split into files that arrive one per micro-batch, in an
order where lower ids often arrive after their copies.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tagwatch.config import AuditSettings
from tagwatch.operators import checks, impact
from tagwatch.operators.conversion import channel_summary
from tagwatch.operators.rules import default_rules
from tagwatch.sources.store import SnapshotTable
from tagwatch.sources.tables import read_events, read_landing
from tagwatch.streaming import jobs as sj

PARTS = 4


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def split(spark):
    """A folder whose web_events.parquet holds the sf0.001 events as several files, newest ids first."""
    from tests.conftest import data_root

    src = os.path.join(data_root(), "sf0.001")
    ev = read_events(spark, src)
    root = tempfile.mkdtemp(prefix="tagwatch-stream-src-")
    folder = os.path.join(root, "web_events.parquet")
    staged = os.path.join(root, "staged")
    bucket = F.pmod(F.col("id"), F.lit(PARTS))
    for i in reversed(range(PARTS)):
        ev.where(bucket == i).coalesce(1).write.parquet(os.path.join(staged, str(i)))
    os.makedirs(folder)
    for n, i in enumerate(reversed(range(PARTS))):
        f = [x for x in os.listdir(os.path.join(staged, str(i))) if x.endswith(".parquet")][0]
        shutil.copy(os.path.join(staged, str(i), f), os.path.join(folder, f"part-{n}.parquet"))
        os.utime(os.path.join(folder, f"part-{n}.parquet"), (1_000_000 + n, 1_000_000 + n))
    return root, ev


def test_stream_verdicts_equal_batch(spark, split, work_dir):
    root, ev = split
    s = AuditSettings.of()
    got = sj.stream_verdicts(spark, root, work_dir, s, max_files=1)
    _same(got, checks.verdicts(ev, default_rules(s)).select(*checks.VERDICT_COLUMNS))


def test_stream_daily_quality_equals_batch(spark, split, work_dir):
    root, ev = split
    s = AuditSettings.of()
    got = sj.stream_daily_quality(spark, root, work_dir, s, max_files=1)
    want = impact.quality_by_day(ev, default_rules(s)).where("total_events > 0")
    _same(got, want)


def test_stream_mart_equals_batch(spark, split, work_dir):
    root, ev = split
    s = AuditSettings.of()
    got = sj.stream_mart(spark, root, work_dir, s, max_files=1)
    _same(got, channel_summary(ev, s))


def test_stream_duplicate_alerts_equal_batch(spark, split, work_dir):
    root, ev = split
    s = AuditSettings.of()
    got = sj.stream_duplicates(spark, root, work_dir, s, max_files=1)
    same_id = Window.partitionBy(F.collate("event_id", s.collation))
    want = (ev.where(F.col("event_id").isNotNull()).select("id", "event_id", F.min("id").over(same_id).alias("original_id"))
            .where("id > original_id"))
    _same(got, want)


def test_stream_future_alerts(spark, split, work_dir):
    root, ev = split
    got = sj.stream_future(spark, root, work_dir, 24, max_files=1)
    want = ev.where(F.col("event_ts") > F.col("ingested_at") + F.expr("INTERVAL 24 HOURS"))
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in want.select("id").collect())
    assert got.where(F.col("ahead_seconds") <= 86400).count() == 0


def test_stream_resumes_without_double_counting(spark, split, tmp_path):
    root, ev = split
    s = AuditSettings.of()
    partial = tempfile.mkdtemp(prefix="tagwatch-stream-partial-")
    folder = os.path.join(partial, "web_events.parquet")
    os.makedirs(folder)
    files = sorted(os.listdir(os.path.join(root, "web_events.parquet")))
    for f in files[:2]:
        shutil.copy2(os.path.join(root, "web_events.parquet", f), os.path.join(folder, f))
    work = tempfile.mkdtemp(prefix="tagwatch-stream-work-")
    sj.stream_verdicts(spark, partial, work, s, max_files=1)
    for f in files[2:]:
        shutil.copy2(os.path.join(root, "web_events.parquet", f), os.path.join(folder, f))
    got = sj.stream_verdicts(spark, partial, work, s, max_files=1)
    _same(got, checks.verdicts(ev, default_rules(s)).select(*checks.VERDICT_COLUMNS))


def test_stream_ingest_matches_load(spark, sf_small, work_dir):
    from tagwatch.plans import load_jobs

    got = sj.stream_events_ingest(spark, sf_small, work=work_dir)
    want = load_jobs.events_load(spark, sf_small, work=tempfile.mkdtemp(prefix="tagwatch-load-"))
    cols = [c for c in want.columns if c not in ("id", "ingested_at")]
    _same(got.select(*cols), want.select(*cols))
    top = read_events(spark, sf_small).agg(F.max("id")).first()[0]
    assert got.agg(F.min("id")).first()[0] > top
    assert got.select("id").distinct().count() == got.count()
    assert read_landing(spark, sf_small).count() >= got.count()


def _versions(path):
    return sorted(d for d in os.listdir(path) if d.startswith("v="))


def test_stream_keeps_two_own_versions_and_skips_a_broken_attempt(spark, split):
    root, ev = split
    s = AuditSettings.of()
    work = tempfile.mkdtemp(prefix="tagwatch-stream-work-")
    # A folder left by an attempt whose write failed halfway: no success marker.
    os.makedirs(os.path.join(work, "state", "v=b000000000000-0badc0de"))
    got = sj.stream_verdicts(spark, root, work, s, max_files=1)
    _same(got, checks.verdicts(ev, default_rules(s)).select(*checks.VERDICT_COLUMNS))
    complete = [v for v in _versions(os.path.join(work, "state"))
                if os.path.exists(os.path.join(work, "state", v, "_SUCCESS"))]
    assert len(complete) == 2
    assert len(_versions(os.path.join(work, "verdicts"))) == 2
    assert "v=b000000000000-0badc0de" in _versions(os.path.join(work, "state"))


def test_replayed_batch_publishes_an_output_that_was_lost(spark, split):
    root, ev = split
    s = AuditSettings.of()
    work = tempfile.mkdtemp(prefix="tagwatch-stream-work-")
    sj.stream_verdicts(spark, root, work, s, max_files=1)
    # Simulate a stop after the last batch's state was stored but before its output
    # and the stream's own commit: drop both, so the batch is replayed.
    last = _versions(os.path.join(work, "verdicts"))[-1]
    shutil.rmtree(os.path.join(work, "verdicts", last))
    commits = os.path.join(work, "checkpoint", "commits")
    newest = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, newest))
    crc = os.path.join(commits, f".{newest}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    got = sj.stream_verdicts(spark, root, work, s, max_files=1)
    _same(got, checks.verdicts(ev, default_rules(s)).select(*checks.VERDICT_COLUMNS))


def test_stream_ingest_completes_a_batch_written_in_part(spark, sf_small, work_dir):
    whole = sj.stream_events_ingest(spark, sf_small, work=f"{work_dir}/whole")
    part = f"{work_dir}/part"
    whole.where("line_no % 2 = 0").write.partitionBy("event_date").parquet(f"{part}/web_events")
    got = sj.stream_events_ingest(spark, sf_small, work=part)
    lines = sorted((r.batch_id, r.line_no) for r in got.collect())
    assert lines == sorted((r.batch_id, r.line_no) for r in whole.collect())
    assert got.select("id").distinct().count() == len(lines)


def test_continuous_jobs_return_the_running_query(spark, split, work_dir):
    root, ev = split
    s = AuditSettings.of()
    running = {"verdicts": sj.stream_verdicts(spark, root, f"{work_dir}/verdicts", s, available_now=False),
               "future": sj.stream_future(spark, root, f"{work_dir}/future", available_now=False)}
    try:
        assert all(q.isActive for q in running.values())
        stop = time.monotonic() + 120
        while not all(q.recentProgress for q in running.values()) and time.monotonic() < stop:
            time.sleep(0.5)
        got = SnapshotTable(spark, f"{work_dir}/verdicts/verdicts").read()
        _same(got, checks.verdicts(ev, default_rules(s)).select(*checks.VERDICT_COLUMNS))
        late = ev.where("event_ts > ingested_at + INTERVAL 24 HOURS").select("id")
        _same(spark.read.parquet(f"{work_dir}/future/future_alerts").select("id"), late)
    finally:
        for q in running.values():
            q.stop()
