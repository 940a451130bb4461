"""Stored tables: the check log, the mart snapshots, loads and CSV hand-off."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tagwatch.plans import audit_jobs, load_jobs, log_jobs, mart_jobs
from tagwatch.plans.audit_jobs import RunAlreadyLogged
from tagwatch.plans.context import JobContext
from tagwatch.sources import csvio, landing
from tagwatch.sources.store import SnapshotTable
from tagwatch.sources.tables import read_check_log, read_events, read_landing


def test_check_suite_appends_once_per_stamp(spark, sf_small, work_dir):
    history = read_check_log(spark, sf_small)
    top = history.agg(F.max("id")).first()[0]
    run = audit_jobs.check_suite(spark, sf_small, "2024-06-01 00:00:00", work=work_dir).orderBy("id").collect()
    assert [r.id for r in run] == list(range(top + 1, top + 12))
    assert {str(r.run_at) for r in run} == {"2024-06-01 00:00:00"}
    with pytest.raises(RunAlreadyLogged):
        audit_jobs.check_suite(spark, sf_small, "2024-06-01 00:00:00", work=work_dir)
    later = audit_jobs.check_suite(spark, sf_small, "2024-06-02 00:00:00", work=work_dir).agg(F.min("id")).first()[0]
    assert later == top + 12


def test_report_reads_back_the_new_run(spark, sf_small, work_dir):
    rep = audit_jobs.quality_check_report(spark, sf_small, "2024-07-01 00:00:00", work=work_dir).orderBy("position")
    rows = rep.collect()
    assert len(rows) == 11 and [r.position for r in rows] == list(range(1, 12))
    ranks = {"HIGH": 3, "MEDIUM": 2, "LOW": 1}
    keys = [(-ranks[r.severity], -r.violations, r.check_name) for r in rows]
    assert keys == sorted(keys)


def test_mart_snapshots_hide_unfinished_versions(spark, sf_small, work_dir):
    first = mart_jobs.channel_mart(spark, sf_small, work=work_dir).count()
    snap = SnapshotTable(spark, os.path.join(work_dir, "channel_mart"))
    # A version folder without a commit marker, as left by a writer that died.
    os.makedirs(os.path.join(work_dir, "channel_mart", "v=999999999999999-unfinished"))
    assert snap.read().count() == first
    mart_jobs.channel_mart(spark, sf_small, work=work_dir)
    assert len(snap.versions()) == 2


def test_load_continues_ids_and_reruns_load_nothing_twice(spark, sf_small, work_dir):
    top = read_events(spark, sf_small).agg(F.max("id")).first()[0]
    loaded = load_jobs.events_load(spark, sf_small, work=work_dir)
    ids = sorted(r.id for r in loaded.select("id").collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    keys = loaded.select("batch_id", "line_no")
    assert keys.count() == keys.distinct().count()
    appended = spark.read.parquet(os.path.join(work_dir, "web_events")).count()
    load_jobs.events_load(spark, sf_small, work=work_dir)
    assert spark.read.parquet(os.path.join(work_dir, "web_events")).count() == appended
    rejected = spark.read.parquet(os.path.join(work_dir, "quarantine_lines"))
    assert rejected.where(F.col("reject_reason").isNull()).count() == 0


def test_batch_summary_adds_up(spark, sf_mid):
    s = load_jobs.batch_reject_summary(spark, sf_mid)
    assert s.where(F.col("accepted") + F.col("rejected") + F.col("repeated_lines") != F.col("lines")).count() == 0
    lines = read_landing(spark, sf_mid).count()
    assert s.agg(F.sum("lines")).first()[0] == lines


def test_csv_export_round_trip(spark, sf_small, work_dir):
    back = log_jobs.csv_export(spark, sf_small, work=work_dir)
    log = read_check_log(spark, sf_small)
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0


def test_mart_merge_equals_full_recompute(spark, sf_small, work_dir, tmp_path):
    merged = load_jobs.channel_mart_merge(spark, sf_small, work=work_dir)
    from tagwatch.config import AuditSettings
    from tagwatch.operators.conversion import channel_summary

    loaded = spark.read.parquet(os.path.join(work_dir, "web_events")).select(*read_events(spark, sf_small).columns)
    full = channel_summary(read_events(spark, sf_small).unionByName(loaded), AuditSettings.of())
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    again = load_jobs.channel_mart_merge(spark, sf_small, work=work_dir)
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0


def test_lines_of_a_known_batch_that_arrive_later_are_loaded(spark, sf_small, work_dir):
    ctx = JobContext.open(spark, sf_small, "2024-06-01 00:00:00", work=work_dir, name="parts")
    lines = ctx.landing()
    load_jobs.load_lines(ctx, lines.where("line_no % 2 = 0"))
    # A stopped load leaves a folder without a success marker; it must not count.
    lines.limit(5).write.parquet(os.path.join(work_dir, "web_events", "load=0-stopped"))
    os.remove(os.path.join(work_dir, "web_events", "load=0-stopped", "_SUCCESS"))
    load_jobs.load_lines(ctx, lines)
    got = ctx.event_table().appended()
    want = landing.accepted_lines(lines, ctx.settings.as_of)
    keys = ["batch_id", "line_no"]
    assert got.count() == want.count()
    assert got.select(keys).exceptAll(want.select(keys)).count() == 0


def test_an_amount_with_a_line_end_is_rejected(spark):
    amounts = spark.createDataFrame([("12\n",), ("12",), ("12.5",)], "t string")
    bad = landing.parse_value(amounts["t"])[1]
    assert [r[0] for r in amounts.select(bad).collect()] == [True, False, False]


def test_csv_keeps_outer_spaces_and_line_ends(spark, work_dir):
    from tagwatch.sources.csvio import export_csv, read_export

    rows = spark.createDataFrame([(" a ", None), ("two\nlines", "x"), ('say "hi", then', "")], "a string, b string")
    export_csv(rows, work_dir + "/csv")
    assert read_export(spark, work_dir + "/csv", rows.schema).exceptAll(rows).count() == 0


def test_lines_are_numbered_in_order_and_moved_once(spark):
    hours = ["2024-05-01 10:00:00", "2024-05-01 10:30:00", "2024-05-01 09:00:00"]
    lines = [(b, n, hours[b % 3]) for b in range(7) for n in range(1, 12)]
    rows = spark.createDataFrame(lines + lines[:20], "batch_id long, line_no int, at string").selectExpr(
        "batch_id", "line_no", "CAST(at AS TIMESTAMP_NTZ) AS received_at", "repeat('x', 50) AS page_location").repartition(5)
    out = landing.assign_ids(rows, 101, block_lines=4)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryTableScan" not in plan and plan.count("REPARTITION_BY_COL") == 1
    got = [(r["batch_id"], r["line_no"]) for r in out.orderBy("id").collect()]
    assert got == [(b, n) for b, n, _ in sorted(lines, key=lambda x: (x[2], x[0], x[1]))]
    assert sorted(r["id"] for r in out.collect()) == list(range(101, 101 + len(lines)))


def test_a_malformed_line_of_an_old_export_raises(spark, work_dir):
    rows = spark.createDataFrame([(1, 'say "hi", then', '[{"a": "b", "c": null}]'), (2, None, None)], "id long, note string, sample string")
    simple = rows.withColumn("note", F.regexp_replace("note", '"', ""))
    csvio.write_unescaped_export(simple, work_dir + "/old")
    back = csvio.read_unescaped_export(spark, work_dir + "/old", simple.schema)
    assert back.exceptAll(simple).count() == 0 and back.count() == 2
    assert "Python" not in back._jdf.queryExecution().executedPlan().toString()
    spark.createDataFrame([("id,note,sample",), ("3;broken",)], "value string").coalesce(1).write.text(work_dir + "/broken")
    with pytest.raises(Exception, match="malformed export line"):
        csvio.read_unescaped_export(spark, work_dir + "/broken", simple.schema).select("id").collect()
