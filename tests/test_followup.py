"""Audit follow-up, visitor jobs and CSV exports on small rows built here."""

from __future__ import annotations

from datetime import datetime, timedelta

from tagwatch.config import AuditSettings
from tagwatch.operators import followup, visitors
from tagwatch.operators.rules import default_rules
from tagwatch.plans import audit_jobs, followup_jobs, log_jobs, mart_jobs
from tagwatch.schema import AGENT_SCHEMA, CHECK_LOG_SCHEMA
from tagwatch.sources import csvio
from tests.events import BASE_TS, event, frame, purchase

S = AuditSettings.of("2024-01-31 00:00:00")
DIRECT = "Direct / (none)"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def log_row(id_, name, sample=None, tolerance=0, run_at=BASE_TS):
    return (id_, run_at, name, "", "LOW", tolerance, 0, "PASS", sample)


def test_purchases_are_credited_to_the_last_channel_that_is_not_direct(spark):
    day = timedelta(days=1)
    ev = frame(spark, [
        event(1, source_medium="ads"), event(2, source_medium="mail", event_ts=BASE_TS + day),
        purchase(3, source_medium=DIRECT, event_ts=BASE_TS + 3 * day, user_pseudo_id="U1"),
        purchase(4, source_medium="shop", event_ts=BASE_TS + 3 * day),
        purchase(5, source_medium=DIRECT, event_ts=BASE_TS + 3 * day, session_id=9),
        # A visitor who only ever came directly, and a row that fails the gate.
        event(6, user_pseudo_id="u2", source_medium="ads", session_id=None),
        purchase(7, user_pseudo_id="u2", source_medium=DIRECT)])
    assert rows(visitors.attribute_purchases(ev, S)) == [
        (3, DIRECT, 2, "mail"), (4, "shop", 4, "shop"), (5, DIRECT, 4, "shop"), (7, DIRECT, 7, DIRECT)]


def test_shared_session_numbers(spark):
    ev = frame(spark, [
        event(1), event(2, user_pseudo_id="U1", source_medium="b"),
        event(3, session_id=2, source_medium=None), event(4, session_id=2, user_pseudo_id="u2", source_medium="(NULL)"),
        event(5, session_id=2, user_pseudo_id="ú2", source_medium="x"),
        event(6, session_id=None), event(7, session_id=None, user_pseudo_id="u9")])
    assert rows(visitors.session_collisions(ev, S.collation)) == [(2, 2, 2, 3)]


def test_device_flags_follow_the_newest_entry(spark):
    ev = frame(spark, [event(1, user_agent="Fone"), event(2, user_agent="fône", is_mobile=True), event(3, user_agent=None),
                       event(4, user_agent="tab", is_mobile=True), event(5, user_agent="old"), event(6, user_agent="new")])
    later = BASE_TS + timedelta(days=1)
    register = spark.createDataFrame([(1, "FONE", "Mobile", BASE_TS), (2, "tab", "mobile", BASE_TS), (3, "tab", "tablet", BASE_TS),
                                      (4, "old", "desktop", BASE_TS), (5, "OLD", None, later)], AGENT_SCHEMA)
    assert rows(visitors.device_flags(ev, register, S.collation)) == sorted([
        ("Fone", "mobile", 2, 1, 1), (None, None, 1, 0, None), ("tab", "tablet", 1, 1, 1), ("old", None, 1, 0, None),
        ("new", None, 1, 0, None)], key=repr)


def test_causes_of_repeated_ids(spark):
    later = BASE_TS + timedelta(days=1)
    ev = frame(spark, [event(1, event_id="a"), event(2, event_id="Á", ingested_at=later),
                       event(3, event_id="b"), event(4, event_id="b", items=1),
                       event(5, event_id="c"), event(6, event_id="c"), event(7, event_id="c", currency=None),
                       event(8, event_id=None), event(9, event_id=None), event(10)])
    assert rows(followup.duplicate_causes(ev, S.collation)) == [
        ("a", 2, 1, "resent"), ("b", 2, 2, "reused"), ("c", 3, 2, "mixed")]


def test_newest_tolerance_decides(spark):
    ev = frame(spark, [event(1, source_medium=None), event(2, session_id=None)])
    log = spark.createDataFrame([log_row(1, "NULL_source_medium", tolerance=0), log_row(2, "NULL_source_medium", tolerance=1),
                                 log_row(3, "null_session_id", tolerance=5)], CHECK_LOG_SCHEMA)
    got = {r["check_name"]: (r["threshold_violations"], r["violations"], r["status"])
           for r in followup.tolerated_verdicts(ev, log, default_rules(S)).collect()}
    assert len(got) == 11
    assert got["NULL_source_medium"] == (1, 1, "PASS") and got["NULL_session_id"] == (0, 1, "FAIL")


def test_logged_offenders_are_looked_up(spark):
    ev = frame(spark, [event(1, session_id=None), event(2), event(3, event_id="É2"), event(4, event_id="e2")])
    log = spark.createDataFrame([
        log_row(1, "NULL_session_id", '[{"id": 1, "event_name": "x"}, {"id": 2}, {"id": 99}]'),
        log_row(2, "DUP_event_id", '[{"event_id": "E2", "count": 3}, {"event_id": "E1", "count": 2}, {"event_id": "gone"}]'),
        log_row(3, "NULL_session_id"), log_row(4, "NULL_page_location", '[{"id": 1, "event_id": "e1"}]')], CHECK_LOG_SCHEMA)
    assert rows(followup.logged_offenders(log, ev, default_rules(S))) == [
        (1, 1, "NULL_session_id", 1, None, True, True), (1, 2, "NULL_session_id", 2, None, True, False),
        (1, 3, "NULL_session_id", 99, None, False, False), (2, 1, "DUP_event_id", None, "E2", True, True),
        (2, 2, "DUP_event_id", None, "E1", True, False), (2, 3, "DUP_event_id", None, "gone", False, False),
        (4, 1, "NULL_page_location", 1, "e1", True, False)]


def test_csv_keeps_every_text(spark, work_dir):
    texts = [None, "", "NULL", "\\NULL", "\\\\NULL", "null", " a ", "\t", 'say "hi", twice', '"', "a\nb", "a\r\nb", "a\rb", "#x", "\\", "a\\", ",", "NULL\n"]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    csvio.export_csv(df, f"{work_dir}/texts")
    assert rows(csvio.read_export(spark, f"{work_dir}/texts", df.schema)) == rows(df)


def test_exports_equal_their_tables(spark, sf_small):
    assert rows(followup_jobs.mart_export(spark, sf_small)) == rows(mart_jobs.channel_mart(spark, sf_small))
    assert rows(followup_jobs.summary_export(spark, sf_small)) == rows(log_jobs.qa_summary(spark, sf_small))


def test_nightly_run_counts_loaded_lines_and_can_be_repeated(spark, sf_small, work_dir):
    first = rows(followup_jobs.nightly_refresh(spark, sf_small, work=work_dir))
    assert len(first) == 11
    before = {r["check_name"]: r["violations"] for r in audit_jobs.check_verdicts(spark, sf_small).collect()}
    assert all(r[6] >= before[r[2]] for r in first) and any(r[6] > before[r[2]] for r in first)
    assert rows(followup_jobs.nightly_refresh(spark, sf_small, work=work_dir)) == first
