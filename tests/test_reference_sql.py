"""Each job with a DuckDB statement of its result returns exactly those rows."""

from __future__ import annotations

import os

import pytest

from tagwatch.plans import audit_jobs, load_jobs, log_jobs, mart_jobs
from tagwatch.plans.reference_sql import REFERENCE
from tagwatch.streaming import jobs as stream_jobs
from tests.compare import assert_same, duck
from tests.conftest import data_root

JOBS = {
    "check_verdicts": audit_jobs.check_verdicts,
    "check_samples": audit_jobs.check_samples,
    "duplicate_groups": audit_jobs.duplicate_groups,
    "event_violations": audit_jobs.event_violations,
    "event_failures": audit_jobs.event_failures,
    "events_dedup": audit_jobs.events_dedup,
    "check_suite_by_day": audit_jobs.check_suite_by_day,
    "check_suite_by_channel": audit_jobs.check_suite_by_channel,
    "session_funnel_by_channel": mart_jobs.session_funnel_by_channel,
    "ingestion_delay_by_day": audit_jobs.ingestion_delay_by_day,
    "channel_label": mart_jobs.channel_label,
    "quality_gate": mart_jobs.quality_gate,
    "channel_record_counts": mart_jobs.channel_record_counts,
    "record_totals": mart_jobs.record_totals,
    "session_flags": mart_jobs.session_flags,
    "conversion_quality": mart_jobs.conversion_quality,
    "conversion_all": mart_jobs.conversion_all,
    "channel_record_share": mart_jobs.channel_record_share,
    "channel_keys": mart_jobs.channel_keys,
    "channel_mart": mart_jobs.channel_mart,
    "channel_ranking": mart_jobs.channel_ranking,
    "channel_mart_by_day": mart_jobs.channel_mart_by_day,
    "qa_summary": log_jobs.qa_summary,
    "qa_latest_run": log_jobs.qa_latest_run,
    "qa_latest_report": log_jobs.qa_latest_report,
    "qa_latest_summary": log_jobs.qa_latest_summary,
    "kpi_logged_results": log_jobs.kpi_logged_results,
    "kpi_records": log_jobs.kpi_records,
    "kpi_logged_ratio": log_jobs.kpi_logged_ratio,
    "check_history_trend": log_jobs.check_history_trend,
    "check_status_changes": log_jobs.check_status_changes,
    "qa_run_completeness": log_jobs.qa_run_completeness,
    "quality_overview": audit_jobs.quality_overview,
    "calendar": audit_jobs.calendar,
    "quality_by_day": audit_jobs.quality_by_day,
    "quality_by_channel": audit_jobs.quality_by_channel,
    "quality_by_day_channel": audit_jobs.quality_by_day_channel,
    "financial_impact": audit_jobs.financial_impact,
    "events_conform": load_jobs.events_conform,
    "events_load": load_jobs.events_load,
    "batch_reject_summary": load_jobs.batch_reject_summary,
    "landing_check_verdicts": load_jobs.landing_check_verdicts,
    "csv_export": log_jobs.csv_export,
    "csv_import": log_jobs.csv_import,
    "check_null_channel": audit_jobs.null_channel_check,
    "check_future_events": audit_jobs.future_events_check,
    "check_event_name": audit_jobs.event_name_check,
    "check_duplicate_ids": audit_jobs.duplicate_ids_check,
    "check_purchase_txid": audit_jobs.purchase_txid_check,
    "check_purchase_value": audit_jobs.purchase_value_check,
    "check_currency": audit_jobs.currency_check,
    "check_purchase_items": audit_jobs.purchase_items_check,
    "check_null_url": audit_jobs.null_url_check,
    "check_malformed_url": audit_jobs.malformed_url_check,
    "check_null_session": audit_jobs.null_session_check,
    "stream_check_verdicts": stream_jobs.stream_check_verdicts,
    "stream_quality_by_day": stream_jobs.stream_quality_by_day,
    "stream_duplicate_alerts": stream_jobs.stream_duplicate_alerts,
    "stream_future_alerts": stream_jobs.stream_future_alerts,
}


def test_every_reference_has_a_job():
    assert set(REFERENCE) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference(spark, name, folder):
    path = os.path.join(data_root(), folder)
    assert_same(JOBS[name](spark, path), duck(path), REFERENCE[name])
