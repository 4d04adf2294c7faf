"""Each job against an independent SQL statement of what it returns."""

from __future__ import annotations

import pytest

from filing_triage import jobs
from filing_triage.functions import classify_sql as CS
from filing_triage.operators import extract_sql as ES
from filing_triage.operators import filings_sql as FS
from filing_triage.operators import history_sql as HS
from filing_triage.operators import replies_sql as QS
from filing_triage.operators import summaries_sql as SS
from filing_triage.plans import report_checks_sql as KS
from filing_triage.plans import report_sql as RS
from tests.conftest import assert_same, duck

CASES = {
    "billing_plan": (jobs.billing_plan, CS.BILLING_PLAN_SQL),
    "software_label": (jobs.software_label, CS.SOFTWARE_LABEL_SQL),
    "plan_precedence": (jobs.plan_precedence, CS.PLAN_PRECEDENCE_SQL),
    "scope_status": (jobs.scope_status, CS.SCOPE_STATUS_SQL),
    "nd_flag": (jobs.nd_flag, CS.ND_FLAG_SQL),
    "unreconciled_totals": (jobs.unreconciled_totals, CS.UNRECONCILED_TOTALS_SQL),
    "current_invoices": (jobs.current_invoices, CS.CURRENT_INVOICES_SQL),
    "recent_activity": (jobs.recent_activity, CS.RECENT_ACTIVITY_SQL),
    "activity_flag": (jobs.activity_flag, CS.ACTIVITY_FLAG_SQL),
    "active_breakdown": (jobs.active_breakdown, CS.ACTIVE_BREAKDOWN_SQL),
    "inactive_breakdown": (jobs.inactive_breakdown, CS.INACTIVE_BREAKDOWN_SQL),
    "current_snapshot": (jobs.current_snapshot, ES.CURRENT_SNAPSHOT_SQL),
    "eligible_extensions": (jobs.eligible_extensions, ES.ELIGIBLE_EXTENSIONS_SQL),
    "join_extension": (jobs.join_extension, ES.JOIN_EXTENSION_SQL),
    "join_client_attributes": (jobs.join_client_attributes, ES.JOIN_CLIENT_ATTRIBUTES_SQL),
    "client_defaults": (jobs.client_defaults, ES.CLIENT_DEFAULTS_SQL),
    "last_reconciliation": (jobs.last_reconciliation, ES.LAST_RECONCILIATION_SQL),
    "join_last_reconciliation": (jobs.join_last_reconciliation, ES.JOIN_LAST_RECONCILIATION_SQL),
    "company_profile": (jobs.company_profile, ES.COMPANY_PROFILE_SQL),
    "worklist": (jobs.worklist, ES.WORKLIST_SQL),
    "extract_by_group": (jobs.extract_by_group, ES.EXTRACT_BY_GROUP_SQL),
    "drop_if_present": (jobs.drop_if_present, ES.DROP_IF_PRESENT_SQL),
    "distinct_rows": (jobs.distinct_rows, RS.DISTINCT_ROWS_SQL),
    "fill_by_type": (jobs.fill_by_type, RS.FILL_BY_TYPE_SQL),
    "lenient_date": (jobs.lenient_date, RS.LENIENT_DATE_SQL),
    "base_deadline": (jobs.base_deadline, RS.BASE_DEADLINE_SQL),
    "prepared_worklist": (jobs.prepared_worklist, RS.PREPARED_WORKLIST_SQL),
    "extended_deadline": (jobs.extended_deadline, RS.EXTENDED_DEADLINE_SQL),
    "upcoming_deadlines": (jobs.upcoming_deadlines, RS.UPCOMING_DEADLINES_SQL),
    "combined_backlog": (jobs.combined_backlog, RS.COMBINED_BACKLOG_SQL),
    "priority_rank": (jobs.priority_rank, RS.PRIORITY_RANK_SQL),
    "top_k_per_group": (jobs.top_k_per_group, RS.TOP_K_PER_GROUP_SQL),
    "priority_report": (jobs.priority_report, RS.PRIORITY_REPORT_SQL),
    "priority_report_as_written": (jobs.priority_report_as_written, RS.PRIORITY_REPORT_AS_WRITTEN_SQL),
    "status_transitions": (jobs.status_transitions, HS.STATUS_TRANSITIONS_SQL),
    "team_reassignments": (jobs.team_reassignments, HS.TEAM_REASSIGNMENTS_SQL),
    "snapshot_day_gaps": (jobs.snapshot_day_gaps, HS.SNAPSHOT_DAY_GAPS_SQL),
    "duplicate_snapshot_rows": (jobs.duplicate_snapshot_rows, HS.DUPLICATE_SNAPSHOT_ROWS_SQL),
    "late_snapshot_rows": (jobs.late_snapshot_rows, HS.LATE_SNAPSHOT_ROWS_SQL),
    "daily_active_trend": (jobs.daily_active_trend, HS.DAILY_ACTIVE_TREND_SQL),
    "backlog_trend_7d": (jobs.backlog_trend_7d, HS.BACKLOG_TREND_7D_SQL),
    "software_mix_trend": (jobs.software_mix_trend, HS.SOFTWARE_MIX_TREND_SQL),
    "shared_registration_numbers": (jobs.shared_registration_numbers, HS.SHARED_REGISTRATION_NUMBERS_SQL),
    "team_scope_summary": (jobs.team_scope_summary, SS.TEAM_SCOPE_SUMMARY_SQL),
    "activity_breakdown_summary": (jobs.activity_breakdown_summary, SS.ACTIVITY_BREAKDOWN_SUMMARY_SQL),
    "plan_mix_by_group": (jobs.plan_mix_by_group, SS.PLAN_MIX_BY_GROUP_SQL),
    "extension_coverage": (jobs.extension_coverage, SS.EXTENSION_COVERAGE_SQL),
    "accountant_backlog": (jobs.accountant_backlog, SS.ACCOUNTANT_BACKLOG_SQL),
    "invoice_totals_by_group": (jobs.invoice_totals_by_group, SS.INVOICE_TOTALS_BY_GROUP_SQL),
    "document_age_summary": (jobs.document_age_summary, SS.DOCUMENT_AGE_SUMMARY_SQL),
    "reconciliation_staleness": (jobs.reconciliation_staleness, SS.RECONCILIATION_STALENESS_SQL),
    "companies_without_attributes": (jobs.companies_without_attributes, SS.COMPANIES_WITHOUT_ATTRIBUTES_SQL),
    "top_backlog_companies": (jobs.top_backlog_companies, SS.TOP_BACKLOG_COMPANIES_SQL),
    "overdue_filings": (jobs.overdue_filings, RS.OVERDUE_FILINGS_SQL),
    "deadline_calendar": (jobs.deadline_calendar, RS.DEADLINE_CALENDAR_SQL),
    "deadline_alerts_by_accountant": (jobs.deadline_alerts_by_accountant,
                                      RS.DEADLINE_ALERTS_BY_ACCOUNTANT_SQL),
    "backlog_movers": (jobs.backlog_movers, HS.BACKLOG_MOVERS_SQL),
    "report_stability": (jobs.report_stability, RS.REPORT_STABILITY_SQL),
    "nest_priority_list": (jobs.nest_priority_list, RS.NEST_PRIORITY_LIST_SQL),
    "priority_reason": (jobs.priority_reason, RS.PRIORITY_REASON_SQL),
    "extension_expiry": (jobs.extension_expiry, SS.EXTENSION_EXPIRY_SQL),
    "scan_snapshots": (jobs.scan_snapshots, ES.SCAN_SNAPSHOTS_SQL),
    "scan_clients": (jobs.scan_clients, ES.SCAN_CLIENTS_SQL),
    "scan_subscriptions": (jobs.scan_subscriptions, ES.SCAN_SUBSCRIPTIONS_SQL),
    "company_history": (jobs.company_history, HS.COMPANY_HISTORY_SQL),
    "gap_filled_snapshots": (jobs.gap_filled_snapshots, HS.GAP_FILLED_SNAPSHOTS_SQL),
    "filing_outcomes": (jobs.filing_outcomes, FS.FILING_OUTCOMES_SQL),
    "report_outcomes": (jobs.report_outcomes, FS.REPORT_OUTCOMES_SQL),
    "report_coverage": (jobs.report_coverage, KS.REPORT_COVERAGE_SQL),
    "report_restatements": (jobs.report_restatements, KS.REPORT_RESTATEMENTS_SQL),
    "full_company_profile": (jobs.full_company_profile, ES.FULL_COMPANY_PROFILE_SQL),
    "plan_subscription_audit": (jobs.plan_subscription_audit, ES.PLAN_SUBSCRIPTION_AUDIT_SQL),
    "delivered_priority_lists": (jobs.delivered_priority_lists, QS.DELIVERED_PRIORITY_LISTS_SQL),
    "model_reply_latency": (jobs.model_reply_latency, QS.MODEL_REPLY_LATENCY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    import os
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    job, sql = CASES[name]
    assert_same(job(spark, source), duck(source), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_reply_and_request_sql(spark, scale):
    """Reply parsing, template checks, CSV text and exports against their SQL."""
    import os

    from filing_triage.operators import requests_sql as RQ
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(source)
    for job, sql in [
        (jobs.strip_code_fence, QS.STRIP_CODE_FENCE_SQL),
        (jobs.parse_model_replies, QS.PARSE_MODEL_REPLIES_SQL),
        (jobs.reply_status_summary, QS.REPLY_STATUS_SUMMARY_SQL),
        (jobs.template_check, QS.TEMPLATE_CHECK_SQL),
        (jobs.ingest_model_replies, QS.INGEST_MODEL_REPLIES_SQL),
        (jobs.group_csv_text, RQ.GROUP_CSV_TEXT_SQL),
        (jobs.render_model_requests, RQ.RENDER_MODEL_REQUESTS_SQL),
        (jobs.export_group_csv, RQ.EXPORT_GROUP_CSV_SQL),
        (jobs.export_result_json, RQ.EXPORT_RESULT_JSON_SQL),
    ]:
        assert_same(job(spark, source), con, sql)


def test_ingest_sql(spark):
    import os
    source = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duck(source)
    for job, sql in [
        (jobs.ingest_snapshots, RS.INGEST_SNAPSHOTS_SQL),
        (jobs.ingest_client_attributes, RS.INGEST_CLIENT_ATTRIBUTES_SQL),
        (jobs.ingest_subscriptions, RS.INGEST_SUBSCRIPTIONS_SQL),
    ]:
        assert_same(job(spark, source), con, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_run_sql(spark, scale):
    import os
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duck(source)
    for job, sql in [
        (jobs.priority_rank_changes, RS.PRIORITY_RANK_CHANGES_SQL),
        (jobs.worklist_daily_diff, RS.WORKLIST_DAILY_DIFF_SQL),
        (jobs.daily_run, RS.DAILY_RUN_SQL),
        (jobs.company_profile_upsert, RS.COMPANY_PROFILE_UPSERT_SQL),
        (jobs.priority_report_backfill, RS.PRIORITY_REPORT_BACKFILL_SQL),
    ]:
        assert_same(job(spark, source), con, sql)
