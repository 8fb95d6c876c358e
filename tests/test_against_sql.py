"""Each query against a plain SQL statement of the same result, run by
DuckDB over the same input tables (sf0.01 and the small dirty copy)."""

from __future__ import annotations

import os

import pytest

from supportlake import jobs
from supportlake.plans import reference_sql as sql
from tests.conftest import duck_for
from tests.helpers import duck_rows, spark_rows

CASES = {
    "stage_tickets": (jobs.stage_tickets, sql.STAGE_TICKETS_SQL),
    "stage_agents": (jobs.stage_agents, sql.STAGE_AGENTS_SQL),
    "stage_departments": (jobs.stage_departments, sql.STAGE_DEPARTMENTS_SQL),
    "stage_surveys": (jobs.stage_surveys, sql.STAGE_SURVEYS_SQL),
    "stage_calendar": (jobs.stage_calendar, sql.STAGE_CALENDAR_SQL),
    "dim_agents": (jobs.dim_agents, sql.DIM_AGENTS_SQL),
    "dim_departments": (jobs.dim_departments, sql.DIM_DEPARTMENTS_SQL),
    "dim_calendar": (jobs.dim_calendar, sql.DIM_CALENDAR_SQL),
    "fact_tickets": (jobs.fact_tickets, sql.FACT_TICKETS_SQL),
    "fct_support_daily": (jobs.fct_support_daily, sql.FCT_SUPPORT_DAILY_SQL),
    "sla_by_department": (jobs.sla_by_department, sql.SLA_BY_DEPARTMENT_SQL),
    "agent_performance": (jobs.agent_performance, sql.AGENT_PERFORMANCE_SQL),
    "team_performance": (jobs.team_performance, sql.TEAM_PERFORMANCE_SQL),
    "agent_tenure_kpis": (jobs.agent_tenure_kpis, sql.AGENT_TENURE_KPIS_SQL),
    "business_day_patterns": (jobs.business_day_patterns, sql.BUSINESS_DAY_PATTERNS_SQL),
    "response_time_summary": (jobs.response_time_summary, sql.RESPONSE_TIME_SUMMARY_SQL),
    "csat_breakdown": (jobs.csat_breakdown, sql.CSAT_BREAKDOWN_SQL),
    "channel_issue_distribution": (jobs.channel_issue_distribution, sql.CHANNEL_ISSUE_DISTRIBUTION_SQL),
    "customer_ticket_summary": (jobs.customer_ticket_summary, sql.CUSTOMER_TICKET_SUMMARY_SQL),
    "survey_response_rate": (jobs.survey_response_rate, sql.SURVEY_RESPONSE_RATE_SQL),
    "ticket_arrival_heatmap": (jobs.ticket_arrival_heatmap, sql.TICKET_ARRIVAL_HEATMAP_SQL),
    "department_monthly_rollup": (jobs.department_monthly_rollup, sql.DEPARTMENT_MONTHLY_ROLLUP_SQL),
    "open_ticket_aging": (jobs.open_ticket_aging, sql.OPEN_TICKET_AGING_SQL),
    "inactive_agent_assignments": (jobs.inactive_agent_assignments, sql.INACTIVE_AGENT_ASSIGNMENTS_SQL),
    "top_breaching_agents_per_team": (jobs.top_breaching_agents_per_team, sql.TOP_BREACHING_AGENTS_PER_TEAM_SQL),
    "repeat_contact_customers": (jobs.repeat_contact_customers, sql.REPEAT_CONTACT_CUSTOMERS_SQL),
    "response_time_percentiles": (jobs.response_time_percentiles, sql.RESPONSE_TIME_PERCENTILES_SQL),
    "open_ticket_days": (jobs.open_ticket_days, sql.OPEN_TICKET_DAYS_SQL),
    "department_backlog_daily": (jobs.department_backlog_daily, sql.DEPARTMENT_BACKLOG_DAILY_SQL),
    "agent_backlog_daily": (jobs.agent_backlog_daily, sql.AGENT_BACKLOG_DAILY_SQL),
    "rolling_breach_rate": (jobs.rolling_breach_rate, sql.ROLLING_BREACH_RATE_SQL),
    "support_weekly_rollup": (jobs.support_weekly_rollup, sql.SUPPORT_WEEKLY_ROLLUP_SQL),
    "daily_volume_anomalies": (jobs.daily_volume_anomalies, sql.DAILY_VOLUME_ANOMALIES_SQL),
    "calendar_coverage_gaps": (jobs.calendar_coverage_gaps, sql.CALENDAR_COVERAGE_GAPS_SQL),
    "calendar_spine": (jobs.calendar_spine, sql.CALENDAR_SPINE_SQL),
    "quality_report": (jobs.quality_report, sql.QUALITY_REPORT_SQL),
    "schema_test_report": (jobs.schema_test_report, sql.SCHEMA_TEST_REPORT_SQL),
    "orphan_fact_rows": (jobs.orphan_fact_rows, sql.ORPHAN_FACT_ROWS_SQL),
    "orphan_surveys": (jobs.orphan_surveys, sql.ORPHAN_SURVEYS_SQL),
    "sentiment_rating_conflicts": (jobs.sentiment_rating_conflicts, sql.SENTIMENT_RATING_CONFLICTS_SQL),
    "duplicate_keys_report": (jobs.duplicate_keys_report, sql.DUPLICATE_KEYS_REPORT_SQL),
    "duplicate_raw_rows": (jobs.duplicate_raw_rows, sql.DUPLICATE_RAW_ROWS_SQL),
    "load_counts": (jobs.load_counts, sql.LOAD_COUNTS_SQL),
    "ticket_validation_quarantine": (jobs.ticket_validation_quarantine, sql.TICKET_VALIDATION_QUARANTINE_SQL),
    "ticket_version_history": (jobs.ticket_version_history, sql.TICKET_VERSION_HISTORY_SQL),
    "status_transition_counts": (jobs.status_transition_counts, sql.STATUS_TRANSITION_COUNTS_SQL),
    "agent_reassignments": (jobs.agent_reassignments, sql.AGENT_REASSIGNMENTS_SQL),
    "agent_roster_history": (jobs.agent_roster_history, sql.AGENT_ROSTER_HISTORY_SQL),
    "late_ticket_arrivals": (jobs.late_ticket_arrivals, sql.LATE_TICKET_ARRIVALS_SQL),
    "export_daily_csv": (jobs.export_daily_csv, sql.FCT_SUPPORT_DAILY_SQL),
    "reload_staging": (jobs.reload_staging, sql.RELOAD_STAGING_SQL),
    "refresh_marts": (jobs.refresh_marts, sql.FCT_SUPPORT_DAILY_SQL),
    "stream_ticket_state": (jobs.stream_ticket_state, sql.STREAM_TICKET_STATE_SQL),
    "stream_daily_created": (jobs.stream_daily_created, sql.STREAM_DAILY_CREATED_SQL),
    "stream_hourly_channel_volume": (jobs.stream_hourly_channel_volume, sql.STREAM_HOURLY_CHANNEL_VOLUME_SQL),
    "reopened_tickets": (jobs.reopened_tickets, sql.REOPENED_TICKETS_SQL),
    "first_contact_resolution": (jobs.first_contact_resolution, sql.FIRST_CONTACT_RESOLUTION_SQL),
    "agent_handoff_paths": (jobs.agent_handoff_paths, sql.AGENT_HANDOFF_PATHS_SQL),
    "resolution_survival": (jobs.resolution_survival, sql.RESOLUTION_SURVIVAL_SQL),
    "business_time_sla": (jobs.business_time_sla, sql.BUSINESS_TIME_SLA_SQL),
    "agent_workload_balance": (jobs.agent_workload_balance, sql.AGENT_WORKLOAD_BALANCE_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} folder")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    job, statement = CASES[name]
    df = job(spark, folder)
    assert spark_rows(df) == duck_rows(duck_for(folder), statement, df.columns)
