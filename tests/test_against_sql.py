"""Every job with a SQL statement of its result must match DuckDB on the same tables."""

from __future__ import annotations

import pytest

from eventlens import runs
from eventlens.operators import activity, attribution, audits, filters, funnels, lifecycle, quality, retention
from eventlens.plans import incremental, kpis, marts, reports
from eventlens.sources.event_log import CLEAN_EVENTS_SQL
from tests.conftest import assert_same_rows, data_dirs, duckdb_rows

over = filters.over_events

REPORT_SQL = {
    "users_derived": activity.USER_SUMMARY_SQL,
    "dau": activity.DAILY_ACTIVITY_SQL,
    "events_summary": activity.EVENT_TYPE_SUMMARY_SQL,
    "funnel": funnels.FUNNEL_SQL,
    "cohort_retention": retention.MONTHLY_RETENTION_MATRIX_SQL,
    "funnel_by_channel": funnels.FUNNEL_BY_CHANNEL_SQL,
}

CASES = {
    "clean_events": (runs.clean_events_job, over("SELECT * FROM clean")),
    "stage_events": (runs.stage_events, over("SELECT * FROM staged")),
    "funnel_step_events": (runs.funnel_step_events, over(filters.FUNNEL_STEP_EVENTS_SQL)),
    "events_between": (runs.events_between, over(filters.EVENTS_BETWEEN_SQL)),
    "events_in_time_range": (runs.events_in_time_range, over(filters.EVENTS_IN_TIME_RANGE_SQL)),
    "events_for_channel": (runs.events_for_channel, over(filters.EVENTS_FOR_CHANNEL_SQL)),
    "user_summary": (runs.user_summary, over(activity.USER_SUMMARY_SQL)),
    "daily_activity": (runs.daily_activity, over(activity.DAILY_ACTIVITY_SQL)),
    "daily_active_users": (runs.daily_active_users, over(activity.DAILY_ACTIVE_USERS_SQL)),
    "event_type_summary": (runs.event_type_summary, over(activity.EVENT_TYPE_SUMMARY_SQL)),
    "events_per_user": (runs.events_per_user, over(activity.EVENTS_PER_USER_SQL)),
    "total_users": (runs.total_users, over(activity.TOTAL_USERS_SQL)),
    "avg_events_per_user": (runs.avg_events_per_user, over(activity.AVG_EVENTS_PER_USER_SQL)),
    "earliest_events_preview": (runs.earliest_events_preview, over(activity.EARLIEST_EVENTS_PREVIEW_SQL)),
    "date_bounds": (runs.date_bounds, over(activity.DATE_BOUNDS_SQL)),
    "channel_values": (runs.channel_values, over(activity.CHANNEL_VALUES_SQL)),
    "first_step_events": (runs.first_step_events, over(funnels.FIRST_STEP_EVENTS_SQL)),
    "funnel": (runs.funnel, over(funnels.FUNNEL_SQL)),
    "funnel_from_baseline": (runs.funnel_from_baseline, over(funnels.FUNNEL_FROM_BASELINE_SQL)),
    "funnel_by_channel": (runs.funnel_by_channel, over(funnels.FUNNEL_BY_CHANNEL_SQL)),
    "daily_funnel": (runs.daily_funnel, over(funnels.DAILY_FUNNEL_SQL)),
    "funnel_totals": (runs.funnel_totals, over(funnels.FUNNEL_TOTALS_SQL)),
    "activation_rate": (runs.activation_rate, over(funnels.ACTIVATION_RATE_SQL)),
    "channel_filtered_funnels": (runs.channel_filtered_funnels, over(funnels.CHANNEL_FILTERED_FUNNELS_SQL)),
    "user_cohorts": (runs.user_cohorts, over(retention.USER_COHORTS_SQL)),
    "events_with_cohort": (runs.events_with_cohort, over(retention.EVENTS_WITH_COHORT_SQL)),
    "daily_cohort_counts": (runs.daily_cohort_counts, over(retention.DAILY_COHORT_COUNTS_SQL)),
    "daily_retention": (runs.daily_retention, over(retention.DAILY_RETENTION_SQL)),
    "events_with_first_seen": (runs.events_with_first_seen, over(retention.EVENTS_WITH_FIRST_SEEN_SQL)),
    "monthly_cohort_counts": (runs.monthly_cohort_counts, over(retention.MONTHLY_COHORT_COUNTS_SQL)),
    "monthly_retention_matrix": (runs.monthly_retention_matrix, over(retention.MONTHLY_RETENTION_MATRIX_SQL)),
    "weekly_retention_matrix": (runs.weekly_retention_matrix, over(retention.WEEKLY_RETENTION_MATRIX_SQL)),
    "not_null_check": (runs.not_null_check, over(quality.NOT_NULL_CHECK_SQL)),
    "accepted_types_check": (runs.accepted_types_check, over(quality.ACCEPTED_TYPES_CHECK_SQL)),
    "quality_report": (runs.quality_report, over(quality.quality_report_sql(retention.DAILY_RETENTION_SQL))),
    "duplicate_event_report": (runs.duplicate_event_report, audits.DUPLICATE_EVENT_REPORT_SQL),
    "load_lag_report": (runs.load_lag_report, over(audits.LOAD_LAG_REPORT_SQL)),
    "dashboard_requests_batch": (runs.dashboard_requests_batch, over(kpis.DASHBOARD_REQUESTS_BATCH_SQL)),
    "explorer_requests_batch": (runs.explorer_requests_batch, over(kpis.EXPLORER_REQUESTS_BATCH_SQL)),
    "channel_kpis": (runs.channel_kpis, over(kpis.CHANNEL_KPIS_SQL)),
    "monthly_kpis": (runs.monthly_kpis, over(kpis.MONTHLY_KPIS_SQL)),
    "dau_between": (runs.dau_between, over(activity.DAU_BETWEEN_SQL)),
    "cohorts_between": (runs.cohorts_between, over(retention.COHORTS_BETWEEN_SQL)),
    "dashboard_weekly_retention": (runs.dashboard_weekly_retention, over(retention.DASHBOARD_WEEKLY_RETENTION_SQL)),
    "retention_range_check": (runs.retention_range_check, over(retention.RETENTION_RANGE_CHECK_SQL)),
    "explorer_monthly_retention": (runs.explorer_monthly_retention, over(retention.EXPLORER_MONTHLY_RETENTION_SQL)),
    "explorer_daily_active_users": (runs.explorer_daily_active_users, over(activity.EXPLORER_DAILY_ACTIVE_USERS_SQL)),
    "explorer_funnel": (runs.explorer_funnel, over(funnels.EXPLORER_FUNNEL_SQL)),
    "explore_metrics": (runs.explore_metrics, over(kpis.EXPLORE_METRICS_SQL)),
    "dashboard_metrics": (
        runs.dashboard_metrics,
        over(kpis.dashboard_metrics_sql(retention.DAILY_RETENTION_SQL, funnels.ACTIVATION_RATE_SQL)),
    ),
    "dashboard_pages": (runs.dashboard_pages, over(kpis.dashboard_pages_sql(retention.DAILY_RETENTION_SQL))),
    "growth_accounting": (runs.growth_accounting, over(lifecycle.GROWTH_ACCOUNTING_SQL)),
    "ordered_funnel": (runs.ordered_funnel, over(lifecycle.ORDERED_FUNNEL_SQL)),
    "early_action_retention": (runs.early_action_retention, over(lifecycle.EARLY_ACTION_RETENTION_SQL)),
    "retention_heatmaps": (runs.retention_heatmaps, over(retention.RETENTION_HEATMAPS_SQL)),
    "weekly_active_users": (runs.weekly_active_users, over(attribution.WEEKLY_ACTIVE_USERS_SQL)),
    "rolling_active_users": (runs.rolling_active_users, over(attribution.ROLLING_ACTIVE_USERS_SQL)),
    "channel_daily_active_users": (runs.channel_daily_active_users, over(attribution.CHANNEL_DAILY_ACTIVE_USERS_SQL)),
    "first_touch_channels": (runs.first_touch_channels, over(attribution.FIRST_TOUCH_CHANNELS_SQL)),
    "full_refresh_stage": (runs.full_refresh_stage, over(marts.FULL_REFRESH_STAGE_SQL)),
    "build_marts": (runs.build_marts, over(marts.build_marts_sql(retention.DAILY_RETENTION_SQL))),
    "incremental_stage_replay": (runs.incremental_stage_replay, over(incremental.INCREMENTAL_STAGE_REPLAY_SQL)),
    "incremental_stage_restart": (runs.incremental_stage_restart, over(incremental.INCREMENTAL_STAGE_REPLAY_SQL)),
    "stage_gap_report": (runs.stage_gap_report, over(incremental.STAGE_GAP_REPORT_SQL)),
    "user_summary_upsert": (runs.user_summary_upsert, over(activity.USER_SUMMARY_SQL)),
    "dau_mart_upsert": (runs.dau_mart_upsert, over(activity.DAILY_ACTIVE_USERS_SQL)),
    "batch_reports": (runs.batch_reports, over(reports.batch_reports_sql(REPORT_SQL))),
    "channel_funnel_report": (runs.channel_funnel_report, over(reports.CHANNEL_FUNNEL_REPORT_SQL)),
    "report_export": (runs.report_export, over(reports.report_export_sql(REPORT_SQL))),
}


# Weekly matrix cells average rates: they may differ by one step of the last decimal where
# the exact mean lies on a rounding point and float sums differ in order.
ROUNDED_ROWS = {
    "weekly_retention_matrix": lambda row: True,
    "dashboard_weekly_retention": lambda row: True,
    "retention_heatmaps": lambda row: row[0] == "weekly",
    "dashboard_pages": lambda row: row[1] == "retention",
}


@pytest.mark.parametrize("data_dir", data_dirs())
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, data_dir):
    job, sql = CASES[name]
    actual = [tuple(r) for r in job(spark, data_dir).collect()]
    expected = duckdb_rows(data_dir, sql)
    rounded = ROUNDED_ROWS.get(name, lambda row: False)
    for tolerance, of_interest in ((0.1 + 1e-9, rounded), (1e-9, lambda row: not rounded(row))):
        assert_same_rows(list(filter(of_interest, actual)), list(filter(of_interest, expected)), tolerance)


def test_clean_statement_is_self_contained():
    assert "event_log" in CLEAN_EVENTS_SQL
