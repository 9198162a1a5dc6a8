"""The easy-to-get-wrong semantics, on a thirteen-row hand-made fixture.

The fixture (made up for the test) has mixed case, year, month and week
boundaries, repeated and out-of-order steps, a channel without signups, a NULL
type and a NULL user.  Expected values were worked out by hand.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.operators import activity, filters, funnels, retention
from eventlens.plans import kpis
from eventlens.schema import RAW_EVENT_SCHEMA
from eventlens.sources import clean_events

LOADED = dt.datetime(2024, 3, 2, 3, 0)
EDGE_ROWS = [
    (1, 1, "SignUp", "2023-12-31 23:30:00", "organic"),
    (2, 1, "login", "2024-01-01 00:10:00", "organic"),
    (3, 1, "login", "2024-01-01 09:00:00", "referral"),
    (4, 1, "create_project", "2024-01-02 10:00:00", "organic"),
    (5, 1, "create_project", "2024-03-01 00:00:00", "organic"),
    (6, 2, "signup", "2024-01-01 00:00:00", "organic"),
    (7, 2, "login", "2024-01-02 12:00:00", "paid_ads"),
    (8, 3, "signup", "2024-01-01 08:00:00", "referral"),
    (9, 4, "create_project", "2024-01-02 00:00:00", "referral"),
    (10, 4, "signup", "2024-01-04 00:00:00", "organic"),
    (11, 5, "upload_file", "2024-01-31 18:00:00", "paid_ads"),
    (12, 5, None, "2024-02-01 06:00:00", "paid_ads"),
    (13, None, "login", "2024-01-02 15:00:00", "organic"),
]


@pytest.fixture(scope="module")
def clean(spark):
    raw = spark.createDataFrame([(u, t, ts, ch, LOADED) for _, u, t, ts, ch in EDGE_ROWS], RAW_EVENT_SCHEMA)
    return clean_events(raw).cache()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_user_summary_counts_typed_rows_and_drops_null_user(clean):
    got = rows(activity.user_summary(clean), "user_id", "total_events")
    assert got == [(1, 5), (2, 2), (3, 1), (4, 2), (5, 1)]


def test_daily_activity_counts_null_users_rows_but_not_null_types(clean):
    got = rows(activity.daily_activity(clean), "event_date", "active_users", "events")
    d = dt.date
    assert got == [
        (d(2023, 12, 31), 1, 1), (d(2024, 1, 1), 3, 4), (d(2024, 1, 2), 3, 4), (d(2024, 1, 4), 1, 1),
        (d(2024, 1, 31), 1, 1), (d(2024, 2, 1), 1, 0), (d(2024, 3, 1), 1, 1),
    ]


def test_event_type_summary(clean):
    got = rows(activity.event_type_summary(clean), "event_type", "total_events", "unique_users")
    assert got == [("create_project", 3, 2), ("login", 4, 2), ("signup", 4, 4), ("upload_file", 1, 1)]


def test_funnel_is_not_sequential_and_uses_signup_baseline(clean):
    got = rows(funnels.funnel_from_baseline(clean), "step", "event_type", "users", "conversion_rate")
    assert got == [(1, "signup", 4, 1.0), (2, "login", 2, 0.5), (3, "create_project", 2, 0.5)]


def test_funnel_by_channel_credits_first_event(clean):
    got = rows(funnels.funnel_by_channel(funnels.first_step_events(clean)),
               "channel", "event_type", "users", "baseline", "conversion_rate")
    assert got == [
        ("organic", "create_project", 1, 3, pytest.approx(1 / 3)),
        ("organic", "login", 1, 3, pytest.approx(1 / 3)),
        ("organic", "signup", 3, 3, 1.0),
        ("paid_ads", "login", 1, None, None),
        ("referral", "create_project", 1, 1, 1.0),
        ("referral", "signup", 1, 1, 1.0),
    ]


def test_dashboard_funnel_counts_user_days(clean):
    staged = filters.stage_events(clean)
    got = rows(funnels.funnel_totals(funnels.daily_funnel(staged)), "event_type", "users")
    assert got == [("create_project", 3), ("signup", 4)]
    rate = funnels.activation_rate(clean).first()
    assert rate["from_totals"] == 0.75 and rate["from_users"] == 0.5
    assert rate["from_totals_text"] == "75.00%" and rate["from_users_text"] == "50.00%"


def test_kpis_count_null_types_or_not(clean):
    per_user = activity.events_per_user(clean)
    avg = activity.avg_events_per_user(per_user).first()
    assert activity.total_users(clean).first()[0] == 5
    assert (avg["avg_all_rows"], avg["avg_typed_events"]) == (2.4, 2.2)


def test_date_range_includes_end_day_but_time_range_stops_at_midnight(clean):
    staged = filters.stage_events(clean)
    by_date = filters.events_between(staged, "2024-01-01", "2024-01-02")
    by_time = filters.filter_time_range(clean, "2024-01-01", "2024-01-02")
    assert by_date.count() == 8
    assert by_time.count() == 5


def test_daily_retention(clean):
    staged = filters.stage_events(clean)
    got = rows(retention.daily_retention(retention.daily_cohort_counts(staged)),
               "cohort_date", "days_since_signup", "users", "cohort_size")
    d = dt.date
    assert got == [
        (d(2023, 12, 31), 0, 1, 1), (d(2023, 12, 31), 1, 1, 1), (d(2023, 12, 31), 2, 1, 1),
        (d(2023, 12, 31), 61, 1, 1), (d(2024, 1, 1), 0, 2, 2), (d(2024, 1, 1), 1, 1, 2),
        (d(2024, 1, 2), 0, 1, 1), (d(2024, 1, 2), 2, 1, 1), (d(2024, 1, 31), 0, 1, 1), (d(2024, 1, 31), 1, 1, 1),
    ]


def test_monthly_matrix_counts_calendar_months(clean):
    counts = retention.monthly_cohort_counts(clean)
    got = rows(retention.monthly_retention_matrix(counts, ages=range(4)), "cohort_month", "0", "1", "2", "3")
    assert got == [("2023-12", 1.0, 1.0, None, 1.0), ("2024-01", 1.0, 0.25, None, None)]
    assert retention.monthly_retention_matrix(counts).columns == ["cohort_month", "0", "1", "3"]


def test_weekly_matrix_averages_only_cohorts_with_a_row(clean):
    staged = filters.stage_events(clean)
    cohorts = retention.daily_retention(retention.daily_cohort_counts(staged))
    got = rows(retention.weekly_retention_matrix(cohorts, ages=[0, 1, 2, 61]), "cohort_week", "0", "1", "2", "61")
    assert got == [
        ("2023-12-25/2023-12-31", 100.0, 100.0, 100.0, 100.0),
        ("2024-01-01/2024-01-07", 100.0, 50.0, 100.0, 0.0),
        ("2024-01-29/2024-02-04", 100.0, 100.0, 0.0, 0.0),
    ]


def test_filtering_before_cohorts_moves_users(clean):
    later = filters.filter_time_range(clean, "2024-01-01", "2024-12-31")
    got = rows(retention.monthly_cohort_counts(later).where(F.col("cohort_index") == 0), "cohort_month", "users")
    assert got == [("2024-01", 5)]


def test_no_signups_gives_null_rates_and_zero_activation(clean):
    paid = filters.filter_segment(clean, "paid_ads")
    assert rows(funnels.funnel(paid), "event_type", "conversion_rate") == [("login", 1.0)]
    assert rows(funnels.funnel_from_baseline(paid), "event_type", "conversion_rate") == [("login", None)]
    assert funnels.activation_rate(paid).first()["from_users"] == 0.0


def test_empty_range_gives_zero_users_and_null_mean(clean, spark):
    requests = spark.createDataFrame(
        [(1, "All", dt.date(2025, 1, 1), dt.date(2025, 1, 31)), (2, "All", dt.date(2024, 1, 5), dt.date(2024, 1, 1))],
        "request_id long, choice string, start_date date, end_date date",
    )
    got = rows(kpis.explorer_request_kpis(clean, requests), "request_id", "users", "avg_events_per_user",
               "activation_rate")
    assert got == [(1, 0, None, 0.0), (2, 0, None, 0.0)]


def test_explorer_requests_match_direct_filtering(clean, spark):
    requests = spark.createDataFrame(
        [(1, "organic", dt.date(2024, 1, 1), dt.date(2024, 1, 2)), (2, "All", None, dt.date(2024, 1, 2)),
         (3, "All", dt.date(2024, 1, 1), dt.date(2024, 1, 2))],
        "request_id long, choice string, start_date date, end_date date",
    )
    got = {r["request_id"]: r for r in kpis.explorer_request_kpis(clean, requests).collect()}
    for rid, choice, start, end in [(1, "organic", "2024-01-01", "2024-01-02"), (2, "All", None, "2024-01-02"),
                                    (3, "All", "2024-01-01", "2024-01-02")]:
        direct = kpis.explore_metrics(clean, choice, start, end).first()
        assert got[rid]["users"] == direct["users"]
        assert got[rid]["avg_events_per_user"] == direct["avg_events_per_user"]
        assert got[rid]["activation_rate"] == direct["activation_rate"]


def test_requests_keep_undated_first_and_last_days_apart(spark):
    d = dt.date
    days = [(1, None), (1, d(1, 1, 1)), (1, d(2024, 3, 1)), (2, d(2024, 3, 2)), (2, d(9999, 12, 31)), (3, None)]
    clean = spark.createDataFrame(
        [(user, "login", None if day is None else dt.datetime(day.year, day.month, day.day, 9), day, "organic") for user, day in days],
        "user_id long, event_type string, timestamp timestamp_ntz, event_date date, channel string",
    )
    ranges = [(1, d(1, 1, 1), d(1, 1, 2)), (2, d(2024, 3, 1), d(9999, 12, 31)), (3, None, d(2024, 3, 1)), (4, d(2024, 4, 1), d(2024, 5, 1))]
    requests = spark.createDataFrame([(*r, "All") for r in ranges], "request_id long, start_date date, end_date date, choice string")
    got = rows(kpis.explorer_request_kpis(clean, requests), "request_id", "users", "avg_events_per_user")
    assert got == [(1, 1, 1.0), (2, 2, 1.0), (3, 3, 2.0), (4, 0, None)]
    staged = filters.stage_events(clean)
    got = rows(kpis.dashboard_request_kpis(staged, requests, F.lit(0.0)), "request_id", "total_users", "avg_events_per_user")
    assert got == [(1, 1, 1.0), (2, 2, 1.5), (3, 0, None), (4, 0, None)]
