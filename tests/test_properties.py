"""Properties: results do not depend on partitioning; the time parser follows its rules;
request KPIs equal direct filtering of random rows."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventlens.functions import parse_event_time
from eventlens.operators import activity, attribution, filters, funnels, retention
from eventlens.plans import kpis
from eventlens.schema import CLEAN_EVENT_SCHEMA
from eventlens.sources import clean_events, read_event_log
from tests.conftest import assert_same_rows
from tests.test_csv import read_time


def test_repartitioning_never_changes_results(spark, data_root):
    clean = clean_events(read_event_log(spark, f"{data_root}/odd/event_log.parquet"))
    shuffled = clean.repartition(7, "channel").sortWithinPartitions(F.rand(3))
    for build in (
        activity.user_summary,
        activity.daily_activity,
        funnels.first_step_events,
        lambda c: funnels.funnel_by_channel(funnels.first_step_events(c)),
        lambda c: retention.daily_retention(retention.daily_cohort_counts(filters.stage_events(c))),
        lambda c: retention.monthly_retention_matrix(retention.monthly_cohort_counts(c)),
    ):
        assert_same_rows([tuple(r) for r in build(shuffled).collect()], [tuple(r) for r in build(clean).collect()])


def _time_text():
    digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
    part = st.one_of(digits, st.sampled_from(["2024", "02", "29", "30", "31", "00", "23", "59", "60", "24"]))
    sep = st.sampled_from(["-", " ", "T", ":", ".", "/", ""])
    pieces = st.lists(st.tuples(part, sep), min_size=1, max_size=8)
    return pieces.map(lambda ps: "".join(a + b for a, b in ps))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(_time_text(), st.datetimes(min_value=dt.datetime(1900, 1, 1)).map(str)), min_size=1,
                max_size=40))
def test_time_parser_matches_rules(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_event_time(F.col("t"))).collect()]
    assert got == [read_time(t) for t in texts]


_DAY0 = dt.date(2024, 1, 1)


@st.composite
def _events_and_requests(draw):
    """Small made-up event rows over ten days, with midnight rows, undated rows and NULL keys."""
    row = st.tuples(
        st.one_of(st.none(), st.integers(1, 6)),
        st.sampled_from([None, "signup", "create_project", "login"]),
        st.one_of(st.none(), st.tuples(st.integers(0, 9), st.sampled_from([0, 0, 1, 3600, 86399]))),
        st.sampled_from([None, "organic", "paid_ads", "referral"]),
    )
    events = []
    for user, kind, when, channel in draw(st.lists(row, min_size=0, max_size=40)):
        ts = None if when is None else dt.datetime.combine(_DAY0, dt.time()) + dt.timedelta(days=when[0], seconds=when[1])
        events.append((user, kind, ts, None if ts is None else ts.date(), channel, None))
    bound = st.one_of(st.none(), st.integers(-1, 10).map(lambda d: _DAY0 + dt.timedelta(days=d)))
    choice = st.sampled_from(["All", "organic", "paid_ads", "referral"])
    requests = [(i, c, s, e) for i, (c, s, e) in enumerate(draw(st.lists(st.tuples(choice, bound, bound), max_size=8)))]
    return events, requests


def _explorer_brute_force(events, request):
    """Direct filtering of the rows for one request, as the explorer does it."""
    _, choice, start, end = request
    kept = []
    for user, kind, ts, _day, channel, _ in events:
        if user is None or (choice != "All" and channel != choice):
            continue
        if start is not None and end is not None:
            if ts is None or not (dt.datetime.combine(start, dt.time()) <= ts <= dt.datetime.combine(end, dt.time())):
                continue
        kept.append((user, kind))
    users = {u for u, _ in kept}
    typed = sum(1 for _, k in kept if k is not None)
    signups = {u for u, k in kept if k == "signup"}
    creates = {u for u, k in kept if k == "create_project"}
    mean = round(typed / len(users), 2) if users else None
    return len(users), mean, (len(creates) / len(signups) if signups else 0.0)


@settings(max_examples=25, deadline=None)
@given(_events_and_requests())
def test_explorer_request_kpis_match_brute_force(spark, case):
    events, requests = case
    clean = spark.createDataFrame(events, CLEAN_EVENT_SCHEMA)
    reqs = spark.createDataFrame(requests, "request_id long, choice string, start_date date, end_date date")
    got = {r["request_id"]: (r["users"], r["avg_events_per_user"], r["activation_rate"])
           for r in kpis.explorer_request_kpis(clean, reqs).collect()}
    for request in requests:
        users, mean, activation = _explorer_brute_force(events, request)
        assert got[request[0]][0] == users
        assert got[request[0]][1] == (None if mean is None else pytest.approx(mean))
        assert got[request[0]][2] == pytest.approx(activation)


@settings(max_examples=25, deadline=None)
@given(_events_and_requests())
def test_dashboard_request_kpis_match_brute_force(spark, case):
    events, requests = case
    staged = filters.stage_events(spark.createDataFrame(events, CLEAN_EVENT_SCHEMA))
    reqs = spark.createDataFrame([(i, s, e) for i, _, s, e in requests], "request_id long, start_date date, end_date date")
    got = {r["request_id"]: (r["total_users"], r["avg_events_per_user"])
           for r in kpis.dashboard_request_kpis(staged, reqs, F.lit(0.0)).collect()}
    for rid, _, start, end in requests:
        per_user = {}
        for user, _, _, day, _, _ in events:
            if user is not None and day is not None and start is not None and end is not None and start <= day <= end:
                per_user[user] = per_user.get(user, 0) + 1
        mean = round(sum(per_user.values()) / len(per_user), 2) if per_user else None
        assert got[rid][0] == len(per_user)
        assert got[rid][1] == (None if mean is None else pytest.approx(mean))


@settings(max_examples=20, deadline=None)
@given(_events_and_requests())
def test_rolling_active_users_match_brute_force(spark, case):
    events, _ = case
    clean = spark.createDataFrame(events, CLEAN_EVENT_SCHEMA)
    got = [tuple(r) for r in attribution.rolling_active_users(clean).orderBy("event_date").collect()]
    pairs = {(u, d) for u, _, _, d, _, _ in events if u is not None and d is not None}
    want = []
    if pairs:
        lo, hi = min(d for _, d in pairs), max(d for _, d in pairs)
        for k in range((hi - lo).days + 1):
            day = lo + dt.timedelta(days=k)
            want.append((day, *[len({u for u, d in pairs if 0 <= (day - d).days < n}) for n in (1, 7, 28)]))
    assert got == want
