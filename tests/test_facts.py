"""Reports from the reduced log equal those from all events, and read the log once."""

from __future__ import annotations

import pytest

from eventlens import runs
from eventlens.operators import activity, facts, funnels, retention
from eventlens.plans import reports
from eventlens.sources import clean_events, read_event_log
from tests.conftest import assert_same_rows, data_dirs


@pytest.mark.parametrize("data_dir", data_dirs())
def test_reports_equal_those_over_all_events(spark, data_dir, tmp_path):
    clean = clean_events(read_event_log(spark, f"{data_dir}/event_log.parquet"))
    frames = reports.report_frames(reports.save_facts(spark, clean, str(tmp_path)))
    want = {
        "users_derived": activity.user_summary(clean),
        "dau": activity.daily_activity(clean),
        "events_summary": activity.event_type_summary(clean),
        "funnel": funnels.funnel(clean),
        "cohort_retention": retention.monthly_retention_matrix(retention.monthly_cohort_counts(clean)),
        "funnel_by_channel": funnels.funnel_by_channel(funnels.first_step_events(clean)),
    }
    for name, expected in want.items():
        assert frames[name].columns == expected.columns and frames[name].dtypes == expected.dtypes
        assert_same_rows(frames[name].collect(), expected.collect())
        assert "event_log" not in "".join(frames[name].inputFiles())


def test_no_events_give_empty_reports(spark, data_root):
    clean = clean_events(read_event_log(spark, f"{data_root}/sf0.001/event_log.parquet")).limit(0)
    assert all(df.count() == 0 for df in reports.report_frames(facts.event_facts(clean), ages=[0]).values())


@pytest.mark.parametrize("job", [runs.dashboard_requests_batch, runs.explorer_requests_batch, runs.monthly_kpis])
def test_requests_are_answered_from_stored_counts(spark, data_root, job):
    answers = job(spark, f"{data_root}/sf0.001")
    assert "event_log" not in "".join(answers.inputFiles())
