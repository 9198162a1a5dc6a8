"""Jobs without a single SQL answer: estimates, storage order, checks on bad data, written files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventlens import runs
from eventlens.operators import activity, quality
from eventlens.plans import reports
from eventlens.sources import clean_events, read_event_log


def _close(estimate, exact):
    return abs(estimate - exact) <= (5 if exact < 100 else 0.05 * exact)


def test_approximate_daily_users_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    clean = clean_events(read_event_log(spark, f"{data_dir}/event_log.parquet"))
    exact = {r["event_date"]: r["active_users"] for r in activity.daily_activity(clean).collect()}
    estimate = {r["event_date"]: r["active_users_estimate"] for r in runs.approx_daily_active_users(spark, data_dir).collect()}
    assert set(estimate) == set(exact)
    assert all(_close(estimate[d], exact[d]) for d in exact)


def test_approximate_reach_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    exact = {r["event_type"]: r for r in runs.event_type_summary(spark, data_dir).collect()}
    got = {r["event_type"]: r for r in runs.approx_event_type_reach(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for kind, row in got.items():
        assert row["total_events"] == exact[kind]["total_events"]
        assert _close(row["unique_users_estimate"], exact[kind]["unique_users"])


def test_sorted_events_storage_order(spark, data_root):
    out = runs.sorted_events(spark, f"{data_root}/sf0.001").collect()
    keys = [(r["user_id"] is None, r["user_id"] or 0, r["timestamp"] is None, r["timestamp"] or 0) for r in out]
    keys = [(a, b, c, d.timestamp() if d else 0) for a, b, c, d in keys]
    assert keys == sorted(keys)
    assert len(out) == runs.stage_events(spark, f"{data_root}/sf0.001").count()


def test_checks_fail_on_bad_data(spark):
    rates = spark.createDataFrame([(-0.1,), (0.0,), (1.0,), (1.1,), (None,)], "retention_rate double")
    assert sorted(r[0] for r in quality.check_accepted_range(rates, "retention_rate", 0.0, 1.0).collect()) == [-0.1, 1.1]
    staged = spark.createDataFrame(
        [(1, "signup", None), (None, "login", None), (2, None, None)],
        "user_id long, event_type string, event_date date",
    )
    values = {r[0]: r[1] for r in quality.check_accepted_values(staged, "event_type", ["signup", "other"]).collect()}
    assert values == {"login": 1}
    nulls = {r["column_name"]: r["failures"] for r in quality.not_null_counts(staged).collect()}
    assert nulls == {"user_id": 1, "event_type": 1, "event_date": 3}
    cohort = spark.createDataFrame([(None, 0, 1, 1, 1.5)], "cohort_date date, days_since_signup long, users long, "
                                   "cohort_size long, retention_rate double")
    report = {(r[0], r[1], r[2]): (r[3], r[4]) for r in quality.quality_report(staged, cohort).collect()}
    assert len(report) == 8
    assert report[("stg_events", "event_type", "accepted_values")] == (1, False)
    assert report[("fct_cohort", "retention_rate", "accepted_range")] == (1, False)
    assert report[("fct_cohort", "cohort_date", "not_null")] == (1, False)
    assert report[("fct_cohort", "days_since_signup", "not_null")] == (0, True)


def test_report_files_round_trip(spark, data_root, tmp_path):
    clean = clean_events(read_event_log(spark, f"{data_root}/sf0.01/event_log.parquet"))
    frames = reports.report_frames(reports.save_facts(spark, clean, str(tmp_path)))
    paths = reports.export_reports(frames, str(tmp_path))
    for file_name, path in paths.items():
        report = reports._export_frame(file_name.removesuffix(".csv"), frames[file_name.removesuffix(".csv")])
        header = reports.REPORT_FILES[file_name][0] or report.columns
        want = report.select(*[F.col(f"`{name}`").cast("string") for name in header])
        back = spark.read.options(**reports.CSV_OPTIONS, multiLine=True).csv(path)
        assert back.columns == list(header)
        assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


@pytest.mark.parametrize("after_stop", [40, 200])
def test_restart_with_another_run_size_stages_nothing_twice(spark, data_root, tmp_path, after_stop):
    from eventlens.plans import incremental

    clean = clean_events(read_event_log(spark, f"{data_root}/sf0.001/event_log.parquet"))
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    incremental.incremental_stage(spark, clean, whole, batches_per_run=150)

    def stop(step, run_id):
        if step == "written":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        incremental.incremental_stage(spark, clean, stopped, batches_per_run=150, on_step=stop)
    incremental.incremental_stage(spark, clean, stopped, batches_per_run=after_stop)
    first, second = (incremental.read_staging(spark, path) for path in (whole, stopped))
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0


def test_year_one_is_not_the_undated_row(spark, tmp_path):
    from eventlens.plans import upserts

    rows = [(1, "login", "0001-01-01"), (2, "login", None), (3, "login", None), (4, "login", "2024-01-01\n")]
    raw = spark.createDataFrame(rows, "user_id long, event_type string, timestamp string")
    raw = raw.withColumn("channel", F.lit(None).cast("string")).withColumn("loaded_at", F.lit("2024-01-02").cast("timestamp_ntz"))
    clean = clean_events(raw)
    assert clean.where("user_id = 4 AND event_date IS NOT NULL").count() == 0
    path = str(tmp_path / "dau")
    upserts.upsert_daily_active_users(spark, clean, path)
    want = {(str(r[0]), r[1]) for r in clean.groupBy("event_date").agg(F.countDistinct("user_id")).collect()}
    assert {(str(r[0]), r[1]) for r in upserts.read_daily_active_users(spark, path).collect()} == want


def test_date_slice_of_staging_prunes_partitions(spark, data_root, tmp_path):
    from eventlens.operators import filters
    from eventlens.plans import marts

    clean = clean_events(read_event_log(spark, f"{data_root}/sf0.001/event_log.parquet"))
    marts.full_refresh(spark, clean, str(tmp_path / "stg_events"))
    staged = marts.read_staging(spark, str(tmp_path / "stg_events"))
    sliced = filters.events_between(staged, "2024-03-01", "2024-03-31")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    expected = filters.events_between(filters.stage_events(clean), "2024-03-01", "2024-03-31")
    assert sliced.exceptAll(expected).count() == 0 and expected.exceptAll(sliced).count() == 0


def test_reading_incremental_staging_leaves_shared_schemas_alone(spark, data_root, tmp_path):
    from eventlens.plans import incremental
    from eventlens.schema import STAGED_EVENT_SCHEMA

    names = list(STAGED_EVENT_SCHEMA.names)
    clean = clean_events(read_event_log(spark, f"{data_root}/sf0.001/event_log.parquet"))
    path = str(tmp_path / "stg_incremental")
    incremental.incremental_stage(spark, clean, path)
    for _ in range(2):
        assert incremental.read_staging(spark, path).columns == names
    assert STAGED_EVENT_SCHEMA.names == names


@pytest.mark.parametrize("name", ["incremental_stage_replay", "stage_gap_report", "incremental_stage_restart"])
def test_incremental_runs_do_not_parse_all_times_again(spark, data_root, monkeypatch, name):
    from eventlens import runs
    from eventlens.plans import incremental

    class Reached(Exception):
        pass

    def stage(spark, clean, *args, **options):
        raise Reached(clean._jdf.queryExecution().optimizedPlan().toString())

    monkeypatch.setattr(incremental, "incremental_stage", stage)
    with pytest.raises(Reached) as plan:
        getattr(runs, name)(spark, f"{data_root}/sf0.001")
    assert "Filter" not in str(plan.value)


def test_repeated_events_are_shuffled_once(spark, data_root):
    plan = runs.duplicate_event_report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
