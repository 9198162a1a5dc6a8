"""Tables kept current run by run: stopped and repeated runs, and what a run leaves alone."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from eventlens.operators import activity
from eventlens.plans import incremental, upserts
from eventlens.plans.progress import committed_runs, last_progress
from eventlens.sources import clean_events, read_event_log

TABLES = {
    "users": (upserts.upsert_user_summary, upserts.read_user_summary, activity.user_summary),
    "days": (upserts.upsert_daily_active_users, upserts.read_daily_active_users, activity.daily_active_users),
}


class Stopped(Exception):
    pass


def stop_at(stopped_step, stopped_run):
    def on_step(step, run_id):
        if (step, run_id) == (stopped_step, stopped_run):
            raise Stopped

    return on_step


@pytest.fixture(scope="module")
def clean(spark, data_root):
    return clean_events(read_event_log(spark, f"{data_root}/sf0.001/event_log.parquet")).cache()


def same(left, right):
    right = right.select(left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


@pytest.mark.parametrize("table", TABLES)
@pytest.mark.parametrize("step", ["written", "committed"])
def test_stopped_runs_change_nothing(spark, clean, tmp_path, table, step):
    upsert, read, whole = TABLES[table]
    path = str(tmp_path / table)
    with pytest.raises(Stopped):
        upsert(spark, clean, path, 150, on_step=stop_at(step, 2))
    if step == "written":
        committed = clean.where(F.col("loaded_at") <= F.lit(last_progress(spark, path).last_loaded_at))
        assert committed_runs(spark, path) == [1]
        if table == "users":  # Rows of an uncommitted run are not to be seen.
            assert same(read(spark, path), whole(committed))
    for _ in range(2):  # The second call finds nothing new.
        done = upsert(spark, clean, path, 400)
        assert same(read(spark, path), whole(clean))
    assert committed_runs(spark, path) == list(range(1, done.run_id + 1))


def file_times(path):
    return {name: os.stat(name).st_mtime_ns for name in glob.glob(f"{path}/*=*/**/*.parquet", recursive=True)}


def events(spark, rows):
    """Clean events made up for the test: (user, day, load day), all in May 2024."""
    day = lambda n: dt.datetime(2024, 5, n)
    full = [(user, "login", day(n), day(n).date(), None, day(load)) for user, n, load in rows]
    return spark.createDataFrame(full, "user_id long, event_type string, timestamp timestamp_ntz, event_date date, channel string, loaded_at timestamp_ntz")


def test_a_run_rewrites_only_what_it_touches(spark, tmp_path):
    first = [(user, day, 10) for user in range(200) for day in (1, 2, 3)]
    later = [(5, 3, 11), (5, 4, 11), (None, 4, 11), (1000, 4, 11)]
    for table, (upsert, read, whole) in TABLES.items():
        path = str(tmp_path / table)
        upsert(spark, events(spark, first), path)
        before = file_times(path)
        upsert(spark, events(spark, first + later), path)
        assert same(read(spark, path), whole(events(spark, first + later)))
        after = file_times(path)
        if table == "days":
            changed = {name.split("event_date=")[1][:10] for name, _ in before.items() ^ after.items()}
            assert changed == {"2024-05-03", "2024-05-04"}
        else:
            assert before.items() <= after.items() and len({name.split("bucket=")[1].split("/")[0] for name in after.keys() - before.keys()}) <= 2
            third = later + [(5, 5, 12)]
            upsert(spark, events(spark, first + third), path)
            places = {os.path.dirname(name) for name in file_times(path)}
            assert max(sum(f"bucket={b}/" in place for place in places) for b in range(upserts.USER_BUCKETS)) == 2
            assert same(read(spark, path), whole(events(spark, first + third)))


def test_a_stopped_staging_run_leaves_no_rows_behind(spark, clean, tmp_path):
    path = str(tmp_path / "staging")
    with pytest.raises(Stopped):
        incremental.incremental_stage(spark, clean, path, 150, on_step=stop_at("written", 1))
    incremental.incremental_stage(spark, clean, path, 40)
    stored = spark.read.parquet(path)
    assert {row[0] for row in stored.select("run_id").distinct().collect()} <= set(committed_runs(spark, path))
    assert stored.count() == incremental.read_staging(spark, path).count()
    batches = spark.read.parquet(f"{path}/_progress").select("loaded_at")
    assert same(batches, clean.select("loaded_at").distinct())
