"""Streams over files that arrive one after another."""

from __future__ import annotations

import datetime as dt
import os

from eventlens.schema import RAW_EVENT_SCHEMA
from eventlens.streaming import csv_files, events, sinks


def land(spark, folder, batches, schema):
    """One file per batch, oldest first."""
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/b={n}")
        for name in os.listdir(f"{folder}/b={n}"):
            os.utime(f"{folder}/b={n}/{name}", (1_700_000_000 + n,) * 2)
    return f"{folder}/b=*/*.parquet"


def event(user, day, kind="login"):
    row = {"user_id": user, "event_type": kind, "timestamp": day, "channel": None, "loaded_at": dt.datetime(2024, 2, 1)}
    return tuple(row[name] for name in RAW_EVENT_SCHEMA.names)


# Events made up for the test: a late row moves user 1, and unknown users and undated rows occur.
BATCHES = [
    [event(1, "2024-01-05"), event(1, "2024-01-05"), event(2, "2024-01-05"), event(None, "2024-01-06")],
    [event(1, "2024-01-07"), event(2, None), event(2, "2024-01-05")],
    [event(1, "2024-01-04"), event(None, "2024-01-05")],
]


def test_late_rows_restate_cohorts_without_state_in_memory(spark, tmp_path):
    files, out = land(spark, f"{tmp_path}/in", BATCHES, RAW_EVENT_SCHEMA), f"{tmp_path}/counts"
    stream = events.cohort_days_stream(events.read_raw_stream(spark, files, files_per_trigger=1))
    events.run_to_end(stream, events.keep_cohort_counts(out), f"{tmp_path}/checkpoint")
    got = {tuple(r) for r in sinks.read_version(spark, out, events.COHORT_COUNTS_SCHEMA).collect()}
    assert got == {(dt.date(2024, 1, 4), 0, 1), (dt.date(2024, 1, 4), 1, 1), (dt.date(2024, 1, 4), 3, 1), (dt.date(2024, 1, 5), 0, 1)}
    assert not os.path.exists(f"{tmp_path}/checkpoint/state")


def test_daily_funnel_counts_users_once_without_state_in_memory(spark, tmp_path):
    files, out = land(spark, f"{tmp_path}/in", BATCHES, RAW_EVENT_SCHEMA), f"{tmp_path}/funnel"
    stream = events.daily_funnel_stream(events.read_raw_stream(spark, files, files_per_trigger=1))
    events.run_to_end(stream, events.count_daily_users(out, "users", by=["event_type"]), f"{tmp_path}/checkpoint")
    got = {(r.event_date and r.event_date.day, r.users) for r in sinks.read_version(spark, out, events.FUNNEL_SCHEMA).collect()}
    assert got == {(4, 1), (5, 2), (6, 0), (7, 1), (None, 1)}
    assert not os.path.exists(f"{tmp_path}/checkpoint/state")


def test_a_micro_batch_writes_only_the_days_that_are_new(spark, tmp_path):
    files, out = land(spark, f"{tmp_path}/in", BATCHES, RAW_EVENT_SCHEMA), f"{tmp_path}/funnel"
    stream = events.daily_funnel_stream(events.read_raw_stream(spark, files, files_per_trigger=1))
    events.run_to_end(stream, events.count_daily_users(out, "users", by=["event_type"]), f"{tmp_path}/checkpoint")
    assert [spark.read.parquet(f"{out}_days/v={n}").count() for n in range(3)] == [3, 2, 2]


def test_many_small_csv_files_share_a_batch(spark, tmp_path):
    exports = [[(f"{n}.csv", 1, "user_id,event_type,timestamp"), (f"{n}.csv", 2, f"{n},login,2024-01-01")] for n in range(6)]
    files = land(spark, f"{tmp_path}/in", exports, "file_name string, line_no long, line string")
    write = csv_files.ingest_batches(f"{tmp_path}/processed", f"{tmp_path}/rejects")
    events.run_to_end(csv_files.read_csv_file_stream(spark, files), write, f"{tmp_path}/checkpoint")
    assert sorted(r.user_id for r in csv_files.read_ingested(spark, f"{tmp_path}/processed").collect()) == list(range(6))
    assert len([name for name in os.listdir(f"{tmp_path}/processed") if name.startswith("batch=")]) == 1
