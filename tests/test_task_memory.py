"""Work per task stays bounded when the log grows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventlens.operators import lifecycle, retention
from eventlens.plans import marts


@pytest.fixture
def clean(spark):
    day = F.lit(dt.date(2024, 1, 5))
    return spark.range(5000).select(
        (F.col("id") % 7).alias("user_id"), F.lit("login").alias("event_type"), day.cast("timestamp_ntz").alias("timestamp"),
        day.alias("event_date"), F.lit(None).cast("string").alias("channel"), F.lit(dt.datetime(2024, 1, 6)).alias("loaded_at"),
    )


def test_staging_files_hold_a_bounded_number_of_rows(spark, clean, tmp_path, monkeypatch):
    monkeypatch.setattr(marts, "ROWS_PER_FILE", 1000, raising=False)
    staged = marts.full_refresh(spark, clean, f"{tmp_path}/stg_events")
    sizes = [r["count"] for r in staged.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 1000


@pytest.mark.parametrize("report", ["first_seen", "early_actions"])
def test_events_meet_their_users_without_a_sort(spark, clean, tmp_path, capsys, report):
    make = {"first_seen": retention.first_seen, "early_actions": retention.user_cohorts}[report]
    use = {"first_seen": retention.events_with_first_seen, "early_actions": lifecycle.early_action_retention}[report]
    make(clean).write.parquet(f"{tmp_path}/users")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        use(clean, spark.read.parquet(f"{tmp_path}/users")).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
