"""Keeping report tables current batch by batch, without rebuilding them from scratch.

* The per-user summary lies in buckets by user.  A run merges its per-user aggregates
  (smaller first_seen, larger last_seen, summed total_events) into the buckets that its
  users fall in and leaves the others alone.  Every bucket has two places: the merged rows
  overwrite the one not in use, and the commit makes it the valid one.  So no more than one
  old version is ever kept, and a run merged twice reads the same rows and writes the same.
* The daily active users table is partitioned by event_date; each run replaces only the
  dates its rows touch.  Users get numbers as they first appear, and every run stores a
  bitmap of their numbers for each of its days.  A day's users are the union of its bitmaps:
  one bit per user and day, exact, in a few files per run, and harmless to add twice.

Runs group consecutive load batches (``batches_per_run``); the final tables
equal one-shot computations over all rows.
"""

from __future__ import annotations

from itertools import islice

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators.activity import user_summary
from eventlens.plans.progress import (
    Progress,
    StepHook,
    commit_progress,
    committed_runs,
    last_progress,
    pending_batches,
    planned_runs,
    rows_of_run,
)

#: Buckets of a new per-user summary: each is merged by one task.
USER_BUCKETS = 32
#: Parts in which users are numbered side by side.
NUMBER_PARTS = 16

USER_SUMMARY_COLUMNS = ("user_id", "first_seen", "last_seen", "total_events")
_SUMMARY_SCHEMA = "user_id long, first_seen timestamp_ntz, last_seen timestamp_ntz, total_events long"


def merge_user_summaries(current: DataFrame, delta: DataFrame, also_by: tuple[str, ...] = ()) -> DataFrame:
    """Merge per-user aggregates: min of first_seen, max of last_seen, sum of total_events."""
    columns = [*also_by, *USER_SUMMARY_COLUMNS]
    return (
        current.select(*columns)
        .unionByName(delta.select(*columns))
        .groupBy(*also_by, "user_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("total_events").cast("long").alias("total_events"),
        )
    )


def _valid_buckets(spark: SparkSession, path: str, done: Progress) -> DataFrame:
    """The committed rows with their bucket; filters on it are answered by folders."""
    if not done.slots:
        return spark.createDataFrame([], f"{_SUMMARY_SCHEMA}, bucket int, slot int")
    stored = spark.read.schema(f"{_SUMMARY_SCHEMA}, bucket int, slot int").parquet(path)
    return stored.where(F.col("slot") == _slot_of(F.col("bucket"), done.slots))


def _slot_of(bucket: Column, slots: list[int]) -> Column:
    return F.get(F.array(*map(F.lit, slots)), bucket)


def read_user_summary(spark: SparkSession, path: str) -> DataFrame:
    """The committed version of the per-user summary table."""
    return _valid_buckets(spark, path, last_progress(spark, path)).select(*USER_SUMMARY_COLUMNS)


def upsert_user_summary(
    spark: SparkSession,
    clean: DataFrame,
    path: str,
    batches_per_run: int = 64,
    max_runs: int | None = None,
    on_step: StepHook | None = None,
    buckets: int = USER_BUCKETS,
) -> Progress:
    """Merge pending load batches of clean events into the per-user summary table.

    ``buckets`` counts for a new table only.  ``on_step(step, run_id)`` is called after a
    run's write ("written") and after its commit ("committed").
    """
    done = last_progress(spark, path)
    pending = pending_batches(clean, done.last_loaded_at)
    for run_id, run in islice(planned_runs(spark, path, done, pending, batches_per_run), max_runs):
        slots = done.slots or [0] * buckets
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(len(slots))).cast("int")
        delta = user_summary(rows_of_run(clean, done.last_loaded_at, run)).withColumn("bucket", bucket).persist(StorageLevel.MEMORY_AND_DISK)
        touched = [row[0] for row in delta.select("bucket").distinct().collect()]
        current = _valid_buckets(spark, path, done).where(F.col("bucket").isin(touched))
        slots = [1 - slot if number in touched else slot for number, slot in enumerate(slots)]
        (
            merge_user_summaries(current, delta, ("bucket",))
            .repartition("bucket")
            .withColumn("slot", _slot_of(F.col("bucket"), slots))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("bucket", "slot")
            .parquet(path)
        )
        delta.unpersist()
        if on_step:
            on_step("written", run_id)
        done = commit_progress(spark, path, run_id, run, slots=slots)
        if on_step:
            on_step("committed", run_id)
    return done


def _runs(spark: SparkSession, path: str, schema: str, runs: list[int]) -> DataFrame:
    """The rows that the given runs stored below ``path``."""
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/run={run}" for run in runs])


def _number_new_users(users: DataFrame, known: DataFrame) -> DataFrame:
    """The users not yet known, with a ``number`` that follows on those of their ``part``."""
    part = F.pmod(F.xxhash64("user_id"), F.lit(NUMBER_PARTS)).cast("int")
    fresh = users.where(F.col("user_id").isNotNull()).distinct().join(known, "user_id", "left_anti").withColumn("part", part)
    taken = known.groupBy("part").agg(F.count("*").alias("taken"))
    turn = F.row_number().over(Window.partitionBy("part").orderBy("user_id"))
    return fresh.withColumn("turn", turn).join(F.broadcast(taken), "part", "left").select(
        "user_id", "part", (F.col("turn") + F.coalesce("taken", F.lit(0))).alias("number")
    )


def upsert_daily_active_users(
    spark: SparkSession,
    clean: DataFrame,
    path: str,
    batches_per_run: int = 128,
    max_runs: int | None = None,
    on_step: StepHook | None = None,
) -> Progress:
    """Recount the users of the dates each run touches and replace only those partitions.

    The run's cost follows its own rows and the bitmaps of the days it touches, not the
    length of the history.  ``on_step`` is called as in ``upsert_user_summary``.
    """
    users_path, days_path = f"{path}/_users", f"{path}/_days"
    users_schema, days_schema = "user_id long, part int, number long", "day struct<date:date>, part int, bucket long, users binary"
    done = last_progress(spark, path)
    runs = committed_runs(spark, path)
    pending = pending_batches(clean, done.last_loaded_at)
    for run_id, run in islice(planned_runs(spark, path, done, pending, batches_per_run), max_runs):
        rows = rows_of_run(clean, done.last_loaded_at, run)
        visits = rows.select(F.struct(F.col("event_date").alias("date")).alias("day"), "user_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        known = _runs(spark, users_path, users_schema, runs)
        _number_new_users(visits.select("user_id"), known).write.mode("overwrite").parquet(f"{users_path}/run={run_id}")
        runs = [*runs, run_id]
        numbered = visits.join(_runs(spark, users_path, users_schema, runs), "user_id", "left")
        bitmaps = numbered.groupBy("day", "part", F.bitmap_bucket_number("number").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("users")
        )
        bitmaps.repartitionByRange("day", "part", "bucket").sortWithinPartitions("day").write.mode("overwrite").parquet(f"{days_path}/run={run_id}")
        visits.unpersist()

        touched = _runs(spark, days_path, days_schema, [run_id]).select("day").distinct()
        unions = _runs(spark, days_path, days_schema, runs).join(touched, "day", "left_semi").groupBy("day", "part", "bucket").agg(F.bitmap_or_agg("users").alias("users"))
        (
            unions.groupBy("day")
            .agg(F.sum(F.bitmap_count("users")).alias("active_users"))
            .select(F.col("day.date").alias("event_date"), "active_users")
            .repartition(spark.sparkContext.defaultParallelism, "event_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date")
            .parquet(path)
        )
        if on_step:
            on_step("written", run_id)
        done = commit_progress(spark, path, run_id, run)
        if on_step:
            on_step("committed", run_id)
    return done


def read_daily_active_users(spark: SparkSession, path: str) -> DataFrame:
    """The table maintained by ``upsert_daily_active_users``."""
    if last_progress(spark, path).run_id == 0:
        return spark.createDataFrame([], "event_date date, active_users long")
    return spark.read.schema("active_users long, event_date date").parquet(path).select("event_date", "active_users")
