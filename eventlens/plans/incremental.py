"""Incremental staging: after each load batch, append only dates after the latest staged date.

The policy is a strict ``>`` on the date against the high-water mark (the
largest staged date).  Rows dated on or before it, and undated rows, are
skipped for good until a full refresh; while nothing dated is staged yet, a
batch is appended whole.  Repeats are appended as they come.

Several load batches can be staged in one run with exactly the per-batch
result: each batch's own high-water mark is the running maximum of the latest
dates of the batches before it.  One aggregation finds every pending batch's
latest date (one row per load batch), the marks are derived from that short
list, and each run broadcasts its batches' marks (bounded by
``batches_per_run``) to a single pass over its rows.

The table is partitioned by (event_date, run_id).  A run is planned, writes its own
partitions in dynamic-overwrite mode and then commits its batches (see ``progress``).  An
interrupted run is repeated as it was planned, so it overwrites the partitions it had
left, and readers see only committed runs.
"""

from __future__ import annotations

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.filters import stage_events
from eventlens.plans.progress import Progress, StepHook, commit_progress, committed_runs, last_progress, planned_runs, rows_of_run
from eventlens.schema import STAGED_EVENT_SCHEMA


def batch_marks(clean: DataFrame, after, mark_in) -> list[tuple]:
    """Per pending load batch, ascending: (loaded_at, high-water mark before it, its own max date).

    One aggregation gives every pending batch's latest date (one row per load
    batch); the marks are their running maximum, seeded with the table's
    current mark, so no run needs a second pass over its rows.
    """
    pending = clean
    if after is not None:
        pending = clean.where(F.col("loaded_at") > F.lit(after.isoformat(sep=" ")).cast("timestamp_ntz"))
    rows = pending.groupBy("loaded_at").agg(F.max("event_date").alias("batch_max")).orderBy("loaded_at").collect()
    marks, mark = [], mark_in
    for loaded_at, batch_max in rows:
        marks.append((loaded_at, mark, batch_max))
        if batch_max is not None and (mark is None or batch_max > mark):
            mark = batch_max
    return marks


def stage_run(clean_rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Rows of one run that the policy appends, with a hash that spreads equal ones over tasks.

    ``marks`` holds (loaded_at, mark) for the run's batches; it is broadcast,
    its size bounded by the run length.
    """
    hashed = clean_rows.withColumn("row_hash", F.xxhash64(*clean_rows.columns))
    staged = stage_events(hashed, carry=("loaded_at", "row_hash"))
    kept = staged.join(F.broadcast(marks), "loaded_at", "inner").where(
        F.col("mark").isNull() | (F.col("event_date") > F.col("mark"))
    )
    return kept.select("user_id", "event_type", "event_date", "row_hash")


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Committed rows of an incrementally staged table (empty when nothing is committed)."""
    runs = committed_runs(spark, path)
    schema = T.StructType([*STAGED_EVENT_SCHEMA.fields, T.StructField("run_id", T.LongType())])
    if not runs:
        return spark.createDataFrame([], schema).select(*STAGED_EVENT_SCHEMA.names)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .where(F.col("run_id").isin(runs))
        .select(*STAGED_EVENT_SCHEMA.names)
    )


def incremental_stage(
    spark: SparkSession,
    clean: DataFrame,
    path: str,
    batches_per_run: int = 64,
    max_runs: int | None = None,
    on_step: StepHook | None = None,
) -> Progress:
    """Stage pending load batches of ``clean`` into the table at ``path``; returns the last progress.

    ``max_runs`` stops after that many runs (the next call resumes), and
    ``on_step(step, run_id)`` is called after a run's write ("written") and
    after its commit ("committed"), which lets a caller stop a job part-way.
    """
    done = last_progress(spark, path)
    pending = {batch[0]: batch for batch in batch_marks(clean, done.last_loaded_at, done.mark)}
    for run_id, run in islice(planned_runs(spark, path, done, list(pending), batches_per_run), max_runs):
        marks = spark.createDataFrame([pending[batch][:2] for batch in run], "loaded_at timestamp_ntz, mark date")
        kept = stage_run(rows_of_run(clean, done.last_loaded_at, run), marks)
        (
            kept.withColumn("run_id", F.lit(run_id).cast("long"))
            .repartitionByRange("event_date", "user_id", "event_type", "row_hash")
            .drop("row_hash")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("event_date", "run_id")
            .parquet(path)
        )
        if on_step:
            on_step("written", run_id)
        latest = [max((date for date in pending[batch][1:] if date is not None), default=None) for batch in run]
        done = commit_progress(spark, path, run_id, run, latest)
        if on_step:
            on_step("committed", run_id)
    return done


# Reference statement for DuckDB over the view ``clean``: each batch's high-water
# mark is the running maximum of earlier batches' dates.
INCREMENTAL_STAGE_REPLAY_SQL = """
WITH s AS (
  SELECT user_id,
         CASE WHEN event_type IN ('signup', 'create_project') THEN event_type ELSE 'other' END AS event_type,
         event_date, loaded_at
  FROM clean),
b AS (SELECT loaded_at, max(event_date) AS batch_max FROM s GROUP BY loaded_at),
m AS (SELECT loaded_at,
             max(batch_max) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
      FROM b)
SELECT event_date, event_type, count(*) AS staged_rows
FROM s JOIN m USING (loaded_at)
WHERE m.mark IS NULL OR s.event_date > m.mark
GROUP BY 1, 2
"""

STAGE_GAP_REPORT_SQL = f"""
WITH full_rows AS (SELECT event_date, count(*) AS n FROM staged WHERE event_date IS NOT NULL GROUP BY 1),
inc AS (SELECT event_date, sum(staged_rows) AS n FROM ({INCREMENTAL_STAGE_REPLAY_SQL}) GROUP BY 1)
SELECT f.event_date, f.n AS full_rows, coalesce(i.n, 0)::BIGINT AS incremental_rows,
       (f.n - coalesce(i.n, 0))::BIGINT AS missing_rows
FROM full_rows f LEFT JOIN inc i USING (event_date)
"""
