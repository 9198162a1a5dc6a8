"""A durable log of runs for jobs that consume load batches in order.

Two logs lie beside a table's rows, in folders that Spark's readers skip.  ``_planned``
gets a row with a run's number and last batch *before* the run writes anything;
``_progress`` gets a row for every batch of a run *after* all of its output is written, and
readers see only what is committed there.  A run that stops part-way is planned but not
committed.  The next call does it first, under its old number and with the same batches,
whatever the run size is by then: it writes to the same places in overwrite mode, so
nothing of the stopped attempt is left, and no table has to be scanned for a free number.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "run_id long, loaded_at timestamp_ntz, mark date, slots array<int>"
_ARROW_SCHEMA = pa.schema({"run_id": pa.int64(), "loaded_at": pa.timestamp("us"), "mark": pa.date32(), "slots": pa.list_(pa.int32())})

StepHook = Callable[[str, int], None]


@dataclass(frozen=True)
class Progress:
    """The last committed run and batch, with what a job needs to go on from there.

    ``mark`` is the latest staged date; ``slots`` tells which copy of each bucket is valid.
    """

    run_id: int = 0
    last_loaded_at: dt.datetime | None = None
    mark: dt.date | None = None
    slots: list[int] | None = None


def _log(spark: SparkSession, table_path: str, name: str) -> DataFrame | None:
    path = f"{table_path.rstrip('/')}/{name}"
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return spark.read.schema(LOG_SCHEMA).parquet(path) if fs.exists(hadoop_path) else None


def _last(spark: SparkSession, table_path: str, name: str) -> Progress:
    log = _log(spark, table_path, name)
    row = log.orderBy(F.desc("run_id"), F.desc("loaded_at")).first() if log is not None else None
    return Progress(*row) if row else Progress()


def _append(spark: SparkSession, table_path: str, name: str, rows: list[tuple]) -> None:
    # An Arrow table needs no Python worker, which would take longer than the write itself.
    table = pa.Table.from_pylist([dict(zip(_ARROW_SCHEMA.names, row)) for row in rows], _ARROW_SCHEMA)
    spark.createDataFrame(table).coalesce(1).write.mode("append").parquet(f"{table_path.rstrip('/')}/{name}")


def last_progress(spark: SparkSession, table_path: str) -> Progress:
    """The last committed run, or run 0 with nothing loaded."""
    return _last(spark, table_path, "_progress")


def committed_runs(spark: SparkSession, table_path: str) -> list[int]:
    """Ids of all committed runs, ascending."""
    log = _log(spark, table_path, "_progress")
    return [] if log is None else [row[0] for row in log.select("run_id").distinct().orderBy("run_id").collect()]


def commit_progress(spark: SparkSession, table_path: str, run_id: int, batches: list, marks: list | None = None, slots: list[int] | None = None) -> Progress:
    """Record all batches of a run as done, at once; ``marks`` are the latest staged dates after each."""
    marks = marks or [None] * len(batches)
    _append(spark, table_path, "_progress", [(run_id, batch, mark, slots) for batch, mark in zip(batches, marks)])
    return Progress(run_id, batches[-1], marks[-1], slots)


def planned_runs(spark: SparkSession, table_path: str, done: Progress, batches: list[dt.datetime], batches_per_run: int) -> Iterator[tuple[int, list[dt.datetime]]]:
    """Runs over the load batches after ``done``: (run_id, batches), each recorded before it is handed out.

    A run that an earlier call planned and did not commit comes first and as it was.
    """
    planned = _last(spark, table_path, "_planned")
    if planned.run_id > done.run_id:
        yield planned.run_id, [batch for batch in batches if batch <= planned.last_loaded_at]
        batches = [batch for batch in batches if batch > planned.last_loaded_at]
    for number, start in enumerate(range(0, len(batches), batches_per_run), max(planned.run_id, done.run_id) + 1):
        run = batches[start : start + batches_per_run]
        _append(spark, table_path, "_planned", [(number, run[-1], None, None)])
        yield number, run


def pending_batches(raw: DataFrame, after: dt.datetime | None) -> list[dt.datetime]:
    """Load batch times after the last processed one, ascending.

    One value per load batch (a daily load gives one per day), so the list is
    metadata, not data; it is small enough to plan runs on the driver.
    """
    batches = raw.select("loaded_at").distinct()
    if after is not None:
        batches = batches.where(F.col("loaded_at") > F.lit(after.isoformat(sep=" ")).cast("timestamp_ntz"))
    return [row[0] for row in batches.orderBy("loaded_at").collect()]


def rows_of_run(raw: DataFrame, after: dt.datetime | None, run: list[dt.datetime]) -> DataFrame:
    """Rows of the load batches in one run: after the previous run, up to the run's last batch."""
    upper = F.col("loaded_at") <= F.lit(run[-1].isoformat(sep=" ")).cast("timestamp_ntz")
    if after is None:
        return raw.where(upper)
    lower = F.col("loaded_at") > F.lit(after.isoformat(sep=" ")).cast("timestamp_ntz")
    return raw.where(lower & upper)
