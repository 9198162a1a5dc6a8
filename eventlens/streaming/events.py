"""Streaming reports over the raw event table read as a stream of load batches.

Each load batch lands as its own file; the stream takes files oldest first.
No watermark is set: the reports accept late rows of any age.  Distinct counts
are exact: users' days so far are kept in a versioned table beside the
report, a micro-batch is reduced to distinct days before it meets that table,
and only days that are new change the report.  Memory therefore does not grow
with the users seen.  Results are written through the versioned sink after
every micro-batch, and the checkpoint lets a stopped job resume from its last
committed batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators.filters import stage_events
from eventlens.operators.retention import daily_retention
from eventlens.schema import RAW_EVENT_SCHEMA
from eventlens.sources import clean_events
from eventlens.streaming import sinks

BatchWriter = Callable[[DataFrame, int], None]

DAU_SCHEMA = T.StructType([T.StructField("event_date", T.DateType()), T.StructField("active_users", T.LongType())])
FUNNEL_SCHEMA = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("users", T.LongType()),
    ]
)
TYPE_TOTALS_SCHEMA = T.StructType(
    [T.StructField("event_type", T.StringType()), T.StructField("total_events", T.LongType())]
)
TYPE_REACH_SCHEMA = T.StructType(
    [T.StructField("event_type", T.StringType()), T.StructField("unique_users", T.LongType())]
)
COHORT_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("cohort_date", T.DateType()),
        T.StructField("days_since_signup", T.LongType()),
        T.StructField("users", T.LongType()),
    ]
)


def read_raw_stream(spark: SparkSession, files: str, files_per_trigger: int = 8) -> DataFrame:
    """Raw event files (a path or glob) as a stream, oldest files first."""
    return (
        spark.readStream.schema(RAW_EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(files)
    )


def run_to_end(stream: DataFrame, write: BatchWriter, checkpoint: str, mode: str = "update") -> None:
    """Process everything available, micro-batch by micro-batch, then stop."""
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Stands for a missing date among days since 1970; no date is that early.
_UNDATED = -(2**31)


def _day(date: str = "event_date") -> Column:
    return F.coalesce(F.unix_date(date), F.lit(_UNDATED)).cast("long").alias("day")


def _date(day: Column) -> Column:
    return F.when(day != _UNDATED, F.date_from_unix_date(day.cast("int")))


def daily_active_users_stream(raw: DataFrame) -> DataFrame:
    """(user_id, day) of every dated row."""
    return clean_events(raw).where(F.col("event_date").isNotNull()).select("user_id", _day())


def daily_funnel_stream(raw: DataFrame) -> DataFrame:
    """(event_type, user_id, day) of every row by its staged type, undated ones included."""
    return stage_events(clean_events(raw)).select("event_type", "user_id", _day())


def count_daily_users(path: str, users: str, by: Sequence[str] = ()) -> BatchWriter:
    """foreachBatch writer that keeps distinct users per day, and per value of ``by``, in column ``users``.

    A group that only has rows of unknown users has 0.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        new = sinks.add_distinct(batch.select(*by, "user_id", "day"), batch_id, f"{path}_days")
        changes = new.select(_date(F.col("day")).alias("event_date"), *by, F.col("user_id").isNotNull().cast("long").alias(users))
        sinks.add_counts(changes, batch_id, path, ["event_date", *by], users, keep_zeros=True)

    return write


def type_totals_stream(raw: DataFrame) -> DataFrame:
    """Per cleaned type: rows so far."""
    return (
        clean_events(raw)
        .where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("total_events"))
    )


def type_users_stream(raw: DataFrame) -> DataFrame:
    """(event_type, user_id) of every row with a type."""
    return clean_events(raw).where(F.col("event_type").isNotNull()).select("event_type", "user_id")


def count_type_users(path: str) -> BatchWriter:
    """foreachBatch writer that keeps the distinct users per cleaned type."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = sinks.add_distinct(batch.select("event_type", "user_id"), batch_id, f"{path}_users")
        changes = new.select("event_type", F.col("user_id").isNotNull().cast("long").alias("unique_users"))
        sinks.add_counts(changes, batch_id, path, ["event_type"], "unique_users", keep_zeros=True)

    return write


def keep_latest(path: str, keys: list[str]) -> BatchWriter:
    """foreachBatch writer that replaces the batch's keys in the versioned table at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.replace_rows(batch, batch_id, path, keys)

    return write


# --- cohorts -------------------------------------------------------------------

def cohort_days_stream(raw: DataFrame) -> DataFrame:
    """(user_id, day) of every dated row of a known user."""
    return daily_active_users_stream(raw).where(F.col("user_id").isNotNull())


def _cohort_changes(new: DataFrame) -> DataFrame:
    """Signed changes to (cohort_date, days_since_signup) user counts by users with new days.

    When a user's first day is unchanged, only the new days are added at their ages.  When a
    late row moves the first day earlier, every old placement is withdrawn and every day is
    placed again under the new cohort.
    """
    before = F.array_except("members", "added")
    first, was = F.array_min("members"), F.array_min(before)

    def placed(days: Column, cohort: Column, users: int) -> Column:
        return F.transform(
            days,
            lambda day: F.struct(
                _date(cohort).alias("cohort_date"), (day - cohort).alias("days_since_signup"), F.lit(users).cast("long").alias("users")
            ),
        )

    restated = F.concat(placed(before, was, -1), placed(F.col("members"), first, 1))
    return new.select(F.inline(F.when(was == first, placed(F.col("added"), first, 1)).otherwise(restated)))


def keep_cohort_counts(path: str) -> BatchWriter:
    """foreachBatch writer that keeps the users per (cohort_date, days_since_signup), restating moved cohorts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        new = sinks.add_members(batch, batch_id, f"{path}_days", ["user_id"], "day")
        sinks.add_counts(_cohort_changes(new), batch_id, path, ["cohort_date", "days_since_signup"], "users")

    return write


def read_daily_retention(spark: SparkSession, path: str) -> DataFrame:
    """The cohort mart from the streamed cohort counts."""
    return daily_retention(sinks.read_version(spark, path, COHORT_COUNTS_SCHEMA))
