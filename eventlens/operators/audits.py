"""Audits of how raw events arrive: repeated deliveries, load lag and input quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import safe_ratio


def duplicate_event_report(raw: DataFrame) -> DataFrame:
    """Raw events delivered more than once: copies and distinct load batches per group.

    Rows are the same event when user, type, time text and channel are equal,
    NULL equal to NULL (grouping keys treat NULLs as one value).  A group's load times are
    collected as a set: a distinct count would shuffle nearly every event twice.
    """
    return (
        raw.groupBy("user_id", "event_type", "timestamp", "channel")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.size(F.collect_set("loaded_at")).cast("long").alias("batches"),
        )
        .where(F.col("copies") > 1)
    )


def load_lag_report(clean: DataFrame) -> DataFrame:
    """Events and distinct users per whole-day delay from event date to load date."""
    return (
        clean.where(F.col("event_date").isNotNull())
        .groupBy(F.datediff(F.to_date("loaded_at"), F.col("event_date")).cast("long").alias("lag_days"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("user_id").alias("users"),
        )
    )


def quarantine_summary(raw_with_reason: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Quarantined input per batch and reason, to watch input quality over time.

    ``raw_with_reason`` is the raw event table with the cleaning step's
    ``reason`` (a batch is a load time, written as text); ``parsed_lines`` the
    parsed CSV data lines with theirs (a batch is a file).  Columns: source
    ('event_log' or 'csv'), batch, reason, rows, batch_rows (all rows of the
    batch) and share (rows / batch_rows).  Only batches with quarantined rows
    appear.  One aggregation per (source, batch, reason) is followed by a
    window over those few counts, so no batch gathers its rows in one task.
    """
    events = raw_with_reason.select(
        F.lit("event_log").alias("source"), F.col("loaded_at").cast("string").alias("batch"), "reason"
    )
    lines = parsed_lines.select(F.lit("csv").alias("source"), F.col("file_name").alias("batch"), "reason")
    counts = (
        events.unionByName(lines)
        .groupBy("source", "batch", "reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    per_batch = Window.partitionBy("source", "batch")
    return (
        counts.select("*", F.sum("rows").over(per_batch).alias("batch_rows"))
        .where(F.col("reason").isNotNull())
        .select(
            "source",
            "batch",
            "reason",
            "rows",
            "batch_rows",
            safe_ratio(F.col("rows"), F.col("batch_rows")).alias("share"),
        )
    )


# Reference statements for DuckDB: the first reads ``event_log`` as stored, the second clean rows.
DUPLICATE_EVENT_REPORT_SQL = """
SELECT user_id, event_type, "timestamp", channel, count(*) AS copies, count(DISTINCT loaded_at) AS batches
FROM event_log GROUP BY user_id, event_type, "timestamp", channel HAVING count(*) > 1
"""

LOAD_LAG_REPORT_SQL = """
SELECT date_diff('day', event_date, CAST(loaded_at AS DATE))::BIGINT AS lag_days,
       count(*) AS events, count(DISTINCT user_id) AS users
FROM clean WHERE event_date IS NOT NULL GROUP BY 1
"""
