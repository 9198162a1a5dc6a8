"""The raw event table and its cleaning step.

Cleaning parses the event time strictly, lower-cases the type (no trimming, so
blanks and look-alike characters stay visible), and adds the calendar date.
Rows whose time text is present but unreadable are not dropped silently: they
go to a quarantine with their raw values.  Nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions import lower_text, parse_event_time
from eventlens.schema import RAW_EVENT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Scan the raw event table with its fixed schema (no inference)."""
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(path)


def _with_parsed_time(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_parsed_ts", parse_event_time(F.col("timestamp")))


def clean_events(raw: DataFrame) -> DataFrame:
    """Raw rows whose time is NULL or readable, typed and normalised.

    Columns: user_id, event_type, timestamp (TIMESTAMP_NTZ), event_date, channel, loaded_at.
    """
    parsed = _with_parsed_time(raw)
    readable = F.col("timestamp").isNull() | F.col("_parsed_ts").isNotNull()
    return parsed.where(readable).select(
        "user_id",
        lower_text(F.col("event_type")).alias("event_type"),
        F.col("_parsed_ts").alias("timestamp"),
        F.to_date("_parsed_ts").alias("event_date"),
        "channel",
        "loaded_at",
    )


def unreadable_events(raw: DataFrame) -> DataFrame:
    """Quarantine: raw rows whose time text is present but cannot be read, as stored."""
    parsed = _with_parsed_time(raw)
    bad = F.col("timestamp").isNotNull() & F.col("_parsed_ts").isNull()
    return parsed.where(bad).select(*raw.columns)


def with_quarantine_reason(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reason``: 'unreadable_timestamp' for rows the cleaning step quarantines, else NULL."""
    parsed = _with_parsed_time(raw)
    bad = F.col("timestamp").isNotNull() & F.col("_parsed_ts").isNull()
    return parsed.select(*raw.columns, F.when(bad, F.lit("unreadable_timestamp")).alias("reason"))


def write_clean_events(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the clean event table and the quarantine of unreadable rows (both replaced)."""
    clean_events(raw).write.mode("overwrite").parquet(clean_path)
    unreadable_events(raw).write.mode("overwrite").parquet(quarantine_path)


# Reference statement of the clean event rows, for DuckDB over the raw table
# ``event_log``.  DuckDB lower-cases U+0130 to a bare 'i', so it is first
# rewritten to its full Unicode lower-case form, 'i' and a combining dot above.
CLEAN_EVENTS_SQL = r"""
SELECT user_id,
       lower(replace(event_type, 'İ', 'i' || chr(775))) AS event_type,
       ts AS "timestamp",
       CAST(ts AS DATE) AS event_date,
       channel,
       loaded_at
FROM (
  SELECT *,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?')
              THEN TRY_CAST("timestamp" AS TIMESTAMP) END AS ts
  FROM event_log
)
WHERE "timestamp" IS NULL OR ts IS NOT NULL
"""
