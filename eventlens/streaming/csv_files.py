"""Ingest CSV export files as they land, each file exactly once.

The file source records which files each micro-batch took in the checkpoint's
offset log before the batch runs, so a restarted job replays an interrupted
batch with the same files and then moves on; no file is skipped or taken
twice.  Each export file lands whole as one file of numbered line records and
is validated exactly like a one-shot ingest.  Each micro-batch writes its
processed rows and its rejects into its own ``batch=<id>`` folder in overwrite
mode, so a replayed batch replaces its earlier partial output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.schema import CSV_DROPS_SCHEMA
from eventlens.sources import csv_events, csv_rejects, parse_csv_lines
from eventlens.streaming.events import BatchWriter

PROCESSED_COLUMNS = ("file_name", "line_no", "user_id", "event_type", "timestamp", "channel")
REJECT_COLUMNS = ("file_name", "line_no", "reason", "line")


def read_csv_file_stream(spark: SparkSession, files: str, bytes_per_trigger: int = 256 * 1024**2) -> DataFrame:
    """Landed export files (a path or glob) as a stream of (file_name, line_no, line) rows.

    Each landed file holds one export file's lines as records, so a line keeps
    its number and its exact text, including carriage returns and any newline
    inside a quoted field.  A micro-batch takes files up to ``bytes_per_trigger`` together
    (one at least), so the number of batches follows the amount of data, not of files.
    """
    return (
        spark.readStream.schema(CSV_DROPS_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_trigger)
        .option("latestFirst", "false")
        .parquet(files)
        .select("file_name", "line_no", "line")
    )


def ingest_batches(processed: str, rejects: str) -> BatchWriter:
    """foreachBatch writer: validate the batch's files, write processed rows and rejects."""

    def write(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_csv_lines(lines)
        csv_events(parsed).write.mode("overwrite").parquet(f"{processed}/batch={batch_id}")
        csv_rejects(parsed).write.mode("overwrite").parquet(f"{rejects}/batch={batch_id}")

    return write


def read_ingested(spark: SparkSession, path: str, columns=PROCESSED_COLUMNS) -> DataFrame:
    """All rows written by ``ingest_batches`` under one of its folders."""
    return spark.read.parquet(path).select(*columns)
