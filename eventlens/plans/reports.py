"""File-based jobs: cleaning to a table, CSV ingest, raw appends, ordered output, batch reports.

Reports are written as headed CSV folders with the original column names.
Reports bounded by the calendar or the funnel (days, steps, cohort months) are
sorted by their key and coalesced to one file.  The per-user report grows with
the user base and the per-type report with the variety of types clients send
(error texts included), so they are range-sorted and written by many tasks, one
headed part file each, whose name order is the key order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.operators import facts, funnels, quality, retention
from eventlens.plans import marts
from eventlens.sources import clean_events, csv_events, csv_rejects, parse_csv_lines, read_csv_files, unreadable_events

# Text keeps its blanks and line breaks, and quotes inside a field are doubled.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Report file name -> (header columns, or None for all of the report; key to sort by; single file?)
REPORT_FILES = {
    "users_derived.csv": (("user_id", "first_seen", "last_seen", "total_events"), "user_id", False),
    "dau.csv": (("date", "active_users", "events"), "date", True),
    "events_summary.csv": (("event_type", "total_events", "unique_users"), "event_type", False),
    "funnel.csv": (("event_type", "user_id", "conversion_rate"), "step", True),
    "cohort_retention.csv": (None, "cohort_month", True),
}


def write_and_read_clean(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Write the clean table and the quarantine of unreadable rows; return the clean table."""
    clean = clean_events(raw)
    clean.write.mode("overwrite").parquet(f"{root}/clean_events")
    unreadable_events(raw).write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{root}/clean_events")


def ingest_csv(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Validate CSV lines, write processed events and the rejects, return the processed table."""
    parsed = parse_csv_lines(lines)
    processed = csv_events(parsed)
    processed.write.mode("overwrite").parquet(f"{root}/processed")
    csv_rejects(parsed).write.mode("overwrite").parquet(f"{root}/rejects")
    return spark.read.schema(processed.schema).parquet(f"{root}/processed")


def append_csv_to_raw(spark: SparkSession, clean: DataFrame, csv_rows: DataFrame, root: str) -> DataFrame:
    """Load the clean events into the raw table, then append the CSV events; nothing is deduplicated."""
    path = f"{root}/raw_events"
    columns = ["source", "user_id", "event_type", "timestamp", "channel"]
    clean.select(F.lit("event_log").alias("source"), *columns[1:]).write.mode("append").parquet(path)
    csv_rows.select(F.col("file_name").alias("source"), *columns[1:]).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*columns)


def warehouse_cycle(spark: SparkSession, raw: DataFrame, csv_path: str, root: str) -> DataFrame:
    """The whole warehouse run over the raw event rows and the CSV files below ``csv_path``.

    Clean events are loaded, CSV events appended, staging and the three marts rebuilt and
    checked.  Returns, per table written below ``root``, its row_count, its measure and
    how many of its checks fail.
    """
    clean = write_and_read_clean(spark, raw, root)
    events = append_csv_to_raw(spark, clean, ingest_csv(spark, read_csv_files(spark, csv_path), root), root)
    marts.build_marts(spark, events.withColumn("event_date", F.to_date("timestamp")), root)
    tables = marts.read_marts(spark, root)
    loaded = events.agg(F.lit("events_raw").alias("table_name"), F.count("*").alias("row_count"), F.count("user_id").alias("measure"))
    checks = quality.quality_report(tables["stg_events"], tables["fct_cohort"])
    failed = checks.groupBy("table_name").agg(F.count_if(~F.col("passed")).alias("failed_checks"))
    return loaded.unionByName(marts.table_measures(tables)).join(failed, "table_name", "left").fillna(0, ["failed_checks"])


def write_sorted_events(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Write clean events globally ordered by user then time (NULLs last); return them in storage order.

    The range sort samples the full key (user, time), so one very active user
    is split across several tasks by time instead of filling one.
    """
    ordered = clean.select("user_id", "event_type", "timestamp", "channel").orderBy(
        F.col("user_id").asc_nulls_last(), F.col("timestamp").asc_nulls_last()
    )
    ordered.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(ordered.schema).parquet(path)
    return stored.select("*", "_metadata.file_name", "_metadata.row_index").orderBy(
        "file_name", "row_index"
    ).drop("file_name", "row_index")


def channel_funnel_report(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Write the channel funnel by channel (code points), then step; return it with each row's ``position`` from 1."""
    report = funnels.funnel_by_channel(funnels.first_step_events(clean)).orderBy("channel", "step")
    report.write.mode("overwrite").parquet(path)
    stored = spark.read.schema(report.schema).parquet(path).select("*", "_metadata.file_name", "_metadata.row_index")
    earlier = Window.orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = stored.groupBy("file_name").agg(F.count("*").alias("rows"))
    files = files.select("file_name", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    position = (F.col("before") + F.col("row_index") + 1).alias("position")
    return stored.join(files, "file_name").select(position, *report.columns)


# The channel funnel in reading order, given the statement of its rows.
CHANNEL_FUNNEL_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY encode(channel), step) AS position, * FROM ({funnels.FUNNEL_BY_CHANNEL_SQL})
"""


def save_facts(spark: SparkSession, clean: DataFrame, root: str) -> DataFrame:
    """Write what the reports need of the log, in one pass over it, and return the written table."""
    reduced = facts.event_facts(clean)
    reduced.write.mode("overwrite").parquet(f"{root}/event_facts")
    return spark.read.schema(reduced.schema).parquet(f"{root}/event_facts")


def report_frames(reduced: DataFrame, ages: Sequence[int] | None = None) -> dict[str, DataFrame]:
    """The batch reports over one table of event facts: the five exported ones and the channel funnel.

    ``ages`` are the month columns of the cohort report, by default all that occur.
    """
    events = facts.first_events(reduced)
    return {
        "users_derived": facts.user_summary(reduced),
        "dau": facts.daily_activity(reduced),
        "events_summary": facts.event_type_summary(reduced),
        "funnel": funnels.funnel(events),
        "cohort_retention": retention.monthly_retention_matrix(retention.monthly_cohort_counts(events), ages),
        "funnel_by_channel": funnels.funnel_by_channel(funnels.first_step_events(events)),
    }


def _export_frame(name: str, df: DataFrame) -> DataFrame:
    if name == "dau":
        return df.withColumnRenamed("event_date", "date")
    if name == "funnel":
        return df.select("step", "event_type", F.col("users").alias("user_id"), "conversion_rate")
    return df


def export_reports(frames: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Overwrite each report as a headed CSV folder; returns file name -> folder path."""
    paths = {}
    for file_name, (header, key, single) in REPORT_FILES.items():
        df = _export_frame(file_name.removesuffix(".csv"), frames[file_name.removesuffix(".csv")])
        out = df.orderBy(key)
        times = {f.name: F.col(f.name).cast("string") for f in df.schema if f.dataType.typeName() == "timestamp_ntz"}
        out = out.withColumns(times) if times else out
        if single:
            out = out.coalesce(1)
        path = f"{root}/{file_name}"
        (
            out.select(*(header or df.columns))
            .write.mode("overwrite")
            .options(**CSV_OPTIONS)
            .csv(path)
        )
        paths[file_name] = path
    return paths


def exported_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per written report: its header line and the number of data records, read back from disk."""
    parts = []
    for file_name, path in paths.items():
        records = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
        parts.append(
            records.agg(
                F.lit(file_name).alias("file"),
                F.lit(",".join(records.columns)).alias("header"),
                F.count("*").alias("data_lines"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_totals(frames: dict[str, DataFrame]) -> DataFrame:
    """Per report: row_count and its headline total."""
    totals = {
        "users_derived": F.sum("total_events"),
        "dau": F.sum("events"),
        "events_summary": F.sum("total_events"),
        "funnel": F.sum("users"),
        "cohort_retention": None,
        "funnel_by_channel": F.sum("users"),
    }
    parts = []
    for name, total in totals.items():
        df = frames[name]
        if total is None:
            cells = [F.col(c) for c in df.columns if c != "cohort_month"]
            non_null = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cells), F.lit(0))
            total = F.sum(non_null)
        parts.append(
            df.agg(
                F.lit(name).alias("report"),
                F.count(F.lit(1)).alias("row_count"),
                F.coalesce(total, F.lit(0)).cast("long").alias("total"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_export(spark: SparkSession, clean: DataFrame, root: str, ages: Sequence[int] | None = None) -> DataFrame:
    """Write the five report files and describe what was written."""
    return exported_files(spark, export_reports(report_frames(save_facts(spark, clean, root), ages), root))


def batch_reports(spark: SparkSession, clean: DataFrame, root: str, ages: Sequence[int] | None = None) -> DataFrame:
    """Write the five report files, then give every report's row_count and total.

    All reports read one stored reduction of the log.  Each is kept (memory, spilling to
    disk) while it is both written and measured, so none is computed twice.
    """
    frames = report_frames(save_facts(spark, clean, root), ages)
    frames = {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in frames.items()}
    try:
        export_reports(frames, root)
        totals = report_totals(frames).collect()
    finally:
        for df in frames.values():
            df.unpersist()
    return spark.createDataFrame(totals, "report string, row_count long, total long")


def csv_batch_reports(spark: SparkSession, lines: DataFrame, root: str, ages: Sequence[int] | None = None) -> DataFrame:
    """The batch reports over processed CSV exports, read from the table the ingest wrote."""
    processed = ingest_csv(spark, lines, f"{root}/ingest")
    clean = processed.select(
        "user_id", "event_type", "timestamp", F.to_date("timestamp").alias("event_date"), "channel"
    )
    return batch_reports(spark, clean, f"{root}/reports", ages)


def batch_reports_sql(reports: dict[str, str]) -> str:
    """Reference statement of report sizes and totals, given statements of the six reports."""
    cells = " + ".join(f'("{a}" IS NOT NULL)::INT' for a in range(6))
    return f"""
SELECT 'users_derived' AS report, count(*) AS row_count, coalesce(sum(total_events), 0)::BIGINT AS total
FROM ({reports['users_derived']})
UNION ALL SELECT 'dau', count(*), coalesce(sum(events), 0)::BIGINT FROM ({reports['dau']})
UNION ALL SELECT 'events_summary', count(*), coalesce(sum(total_events), 0)::BIGINT FROM ({reports['events_summary']})
UNION ALL SELECT 'funnel', count(*), coalesce(sum(users), 0)::BIGINT FROM ({reports['funnel']})
UNION ALL SELECT 'cohort_retention', count(*), coalesce(sum({cells}), 0)::BIGINT FROM ({reports['cohort_retention']})
UNION ALL SELECT 'funnel_by_channel', count(*), coalesce(sum(users), 0)::BIGINT FROM ({reports['funnel_by_channel']})
"""


def report_export_sql(reports: dict[str, str]) -> str:
    """Reference statement of the written files: fixed headers, one data line per report row."""
    parts = []
    for file_name, (header, _, _) in REPORT_FILES.items():
        header = header or ("cohort_month", *map(str, retention.MONTH_AGES))
        body = reports[file_name.removesuffix(".csv")]
        parts.append(f"SELECT '{file_name}' AS file, '{','.join(header)}' AS header, count(*) AS data_lines FROM ({body})")
    return "\nUNION ALL ".join(parts)
