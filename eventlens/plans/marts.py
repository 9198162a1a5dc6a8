"""Warehouse tables: staging, the three marts, and how they are written.

Tables are Parquet folders replaced as a whole (static overwrite) and
partitioned by a date column, so date filters prune folders.  Staging is
range-partitioned on (event_date, user_id, event_type) before the write: each
task receives a contiguous, sorted key range, which clusters files by user and
type within each date and splits a large date across many tasks instead of
sending it to one.  Marts are small (one row per date or per cohort and age);
they are hash-partitioned on their date so each date folder gets one file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators import activity, filters, funnels, retention
from eventlens.schema import STAGED_EVENT_SCHEMA

STAGING_CLUSTER = ("user_id", "event_type")
#: Sorted rows take so few bytes that a task given its usual share of bytes could read most of the
#: table.  Spark counts each file as a few MB at least, so files of so many rows bound a task's rows.
ROWS_PER_FILE = 250_000
MART_SCHEMAS = {
    "fct_dau": "event_date date, active_users long",
    "fct_funnel": "event_date date, event_type string, users long",
    "fct_cohort": "cohort_date date, days_since_signup long, users long, cohort_size long, retention_rate double",
}


def replace_table(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    cluster_by: Sequence[str] = (),
    range_partition: bool = False,
    spread_by: str | None = None,
) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table as written.

    ``spread_by`` names a column that is not stored: it is the last range key, so rows
    that are equal in all others still spread over several tasks.
    """
    out = df
    df = df.drop(spread_by) if spread_by else df
    if partition_by is not None:
        keys = [partition_by, *cluster_by]
        spread = [*keys, spread_by] if spread_by else keys
        out = out.repartitionByRange(*spread) if range_partition else out.repartition(partition_by)
        out = out.sortWithinPartitions(*keys)
    writer = out.select(*df.columns).write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by is not None:
        writer = writer.partitionBy(partition_by).option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Scan a staging table with its fixed schema, so an empty table still loads."""
    return spark.read.schema(STAGED_EVENT_SCHEMA).parquet(path).select(*STAGED_EVENT_SCHEMA.names)


def read_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Staging and the three marts that ``build_marts`` saved under ``root``, by name; empty tables load too."""
    marts = {
        name: spark.read.schema(schema).parquet(f"{root}/{name}") for name, schema in MART_SCHEMAS.items()
    }
    return {"stg_events": read_staging(spark, f"{root}/stg_events"), **marts}


def full_refresh(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Rebuild staging from every clean row (late rows included), partitioned by event_date.

    Many rows of one account can share date and type, and their times too where clients send
    only dates.  A hash of the whole clean row still spreads them over several tasks.
    """
    hashed = clean.withColumn("row_hash", F.xxhash64(*clean.columns))
    return replace_table(
        spark, filters.stage_events(hashed, carry=("row_hash",)), path,
        partition_by="event_date", cluster_by=STAGING_CLUSTER, range_partition=True, spread_by="row_hash",
    )


def staged_row_counts(staged: DataFrame) -> DataFrame:
    """Staged rows per (event_date, event_type), repeats and NULL users included."""
    return staged.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("staged_rows"))


def build_marts(spark: SparkSession, clean: DataFrame, root: str) -> dict[str, DataFrame]:
    """Stage all clean rows, then rebuild the DAU, funnel and cohort marts from staging.

    The marts read the staging table as written, so they are built only after
    staging has committed.  Returns every table as read back.
    """
    staged = full_refresh(spark, clean, f"{root}/stg_events")
    dau = replace_table(spark, activity.daily_active_users(staged), f"{root}/fct_dau", partition_by="event_date")
    daily = replace_table(spark, funnels.daily_funnel(staged), f"{root}/fct_funnel", partition_by="event_date")
    cohort = build_cohort_mart(spark, staged, f"{root}/fct_cohort")
    return {"stg_events": staged, "fct_dau": dau, "fct_funnel": daily, "fct_cohort": cohort}


def build_cohort_mart(spark: SparkSession, staged: DataFrame, path: str) -> DataFrame:
    """Replace the cohort mart, partitioned by cohort_date and clustered by age."""
    return replace_table(
        spark,
        retention.daily_retention(retention.daily_cohort_counts(staged)),
        path,
        partition_by="cohort_date",
        cluster_by=("days_since_signup",),
    )


def table_measures(tables: dict[str, DataFrame]) -> DataFrame:
    """Per built table: row_count and its headline measure."""
    measures = {
        "stg_events": F.count("user_id"),
        "fct_dau": F.sum("active_users"),
        "fct_funnel": F.sum("users"),
        "fct_cohort": F.sum("users"),
    }
    parts = [
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(measure, F.lit(0)).cast("long").alias("measure"),
        )
        for name, measure in measures.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Reference statements for DuckDB over the view ``staged``.
FULL_REFRESH_STAGE_SQL = """
SELECT event_date, event_type, count(*) AS staged_rows FROM staged GROUP BY 1, 2
"""


def build_marts_sql(cohort_sql: str) -> str:
    """Reference statement of the table measures, given a statement of the cohort mart rows."""
    return f"""
SELECT 'stg_events' AS table_name, count(*) AS row_count, count(user_id) AS measure FROM staged
UNION ALL
SELECT 'fct_dau', count(*), coalesce(sum(active_users), 0)::BIGINT
FROM (SELECT event_date, count(DISTINCT user_id) AS active_users FROM staged GROUP BY 1)
UNION ALL
SELECT 'fct_funnel', count(*), coalesce(sum(users), 0)::BIGINT
FROM (SELECT event_date, event_type, count(DISTINCT user_id) AS users FROM staged GROUP BY 1, 2)
UNION ALL
SELECT 'fct_cohort', count(*), coalesce(sum(users), 0)::BIGINT FROM ({cohort_sql})
"""
