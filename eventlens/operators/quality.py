"""Declarative data checks on the staging and cohort tables.

Each check counts violations and passes when there are none.  All checks on one
table are evaluated in a single aggregation pass, then unpivoted into one row
per check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.schema import STAGED_VOCABULARY


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per unexpected non-NULL value with how often it occurs; NULL passes."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("failures"))
    )


def check_accepted_range(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """Rows whose non-NULL value lies outside [lo, hi]."""
    value = F.col(column)
    return df.where(value.isNotNull() & ((value < lo) | (value > hi)))


def not_null_counts(staged: DataFrame, columns: Sequence[str] = ("user_id", "event_type", "event_date")) -> DataFrame:
    """Per staged column: rows with NULL in it, from one aggregation pass."""
    counts = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, failures)")


def quality_report(staging: DataFrame, cohort: DataFrame) -> DataFrame:
    """The eight declared checks: table_name, column_name, check_name, failures, passed."""
    accepted = list(STAGED_VOCABULARY)
    stg = staging.agg(
        F.count_if(F.col("user_id").isNull()).alias("user_id_nn"),
        F.count_if(F.col("event_type").isNull()).alias("event_type_nn"),
        F.countDistinct(
            F.when(~F.col("event_type").isin(accepted), F.col("event_type"))
        ).alias("event_type_av"),
        F.count_if(F.col("event_date").isNull()).alias("event_date_nn"),
    ).selectExpr(
        "stack(4,"
        " 'user_id', 'not_null', user_id_nn,"
        " 'event_type', 'not_null', event_type_nn,"
        " 'event_type', 'accepted_values', event_type_av,"
        " 'event_date', 'not_null', event_date_nn"
        ") as (column_name, check_name, failures)"
    ).withColumn("table_name", F.lit("stg_events"))
    rate = F.col("retention_rate")
    coh = cohort.agg(
        F.count_if(F.col("cohort_date").isNull()).alias("cohort_date_nn"),
        F.count_if(F.col("days_since_signup").isNull()).alias("age_nn"),
        F.count_if(rate.isNull()).alias("rate_nn"),
        F.count_if(rate.isNotNull() & ((rate < 0) | (rate > 1))).alias("rate_range"),
    ).selectExpr(
        "stack(4,"
        " 'cohort_date', 'not_null', cohort_date_nn,"
        " 'days_since_signup', 'not_null', age_nn,"
        " 'retention_rate', 'not_null', rate_nn,"
        " 'retention_rate', 'accepted_range', rate_range"
        ") as (column_name, check_name, failures)"
    ).withColumn("table_name", F.lit("fct_cohort"))
    return stg.unionByName(coh).select(
        "table_name",
        "column_name",
        "check_name",
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"),
    )


# Reference statements over the staged rows (``staged``) and clean rows (``clean``) for DuckDB.
NOT_NULL_CHECK_SQL = """
SELECT 'user_id' AS column_name, count(*) FILTER (WHERE user_id IS NULL) AS failures FROM staged
UNION ALL SELECT 'event_type', count(*) FILTER (WHERE event_type IS NULL) FROM staged
UNION ALL SELECT 'event_date', count(*) FILTER (WHERE event_date IS NULL) FROM staged
"""

ACCEPTED_TYPES_CHECK_SQL = """
SELECT event_type, count(*) AS failures FROM clean
WHERE event_type IS NOT NULL AND event_type NOT IN ('signup', 'create_project', 'other')
GROUP BY event_type
"""


def quality_report_sql(cohort_sql: str) -> str:
    """Reference statement of the eight checks, given a statement of the cohort mart rows."""
    return f"""
WITH cohort AS ({cohort_sql}),
checks AS (
  SELECT 'stg_events' AS table_name, 'user_id' AS column_name, 'not_null' AS check_name,
         count(*) FILTER (WHERE user_id IS NULL) AS failures FROM staged
  UNION ALL SELECT 'stg_events', 'event_type', 'not_null', count(*) FILTER (WHERE event_type IS NULL) FROM staged
  UNION ALL SELECT 'stg_events', 'event_type', 'accepted_values',
         count(DISTINCT event_type) FILTER (WHERE event_type NOT IN ('signup', 'create_project', 'other')) FROM staged
  UNION ALL SELECT 'stg_events', 'event_date', 'not_null', count(*) FILTER (WHERE event_date IS NULL) FROM staged
  UNION ALL SELECT 'fct_cohort', 'cohort_date', 'not_null', count(*) FILTER (WHERE cohort_date IS NULL) FROM cohort
  UNION ALL SELECT 'fct_cohort', 'days_since_signup', 'not_null',
         count(*) FILTER (WHERE days_since_signup IS NULL) FROM cohort
  UNION ALL SELECT 'fct_cohort', 'retention_rate', 'not_null', count(*) FILTER (WHERE retention_rate IS NULL) FROM cohort
  UNION ALL SELECT 'fct_cohort', 'retention_rate', 'accepted_range',
         count(*) FILTER (WHERE retention_rate < 0 OR retention_rate > 1) FROM cohort
)
SELECT table_name, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed FROM checks
"""
