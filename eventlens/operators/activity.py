"""Activity reports and headline KPIs over clean or staged events.

Every distinct count is exact (``countDistinct``); Spark plans each as a
partial aggregate on (key, user) before the shuffle, so one very active
account is reduced map-side instead of landing whole in one task.  Operators
derived from the per-user report drop NULL users, like the batch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import round_half_even


def user_summary(clean: DataFrame) -> DataFrame:
    """Per user: first_seen, last_seen and total_events (rows with a known type)."""
    return (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            F.count("event_type").alias("total_events"),
        )
    )


def daily_activity(clean: DataFrame) -> DataFrame:
    """Per calendar day: distinct active users and typed events (NULL users' rows count)."""
    return (
        clean.where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(
            F.countDistinct("user_id").alias("active_users"),
            F.count("event_type").alias("events"),
        )
    )


def daily_active_users(staged: DataFrame) -> DataFrame:
    """The DAU table from staged rows: any event counts; undated rows form a NULL-date row."""
    return staged.groupBy("event_date").agg(F.countDistinct("user_id").alias("active_users"))


def event_type_summary(clean: DataFrame) -> DataFrame:
    """Per exact cleaned type: total rows and distinct users reaching it."""
    return (
        clean.where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.countDistinct("user_id").alias("unique_users"),
        )
    )


def events_per_user(clean: DataFrame) -> DataFrame:
    """Per user: all rows, and rows with a known type."""
    return (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("all_rows"),
            F.count("event_type").alias("typed_events"),
        )
    )


def total_users(clean: DataFrame) -> DataFrame:
    """One row: distinct non-NULL users."""
    return clean.agg(F.countDistinct("user_id").alias("total_users"))


def avg_events_per_user(per_user: DataFrame) -> DataFrame:
    """One row: mean of all_rows and typed_events over users, half-even to 2 decimals."""
    return per_user.agg(
        round_half_even(F.avg("all_rows"), 2).alias("avg_all_rows"),
        round_half_even(F.avg("typed_events"), 2).alias("avg_typed_events"),
    )


def date_bounds(clean: DataFrame) -> DataFrame:
    """One row: the staged date span and the clean time span, before any filter.

    Staged rows carry the clean ``event_date`` unchanged, so one scan gives both.
    """
    return clean.agg(
        F.min("event_date").alias("min_date"),
        F.max("event_date").alias("max_date"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )


def channel_values(clean: DataFrame, segment: str = "channel") -> DataFrame:
    """Distinct non-NULL channel texts with how many clean events carry each."""
    return (
        clean.where(F.col(segment).isNotNull())
        .groupBy(segment)
        .agg(F.count(F.lit(1)).alias("events"))
    )


def earliest_events_preview(clean: DataFrame, n: int = 5) -> DataFrame:
    """The first n clean events by time (NULLs last), then user, type, channel, load time.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n and a single merge
    of n rows per partition, never a full sort.
    """
    return clean.orderBy(
        F.col("timestamp").asc_nulls_last(),
        F.col("user_id").asc_nulls_last(),
        F.col("event_type").asc_nulls_last(),
        F.col("channel").asc_nulls_last(),
        F.col("loaded_at").asc_nulls_last(),
    ).limit(n).select("user_id", "event_type", "timestamp", "channel", "loaded_at")


def approx_daily_active_users(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users per day from HyperLogLog++ sketches (fixed memory per day)."""
    return (
        clean.where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_estimate"))
    )


def approx_event_type_reach(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and estimated distinct users per cleaned type."""
    return (
        clean.where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.approx_count_distinct("user_id", rsd).cast("double").alias("unique_users_estimate"),
        )
    )


# Reference statements over the clean rows (``clean``) and staged rows (``staged``) for DuckDB.
USER_SUMMARY_SQL = """
SELECT user_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen,
       count(event_type) AS total_events
FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
"""

DAILY_ACTIVITY_SQL = """
SELECT event_date, count(DISTINCT user_id) AS active_users, count(event_type) AS events
FROM clean WHERE event_date IS NOT NULL GROUP BY event_date
"""

DAILY_ACTIVE_USERS_SQL = """
SELECT event_date, count(DISTINCT user_id) AS active_users FROM staged GROUP BY event_date
"""

EVENT_TYPE_SUMMARY_SQL = """
SELECT event_type, count(*) AS total_events, count(DISTINCT user_id) AS unique_users
FROM clean WHERE event_type IS NOT NULL GROUP BY event_type
"""

EVENTS_PER_USER_SQL = """
SELECT user_id, count(*) AS all_rows, count(event_type) AS typed_events
FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
"""

TOTAL_USERS_SQL = "SELECT count(DISTINCT user_id) AS total_users FROM clean"

AVG_EVENTS_PER_USER_SQL = f"""
SELECT round_even(avg(all_rows) * 100, 0) / 100 AS avg_all_rows,
       round_even(avg(typed_events) * 100, 0) / 100 AS avg_typed_events
FROM ({EVENTS_PER_USER_SQL})
"""

EARLIEST_EVENTS_PREVIEW_SQL = """
SELECT user_id, event_type, "timestamp", channel, loaded_at FROM clean
ORDER BY "timestamp" NULLS LAST, user_id NULLS LAST, event_type NULLS LAST,
         channel NULLS LAST, loaded_at NULLS LAST
LIMIT 5
"""

DATE_BOUNDS_SQL = """
SELECT min(event_date) AS min_date, max(event_date) AS max_date,
       min("timestamp") AS min_ts, max("timestamp") AS max_ts
FROM clean
"""

CHANNEL_VALUES_SQL = """
SELECT channel, count(*) AS events FROM clean WHERE channel IS NOT NULL GROUP BY channel
"""

DAU_BETWEEN_SQL = f"""
SELECT * FROM ({DAILY_ACTIVE_USERS_SQL}) WHERE event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

EXPLORER_DAILY_ACTIVE_USERS_SQL = """
SELECT event_date, count(DISTINCT user_id) AS active_users FROM clean
WHERE channel = 'paid_ads'
  AND "timestamp" BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'
GROUP BY event_date
"""
