"""Activity by week, by channel and over trailing windows, and channel attribution by first touch.

Trailing-window counts (active users over the last 1, 7 and 28 days for every
date) stay exact without a join of dates with users.  After the reduction to
distinct (user, day) pairs, each pair covers the dates from its day up to the
day before the user's next active day, capped at the window length.  Those
intervals never overlap for one user, so a date's count is a running sum of
+1/-1 steps kept per date, and the table of steps is bounded by the calendar.

A user's events can carry different channels; first-touch attribution credits
each user to the channel of their earliest event that carries one (ties broken
by channel text), then measures signups and activation per credited channel.
Each user is reduced to one row by a partial-then-final ``min`` over a struct
whose leading fields encode the order, so a heavy account never gathers in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import safe_ratio, week_label


def weekly_active_users(clean: DataFrame) -> DataFrame:
    """Distinct users per Monday-to-Sunday week (week written 'yyyy-MM-dd/yyyy-MM-dd')."""
    return (
        clean.where(F.col("event_date").isNotNull())
        .groupBy(week_label(F.col("event_date")).alias("week"))
        .agg(F.countDistinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("events"))
    )


ROLLING_WINDOWS = (1, 7, 28)


def rolling_active_users(clean: DataFrame, windows: Sequence[int] = ROLLING_WINDOWS) -> DataFrame:
    """Per date from the first to the last active date: distinct users active in the trailing windows.

    Columns: event_date, then active_users_<n>d for each window length n (the
    n days ending on and including event_date).  Rows with no user or no date
    are not activity.  Dates with no events of their own still get a row.
    """
    pairs = clean.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull()).select(
        "user_id", "event_date"
    ).distinct()
    following = F.lead("event_date").over(Window.partitionBy("user_id").orderBy("event_date"))
    spans = pairs.select("event_date", following.alias("next_date"))

    def steps(n: int) -> list:
        reach = F.date_add("event_date", n)
        stop = F.when(F.col("next_date").isNull(), reach).otherwise(F.least(reach, F.col("next_date")))
        return [
            F.struct(F.col("event_date").alias("day"), F.lit(n).alias("width"), F.lit(1).alias("step")),
            F.struct(stop.alias("day"), F.lit(n).alias("width"), F.lit(-1).alias("step")),
        ]

    moves = (
        spans.select(F.inline(F.array(*[step for n in windows for step in steps(n)])))
        .groupBy("day")
        .pivot("width", list(windows))
        .agg(F.sum("step"))
    )
    bounds = pairs.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    # One row per calendar date: a running sum over the dates, not over the data.
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return calendar.join(moves, "day", "left").select(
        F.col("day").alias("event_date"),
        *[
            F.sum(F.coalesce(F.col(str(n)), F.lit(0))).over(upto).cast("long").alias(f"active_users_{n}d")
            for n in windows
        ],
    )


def channel_daily_active_users(clean: DataFrame) -> DataFrame:
    """Distinct users per (event_date, channel), channel text compared exactly."""
    return (
        clean.where(F.col("event_date").isNotNull() & F.col("channel").isNotNull())
        .groupBy("event_date", "channel")
        .agg(F.countDistinct("user_id").alias("active_users"))
    )


def first_touch_channels(clean: DataFrame) -> DataFrame:
    """Per first-touch channel: users credited, and of them signups, project creators, activation."""
    order_key = F.struct(
        F.col("timestamp").isNull().alias("ts_missing"),
        F.col("timestamp").alias("ts"),
        F.col("channel").alias("channel"),
    )
    per_user = (
        clean.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(F.when(F.col("channel").isNotNull(), order_key)).alias("first"),
            F.bool_or(F.col("event_type") == "signup").alias("signup"),
            F.bool_or(F.col("event_type") == "create_project").alias("create"),
        )
        .where(F.col("first").isNotNull())
    )
    return (
        per_user.groupBy(F.col("first.channel").alias("channel"))
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count_if(F.col("signup")).alias("signup_users"),
            F.count_if(F.col("create")).alias("create_project_users"),
        )
        .withColumn("activation_rate", safe_ratio(F.col("create_project_users"), F.col("signup_users")))
    )


# Reference statements over the clean rows (``clean``) for DuckDB.
WEEKLY_ACTIVE_USERS_SQL = """
SELECT CAST(CAST(date_trunc('week', event_date) AS DATE) AS VARCHAR) || '/' ||
       CAST(CAST(date_trunc('week', event_date) AS DATE) + 6 AS VARCHAR) AS week,
       count(DISTINCT user_id) AS active_users, count(*) AS events
FROM clean WHERE event_date IS NOT NULL GROUP BY 1
"""

ROLLING_ACTIVE_USERS_SQL = """
WITH pairs AS (
  SELECT DISTINCT user_id, event_date FROM clean WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
calendar AS (
  SELECT CAST(d AS DATE) AS event_date
  FROM (SELECT min(event_date) AS lo, max(event_date) AS hi FROM pairs), generate_series(lo, hi, INTERVAL 1 DAY) t(d))
SELECT c.event_date,
       count(DISTINCT p.user_id) FILTER (WHERE p.event_date = c.event_date) AS active_users_1d,
       count(DISTINCT p.user_id) FILTER (WHERE p.event_date > c.event_date - 7) AS active_users_7d,
       count(DISTINCT p.user_id) AS active_users_28d
FROM calendar c LEFT JOIN pairs p ON p.event_date BETWEEN c.event_date - 27 AND c.event_date
GROUP BY c.event_date
"""

CHANNEL_DAILY_ACTIVE_USERS_SQL = """
SELECT event_date, channel, count(DISTINCT user_id) AS active_users FROM clean
WHERE event_date IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2
"""

FIRST_TOUCH_CHANNELS_SQL = """
WITH firsts AS (
  SELECT user_id, channel FROM (
    SELECT user_id, channel,
           row_number() OVER (PARTITION BY user_id ORDER BY "timestamp" NULLS LAST, channel) AS rn
    FROM clean WHERE user_id IS NOT NULL AND channel IS NOT NULL) WHERE rn = 1),
flags AS (
  SELECT user_id, bool_or(event_type = 'signup') AS s, bool_or(event_type = 'create_project') AS c
  FROM clean WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT f.channel, count(*) AS users, count(*) FILTER (WHERE g.s) AS signup_users,
       count(*) FILTER (WHERE g.c) AS create_project_users,
       (count(*) FILTER (WHERE g.c))::DOUBLE / nullif(count(*) FILTER (WHERE g.s), 0) AS activation_rate
FROM firsts f JOIN flags g USING (user_id) GROUP BY f.channel
"""
