"""Funnels over the steps signup -> login -> create_project.

There are four distinct metrics that share the name "funnel", and they are kept
apart on purpose:

* ``funnel``: distinct users per step, divided by the first step present.
* ``funnel_from_baseline``: the same counts divided by the signup step (NULL
  rates when nobody signed up).
* ``funnel_by_channel``: each (user, step) is credited to the channel of the
  user's first event of that step, against that channel's signups.
* ``funnel_totals``: the dashboard's sum of *daily* distinct users, which
  counts user-days.

None of them is sequential: a user counts at a step with or without the earlier
ones, so rates can exceed 1.  Rate baselines are taken with windows over the
handful of step rows, never with a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import percent_text, safe_ratio, step_position
from eventlens.operators.filters import filter_event_types
from eventlens.schema import FUNNEL_STEPS, STAGED_KEEP


def _step_users(clean: DataFrame, steps: Sequence[str]) -> DataFrame:
    return (
        filter_event_types(clean, steps)
        .where(F.col("user_id").isNotNull())
        .groupBy("event_type")
        .agg(F.countDistinct("user_id").alias("users"))
        .select(step_position(F.col("event_type"), steps).alias("step"), "event_type", "users")
    )


def funnel(clean: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Batch funnel: step, event_type, users, rate against the first step that has users."""
    by_step = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    counts = _step_users(clean, steps)
    return counts.withColumn("conversion_rate", safe_ratio(F.col("users"), F.first("users").over(by_step)))


def funnel_from_baseline(
    clean: DataFrame, steps: Sequence[str] = FUNNEL_STEPS, baseline: str = "signup"
) -> DataFrame:
    """Explorer funnel: step, event_type, users, rate against the named baseline step."""
    whole = Window.partitionBy()
    counts = _step_users(clean, steps)
    base = F.max(F.when(F.col("event_type") == baseline, F.col("users"))).over(whole)
    return counts.withColumn("conversion_rate", safe_ratio(F.col("users"), base))


def first_step_events(clean: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Per (user, step type): the earliest event (NULL times last, then channel, NULL last).

    ``min`` over a struct whose leading fields encode the order gives the chosen
    row in one partial-then-final aggregation, so a heavy user never needs its
    rows gathered in one place.
    """
    order_key = F.struct(
        F.col("timestamp").isNull().alias("ts_missing"),
        F.col("timestamp").alias("ts"),
        F.col("channel").isNull().alias("channel_missing"),
        F.col("channel").alias("ch"),
    )
    return (
        filter_event_types(clean, steps)
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "event_type")
        .agg(F.min(order_key).alias("first"))
        .select("user_id", "event_type", F.col("first.ts").alias("timestamp"), F.col("first.ch").alias("channel"))
    )


def funnel_by_channel(
    first_steps: DataFrame,
    steps: Sequence[str] = FUNNEL_STEPS,
    baseline: str = "signup",
    segment: str = "channel",
) -> DataFrame:
    """Per (channel, step): credited users, the channel's signups, and their ratio."""
    per_channel = Window.partitionBy(segment)
    counts = (
        first_steps.where(F.col(segment).isNotNull())
        .groupBy(segment, "event_type")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    base = F.max(F.when(F.col("event_type") == baseline, F.col("users"))).over(per_channel)
    return counts.select(
        segment,
        step_position(F.col("event_type"), steps).alias("step"),
        "event_type",
        "users",
        base.alias("baseline"),
    ).withColumn("conversion_rate", safe_ratio(F.col("users"), F.col("baseline")))


def daily_funnel(staged: DataFrame) -> DataFrame:
    """Funnel mart: distinct users per (event_date, staged type), 'other' and NULL dates included."""
    return staged.groupBy("event_date", "event_type").agg(F.countDistinct("user_id").alias("users"))


def funnel_totals(daily: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Dashboard funnel: daily distinct users summed over days (user-days), signup and create_project."""
    return (
        filter_event_types(daily, STAGED_KEEP)
        .groupBy("event_type")
        .agg(F.sum("users").cast("long").alias("users"))
        .select("event_type", "users", step_position(F.col("event_type"), steps).alias("step"))
    )


def activation_rate(clean: DataFrame) -> DataFrame:
    """One row: create_project over signup, as user-days (dashboard) and as distinct users (explorer).

    Both come from one pass over the distinct (date, type, user) triples of the
    two step types: the dashboard's sum of daily distinct users is the number of
    such triples per type, and the explorer's distinct users is their distinct
    user count.  Missing or zero denominators give 0.0.
    """
    triples = (
        filter_event_types(clean, STAGED_KEEP)
        .where(F.col("user_id").isNotNull())
        .select("event_date", "event_type", "user_id")
        .distinct()
    )
    is_signup = F.col("event_type") == "signup"
    is_create = F.col("event_type") == "create_project"
    totals = triples.agg(
        F.count_if(is_create).alias("create_days"),
        F.count_if(is_signup).alias("signup_days"),
        F.countDistinct(F.when(is_create, F.col("user_id"))).alias("create_users"),
        F.countDistinct(F.when(is_signup, F.col("user_id"))).alias("signup_users"),
    )
    from_totals = F.coalesce(safe_ratio(F.col("create_days"), F.col("signup_days")), F.lit(0.0))
    from_users = F.coalesce(safe_ratio(F.col("create_users"), F.col("signup_users")), F.lit(0.0))
    return totals.select(
        from_totals.alias("from_totals"),
        from_users.alias("from_users"),
    ).select(
        "from_totals",
        "from_users",
        percent_text(F.col("from_totals")).alias("from_totals_text"),
        percent_text(F.col("from_users")).alias("from_users_text"),
    )


def funnel_from_baseline_by(
    clean: DataFrame, segment: str, steps: Sequence[str] = FUNNEL_STEPS, baseline: str = "signup"
) -> DataFrame:
    """``funnel_from_baseline`` for every segment value at once, filtering before counting.

    A user counts in every segment where they have the step.  One aggregation
    over (segment, step) answers all segments; the baseline is a window over
    the segment's few step rows.
    """
    per_segment = Window.partitionBy(segment)
    counts = (
        filter_event_types(clean, steps)
        .where(F.col("user_id").isNotNull() & F.col(segment).isNotNull())
        .groupBy(segment, "event_type")
        .agg(F.countDistinct("user_id").alias("users"))
    )
    base = F.max(F.when(F.col("event_type") == baseline, F.col("users"))).over(per_segment)
    return counts.select(
        segment, step_position(F.col("event_type"), steps).alias("step"), "event_type", "users",
        safe_ratio(F.col("users"), base).alias("conversion_rate"),
    )


# Reference statements over the clean rows (``clean``) and staged rows (``staged``) for DuckDB.
_STEP_CASE = "CASE event_type WHEN 'signup' THEN 1 WHEN 'login' THEN 2 WHEN 'create_project' THEN 3 END"

STEP_USERS_SQL = f"""
SELECT {_STEP_CASE}::BIGINT AS step, event_type, count(DISTINCT user_id) AS users
FROM clean
WHERE event_type IN ('signup', 'login', 'create_project') AND user_id IS NOT NULL
GROUP BY event_type
"""

FUNNEL_SQL = f"""
SELECT step, event_type, users,
       users::DOUBLE / first(users) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
         AS conversion_rate
FROM ({STEP_USERS_SQL})
"""

FUNNEL_FROM_BASELINE_SQL = f"""
SELECT step, event_type, users,
       users::DOUBLE / max(CASE WHEN event_type = 'signup' THEN users END) OVER () AS conversion_rate
FROM ({STEP_USERS_SQL})
"""

FIRST_STEP_EVENTS_SQL = """
SELECT user_id, event_type, "timestamp", channel FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, event_type
                               ORDER BY "timestamp" NULLS LAST, channel NULLS LAST) AS rn
  FROM clean
  WHERE event_type IN ('signup', 'login', 'create_project') AND user_id IS NOT NULL
) WHERE rn = 1
"""

FUNNEL_BY_CHANNEL_SQL = f"""
WITH firsts AS ({FIRST_STEP_EVENTS_SQL}),
counts AS (
  SELECT channel, {_STEP_CASE}::BIGINT AS step, event_type, count(*) AS users
  FROM firsts WHERE channel IS NOT NULL GROUP BY channel, event_type
)
SELECT channel, step, event_type, users,
       max(CASE WHEN event_type = 'signup' THEN users END) OVER (PARTITION BY channel) AS baseline,
       users::DOUBLE / max(CASE WHEN event_type = 'signup' THEN users END) OVER (PARTITION BY channel)
         AS conversion_rate
FROM counts
"""

DAILY_FUNNEL_SQL = """
SELECT event_date, event_type, count(DISTINCT user_id) AS users FROM staged GROUP BY event_date, event_type
"""

FUNNEL_TOTALS_SQL = f"""
SELECT event_type, sum(users)::BIGINT AS users, {_STEP_CASE}::BIGINT AS step
FROM ({DAILY_FUNNEL_SQL}) WHERE event_type IN ('signup', 'create_project') GROUP BY event_type
"""

ACTIVATION_RATE_SQL = f"""
WITH totals AS ({FUNNEL_TOTALS_SQL}),
steps AS ({FUNNEL_FROM_BASELINE_SQL}),
rates AS (
  SELECT coalesce((SELECT users FROM totals WHERE event_type = 'create_project')::DOUBLE
                  / nullif((SELECT users FROM totals WHERE event_type = 'signup'), 0), 0.0) AS from_totals,
         coalesce((SELECT conversion_rate FROM steps WHERE event_type = 'create_project'), 0.0) AS from_users
)
SELECT from_totals, from_users,
       printf('%.2f%%', round_even(from_totals * 10000, 0) / 100) AS from_totals_text,
       printf('%.2f%%', round_even(from_users * 10000, 0) / 100) AS from_users_text
FROM rates
"""

CHANNEL_FILTERED_FUNNELS_SQL = f"""
WITH counts AS (
  SELECT channel, {_STEP_CASE}::BIGINT AS step, event_type, count(DISTINCT user_id) AS users
  FROM clean
  WHERE event_type IN ('signup', 'login', 'create_project') AND user_id IS NOT NULL AND channel IS NOT NULL
  GROUP BY channel, event_type
)
SELECT channel, step, event_type, users,
       users::DOUBLE / max(CASE WHEN event_type = 'signup' THEN users END) OVER (PARTITION BY channel)
         AS conversion_rate
FROM counts
"""

EXPLORER_FUNNEL_SQL = STEP_USERS_SQL.replace(
    "WHERE event_type IN",
    "WHERE channel = 'paid_ads' AND \"timestamp\" BETWEEN TIMESTAMP '2024-03-01 00:00:00' "
    "AND TIMESTAMP '2024-03-31 00:00:00' AND event_type IN",
)
EXPLORER_FUNNEL_SQL = f"""
SELECT step, event_type, users,
       users::DOUBLE / max(CASE WHEN event_type = 'signup' THEN users END) OVER () AS conversion_rate
FROM ({EXPLORER_FUNNEL_SQL})
"""
