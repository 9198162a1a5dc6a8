"""Cohorts and retention: daily cohorts (the mart), monthly and weekly matrices.

A cohort starts at a user's first active date of *any* event type, and
retention at age N is activity on exactly period N, so curves can rise again.

Scale notes.  Cohort counts use a single scan per user: each user is reduced
to ``min(date)`` and the set of active periods, which is bounded by the number
of days (or months) in the log however active the user is, and both
aggregates combine partially on the map side.  Exploding the set and counting
rows per (cohort, age) then needs no join back to the events.  Operators that
must return one row per event (``events_with_cohort``,
``events_with_first_seen``) join a per-user table back instead of using a
window partitioned by user.  Give them that table as read from storage: an
aggregate right below the join would keep adaptive execution from splitting the
busiest account over several tasks.  Each task looks its events up in a hash
table of its users instead of sorting them, so memory follows the users and not
the events of a busy account.  Matrices stay long until the
last step and pivot over a fixed list of ages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import month_index, month_label, round_half_even, safe_ratio, week_label

MONTH_AGES = tuple(range(6))
WEEK_AGES = tuple(range(14))


def _dated_users(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())


def user_cohorts(staged: DataFrame) -> DataFrame:
    """Each user's cohort_date: their first staged date of any type."""
    return _dated_users(staged).groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))


def events_with_cohort(staged: DataFrame, cohorts: DataFrame | None = None) -> DataFrame:
    """Every dated staged row of a known user with cohort_date and days_since_signup.

    ``cohorts`` is the saved result of ``user_cohorts``; without it, it is computed here.
    """
    if cohorts is None:
        cohorts = user_cohorts(staged)
    return _dated_users(staged).join(cohorts.hint("shuffle_hash"), "user_id", "inner").select(
        "user_id",
        "cohort_date",
        F.datediff("event_date", "cohort_date").cast("long").alias("days_since_signup"),
    )


def daily_cohort_counts(staged: DataFrame) -> DataFrame:
    """Distinct users per (cohort_date, days_since_signup), active on exactly that day."""
    per_user = _dated_users(staged).groupBy("user_id").agg(
        F.min("event_date").alias("cohort_date"),
        F.collect_set("event_date").alias("days"),
    )
    return (
        per_user.select("cohort_date", F.explode("days").alias("event_date"))
        .groupBy("cohort_date", F.datediff("event_date", "cohort_date").cast("long").alias("days_since_signup"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def daily_retention(counts: DataFrame) -> DataFrame:
    """Cohort mart: counts with cohort_size (users at age 0) and retention_rate."""
    per_cohort = Window.partitionBy("cohort_date")
    size = F.max(F.when(F.col("days_since_signup") == 0, F.col("users"))).over(per_cohort)
    return counts.withColumn("cohort_size", size).withColumn(
        "retention_rate", safe_ratio(F.col("users"), F.col("cohort_size"))
    )


def first_seen(clean: DataFrame) -> DataFrame:
    """Each known user's earliest event time."""
    return clean.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min("timestamp").alias("first_seen"))


def events_with_first_seen(clean: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Clean events of known users with the user's earliest event time as first_seen.

    ``first`` is the saved result of ``first_seen``; without it, it is computed here.
    """
    if first is None:
        first = first_seen(clean)
    known = clean.where(F.col("user_id").isNotNull())
    return known.select("user_id", "event_type", "timestamp").join(first.hint("shuffle_hash"), "user_id", "inner")


def monthly_cohort_counts(clean: DataFrame) -> DataFrame:
    """Distinct users per (cohort_month, cohort_index); the index counts calendar months."""
    per_user = (
        clean.where(F.col("user_id").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy("user_id")
        .agg(F.collect_set(F.trunc("timestamp", "month")).alias("months"))
        .select(F.array_min("months").alias("cohort"), "months")
    )
    return (
        per_user.select("cohort", F.explode("months").alias("month"))
        .groupBy(
            month_label(F.col("cohort")).alias("cohort_month"),
            month_index(F.col("cohort"), F.col("month")).alias("cohort_index"),
        )
        .agg(F.count(F.lit(1)).alias("users"))
    )


def _observed(rows: DataFrame, age: str) -> list[int]:
    """The ages that occur, in order; bounded by the length of the log."""
    return sorted(row[0] for row in rows.select(age).where(F.col(age).isNotNull()).distinct().collect())


def monthly_retention_matrix(counts: DataFrame, ages: Sequence[int] | None = None) -> DataFrame:
    """One row per cohort month, one fraction column per month index; gaps stay NULL.

    Without ``ages``, every month index that occurs has a column.
    """
    ages = _observed(counts, "cohort_index") if ages is None else ages
    per_cohort = Window.partitionBy("cohort_month")
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("users"))).over(per_cohort)
    rates = counts.withColumn("rate", safe_ratio(F.col("users"), size))
    matrix = rates.groupBy("cohort_month").pivot("cohort_index", list(ages)).agg(F.first("rate"))
    return matrix.select("cohort_month", *[F.col(str(a)).cast("double").alias(str(a)) for a in ages])


def weekly_retention_matrix(cohorts: DataFrame, ages: Sequence[int] | None = None) -> DataFrame:
    """Per cohort week and day N: unweighted mean of daily cohorts' rates, in percent.

    Cohorts without a row at an age are left out of that cell's mean; cells with
    no cohort at all are 0.0.  Percentages are rounded half to even to 1 decimal.
    Without ``ages``, every age that occurs has a column.
    """
    ages = _observed(cohorts, "days_since_signup") if ages is None else ages
    matrix = (
        cohorts.withColumn("cohort_week", week_label(F.col("cohort_date")))
        .groupBy("cohort_week")
        .pivot("days_since_signup", list(ages))
        .agg(F.avg("retention_rate"))
    )
    cells = [
        F.coalesce(round_half_even(F.col(str(a)) * F.lit(100.0), 1), F.lit(0.0)).alias(str(a))
        for a in ages
    ]
    return matrix.select("cohort_week", *cells)


def _every_age(cells: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """(scope..., cohort, age, retention) cells with a row for each cohort at each age that its scope has.

    Cohorts and ages are bounded by the calendar.
    """
    ages = cells.groupBy(*scope).agg(F.collect_set("age").alias("_ages"))
    cohorts = cells.select(*scope, "cohort").distinct()
    grid = cohorts.join(ages, list(scope)) if scope else cohorts.crossJoin(F.broadcast(ages))
    return grid.select(*scope, "cohort", F.explode("_ages").alias("age")).join(cells, [*scope, "cohort", "age"], "left")


def monthly_heatmap(counts: DataFrame) -> DataFrame:
    """Cells (cohort, age, retention) of the monthly matrix at every observed month index; gaps stay NULL."""
    size = F.max(F.when(F.col("cohort_index") == 0, F.col("users"))).over(Window.partitionBy("cohort_month"))
    rate = safe_ratio(F.col("users"), size)
    return _every_age(counts.select(F.col("cohort_month").alias("cohort"), F.col("cohort_index").alias("age"), rate.alias("retention")))


def weekly_heatmap(cohorts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Cells (scope..., cohort, age, retention) of the weekly matrix, in percent, at every observed age.

    ``scope`` names columns of ``cohorts``, each value of which has a heatmap of its own.
    """
    means = cohorts.groupBy(*scope, week_label(F.col("cohort_date")).alias("cohort"), F.col("days_since_signup").alias("age")).agg(
        round_half_even(F.avg("retention_rate") * F.lit(100.0), 1).alias("retention")
    )
    return _every_age(means, scope).fillna(0.0, ["retention"])


def retention_heatmaps(monthly_counts: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Both heatmaps, a row per cell: heatmap ('monthly' or 'weekly'), cohort, age, retention."""
    return (
        monthly_heatmap(monthly_counts)
        .withColumn("heatmap", F.lit("monthly"))
        .unionByName(weekly_heatmap(cohorts).withColumn("heatmap", F.lit("weekly")))
        .select("heatmap", "cohort", "age", "retention")
    )


# Reference statements over the clean rows (``clean``) and staged rows (``staged``) for DuckDB.
USER_COHORTS_SQL = """
SELECT user_id, min(event_date) AS cohort_date FROM staged
WHERE user_id IS NOT NULL AND event_date IS NOT NULL GROUP BY user_id
"""

EVENTS_WITH_COHORT_SQL = f"""
SELECT s.user_id, c.cohort_date, date_diff('day', c.cohort_date, s.event_date)::BIGINT AS days_since_signup
FROM staged s JOIN ({USER_COHORTS_SQL}) c USING (user_id)
WHERE s.event_date IS NOT NULL
"""

DAILY_COHORT_COUNTS_SQL = f"""
SELECT cohort_date, days_since_signup, count(DISTINCT user_id) AS users
FROM ({EVENTS_WITH_COHORT_SQL}) GROUP BY cohort_date, days_since_signup
"""

DAILY_RETENTION_SQL = f"""
SELECT cohort_date, days_since_signup, users,
       max(CASE WHEN days_since_signup = 0 THEN users END) OVER (PARTITION BY cohort_date) AS cohort_size,
       users::DOUBLE / max(CASE WHEN days_since_signup = 0 THEN users END) OVER (PARTITION BY cohort_date)
         AS retention_rate
FROM ({DAILY_COHORT_COUNTS_SQL})
"""

EVENTS_WITH_FIRST_SEEN_SQL = """
SELECT user_id, event_type, "timestamp", min("timestamp") OVER (PARTITION BY user_id) AS first_seen
FROM clean WHERE user_id IS NOT NULL
"""

MONTHLY_COHORT_COUNTS_SQL = """
WITH dated AS (
  SELECT user_id, "timestamp", min("timestamp") OVER (PARTITION BY user_id) AS first_ts
  FROM clean WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT strftime(first_ts, '%Y-%m') AS cohort_month,
       ((year("timestamp") - year(first_ts)) * 12 + month("timestamp") - month(first_ts))::BIGINT AS cohort_index,
       count(DISTINCT user_id) AS users
FROM dated GROUP BY 1, 2
"""


def monthly_matrix_sql(counts_sql: str, ages=MONTH_AGES) -> str:
    """Reference statement of the monthly matrix over a statement of monthly counts."""
    cells = ",\n       ".join(
        f"max(CASE WHEN cohort_index = {a} THEN users END)::DOUBLE / max(CASE WHEN cohort_index = 0 THEN users END)"
        f' AS "{a}"'
        for a in ages
    )
    return f"SELECT cohort_month,\n       {cells}\nFROM ({counts_sql}) GROUP BY cohort_month"


def weekly_matrix_sql(cohort_sql: str, ages=WEEK_AGES) -> str:
    """Reference statement of the weekly matrix over a statement of daily retention rows."""
    cells = ",\n       ".join(
        f"coalesce(round_even(avg(CASE WHEN days_since_signup = {a} THEN retention_rate END) * 100 * 10, 0) / 10, 0.0)"
        f' AS "{a}"'
        for a in ages
    )
    week = "CAST(date_trunc('week', cohort_date) AS DATE)"
    label = f"CAST({week} AS VARCHAR) || '/' || CAST({week} + 6 AS VARCHAR)"
    return f"SELECT {label} AS cohort_week,\n       {cells}\nFROM ({cohort_sql}) GROUP BY 1"


MONTHLY_RETENTION_MATRIX_SQL = monthly_matrix_sql(MONTHLY_COHORT_COUNTS_SQL)
WEEKLY_RETENTION_MATRIX_SQL = weekly_matrix_sql(DAILY_RETENTION_SQL)

COHORTS_BETWEEN_SQL = f"""
SELECT * FROM ({DAILY_RETENTION_SQL}) WHERE cohort_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

DASHBOARD_WEEKLY_RETENTION_SQL = weekly_matrix_sql(COHORTS_BETWEEN_SQL)

RETENTION_RANGE_CHECK_SQL = f"""
SELECT cohort_date, days_since_signup, retention_rate FROM ({DAILY_RETENTION_SQL})
WHERE retention_rate < 0 OR retention_rate > 1
"""

# Monthly cohorts recomputed after the explorer's filter (paid_ads, 2024-03-01 .. 2024-06-30).
EXPLORER_MONTHLY_RETENTION_SQL = monthly_matrix_sql(
    MONTHLY_COHORT_COUNTS_SQL.replace(
        "FROM clean WHERE user_id IS NOT NULL",
        "FROM clean WHERE channel = 'paid_ads' AND \"timestamp\" BETWEEN TIMESTAMP '2024-03-01 00:00:00' "
        "AND TIMESTAMP '2024-06-30 00:00:00' AND user_id IS NOT NULL",
    )
)

RETENTION_HEATMAPS_SQL = f"""
WITH m AS ({MONTHLY_COHORT_COUNTS_SQL}),
w AS (
  SELECT CAST(date_trunc('week', cohort_date) AS DATE) AS monday, days_since_signup AS age, avg(retention_rate) AS rate
  FROM ({DAILY_RETENTION_SQL}) GROUP BY 1, 2)
SELECT 'monthly' AS heatmap, c.cohort_month AS cohort, a.cohort_index AS age,
       m.users::DOUBLE / (SELECT users FROM m z WHERE z.cohort_month = c.cohort_month AND z.cohort_index = 0) AS retention
FROM (SELECT DISTINCT cohort_month FROM m) c CROSS JOIN (SELECT DISTINCT cohort_index FROM m) a
LEFT JOIN m ON m.cohort_month = c.cohort_month AND m.cohort_index = a.cohort_index
UNION ALL
SELECT 'weekly', CAST(c.monday AS VARCHAR) || '/' || CAST(c.monday + 6 AS VARCHAR), a.age, coalesce(round_even(w.rate * 1000, 0) / 10, 0.0)
FROM (SELECT DISTINCT monday FROM w) c CROSS JOIN (SELECT DISTINCT age FROM w) a
LEFT JOIN w ON w.monday = c.monday AND w.age = a.age
"""
