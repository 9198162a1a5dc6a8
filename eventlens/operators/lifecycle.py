"""How users come, stay and leave: weekly growth, ordered steps, and actions that keep users.

Events are first reduced to distinct (user, week), (user, type, day) or similar rows,
combined before the shuffle.  What is left of a user is bounded by the calendar and the
variety of types, so windows per user stay small even for the busiest account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions import month_label, safe_ratio
from eventlens.operators.filters import DateLike, as_date, filter_event_types
from eventlens.schema import FUNNEL_STEPS


def _active(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())


def growth_accounting(clean: DataFrame) -> DataFrame:
    """Per Monday-to-Sunday week: active users, split into new, retained and returning, and users lost.

    A user is retained when also active the week before, returning when only active
    earlier, and lost in the week that follows a week of activity without any.  Weeks
    without activity have a row only right after one with activity.
    """
    weeks = _active(clean).select("user_id", F.trunc("event_date", "week").alias("week_start")).distinct()
    by_user = Window.partitionBy("user_id").orderBy("week_start")
    following = F.date_add("week_start", 7)
    seen = weeks.select(
        "week_start",
        F.date_add(F.lag("week_start").over(by_user), 7).alias("expected"),
        F.coalesce(F.lead("week_start").over(by_user) != following, F.lit(True)).alias("leaves"),
    )

    def step(week: Column, **flags: Column) -> Column:
        names = ("active", "new", "retained", "returning", "lost")
        return F.struct(week.alias("week_start"), *[flags.get(n, F.lit(False)).cast("long").alias(n) for n in names])

    steps = F.array(
        step(
            F.col("week_start"),
            active=F.lit(True),
            new=F.col("expected").isNull(),
            retained=F.coalesce(F.col("expected") == F.col("week_start"), F.lit(False)),
            returning=F.coalesce(F.col("expected") < F.col("week_start"), F.lit(False)),
        ),
        step(following, lost=F.col("leaves")),
    )
    counts = seen.select(F.inline(steps)).groupBy("week_start").agg(
        F.sum("active").alias("active_users"),
        *[F.sum(n).alias(f"{n}_users") for n in ("new", "retained", "returning", "lost")],
    )
    # One row per week: the whole of it is bounded by the calendar.
    last = F.max(F.when(F.col("active_users") > 0, F.col("week_start"))).over(Window.partitionBy())
    return counts.withColumn("_last", last).where(F.col("week_start") <= F.col("_last")).drop("_last")


def ordered_funnel(clean: DataFrame, steps: tuple[str, str, str] = FUNNEL_STEPS) -> DataFrame:
    """Per month of the first step: users who took the steps in order, and the median days it took.

    A step counts from the date of the one before; steps on one day are in order.
    """
    signup, login, create = steps
    day = lambda kind: F.when(F.col("event_type") == kind, F.col("event_date"))
    per_user = (
        filter_event_types(_active(clean), steps)
        .groupBy("user_id")
        .agg(F.min(day(signup)).alias("first"), F.collect_set(day(login)).alias("logins"), F.collect_set(day(create)).alias("creates"))
        .where(F.col("first").isNotNull())
        .withColumn("second", F.array_min(F.filter("logins", lambda d: d >= F.col("first"))))
        .withColumn("third", F.array_min(F.filter("creates", lambda d: d >= F.col("second"))))
    )
    reached = F.array(
        *[
            F.struct(F.lit(i).cast("long").alias("step"), F.lit(kind).alias("event_type"), F.datediff(at, "first").alias("days"))
            for i, (kind, at) in enumerate(zip(steps, ("first", "second", "third")), 1)
        ]
    )
    rows = per_user.select(month_label(F.col("first")).alias("signup_month"), F.inline(reached)).where(F.col("days").isNotNull())
    counts = rows.groupBy("signup_month", "step", "event_type").agg(
        F.count(F.lit(1)).alias("users"), F.median("days").alias("median_days")
    )
    started = F.max(F.when(F.col("step") == 1, F.col("users"))).over(Window.partitionBy("signup_month"))
    return counts.select(
        "signup_month", "step", "event_type", "users", safe_ratio(F.col("users"), started).alias("conversion_rate"), "median_days"
    )


def early_action_retention(
    clean: DataFrame,
    cohorts: DataFrame,
    start: DateLike = dt.date(2024, 1, 1),
    end: DateLike = dt.date(2024, 5, 27),
    first_days: int = 7,
    window: tuple[int, int] = (28, 34),
) -> DataFrame:
    """Per action: how many of those who did it in their first days came back, and of those who did not.

    ``cohorts`` is the saved result of ``retention.user_cohorts``; users whose cohort_date
    lies from ``start`` to ``end`` count.  A user came back with any event at an age,
    in days, within ``window``.  Events are looked up by user in a hash table, not sorted.
    """
    chosen = cohorts.where(F.col("cohort_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    age = F.datediff("event_date", "cohort_date")
    marks = (
        _active(clean)
        .select("user_id", "event_type", "event_date")
        .join(chosen.hint("shuffle_hash"), "user_id")
        .select("user_id", "event_type", (age < first_days).alias("early"), age.between(*window).alias("late"))
        .where(F.col("early") | F.col("late"))
        .groupBy("user_id", "event_type")
        .agg(F.bool_or("early").alias("early"), F.bool_or("late").alias("late"))
        .withColumn("returned", F.bool_or("late").over(Window.partitionBy("user_id")))
    )
    everyone = marks.groupBy("user_id").agg(F.bool_or("late").alias("returned")).agg(
        F.count(F.lit(1)).alias("users"), F.count_if("returned").alias("back")
    )
    did = (
        marks.where(F.col("early") & F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("did_users"), F.count_if("returned").alias("did_returned"))
    )
    # ``everyone`` is one row.
    others = did.crossJoin(F.broadcast(everyone)).withColumns(
        {"other_users": F.col("users") - F.col("did_users"), "other_returned": F.col("back") - F.col("did_returned")}
    )
    return others.select(
        "event_type",
        "did_users",
        "did_returned",
        safe_ratio(F.col("did_returned"), F.col("did_users")).alias("did_rate"),
        "other_users",
        "other_returned",
        safe_ratio(F.col("other_returned"), F.col("other_users")).alias("other_rate"),
    )


# Reference statements over the clean rows (``clean``) for DuckDB.
GROWTH_ACCOUNTING_SQL = """
WITH pairs AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', event_date) AS DATE) AS week FROM clean
  WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
weeks AS (
  SELECT week FROM pairs UNION SELECT CAST(week + 7 AS DATE) FROM pairs WHERE week < (SELECT max(week) FROM pairs)),
now AS (
  SELECT p.week, count(*) AS active, count(*) FILTER (WHERE p.week = f.first) AS fresh, count(b.user_id) AS kept
  FROM pairs p JOIN (SELECT user_id, min(week) AS first FROM pairs GROUP BY 1) f USING (user_id)
  LEFT JOIN pairs b ON b.user_id = p.user_id AND b.week = p.week - 7 GROUP BY 1),
gone AS (
  SELECT CAST(p.week + 7 AS DATE) AS week, count(*) AS lost FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM pairs a WHERE a.user_id = p.user_id AND a.week = p.week + 7) GROUP BY 1)
SELECT week AS week_start, coalesce(active, 0) AS active_users, coalesce(fresh, 0) AS new_users,
       coalesce(kept, 0) AS retained_users, coalesce(active - fresh - kept, 0) AS returning_users, coalesce(lost, 0) AS lost_users
FROM weeks LEFT JOIN now USING (week) LEFT JOIN gone USING (week)
"""

ORDERED_FUNNEL_SQL = """
WITH days AS (SELECT DISTINCT user_id, event_type, event_date AS d FROM clean WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
one AS (SELECT user_id, min(d) AS a FROM days WHERE event_type = 'signup' GROUP BY 1),
two AS (SELECT o.user_id, a, min(d) AS b FROM one o JOIN days x ON x.user_id = o.user_id AND event_type = 'login' AND d >= a GROUP BY 1, 2),
three AS (SELECT t.user_id, a, min(d) AS c FROM two t JOIN days x ON x.user_id = t.user_id AND event_type = 'create_project' AND d >= b GROUP BY 1, 2),
reached AS (
  SELECT a, 1 AS step, 'signup' AS event_type, 0 AS days FROM one
  UNION ALL SELECT a, 2, 'login', date_diff('day', a, b) FROM two
  UNION ALL SELECT a, 3, 'create_project', date_diff('day', a, c) FROM three),
counts AS (SELECT strftime(a, '%Y-%m') AS signup_month, step, event_type, count(*) AS users, median(days)::DOUBLE AS median_days FROM reached GROUP BY 1, 2, 3)
SELECT signup_month, step::BIGINT AS step, event_type, users,
       users::DOUBLE / max(users) OVER (PARTITION BY signup_month) AS conversion_rate, median_days
FROM counts
"""

EARLY_ACTION_RETENTION_SQL = """
WITH aged AS (
  SELECT user_id, event_type, min(event_date) OVER (PARTITION BY user_id) AS cohort, event_date - min(event_date) OVER (PARTITION BY user_id) AS age
  FROM clean WHERE user_id IS NOT NULL AND event_date IS NOT NULL),
users AS (
  SELECT user_id, bool_or(age BETWEEN 28 AND 34) AS back FROM aged
  WHERE cohort BETWEEN DATE '2024-01-01' AND DATE '2024-05-27' GROUP BY 1),
did AS (SELECT DISTINCT user_id, event_type FROM aged JOIN users USING (user_id) WHERE age < 7 AND event_type IS NOT NULL),
counts AS (SELECT event_type, count(*) AS n, count(*) FILTER (WHERE back) AS r FROM did JOIN users USING (user_id) GROUP BY 1),
total AS (SELECT count(*) AS n, count(*) FILTER (WHERE back) AS r FROM users)
SELECT event_type, c.n AS did_users, c.r AS did_returned, c.r::DOUBLE / c.n AS did_rate,
       t.n - c.n AS other_users, t.r - c.r AS other_returned, (t.r - c.r)::DOUBLE / nullif(t.n - c.n, 0) AS other_rate
FROM counts c, total t
"""
