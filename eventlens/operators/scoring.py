"""How likely each user is to come back, learned from the log's own past.

A logistic regression learns from users as they were one horizon before the as-of date,
when it is known who was active in the days that followed, and scores them as they are at
that date.  Events after it are never read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.filters import DateLike, as_date

#: Trailing windows, in days, over which active days and events are counted.
WINDOWS = (7, 14, 28, 56)


def activity_features(days: DataFrame, as_of: dt.date) -> DataFrame:
    """Each user's activity up to ``as_of`` from (user_id, event_date, events): recency, tenure, trailing counts."""
    age = F.datediff(F.lit(as_of), "event_date")
    counts = [
        F.log1p(F.sum(F.when(age < n, value).otherwise(0))).alias(f"{name}_{n}")
        for n in WINDOWS
        for name, value in (("days", F.lit(1)), ("events", F.col("events")))
    ]
    return (
        days.where(F.col("event_date") <= F.lit(as_of))
        .groupBy("user_id")
        .agg(F.log1p(F.min(age)).alias("recency"), F.log1p(F.max(age)).alias("tenure"), F.log1p(F.count("*")).alias("days_all"), *counts)
    )


def user_days(clean: DataFrame) -> DataFrame:
    """(user_id, event_date, events): each known user's days of activity."""
    dated = clean.where(F.col("user_id").isNotNull() & F.col("event_date").isNotNull())
    return dated.groupBy("user_id", "event_date").agg(F.count("*").alias("events"))


def return_scores(days: DataFrame, as_of: DateLike = dt.date(2024, 5, 31), horizon: int = 28) -> DataFrame:
    """Per user seen by ``as_of``: the estimated probability of an event in the ``horizon`` days after it.

    ``days`` is the saved result of ``user_days``, as it is read several times.
    A log that does not reach back a horizon before ``as_of``, or in which then all
    or none came back, gives everyone the share that did, or 0.5 without any user.
    """
    as_of = as_date(as_of)
    before = as_of - dt.timedelta(days=horizon)
    days = days.where(F.col("event_date") <= F.lit(as_of))
    came = days.where(F.col("event_date") > F.lit(before)).select("user_id", F.lit(1.0).alias("came")).distinct()
    known = activity_features(days, before).join(came, "user_id", "left").fillna(0.0, ["came"])
    users, share = known.agg(F.count("*"), F.avg("came")).first()
    now = activity_features(days, as_of)
    if not users or share in (0.0, 1.0):
        return now.select("user_id", F.lit(0.5 if not users else share).alias("score"))
    rows = VectorAssembler(inputCols=[c for c in now.columns if c != "user_id"], outputCol="features")
    model = LogisticRegression(labelCol="came", regParam=1e-4, maxIter=100).fit(rows.transform(known))
    return model.transform(rows.transform(now)).select("user_id", vector_to_array("probability")[1].alias("score"))
