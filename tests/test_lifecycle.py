"""Return scores: better than ranking by recent events, and blind to what came later."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventlens.operators import scoring
from eventlens.sources import clean_events, read_event_log

AS_OF = dt.date(2024, 5, 31)


def test_scores_rank_users_and_ignore_later_events(spark, data_root):
    days = scoring.user_days(clean_events(read_event_log(spark, f"{data_root}/sf0.01/event_log.parquet"))).cache()
    scores = {r[0]: r[1] for r in scoring.return_scores(days, AS_OF).collect()}
    past = scoring.return_scores(days.where(F.col("event_date") <= F.lit(AS_OF)), AS_OF)
    assert all(abs(scores[user] - score) < 1e-6 for user, score in past.collect())
    later = F.datediff("event_date", F.lit(AS_OF))
    facts = days.groupBy("user_id").agg(
        F.coalesce(F.bool_or(later.between(1, 28)), F.lit(False)), F.sum(F.when(later.between(-27, 0), F.col("events")).otherwise(0))
    )
    rows = [(scores[user], recent, came) for user, came, recent in facts.collect() if user in scores]
    assert len(rows) == len(scores)

    def ranked(column):
        back, gone = ([r[column] for r in rows if r[2] is side] for side in (True, False))
        return sum((a > b) + (a == b) / 2 for a in back for b in gone) / (len(back) * len(gone))

    assert ranked(0) >= ranked(1)
    share = sum(r[2] for r in rows) / len(rows)
    assert sum((r[0] - r[2]) ** 2 for r in rows) / len(rows) <= 0.75 * share * (1 - share)


def test_scores_without_a_past(spark):
    days = spark.createDataFrame([(1, dt.date(2024, 5, 30), 2)], "user_id long, event_date date, events long")
    assert [tuple(r) for r in scoring.return_scores(days, AS_OF).collect()] == [(1, 0.5)]
    assert scoring.return_scores(days.where("false"), AS_OF).count() == 0
