"""The event log reduced to one row per user, type, channel and day, for reports that share it.

Reports ask for distinct users, event counts and earliest or latest times.  All of these
follow from the reduced rows, so the raw times are parsed once however many reports there are,
and an account that sends the same event thousands of times a day is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def event_facts(clean: DataFrame) -> DataFrame:
    """Per (user_id, event_type, channel, event_date), NULLs included: events, first_time and last_time."""
    return clean.groupBy("user_id", "event_type", "channel", "event_date").agg(
        F.count("*").alias("events"), F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time")
    )


def first_events(facts: DataFrame) -> DataFrame:
    """Each fact's earliest event in the columns of clean events.

    Operators that look for distinct users, days, months or earliest events give the same
    result on these rows as on all events.
    """
    return facts.select("user_id", "event_type", F.col("first_time").alias("timestamp"), "event_date", "channel")


def _typed_events() -> Column:
    return F.coalesce(F.sum(F.when(F.col("event_type").isNotNull(), F.col("events"))), F.lit(0)).cast("long")


def user_summary(facts: DataFrame) -> DataFrame:
    """Per user: first_seen, last_seen and total_events (rows with a known type)."""
    return (
        facts.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min("first_time").alias("first_seen"), F.max("last_time").alias("last_seen"), _typed_events().alias("total_events"))
    )


def daily_activity(facts: DataFrame) -> DataFrame:
    """Per calendar day: distinct active users and typed events (NULL users' rows count)."""
    return (
        facts.where(F.col("event_date").isNotNull())
        .groupBy("event_date")
        .agg(F.countDistinct("user_id").alias("active_users"), _typed_events().alias("events"))
    )


def event_type_summary(facts: DataFrame) -> DataFrame:
    """Per exact cleaned type: total rows and distinct users reaching it."""
    return (
        facts.where(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(F.sum("events").cast("long").alias("total_events"), F.countDistinct("user_id").alias("unique_users"))
    )
