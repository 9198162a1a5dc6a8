"""Projections and filters: staging, funnel steps, date, time and channel slices.

The dashboard compares on *dates*, so its end day is included whole.  The
explorer compares *timestamps* against midnight of each end, so its range stops
at midnight at the start of the end date.  Both are kept as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions import stage_type
from eventlens.schema import ALL_CHANNELS, FUNNEL_STEPS, STAGED_KEEP

DateLike = dt.date | str | None


def as_date(value: DateLike) -> dt.date | None:
    """A date given as a date or ISO text (None stays None)."""
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def stage_events(
    clean: DataFrame, keep: Sequence[str] = STAGED_KEEP, carry: Sequence[str] = ()
) -> DataFrame:
    """Staging shape: user_id, coarse event_type (kept types or 'other'), event_date.

    ``carry`` names extra columns to keep after those three (such as loaded_at).
    """
    return clean.select(
        "user_id", stage_type(F.col("event_type"), keep).alias("event_type"), "event_date", *carry
    )


def filter_event_types(df: DataFrame, types: Sequence[str]) -> DataFrame:
    """Rows whose event_type equals one of the given types exactly."""
    return df.where(F.col("event_type").isin(list(types)))


def funnel_step_events(clean: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Clean events of the funnel's step types: user_id, event_type, timestamp, channel."""
    return filter_event_types(clean, steps).select("user_id", "event_type", "timestamp", "channel")


def events_between(staged: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Staged rows with start <= event_date <= end (whole end day included)."""
    return staged.where(
        F.col("event_date").between(F.lit(as_date(start)), F.lit(as_date(end)))
    ).select("user_id", "event_type", "event_date")


def dau_between(dau: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Rows of the daily-active-users table inside an inclusive date range."""
    return dau.where(F.col("event_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def cohorts_between(cohorts: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Cohort rows whose cohort *started* in the range, at all their ages."""
    return cohorts.where(F.col("cohort_date").between(F.lit(as_date(start)), F.lit(as_date(end))))


def filter_time_range(events: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Explorer time filter: start 00:00:00 <= timestamp <= end 00:00:00.

    Skipped when either end is missing; NULL timestamps never pass an applied filter.
    """
    start_d, end_d = as_date(start), as_date(end)
    if start_d is None or end_d is None:
        return events
    lo = F.lit(f"{start_d.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{end_d.isoformat()} 00:00:00").cast("timestamp_ntz")
    return events.where(F.col("timestamp").between(lo, hi))


def filter_segment(events: DataFrame, value: str, segment: str = "channel") -> DataFrame:
    """Exact equality filter on a segment column; the choice 'All' switches it off."""
    if value == ALL_CHANNELS:
        return events
    return events.where(F.col(segment) == F.lit(value))


def explorer_filter(clean: DataFrame, channel: str, start: DateLike, end: DateLike) -> DataFrame:
    """The explorer's selection: channel first, then the time range."""
    return filter_time_range(filter_segment(clean, channel), start, end)


# Reference statements over the clean rows (``clean``) for DuckDB.
STAGE_EVENTS_SQL = """
SELECT user_id,
       CASE WHEN event_type IN ('signup', 'create_project') THEN event_type ELSE 'other' END AS event_type,
       event_date
FROM clean
"""

FUNNEL_STEP_EVENTS_SQL = """
SELECT user_id, event_type, "timestamp", channel FROM clean
WHERE event_type IN ('signup', 'login', 'create_project')
"""

EVENTS_BETWEEN_SQL = """
SELECT user_id, event_type, event_date FROM staged
WHERE event_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
"""

EVENTS_IN_TIME_RANGE_SQL = """
SELECT user_id, event_type, "timestamp", channel FROM clean
WHERE "timestamp" BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-31 00:00:00'
"""

EVENTS_FOR_CHANNEL_SQL = """
SELECT user_id, event_type, "timestamp", channel FROM clean WHERE channel = 'paid_ads'
"""


def over_events(body: str) -> str:
    """A DuckDB statement over ``event_log``: ``body`` may read the views ``clean`` and ``staged``."""
    from eventlens.sources.event_log import CLEAN_EVENTS_SQL

    return f"WITH clean AS ({CLEAN_EVENTS_SQL}),\nstaged AS ({STAGE_EVENTS_SQL})\nSELECT * FROM ({body}) AS result"

