"""Strict parsing of event time text.

Accepted forms are ``yyyy-MM-dd HH:mm:ss``, the same with ``T`` instead of the
blank, either with a fraction of a second, and ``yyyy-MM-dd`` alone (midnight).
The text is not trimmed and carries no zone.  A regular expression fixes the
shape, and ``try_cast`` to ``TIMESTAMP_NTZ`` rejects impossible calendar values
such as 2024-02-30, so anything else parses to NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?\z"


def parse_event_time(text: Column) -> Column:
    """Event time text to ``TIMESTAMP_NTZ``; NULL when the text is NULL or unreadable."""
    return F.when(text.rlike(TIME_TEXT_PATTERN), text.try_cast("timestamp_ntz"))
