"""Calendar buckets: months, ISO weeks and calendar-month offsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(day: Column) -> Column:
    """Month of a date or timestamp written yyyy-MM."""
    return F.date_format(day, "yyyy-MM")


def month_index(first: Column, later: Column) -> Column:
    """Calendar-month offset: 12 * year difference + month difference (31 Jan -> 1 Feb is 1)."""
    return (
        (F.year(later) - F.year(first)) * F.lit(12) + (F.month(later) - F.month(first))
    ).cast("long")


def week_label(day: Column) -> Column:
    """Monday-to-Sunday week of a date, written 'yyyy-MM-dd/yyyy-MM-dd'."""
    monday = F.trunc(day, "week")
    return F.concat_ws("/", monday.cast("string"), F.date_add(monday, 6).cast("string"))
