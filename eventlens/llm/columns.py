"""Column expressions over whole texts, made of built-in functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"
BREAK = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text in order; empty for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), BREAK), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def indices(count: Column) -> Column:
    """0 .. count-1 as an array."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(F.array().cast("array<int>"))


def repeated_window_words(word_list: Column, width: int = 3) -> Column:
    """How many words lie in a ``width``-word window that occurs twice or more, first one included."""
    count = F.size(word_list)

    def windows(hashes: Column) -> Column:
        return F.transform(
            indices(count - (width - 1)),
            lambda i: F.struct(F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]).alias("h"), i.alias("i")),
        )

    def starts(found: Column) -> Column:
        def repeated(k: Column) -> Column:
            own = F.get(found, k)["h"]
            return F.coalesce(own == F.get(found, k - 1)["h"], F.lit(False)) | F.coalesce(own == F.get(found, k + 1)["h"], F.lit(False))

        return F.transform(F.filter(indices(F.size(found)), repeated), lambda k: F.get(found, k)["i"])

    def covered(at: Column) -> Column:
        step = lambda j: F.least(F.lit(width), F.coalesce(F.get(at, j + 1) - F.get(at, j), F.lit(width)))
        return F.aggregate(indices(F.size(at)), F.lit(0).cast("long"), lambda total, j: total + step(j))

    hashes = F.transform(word_list, lambda w: F.xxhash64(w))
    return bind(F.sort_array(bind(hashes, windows)), lambda found: bind(F.sort_array(starts(found)), covered))
