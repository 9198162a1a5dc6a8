"""Passages that documents share with test items, found by winnowing.

A passage shared by a document and an item shows up as equal spans of ``span`` words.  In
every span only the smallest hash of its ``gram``-word sequences is kept, its fingerprint.
Equal spans have equal fingerprints, so a join of fingerprints misses no shared span;
every hit is then extended to the whole spans around it, and only equal ones count.
Most documents share nothing with any item, so a bitmap of the items' fingerprints keeps
almost all of theirs out of the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.bpe import ragged
from eventlens.llm.textarrays import hash_words, mix, text_bytes, text_runs
from eventlens.session import work_root

SPAN = 10
GRAM = 6
#: Bits of the bitmap of fingerprints; 4 MB, whatever the number of items.
BITMAP_BITS = 1 << 25

# Words are letters, digits and all characters beyond ASCII; A-Z count as a-z.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = 0x20
_PLAIN[0x41:0x5B] += 0x20

_FACTORS = np.random.default_rng(12).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)

SPANS = "array<struct<start:int,width:int,fingerprint:long,span:long>>"


def _sequence_hashes(words: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of the ``width`` words from each start."""
    value = np.full(len(starts), width, np.uint64)
    for k in range(width):
        value += words[starts + k] * _FACTORS[k % 64] * np.uint64(2 * (k // 64) + 1)
    return mix(value)


def winnow(words: np.ndarray, begins: np.ndarray, counts: np.ndarray, width: int, gram: int, known: np.ndarray | None = None):
    """Spans of ``width`` words of each text (``counts`` words from ``begins``): start, fingerprint, hash of the span.

    With ``known``, a bitmap, only spans whose fingerprint is marked there.
    """
    gram = min(gram, width)
    starts = ragged(begins, np.maximum(counts - width + 1, 0))
    grams = _sequence_hashes(words, np.arange(max(len(words) - gram + 1, 0)), gram)
    least = grams[starts]
    for k in range(1, width - gram + 1):
        np.minimum(least, grams[starts + k], out=least)
    if known is not None:
        at = (least & np.uint64(BITMAP_BITS - 1)).astype(np.int64)
        marked = (known[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        starts, least = starts[marked], least[marked]
    return starts, least, _sequence_hashes(words, starts, width)


def _find_spans(rows: DataFrame, span: int, gram: int, widths: list[int] | None = None, bitmap: np.ndarray | None = None) -> DataFrame:
    """The rows (row, id, text) with n_words and their spans instead of the text.

    Without ``widths``, texts of fewer than ``span`` words are one span of all their words.
    """
    shared = rows.sparkSession.sparkContext.broadcast(bitmap)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch, "text"):
                data, at = text_bytes(run.column("text"))
                words, first = hash_words(_PLAIN[data], at)
                begins, counts = first[:-1], np.diff(first)
                own = np.minimum(counts, span)
                found = []
                for width in widths if widths is not None else np.unique(own[own > 0]).tolist():
                    fitting = counts if widths is not None else np.where(own == width, counts, 0)
                    starts, least, whole = winnow(words, begins, fitting, width, gram, shared.value)
                    found.append([starts, np.full(len(starts), width), least, whole])
                starts, width, least, whole = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 4
                order = np.argsort(starts, kind="stable")
                text = np.searchsorted(begins, starts[order], side="right") - 1
                spans = pa.StructArray.from_arrays(
                    [
                        pa.array((starts[order] - begins[text]).astype(np.int32)),
                        pa.array(width[order].astype(np.int32)),
                        pa.array(least[order].astype(np.int64)),
                        pa.array(whole[order].astype(np.int64)),
                    ],
                    ["start", "width", "fingerprint", "span"],
                )
                ends = np.searchsorted(starts[order], first).astype(np.int32)
                columns = [run.column("row"), run.column("id"), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(ends), spans)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "id", "n_words", "spans"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(find, f"row long, id {kind}, n_words long, spans {SPANS}")


def _bitmap(spans: DataFrame) -> np.ndarray:
    """Marks the low bits of every fingerprint."""
    value = F.col("fingerprint").bitwiseAND(F.lit(BITMAP_BITS - 1)) + 1
    parts = spans.groupBy(F.bitmap_bucket_number(value).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(value)).alias("bits"))
    marks = np.zeros(BITMAP_BITS // 8, np.uint8)
    for part, bits in parts.collect():
        marks[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return marks


def find_contamination(docs: DataFrame, items: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit and the ``items`` it shares spans with.

    Words are runs of letters, digits and characters beyond ASCII, in lower case for A-Z.
    ``n_hit`` counts the words inside any span of ``span`` words that also occurs in an item
    (item_id, text); an item of fewer words is one span.  ``items`` lists item ids once each,
    in order; items without an id mark words but are not listed.  Null and empty texts, and
    all texts if there are no items, have no hits.  Repeated rows each give a row.
    """
    spark = docs.sparkSession
    root = work_root(spark, "contamination")
    number = F.monotonically_increasing_id().alias("row")
    tests = _find_spans(items.select(number, F.col("item_id").alias("id"), "text"), span, gram)
    tests.select("id", F.explode("spans").alias("at")).select("id", "at.width", "at.fingerprint", "at.span").distinct().write.parquet(f"{root}/tests")
    tests = spark.read.parquet(f"{root}/tests")

    # Spans that occur in the same items share one set, so that a passage common to many items is not paired with each.
    marks = [F.xxhash64("id", F.lit(seed)) for seed in (1, 2)]
    same_items = F.struct(F.count("*").alias("items"), *[F.bit_xor(mark).alias(f"mark{n}") for n, mark in enumerate(marks)])
    tests.groupBy("fingerprint", "span").agg(same_items.alias("set")).write.parquet(f"{root}/sets")
    sets = spark.read.parquet(f"{root}/sets")
    one_span = sets.groupBy("set").agg(F.min(F.struct("fingerprint", "span")).alias("one")).select("set", "one.*")
    members = tests.join(one_span, ["fingerprint", "span"]).filter("id IS NOT NULL").select("set", "id")

    widths = [row.width for row in tests.select("width").distinct().collect()]
    given = docs.select(number, F.col("doc_id").alias("id"), "text")
    _find_spans(given, span, gram, widths, _bitmap(tests)).write.parquet(f"{root}/documents")
    found = spark.read.parquet(f"{root}/documents")
    hits = found.select("row", F.explode("spans").alias("at")).select("row", "at.*").join(sets, ["fingerprint", "span"])
    before = F.max(F.col("start") + F.col("width")).over(Window.partitionBy("row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.col("start") + F.col("width") - F.greatest("start", F.coalesce(before, F.lit(0)))
    per_row = (
        hits.withColumn("fresh", F.greatest(fresh, F.lit(0)))
        .groupBy("row")
        .agg(F.sum("fresh").alias("n_hit"), F.sort_array(F.collect_set("set")).alias("sets"))
    )
    lists = per_row.select("sets").distinct().select("sets", F.explode("sets").alias("set")).join(members, "set")
    lists = lists.groupBy("sets").agg(F.sort_array(F.collect_set("id")).alias("items"))
    nothing = F.array().cast(f"array<{items.schema['item_id'].dataType.simpleString()}>")
    return (
        found.join(per_row.join(lists, "sets", "left"), "row", "left")
        .select(F.col("id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", nothing).alias("items"))
    )
