"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equal size.  Slot i falls on the point
``i * golden ratio mod 1``, and the source whose stretch of the cumulative weights
covers that point fills the slot, so every source appears evenly all along the mix.
A source's own slots, ranked, are equal blocks of its documents in shuffled order,
read once and, where the target asks for it, a second time.  The targets decide how
much of a source is taken, and the schedule where in the mix it stands.  Everything is
built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm import columns as C
from eventlens.session import work_root

#: Weights of the sources in order of name, repeated as often as needed.
WEIGHTS = (3, 1, 2)
#: Words of the mix for each word of the corpus.
MIX_SHARE = 1.5
#: How often a source's words may be taken, at most.
MAX_PASSES = 2
#: Slots of the mix are sized so that there are about this many, and hold at most MAX_BLOCK_WORDS.
SLOTS = 200_000
MAX_BLOCK_WORDS = 1_000_000
#: Cells into which the cumulative weights are cut to meet the slots in an equi-join.
CELLS = 4096

# 2**32 divided by the golden ratio: multiples of it, modulo 2**32, spread evenly.
GOLDEN_STEP = 2654435769
RING = 2**32


def running_start(df: DataFrame, keys: list[str], part: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the rows before each within its ``keys``.

    Rows are ordered by ``part`` (a number), then ``order``.  Sums are taken per part
    first, so a key with many rows is spread over its parts instead of one task.
    """
    parts = df.groupBy(*keys, part).agg(F.sum(value).alias("_own"))
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_own").over(before), F.lit(0))).drop("_own")
    inside = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .join(parts, [*keys, part])
        .withColumn(name, (F.col("_before") + F.col("_inside")).cast("long"))
        .drop("_before", "_inside")
    )


def source_targets(sizes: DataFrame, weights=WEIGHTS, mix_share: float = MIX_SHARE, max_passes: int = MAX_PASSES) -> DataFrame:
    """Each source's ``target`` words from its ``source_size``.

    The mix is shared by weight; a source stops at ``max_passes`` times its size and
    what it leaves is shared among the others by weight, until none is above.  One row
    per source (columns source, source_size).  Sources take the weights in order of
    name by code point, null last.
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(everything) - 1) % len(weights))
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_passes)))
    # In order of limit / weight, sources fill up one after another while the level rises.
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    later = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = F.sum("source_size").over(whole) * F.lit(mix_share)
    level = (budget - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levels = limits.withColumn("level", level)
    open_level = F.when(F.col("level") * F.col("weight") < F.col("limit"), F.col("level"))
    return levels.withColumn("common", F.max(open_level).over(whole)).select(
        "source",
        "source_size",
        F.coalesce(F.least("limit", F.col("common") * F.col("weight")), F.col("limit")).alias("target"),
    )


def mix_sources(
    docs: DataFrame,
    source_column: str = "source",
    weights=WEIGHTS,
    mix_share: float = MIX_SHARE,
    max_passes: int = MAX_PASSES,
    slots: int = SLOTS,
    row_column: str | None = None,
) -> DataFrame:
    """How much of each document the mix takes: the row's columns but the text, with
    size, source_size, target and taken, all in words.

    ``taken`` counts repeats: it lies between 0 and ``max_passes * size``.  ``places``
    has an entry for each time that the mix begins the document: the ``slot``, from 1, and
    how many words into the slot (``offset``).  In this order the documents form the mix.
    ``first_slot`` is the first of these slots, or null.  Documents are shuffled by a hash
    of id and text, so reruns agree.  Documents without words, or with a null text, have size 0 and are
    never taken.  A null source is a source.  Repeated rows are separate documents.
    ``row_column`` names a column of numbers that tell the rows apart, to be returned too.
    """
    spark = docs.sparkSession
    root = work_root(spark, "mix")
    docs.select(
        "doc_id",
        F.col(source_column).alias("source"),
        F.struct(F.col(source_column).alias("name")).alias("key"),
        C.word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("place"),
        (F.col(row_column) if row_column else F.monotonically_increasing_id()).alias("row"),
    ).write.parquet(f"{root}/sizes")
    rows = spark.read.parquet(f"{root}/sizes")

    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    ordered = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    source_targets(sizes, weights, mix_share, max_passes).withColumn("through", F.sum("target").over(ordered)).withColumn(
        "key", F.struct(F.col("source").alias("name"))
    ).write.parquet(f"{root}/targets")
    targets = spark.read.parquet(f"{root}/targets")
    total, documents = targets.agg(F.sum("target")).first()[0] or 0.0, rows.count()
    block = int(min(MAX_BLOCK_WORDS, max(1, total // slots)))

    # The schedule runs on for a while, as rare sources may still miss their last slots at its end.
    needed = int(total // block) + 1
    rarest = targets.filter("target > 0").agg(F.min("target")).first()[0] or 1.0
    spare = int(min(4 * total / rarest, needed)) + 64
    point = F.pmod(F.col("id") * F.lit(GOLDEN_STEP), F.lit(RING)) / F.lit(float(RING))
    points = spark.range(1, needed + spare + 1).select("id", point.alias("point"), F.floor(point * CELLS).alias("cell"))
    low, high = (F.col("through") - F.col("target")) / F.lit(total or 1.0), F.col("through") / F.lit(total or 1.0)
    cell = lambda edge: F.least(F.floor(edge * CELLS), F.lit(CELLS - 1))
    stretches = targets.filter("target > 0").select(
        "key", "target", low.alias("low"), high.alias("high"), F.explode(F.sequence(cell(low), cell(high))).alias("cell")
    )
    filled = (
        points.join(stretches, "cell")
        .filter((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("key", "target", "id", F.floor(F.col("id") / 10_000).alias("stretch"), F.lit(1).alias("one"))
    )
    ranked = running_start(filled, ["key"], "stretch", [F.col("id")], "one", "rank").select("key", "rank", "target", F.col("id").alias("slot"))
    # A source smaller than a block may meet no point at all: ranks that the schedule leaves out follow at its end.
    whole = targets.withColumn("words", F.round("target").cast("long")).filter("words > 0")
    every = whole.select("key", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("words") - 1) / block))).alias("rank"), "target")
    late = every.join(ranked, ["key", "rank"], "left_anti").withColumn("slot", F.col("rank") + (needed + spare + 1))
    slots_of = ranked.unionByName(late).select(
        "key", "rank", "slot", (F.col("rank") * block).alias("from"), F.least((F.col("rank") + 1) * F.lit(block), F.round("target")).cast("long").alias("to")
    )
    taken_slots = slots_of.filter(F.col("to") > F.col("from"))

    deals = max(1, documents // 10_000)
    shuffled = running_start(
        rows.withColumn("deal", F.floor((F.shiftrightunsigned("place", 1) / F.lit(float(2**63))) * deals)),
        ["key"], "deal", [F.col("place"), F.col("doc_id"), F.col("row")], "size", "start",
    )
    sized = shuffled.join(targets.select("key", "source_size", "target"), "key")
    passes = F.transform(F.sequence(F.lit(0), F.lit(max_passes - 1)), lambda n: F.col("start") + n * F.col("source_size"))
    reads = (
        sized.filter("size > 0")
        .select("key", "row", "size", "target", F.explode(passes).alias("begin"))
        .filter(F.col("begin") < F.col("target"))
    )
    last = F.col("begin") + F.col("size") - 1
    pieces = reads.select(
        "key", "row", "begin", (last + 1).alias("end"), F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor(last / block))).alias("rank")
    )
    words = F.least("end", "to") - F.greatest("begin", "from")
    begun = (F.col("begin") >= F.col("from")) & (F.col("begin") < F.col("to"))
    place = F.struct("slot", (F.col("begin") - F.col("from")).alias("offset"))
    taken = (
        pieces.join(taken_slots, ["key", "rank"])
        .groupBy("row")
        .agg(
            F.sum(F.greatest(words, F.lit(0))).alias("taken"),
            F.sort_array(F.collect_list(F.when(begun, place))).alias("places"),
        )
    )
    return sized.join(taken, "row", "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.get("places", F.lit(0))["slot"].alias("first_slot"),
        F.coalesce("places", F.array().cast("array<struct<slot:bigint,offset:bigint>>")).alias("places"),
        *([F.col("row").alias(row_column)] if row_column else []),
    )
