"""Nearest neighbours by inner product with multi-index hashing.

Vectors become binary codes: centred on the corpus mean and turned by several
learned rotations, one bit per coordinate.  A code is cut into one-byte substrings,
and each shard of the corpus keeps, per substring, its codes listed by substring
value.  A code within Hamming distance r of a query must agree with it up to r/m
flipped bits in at least one of the m substrings (pigeonhole), so probing the values
within that distance finds every code in the radius.  What survives the full Hamming
check is scored on the original vectors in double precision.

The radius follows from the scores: probes with a growing number of flipped bits find a
few close codes first.  Their scores give a lower bound on a query's k-th best score,
and the radius covers the code distance that so near a vector has, plus a margin of
``MARGIN`` standard deviations.  Vectors are dealt to the shards at random, so each shard
holds only a part of the k nearest, and its bound is the score of the last of that part:
with more shards, each is searched less widely.  Where vectors spread evenly over all directions the radius grows until most codes are probed;
clustered vectors need few probes.

Equal vectors are searched once.  Only the smallest ids of a vector can be among the
nearest k, so copies are cut to k + 1 before the search without losing a neighbour.
Queries and corpus meet in a grid of cells of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of the corpus from which rotations are learned, at most.
SAMPLE_ROWS = 4096
#: Rotations of the space; each adds one bit per dimension.
ROTATIONS = 4
MARGIN = 2.2
#: Close codes that give a query's first scores, for each neighbour asked for.
FIRST_CODES = 16
#: Distinct vectors of the corpus, and of the queries, in one cell of the grid.
CELL_CORPUS = 8192
CELL_QUERIES = 1024

CELL_SCHEMA = "query_key string, near_key string, near_id long, score double"


def learn_rotations(sample: np.ndarray, count: int = ROTATIONS, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """The sample's mean, and rotations whose signs lose little of the sample's directions.

    Each starts from a random rotation and alternates between the signs of the turned
    sample and the rotation that brings the sample closest to those signs.
    """
    dims = sample.shape[1]
    centre = sample.mean(axis=0)
    units = sample - centre
    units = units / np.maximum(np.linalg.norm(units, axis=1, keepdims=True), 1e-30)
    turns = []
    for seed in range(count):
        turn, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(dims, dims)))
        for _ in range(steps):
            u, _, v = np.linalg.svd(units.T @ np.where(units @ turn >= 0, 1.0, -1.0))
            turn = u @ v
        turns.append(turn)
    return centre, np.hstack(turns)


def encode(vectors: np.ndarray, centre: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """One row of bytes per vector, a bit for the sign of each turned coordinate."""
    return np.packbits((vectors - centre) @ turns >= 0, axis=1)


#: How many bits two byte values differ in.
_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


class CodeIndex:
    """The codes of one shard, listed by value for every substring; each list is a bitmap of rows."""

    def __init__(self, codes: np.ndarray):
        self.wide = np.ascontiguousarray(_padded(codes)).view(np.uint64)
        self.lists = np.zeros((codes.shape[1], 256, -(-len(codes) // 8)), np.uint8)
        for part, column in zip(self.lists, codes.T):
            listed = np.zeros((256, len(codes)), bool)
            listed[column, np.arange(len(codes))] = True
            part[:] = np.packbits(listed, axis=1)
        self.near: dict[tuple[int, int, int], np.ndarray] = {}

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        own = np.zeros(8 * self.wide.shape[1], np.uint8)
        own[: len(code)] = code
        return np.bitwise_count(self.wide[rows] ^ own.view(np.uint64)).sum(axis=1, dtype=np.int64)

    def listed(self, part: int, value: int, flips: int) -> np.ndarray:
        """Rows whose substring is within ``flips`` bits of ``value``."""
        found = self.near.get((part, value, flips))
        if found is None:
            found = self.near[part, value, flips] = np.bitwise_or.reduce(self.lists[part, _APART[value] <= flips], axis=0)
        return found

    def first(self, code: np.ndarray, count: int) -> np.ndarray:
        """About the ``count`` closest rows that share a substring with the code, up to as few flipped bits as yield so many."""
        rows = np.zeros(0, np.int64)
        for flips in range(9):
            seen = np.bitwise_or.reduce([self.listed(part, value, flips) for part, value in enumerate(code.tolist())])
            rows = np.flatnonzero(np.unpackbits(seen, count=len(self.wide)))
            if len(rows) >= count:
                break
        return rows[np.argpartition(self.distances(code, rows), count - 1)[:count]] if len(rows) > count else rows

    def probe(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code lies within ``radius``, in row order."""
        each, extra = divmod(radius, len(code))
        seen = np.zeros(self.lists.shape[2], np.uint8)
        for part, value in enumerate(code.tolist()):
            flips = each if part <= extra else each - 1
            if flips >= 0:
                seen |= self.listed(part, value, flips)
        rows = np.flatnonzero(np.unpackbits(seen, count=len(self.wide)))
        return rows[self.distances(code, rows) <= radius]


def _padded(codes: np.ndarray) -> np.ndarray:
    return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8)))


def _radius(score: float, query: np.ndarray, longest: float, centre: np.ndarray, bits: int) -> int:
    """The code distance that a vector of at least this score stays within, with the margin."""
    shifted = query - centre
    reach = np.linalg.norm(shifted) * (longest + np.linalg.norm(centre))
    least = score - query @ centre - longest * np.linalg.norm(centre)
    if least <= 0:
        return bits
    share = math.acos(min(1.0, least / reach)) / math.pi
    return min(bits, math.ceil(bits * share + MARGIN * math.sqrt(bits * share * (1 - share)) + 1))


def expected_in_shard(k: int, shards: int) -> int:
    """The most of a query's ``k`` nearest that one of the shards holds, but for rare cases."""
    mean = k / shards
    return min(k, math.ceil(mean + 4 * math.sqrt(mean)) + 1)


def search_cell(queries: np.ndarray, corpus: np.ndarray, ids: np.ndarray, k: int, centre, turns, shards: int = 1) -> list[tuple]:
    """(query row, corpus row, score) of each query's best ``k`` in one of ``shards`` shards, ties to smaller ids."""
    index = CodeIndex(encode(corpus, centre, turns))
    longest = float(np.linalg.norm(corpus, axis=1).max())
    bits = turns.shape[1]
    own = expected_in_shard(k, shards)
    found = []
    for row, (query, code) in enumerate(zip(queries, encode(queries, centre, turns))):
        rows = np.arange(len(corpus))
        if len(corpus) > k:
            near = index.first(code, FIRST_CODES * k)
            bound = np.sort(corpus[near] @ query)[-own]
            taken = np.zeros(len(corpus), bool)
            taken[near] = True
            taken[index.probe(code, _radius(bound, query, longest, centre, bits))] = True
            rows = np.flatnonzero(taken)
        scores = corpus[rows] @ query
        for place in np.lexsort((ids[rows], -scores))[:k]:
            found.append((row, rows[place], scores[place]))
    return found


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Each query's ``k`` nearest rows of ``vectors`` by inner product: query_id, rank, vec_id, score.

    Both inputs hold an id and an array of numbers; other columns are ignored.  A row
    is never its own neighbour (equal ids).  Ties go to the smaller id.  Rows with a null
    id, or a vector that is null, empty, all zero or holds a null or non-finite component,
    take no part.  Repeated rows count once.  Queries with no candidate return no row.
    Vectors must share one length; a differing one raises an error.
    """
    spark = vectors.sparkSession
    corpus, asked = (_usable(df, id_column, vector_column) for df in (vectors, queries))
    sample = corpus.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toPandas()
    if sample.empty:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    centre, turns = learn_rotations(np.stack(sample["vector"].to_numpy()).astype(float))
    keep = k + 1

    by_vector = Window.partitionBy("key").orderBy("id")
    members = (
        corpus.dropDuplicates(["key", "id"])
        .withColumn("place", F.row_number().over(by_vector))
        .filter(F.col("place") <= keep)
    )
    distinct = members.filter(F.col("place") == 1)
    distinct_queries = asked.groupBy("key").agg(F.first("vector").alias("vector"))
    shards = math.ceil(distinct.count() / CELL_CORPUS)
    blocks = max(1, math.ceil(distinct_queries.count() / CELL_QUERIES))

    def spread(df, own, own_count, other_count, is_query, row_id):
        place = F.pmod(F.xxhash64("key", F.lit(7)), F.lit(own_count)).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)))
        cell = {own: place, "shard" if own == "block" else "block": other}
        return df.select(
            cell["shard"].alias("shard"), cell["block"].alias("block"), "key", "vector", row_id.alias("id"), F.lit(is_query).alias("asks")
        )

    cells = spread(distinct, "shard", shards, blocks, False, F.col("id")).unionByName(
        spread(distinct_queries, "block", blocks, shards, True, F.lit(0).cast("long"))
    )

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ask, have = rows[rows["asks"]], rows[~rows["asks"]].sort_values("id")
        if ask.empty or have.empty:
            return pd.DataFrame(columns=["query_key", "near_key", "near_id", "score"])
        ids = have["id"].to_numpy()
        corpus_part, ask_part = (np.stack(x["vector"].to_numpy()).astype(float) for x in (have, ask))
        found = search_cell(ask_part, corpus_part, ids, keep, centre, turns, shards)
        asks, near, scores = zip(*found)
        return pd.DataFrame(
            {
                "query_key": ask["key"].to_numpy()[list(asks)],
                "near_key": have["key"].to_numpy()[list(near)],
                "near_id": ids[list(near)],
                "score": scores,
            }
        )

    found = cells.groupBy("shard", "block").applyInPandas(search, CELL_SCHEMA)
    best = Window.partitionBy("query_key").orderBy(F.desc("score"), "near_id")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= keep).drop("place", "near_id")
    nearest = (
        found.join(members.select(F.col("key").alias("near_key"), F.col("id").alias("near_id")), "near_key")
        .withColumn("place", F.row_number().over(best))
        .filter(F.col("place") <= keep)
        .groupBy("query_key")
        .agg(F.sort_array(F.collect_list(F.struct("place", F.col("near_id").alias("vec_id"), "score"))).alias("near"))
    )
    others = F.filter("near", lambda x: x["vec_id"] != F.col("query_id"))
    return (
        asked.select(F.col("id").alias("query_id"), F.col("key").alias("query_key"))
        .distinct()
        .join(nearest, "query_key")
        .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "hit"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )


def _usable(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """id, vector and a key that equal vectors share, for rows that take part."""
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        .filter(F.col("id").isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))
        .withColumn("vector", F.transform("vector", lambda x: x + F.lit(0.0)))
        .withColumn("key", F.concat_ws(":", F.hex(F.xxhash64("vector")), F.hex(F.xxhash64(F.lit(1), "vector"))))
    )
