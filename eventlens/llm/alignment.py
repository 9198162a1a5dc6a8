"""Which tokens of two vocabularies stand for the same text, and how common each pair is.

Both tokenizers encode a text; the byte offsets where a token of each ends cut it into
groups, and every token of one vocabulary is linked with every token of the other in its
group.  A first pass over the documents counts, task by task, in how many of them each
pair is linked.  The distinct pairs get a minimal perfect hash, which numbers them without
gaps, so the counts become dense vectors that are summed as a tree.  A second pass aligns
the documents again and looks each pair up, checked against the pair stored at its number.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from eventlens.llm.bpe import PATTERN, ragged, range_hashes
from eventlens.llm.textarrays import mix, text_bytes, text_runs
from eventlens.session import work_root

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

#: Text aligned at a time, and encoded by one call.
RUN_BYTES = 2 << 20
CALL_BYTES = 1 << 16
#: Stretches up to this length go through the faster of two libraries, which fails on very long runs of white space.
FAST_BYTES = 1 << 18
#: Pairs that one hash and its counts hold; about 25 bytes each in every worker.  More pairs take more passes.
MAX_PAIRS = 4_000_000
#: Counts in one row of a vector, and vectors summed by one task.
BLOCK = 1 << 16
BRANCHES = 16

#: Bytes that no white space character ends with: a space after one always begins a new token.
SOLID = np.ones(256, bool)
SOLID[[*range(0x21), *range(0x7F, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = False


class Spelling:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spells(self, ids: np.ndarray, text: bytes) -> bool:
        return self.data[ragged(self.starts[ids], self.sizes[ids])].tobytes() == text


def _byte_level(vocabulary: str) -> tuple[Spelling, tiktoken.Encoding, np.ndarray]:
    """The spelling of a byte-level vocabulary, an encoder that gives ranks of merges, and the token of each rank.

    Such vocabularies write printable bytes as themselves and the others, in order, from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in plain]
    byte_of = {chr(byte): byte for byte in plain} | {chr(0x100 + n): byte for n, byte in enumerate(others)}
    model = json.loads(vocabulary)["model"]
    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    ranked = list(dict.fromkeys([*byte_of, *merged]))
    spelled = lambda token: bytes(map(byte_of.__getitem__, token))
    tokens = [b""] * (max(model["vocab"].values()) + 1)
    for token in ranked:
        tokens[model["vocab"][token]] = spelled(token)
    ranks = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={spelled(token): n for n, token in enumerate(ranked)}, special_tokens={})
    return Spelling(tokens), ranks, np.array([model["vocab"][token] for token in ranked], np.int64)


def _pieces(model: SentencePieceProcessor) -> Spelling:
    """Pieces write a space as U+2581 and single bytes as <0xHH>."""
    pieces = [(i, model.id_to_piece(i)) for i in range(model.get_piece_size())]
    return Spelling([bytes([int(text[3:5], 16)]) if model.is_byte(i) else text.replace("▁", " ").encode() for i, text in pieces])


class Aligned:
    """Distinct stretches of text with their tokens of both vocabularies (``a``, ``b``), groups and links.

    Each ``*_ends`` array tells how many tokens, groups or links there are up to a stretch's end.
    """

    def __init__(self, sizes: np.ndarray, broken: np.ndarray, a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray):
        self.broken = broken
        ends = np.cumsum(np.where(broken, 0, sizes))
        a_at, b_at = np.cumsum(a_sizes), np.cumsum(b_sizes)
        cuts = np.intersect1d(a_at, b_at, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_at), np.searchsorted(cuts, b_at)
        per_group = np.bincount(b_group, minlength=len(cuts))
        self.a, self.b = a, b
        self.link_a = np.repeat(a, per_group[a_group])
        self.link_b = b[ragged((np.cumsum(per_group) - per_group)[a_group], per_group[a_group])]
        upto = lambda at: np.searchsorted(at, ends, side="right")
        self.a_ends, self.b_ends, self.group_ends = upto(a_at), upto(b_at), upto(cuts)
        self.link_ends = np.concatenate([[0], np.cumsum(per_group[a_group])])[self.a_ends]
        self.groups = a_group, b_group

    def links(self) -> np.ndarray:
        """Each link as one number: the id of ``a`` in the high half, that of ``b`` in the low half."""
        return self.link_a.astype(np.uint64) << np.uint64(32) | self.link_b.astype(np.uint64)

    def spelled_groups(self) -> list[bytes]:
        """Each stretch's groups as ``a1,a2|b1;``, in decimal ids."""
        order = np.argsort(np.concatenate([2 * self.groups[0], 2 * self.groups[1] + 1]), kind="stable")
        part = np.concatenate([2 * self.groups[0], 2 * self.groups[1] + 1])[order]
        last = np.append(part[1:] != part[:-1], True)[: len(part)]
        marks = pa.array([",", "|", ";"]).take(pa.array(np.where(last, 1 + part % 2, 0)))
        text = pc.binary_join_element_wise(pa.array(np.concatenate([self.a, self.b])[order]).cast(pa.string()), marks, "")
        data, at = text_bytes(text)
        ends = at[self.a_ends + self.b_ends]
        raw = data.tobytes()
        return [raw[start:end] for start, end in zip([0, *ends[:-1].tolist()], ends.tolist())]


class Aligner:
    def __init__(self, byte_level: str, pieces: bytes):
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        self.a_spelling, self.a_ranks, self.a_ids = _byte_level(byte_level)
        self.b_spelling = _pieces(self.b)

    def encode(self, stretches: list[bytes]) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """Both token lists of stretches that follow one another, as (stretches covered, a, b).

        A stretch that either vocabulary cannot spell gets no tokens.
        """
        text = b"".join(stretches)
        spoken = text.decode()
        if len(text) <= FAST_BYTES:
            a = self.a_ids[self.a_ranks.encode_to_numpy(spoken, disallowed_special=())]
        else:
            a = np.array(self.a.encode(spoken, add_special_tokens=False).ids, np.int64)
        b = np.array(self.b.encode(spoken[1:]), np.int64)
        if self.a_spelling.spells(a, text) and self.b_spelling.spells(b, text):
            return [(len(stretches), a, b)]
        if len(stretches) == 1:
            return [(0, a[:0], b[:0])]
        half = len(stretches) // 2
        return self.encode(stretches[:half]) + self.encode(stretches[half:])

    def align(self, data: np.ndarray, at: np.ndarray) -> tuple[Aligned, np.ndarray, np.ndarray]:
        """The distinct stretches of all texts, which stretch comes where, and where each text's begin.

        Texts begin with a space, or are empty.  They are cut at spaces where both tokenizers
        begin a new token anyway, so every stretch is encoded once, whatever stands around it.
        """
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == 0x20) & SOLID[data[:-1]]
        cut[at - 1] = False  # One space alone is nothing to a piece model.
        cut[at] = True
        starts = np.flatnonzero(cut[:-1])
        _, first, order = np.unique(range_hashes(data, starts), return_index=True, return_inverse=True)
        ends = np.append(starts, len(data))[first + 1]
        # Stretches that may end in white space come last: each must end its call, or the next one would change it.
        turn = np.argsort(~SOLID[data[ends - 1]], kind="stable")
        place = np.empty_like(turn)
        place[turn] = np.arange(len(turn))
        raw = data.tobytes()
        stretches = [raw[i:j] for i, j in zip(starts[first][turn].tolist(), ends[turn].tolist())]
        sizes = (ends - starts[first])[turn]
        solid = int(SOLID[data[ends - 1]].sum())
        calls = np.unique(np.append(np.searchsorted(np.cumsum(sizes[:solid]), np.arange(0, sizes[:solid].sum(), CALL_BYTES)), np.arange(solid, len(sizes) + 1)))
        broken, a, b = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, end in zip(calls[:-1], calls[1:]):
            for covered, own_a, own_b in self.encode(stretches[start:end]):
                broken += [False] * covered or [True]
                a.append(own_a)
                b.append(own_b)
        a, b = np.concatenate(a), np.concatenate(b)
        aligned = Aligned(sizes, np.array(broken, bool), a, b, self.a_spelling.sizes[a], self.b_spelling.sizes[b])
        return aligned, place[order], np.searchsorted(starts, at)


@lru_cache(maxsize=1)
def aligner(byte_level: str, pieces: bytes) -> Aligner:
    return Aligner(byte_level, pieces)


def _whole_texts(aligned: Aligned, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Whether every stretch of a text could be spelled; false for texts without any."""
    broken = np.concatenate([[0], np.cumsum(aligned.broken[order])])[first]
    return (np.diff(broken) == 0) & (np.diff(first) > 0)


class PerfectHash:
    """Numbers ``len(keys)`` distinct keys from 0 without gaps; other keys get any number or -1.

    On each level, keys that have a bit to themselves are placed there; the rest go on to the next.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, placed = [], 0
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            at = self._places(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size)[at] == 1
            bits = np.zeros(size, bool)
            bits[at[alone]] = True
            words = np.packbits(bits, bitorder="little").view(np.uint64)
            before = placed + np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self.levels.append((size, words, before.astype(np.int32)))
            placed += int(alone.sum())
            keys = keys[~alone]

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        numbers, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            at = self._places(keys[left], level, size)
            bit = np.uint64(1) << (at & 63).astype(np.uint64)
            word = words[at >> 6]
            here = (word & bit) != 0
            numbers[left[here]] = before[at[here] >> 6] + np.bitwise_count(word[here] & (bit[here] - np.uint64(1)))
            left = left[~here]
        return numbers


class PairCounts:
    """How many documents link each pair, by the pair's number, and each first token's highest count."""

    def __init__(self, number: PerfectHash, keys: np.ndarray, counts: np.ndarray):
        self.number, self.keys, self.counts = number, keys, counts
        self.best = np.zeros(int((keys >> np.uint64(32)).max(initial=0)) + 1, np.int64)
        np.maximum.at(self.best, (keys >> np.uint64(32)).astype(np.int64), counts)

    def look_up(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each link's count, and whether it is its first token's highest; 0 and false for unknown links."""
        if not len(self.keys):
            return np.zeros(len(links), np.int64), np.zeros(len(links), bool)
        at = self.number(links)
        known = (at >= 0) & (self.keys[at] == links)
        count = np.where(known, self.counts[at], 0)
        highest = self.best[np.where(known, links >> np.uint64(32), 0).astype(np.int64)]
        return count, known & (count == highest)


def _count_pairs(texts: DataFrame, model) -> DataFrame:
    """The documents that link each pair: one row per pair (a, b) and task, with ``documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*model.value)
        keys, totals = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for run in text_runs(batch, "text", RUN_BYTES):
                aligned, order, first = own.align(*text_bytes(run.column("text")))
                whole = _whole_texts(aligned, order, first)
                starts = np.concatenate([[0], aligned.link_ends])
                pairs, link = np.unique(aligned.links(), return_inverse=True)
                seen = np.zeros(len(pairs), np.int64)
                for text in np.flatnonzero(whole):
                    stretch = np.unique(order[first[text] : first[text + 1]])
                    seen[np.unique(link[ragged(starts[stretch], starts[stretch + 1] - starts[stretch])])] += 1
                merged, at = np.unique(np.concatenate([keys, pairs[seen > 0]]), return_inverse=True)
                totals = np.bincount(at, np.concatenate([totals, seen[seen > 0]]), len(merged)).astype(np.int64)
                keys = merged
                if len(keys) > MAX_PAIRS:
                    yield _pair_rows(keys, totals)
                    keys, totals = keys[:0], totals[:0]
        yield _pair_rows(keys, totals)

    return texts.select("text").mapInArrow(count, "a int, b int, documents long")


def _pair_rows(keys: np.ndarray, totals: np.ndarray) -> pa.RecordBatch:
    low = (keys & np.uint64(0xFFFFFFFF)).astype(np.int32)
    return pa.RecordBatch.from_arrays([pa.array((keys >> np.uint64(32)).astype(np.int32)), pa.array(low), pa.array(totals)], ["a", "b", "documents"])


def _keys(a: pa.Array, b: pa.Array) -> np.ndarray:
    return a.to_numpy(zero_copy_only=False).astype(np.uint64) << np.uint64(32) | b.to_numpy(zero_copy_only=False).astype(np.uint64)


def _sum_counts(partial: DataFrame, root: str) -> PairCounts:
    """The total of each pair over all tasks' rows (at most MAX_PAIRS pairs), as a dense vector summed up a tree."""
    spark = partial.sparkSession
    distinct = partial.select("a", "b").distinct().toArrow()
    given = _keys(distinct["a"].combine_chunks(), distinct["b"].combine_chunks())
    number = PerfectHash(given)
    keys = np.zeros(len(given), np.uint64)
    keys[number(given)] = given
    shared = spark.sparkContext.broadcast(number)

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(keys), np.int64)
        for batch in batches:
            np.add.at(vector, shared.value(_keys(batch.column("a"), batch.column("b"))), batch.column("documents").to_numpy())
        if vector.any():
            parts = [vector[i : i + BLOCK].tobytes() for i in range(0, len(vector), BLOCK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = reduce(np.add, (np.frombuffer(counts.as_py(), np.int64) for counts in table["counts"]))
        return pa.table({"block": table["block"][:1], "part": pa.array([table["branch"][0].as_py()], pa.int64()), "counts": pa.array([total.tobytes()], pa.binary())})

    partial.select("a", "b", "documents").mapInArrow(dense, "block int, counts binary").withColumn("part", F.spark_partition_id().cast("long")).write.parquet(f"{root}/vectors0")
    vectors, level = spark.read.parquet(f"{root}/vectors0"), 0
    parts = (vectors.agg(F.max("part")).first()[0] or 0) + 1
    while parts > 1:
        branch = vectors.withColumn("branch", F.floor(F.col("part") / BRANCHES))
        level, parts = level + 1, -(-parts // BRANCHES)
        branch.groupBy("block", "branch").applyInArrow(add, "block int, part long, counts binary").write.parquet(f"{root}/vectors{level}")
        vectors = spark.read.parquet(f"{root}/vectors{level}")
    blocks = [np.frombuffer(row.counts, np.int64) for row in vectors.orderBy("block").select("counts").collect()]
    return PairCounts(number, keys, np.concatenate([np.zeros(0, np.int64), *blocks]))


def _look_up(texts: DataFrame, model, counts: PairCounts) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(counts)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*model.value)
        for batch in batches:
            for run in text_runs(batch, "text", RUN_BYTES):
                aligned, order, first = own.align(*text_bytes(run.column("text")))
                whole = _whole_texts(aligned, order, first)
                count, best = shared.value.look_up(aligned.links())
                upto = lambda values: np.concatenate([[0], np.cumsum(values)])[aligned.link_ends]
                ends = [aligned.a_ends, aligned.b_ends, aligned.group_ends, aligned.link_ends, upto(best), upto(count)]
                sums = []
                for per_stretch in (np.diff(end, prepend=0) for end in ends):
                    total = np.concatenate([[0], np.cumsum(per_stretch[order])])[first]
                    sums.append(pa.array(np.where(whole, np.diff(total), 0)))
                spelled = aligned.spelled_groups()
                groups = [b"".join([spelled[i] for i in order[a:b].tolist()])[:-1] if ok else b"" for a, b, ok in zip(first[:-1], first[1:], whole)]
                names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
                yield pa.RecordBatch.from_arrays([run.column("row"), run.column("doc_id"), *sums, pa.array(groups, pa.binary()).cast(pa.string())], ["row", "doc_id", *names])

    kind = texts.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
    return texts.select("row", "doc_id", "text").mapInArrow(rows, schema)


def read_tokenizers(folder: str | None = None, byte_level: str = BYTE_LEVEL, pieces: str = PIECES) -> tuple[str, bytes]:
    """A byte-level vocabulary (JSON) and a piece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
        return a.read(), b.read()


def align_tokenizers(docs: DataFrame, tokenizers: tuple[str, bytes], max_pairs: int = MAX_PAIRS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with its tokens, groups and links in both vocabularies.

    Texts are encoded with a space before them, special tokens' strings as ordinary text.
    ``n_a``, ``n_b``: tokens.  ``n_groups`` and ``groups``: the groups, as ``a1,a2|b1;a3|b2``.
    ``n_links``: linked token occurrences.  A pair's count is the number of rows that link it;
    ``count_sum`` adds it up over the links, and ``n_best`` counts links whose count is the
    highest of their first token.  Null and empty texts, and those that either vocabulary
    cannot spell back, have no tokens: zeros and an empty text.  Repeated rows all count.
    """
    spark = docs.sparkSession
    root = work_root(spark, "alignment")
    model = spark.sparkContext.broadcast(tokenizers)
    text = F.concat(F.lit(" "), F.nullif("text", F.lit(""))).alias("text")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text)
    _count_pairs(texts, model).write.parquet(f"{root}/pairs")
    pairs = spark.read.parquet(f"{root}/pairs")
    shares = max(1, -(-pairs.select("a", "b").distinct().count() // max_pairs))
    if shares == 1:
        return _look_up(texts, model, _sum_counts(pairs, f"{root}/share0")).drop("row")

    # Pairs are shared out by their first token, and each share's links are looked up in a pass of its own.
    texts.write.parquet(f"{root}/texts")
    texts = spark.read.parquet(f"{root}/texts")
    looked = [_look_up(texts, model, _sum_counts(pairs.filter(F.col("a") % shares == share), f"{root}/share{share}")) for share in range(shares)]
    same = [F.first(name).alias(name) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links")]
    return (
        reduce(DataFrame.unionByName, looked)
        .groupBy("row")
        .agg(*same, F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"), F.first("groups").alias("groups"))
        .drop("row")
    )
