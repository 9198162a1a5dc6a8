"""Byte-level BPE with the ranks of a public vocabulary, encoded and decoded in DuckDB.

Each task cuts its texts at spaces, splits every distinct piece into words by the
vocabulary's pattern and encodes each distinct word once: its bytes become token-position rows, and a recursive query
joins neighbouring rows to the merge table and contracts each word's leftmost pair of
lowest rank, until no word has a pair left.  Words of many tokens go on with all their pairs of lowest rank at once.  A text's tokens are those of its pieces in
order.  Decoding joins token-position rows to the vocabulary and puts the bytes together
by an ordered aggregation.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from eventlens.llm.textarrays import mix, text_bytes, text_runs

#: The split pattern of the vocabulary's rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

#: Pieces that a task keeps at hand (about, before it starts afresh), and text encoded at a time.
KEPT_PIECES = 300_000
RUN_BYTES = 3 << 19
#: Words encoded by one query.
QUERY_WORDS = 20_000
#: Steps of one recursive query; words that need more go on in the next.
STEPS = 48
#: Rows that the steps of a query leave behind, about; long words get fewer steps at a time.
QUERY_ROWS = 4_000_000

ENCODE_SQL = """
WITH RECURSIVE states AS (
    SELECT word, pos, id, 0 AS step, false AS done FROM unfinished
    UNION ALL
    (
        WITH pairs AS MATERIALIZED (
            SELECT t.word, t.pos, t.id, t.step, t.right_pos, m.id AS merged
            FROM (
                SELECT word, pos, id, step, lead(word) OVER line AS right_word, lead(pos) OVER line AS right_pos, lead(id) OVER line AS right_id
                FROM states WHERE NOT done AND step < $steps WINDOW line AS (ORDER BY pos)
            ) t
            LEFT JOIN merges m ON m.left_id = t.id AND m.right_id = t.right_id AND t.right_word = t.word
        ),
        lowest AS MATERIALIZED (
            SELECT word, min(merged::BIGINT << 32 | pos) AS best, arg_min(right_pos, merged::BIGINT << 32 | pos) AS gone
            FROM pairs WHERE merged IS NOT NULL GROUP BY word
        )
        SELECT p.word, p.pos, CASE WHEN p.pos = l.best & 4294967295 THEN (l.best >> 32)::INT ELSE p.id END, p.step + 1, l.word IS NULL
        FROM pairs p LEFT JOIN lowest l ON l.word = p.word
        WHERE l.word IS NULL OR p.pos <> l.gone
    )
)
SELECT word, pos, id, done FROM states WHERE done OR step = $steps ORDER BY pos
"""

# For words that are still not done: each step contracts all pairs of a word's lowest rank.  A vocabulary ranks every token
# after the parts it is made of, so no contraction opens a pair of lower rank and the tokens are those of single contractions.
# Of pairs that overlap, as in a run of one letter, every second is contracted from the left.
LONG_WORDS_SQL = """
WITH RECURSIVE states AS (
    SELECT word, pos, id, 0 AS step, false AS done FROM unfinished
    UNION ALL
    (
        WITH pairs AS MATERIALIZED (
            SELECT t.word, t.pos, t.id, t.step, t.right_pos, t.place, m.id AS merged
            FROM (
                SELECT word, pos, id, step, lead(word) OVER line AS right_word, lead(pos) OVER line AS right_pos, lead(id) OVER line AS right_id,
                    row_number() OVER line AS place
                FROM states WHERE NOT done AND step < $steps WINDOW line AS (ORDER BY pos)
            ) t
            LEFT JOIN merges m ON m.left_id = t.id AND m.right_id = t.right_id AND t.right_word = t.word
        ),
        lowest AS MATERIALIZED (SELECT word, min(merged) AS best FROM pairs WHERE merged IS NOT NULL GROUP BY word),
        chains AS (
            SELECT p.pos, p.right_pos, p.place - row_number() OVER (ORDER BY p.pos) AS chain
            FROM pairs p JOIN lowest l ON l.word = p.word AND l.best = p.merged
        ),
        contracted AS MATERIALIZED (
            SELECT pos, right_pos FROM chains QUALIFY row_number() OVER (PARTITION BY chain ORDER BY pos) % 2 = 1
        )
        SELECT p.word, p.pos, CASE WHEN c.pos IS NULL THEN p.id ELSE p.merged END, p.step + 1, l.word IS NULL
        FROM pairs p
        LEFT JOIN lowest l ON l.word = p.word
        LEFT JOIN contracted c ON c.pos = p.pos
        LEFT JOIN contracted gone ON gone.right_pos = p.pos
        WHERE gone.pos IS NULL
    )
)
SELECT word, pos, id, done FROM states WHERE done OR step = $steps ORDER BY pos
"""

DECODE_SQL = """
SELECT piece, string_agg(hex, '') AS hex
FROM (SELECT piece, hex FROM tokens JOIN vocabulary USING (id) ORDER BY pos)
GROUP BY piece ORDER BY piece
"""


class Pieces:
    """Arrays of differing length, each kept under the 64-bit hash of what it stands for."""

    def __init__(self, dtype, most: int = KEPT_PIECES):
        self.most = most
        self.place: dict[int, int] = {}
        self.values = np.zeros(0, dtype)
        self.ends = np.zeros(1, np.int64)

    def missing(self, keys: np.ndarray) -> np.ndarray:
        if len(self.place) > self.most:
            self.__init__(self.values.dtype, self.most)
        return np.array([key not in self.place for key in keys.tolist()], bool)

    def add(self, keys: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> None:
        self.place.update(zip(keys.tolist(), range(len(self.place), len(self.place) + len(keys))))
        self.values = np.concatenate([self.values, values.astype(self.values.dtype)])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])

    def joined(self, keys: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The arrays of ``keys[order]`` one after another, and the length of each."""
        at = np.fromiter(map(self.place.__getitem__, keys.tolist()), np.int64, len(keys))[order]
        lengths = self.ends[at + 1] - self.ends[at]
        return self.values[ragged(self.ends[at], lengths)], lengths


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for ``lengths[0]`` steps, then the same for the next."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def range_hashes(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``values`` from one start to the next."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = np.diff(starts, append=len(values))
    powers = np.cumprod(np.full(int(lengths.max()), np.uint64(0x9E3779B97F4A7C15)))
    terms = mix(np.arange(1, int(values.max()) + 2, dtype=np.uint64))[values]
    return mix(np.add.reduceat(terms * powers[ragged(np.zeros_like(starts), lengths)], starts) + lengths.astype(np.uint64))


def _bytes(*values) -> np.ndarray:
    return np.isin(np.arange(256), np.concatenate([np.atleast_1d(v) for v in values]))


_BLANK = _bytes(range(0x09, 0x0E), 0x20)
#: Bytes that end no white space: neither a blank nor the last byte of a wider one.
_SOLID = ~(_BLANK | _bytes(range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF))
_LETTER = _bytes(range(0x41, 0x5B), range(0x61, 0x7B))
_MARK = _bytes(range(0x21, 0x7F)) & ~_LETTER & ~_bytes(range(0x30, 0x3A))


def word_cuts(data: np.ndarray) -> np.ndarray:
    """Places where the split pattern always begins a new word, whatever stands around them.

    These are a blank after other than white space, a mark after a letter, and a letter
    after a single line feed.  Words between two cuts may be split on their own.
    """
    cut = np.zeros(len(data) + 1, bool)
    before, here = data[:-1], data[1:]
    cut[1:-1] = (_BLANK[here] & _SOLID[before]) | (_MARK[here] & _LETTER[before])
    cut[2:-1] |= _LETTER[here[1:]] & (before[1:] == 0x0A) & _SOLID[before[:-1]]
    return cut


class Codec:
    """A vocabulary in an in-memory DuckDB of one thread, and the pieces of text met so far."""

    def __init__(self, ranks: bytes, kept_pieces: int = KEPT_PIECES):
        pairs = [line.split() for line in ranks.splitlines() if line]
        tokens = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.byte_ids = np.array([tokens[bytes([b])] for b in range(256)], np.int32)
        self.opens = np.zeros(max(tokens.values()) + 1, bool)
        self.opens[[rank for token, rank in tokens.items() if token[:1] == b" "]] = True
        self.encoded, self.decoded = Pieces(np.uint32, kept_pieces), Pieces(np.uint8, kept_pieces)
        self.split = regex.compile(PATTERN)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        vocabulary = pa.table({"id": pa.array(tokens.values(), pa.int32()), "hex": [t.hex() for t in tokens]})
        self.db.register("given", vocabulary)
        self.db.execute("CREATE TABLE vocabulary AS SELECT * FROM given")
        self.db.unregister("given")
        self.db.execute(
            """CREATE TABLE merges AS
            SELECT a.id AS left_id, b.id AS right_id, v.id
            FROM (SELECT id, hex, unnest(range(2, length(hex), 2)) AS cut FROM vocabulary) v
            JOIN vocabulary a ON a.hex = substr(v.hex, 1, v.cut)
            JOIN vocabulary b ON b.hex = substr(v.hex, v.cut + 1)"""
        )

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words one after another, and each word's number of tokens."""
        if len(words) > QUERY_WORDS:
            parts = [self.encode_words(words[i : i + QUERY_WORDS]) for i in range(0, len(words), QUERY_WORDS)]
            return tuple(map(np.concatenate, zip(*parts)))
        raw = [word.encode() for word in words]
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        data = np.frombuffer(b"".join(raw), np.uint8)
        rows = {
            "word": np.repeat(np.arange(len(raw), dtype=np.int32), lengths),
            "pos": np.arange(len(data), dtype=np.int32),
            "id": self.byte_ids[data],
        }
        finished = [[values[:0] for values in (rows["pos"], rows["word"], rows["id"])]]
        query = ENCODE_SQL
        while len(rows["word"]):
            self.db.register("unfinished", pa.table(rows))
            steps = max(1, min(STEPS, QUERY_ROWS // len(rows["word"])))
            rows = self.db.execute(query, {"steps": steps}).fetchnumpy()
            query = LONG_WORDS_SQL
            self.db.unregister("unfinished")
            done = rows.pop("done")
            finished.append([rows["pos"][done], rows["word"][done], rows["id"][done]])
            rows = {name: values[~done] for name, values in rows.items()}
        pos, word, ids = map(np.concatenate, zip(*finished))
        return ids[np.argsort(pos, kind="stable")], np.bincount(word, minlength=len(raw))

    def encode(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts one after another, and where each text's begin (one more at the end).

        ``data`` holds the texts' bytes and ``at`` where each begins.
        """
        cut = word_cuts(data)
        cut[at] = True
        starts = np.flatnonzero(cut[:-1])
        keys, first, order = np.unique(range_hashes(data, starts), return_index=True, return_inverse=True)
        new = self.encoded.missing(keys)
        begins = starts[first[new]].tolist()
        ends = np.append(starts, len(data))[first[new] + 1].tolist()
        raw = data.tobytes()
        words = [self.split.findall(raw[a:b].decode()) for a, b in zip(begins, ends)]
        place = {word: i for i, word in enumerate(set().union(*words))}
        ids, counts = self.encode_words(list(place))
        used = np.fromiter((place[word] for own in words for word in own), np.int64)
        per_piece = np.fromiter(map(len, words), np.int64, len(words))
        word_ends = np.concatenate([[0], np.cumsum(counts[used])])
        piece_ends = word_ends[np.cumsum(per_piece)]
        flat = ids[ragged((np.cumsum(counts) - counts)[used], counts[used])]
        self.encoded.add(keys[new], flat, np.diff(piece_ends, prepend=0))
        tokens, lengths = self.encoded.joined(keys, order)
        return tokens, np.concatenate([[0], np.cumsum(lengths)])[np.searchsorted(starts, at)]

    def decode(self, tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes that each list of tokens stands for, laid out as in ``encode``.

        Lists are cut before tokens that begin with a space, and each distinct piece is decoded once.
        """
        cut = np.append(self.opens[tokens], True)
        cut[at] = True
        starts = np.flatnonzero(cut[:-1])
        keys, first, order = np.unique(range_hashes(tokens, starts), return_index=True, return_inverse=True)
        new = self.decoded.missing(keys)
        begins, lengths = starts[first[new]], np.diff(starts, append=len(tokens))[first[new]]
        rows = {
            "piece": np.repeat(np.arange(len(begins), dtype=np.int32), lengths),
            "pos": np.arange(lengths.sum(), dtype=np.int32),
            "id": tokens[ragged(begins, lengths)].astype(np.int32),
        }
        self.db.register("tokens", pa.table(rows))
        spelled = [bytes.fromhex(text) for _, text in self.db.execute(DECODE_SQL).fetchall()]
        self.db.unregister("tokens")
        self.decoded.add(keys[new], np.frombuffer(b"".join(spelled), np.uint8), np.fromiter(map(len, spelled), np.int64, len(spelled)))
        data, sizes = self.decoded.joined(keys, order)
        return data, np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(starts, at)]


@contextmanager
def codec(ranks: bytes, kept_pieces: int = KEPT_PIECES) -> Iterator[Codec]:
    """A vocabulary for one task: workers outlive their tasks, and must not hold on to its memory."""
    own = Codec(ranks, kept_pieces)
    try:
        yield own
    finally:
        own.db.close()


def read_ranks(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """The rank file of a vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks: bytes, kept_pieces: int = KEPT_PIECES) -> DataFrame:
    """Each row's doc_id, its tokens, and digests of the tokens and of their decoded bytes.

    ``ids`` holds the tokens as little-endian unsigned 32-bit integers.  Special tokens'
    strings are ordinary text.  A null text counts as an empty one, with no tokens.
    Repeated rows are each encoded.  A task keeps about ``kept_pieces`` pieces of text with
    their tokens at hand: fewer take less memory and more time.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def digests(values: np.ndarray, at: np.ndarray) -> pa.Array:
        raw = memoryview(values.tobytes())
        width = values.dtype.itemsize
        return pa.array([hashlib.sha256(raw[a * width : b * width]).hexdigest() for a, b in zip(at[:-1], at[1:])], pa.string())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with codec(shared.value, kept_pieces) as own:
            for batch in batches:
                for run in text_runs(batch, "text", RUN_BYTES):
                    ids, at = own.encode(*text_bytes(run.column("text")))
                    packed = ids.astype("<u4")
                    yield pa.RecordBatch.from_arrays(
                        [
                            run.column("doc_id"),
                            pa.array(np.diff(at)),
                            digests(packed, at),
                            digests(*own.decode(ids, at)),
                            pa.array([packed[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary()),
                        ],
                        ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"],
                    )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, ids binary"
    return docs.select("doc_id", "text").mapInArrow(rows, schema)
