"""Whole columns of text as NumPy arrays: words, word hashes and shingle sets.

Work runs over the UTF-8 bytes of an Arrow column, in pieces of about a quarter megabyte,
so memory follows the number of words and not the length of the longest text.
Words are runs of bytes other than space and ``\\t \\n \\v \\f \\r``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 18

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts one after another, and where each begins (one more at the end).

    A null text counts as an empty one.
    """
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def text_runs(batch: pa.RecordBatch, column: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts hold at most ``limit`` bytes, one row at least."""
    _, at = text_bytes(batch.column(column))
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(at, at[start] + limit, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end
    # Workers outlive their task, and what they hold on to adds up beside the executor's own memory.
    pa.default_memory_pool().release_unused()


def _pieces(data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about PIECE_BYTES that never cut a word."""
    start = 0
    while start < len(data):
        end = start + PIECE_BYTES
        if end >= len(data):
            end = len(data)
        else:
            next_text = int(at[np.searchsorted(at, end)])
            while end < next_text:
                found = SPACE[data[end : min(end + 4096, next_text)]]
                if found.any():
                    end += int(found.argmax())
                    break
                end = min(end + 4096, next_text)
        yield start, end
        start = end


def hash_words(data: np.ndarray, at: np.ndarray, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word in order, and the index of each text's first word.

    ``fold_case`` treats A-Z as a-z.
    """
    table = _FOLDED if fold_case else _BYTE
    hashes, places = [], []
    for start, end in _pieces(data, at):
        part = data[start:end]
        inside = ~SPACE[part]
        fresh = inside.copy()
        fresh[1:] &= ~inside[:-1]
        begins = at[(at >= start) & (at < end)] - start
        fresh[begins] = inside[begins]
        first = np.flatnonzero(fresh)
        if not len(first):
            continue
        lengths = np.diff(first, append=len(part))
        place = np.arange(first[0], len(part)) - np.repeat(first, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _PLACE))
        value = table[part[first[0] :]] * powers[place]
        value[~inside[first[0] :]] = 0
        hashes.append(mix(np.add.reduceat(value, first - first[0])))
        places.append(first + start)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), at)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct ``width``-word shingles, as 64-bit hashes, A-Z lower-cased.

    A text with fewer words gives its whole sequence as one shingle; one without words, none.
    """
    words, first = hash_words(*text_bytes(column), fold_case=True)
    total = len(words)
    factors = _rng_factors(width)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    value = np.zeros(total, np.uint64)
    for k in range(width):
        value += padded[k : total + k] * factors[k]
    value = mix(value)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= width:
            sets.append(np.unique(value[a : b - width + 1]))
        elif b > a:
            short = (words[a:b] * factors[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            sets.append(mix(np.array([short], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def _rng_factors(width: int) -> np.ndarray:
    return np.random.default_rng(5).integers(1, 2**63, width, dtype=np.uint64) | np.uint64(1)
