"""Token counts of the sections of a document, from one encoding of the whole.

Encoding sections one by one would give other tokens than the model sees.  So each
document is encoded once, every token's span is mapped back to characters, and the
spans are interval-joined to the sections.  A token that crosses a boundary belongs to
the section that holds most of its characters, and to the earlier one if two hold as many.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from eventlens.llm.bpe import PATTERN
from eventlens.llm.textarrays import text_bytes, text_runs

#: Character ranges [start, end) of the sections of a text, in order and without overlap.
Sections = Callable[[str], np.ndarray]

#: Runs of white space that the split pattern, which looks ahead and steps back, is not given whole.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@lru_cache(maxsize=1)
def encoding(ranks: bytes) -> tuple[Callable[[str], np.ndarray], np.ndarray]:
    """A function from a text to its tokens, and the bytes in each token of the vocabulary."""
    tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(tokens.values()) + 1, np.int64)
    sizes[list(tokens.values())] = list(map(len, tokens))
    split, whole = (
        tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=tokens, special_tokens={}) for pattern in (PATTERN, r"(?s:.+)")
    )

    def encode(text: str) -> np.ndarray:
        parts, done = [], 0
        for run in LONG_BLANKS.finditer(text):
            # All of the run but its last character is one word; that one belongs to what follows, if anything does.
            end = run.end() - (run.end() < len(text))
            parts += [split.encode_to_numpy(text[done : run.start()], disallowed_special=()), whole.encode_to_numpy(text[run.start() : end], disallowed_special=())]
            done = end
        return np.concatenate([*parts, split.encode_to_numpy(text[done:], disallowed_special=())])

    return encode, sizes


def line_sections(text: str) -> np.ndarray:
    """One section per line, its line feed included; the ranges cover the whole text."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] = len(text)
    return np.column_stack([np.concatenate([[0], ends[:-1]]), ends])


def attribute(spans: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """The place of each token's section, or -1 where a token touches none.

    Both arrays hold ordered [start, end) ranges.  A token within one character has an
    empty range where the character began earlier; it goes with its start.
    """
    if not len(sections):
        return np.full(len(spans), -1)
    start, end = spans[:, 0], np.maximum(spans[:, 1], spans[:, 0] + 1)
    first = np.searchsorted(sections[:, 1], start, side="right")
    last = np.searchsorted(sections[:, 0], end, side="left") - 1
    best = np.where(first <= last, first, -1)
    for row in np.flatnonzero(first < last):
        own = sections[first[row] : last[row] + 1]
        shared = np.minimum(own[:, 1], end[row]) - np.maximum(own[:, 0], start[row])
        best[row] = first[row] + int(shared.argmax())
    return best


def token_spans(raw: np.ndarray, tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Each token's range of characters: those that begin within it, from the one it starts in."""
    begun = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    ends = np.cumsum(sizes[tokens])
    starts = ends - sizes[tokens]
    inside = (raw[starts] & 0xC0) == 0x80 if len(starts) else np.zeros(0, bool)
    return np.column_stack([begun[starts] - inside, begun[ends]])


def count_section_tokens(docs: DataFrame, ranks: bytes, sections: Sections = line_sections) -> DataFrame:
    """One row per section of each document: doc_id, section, start, end, n_tokens, document_tokens.

    ``section`` counts from 0; ``start`` and ``end`` are characters.  Tokens that touch no
    section are counted under a null section, so a document's rows always add up to
    ``document_tokens``.  A null text counts as an empty one: with lines as sections it
    gives one empty section.  Repeated rows are each counted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sizes = encoding(shared.value)
        for batch in batches:
            for run in text_runs(batch, "text"):
                data, at = text_bytes(run.column("text"))
                place, number, ranges, counts, totals = [], [], [], [], []
                for row, text in enumerate(run.column("text").to_pylist()):
                    own = sections(text or "")
                    tokens = encode(text or "")
                    spans = token_spans(data[at[row] : at[row + 1]], tokens, sizes)
                    found = np.bincount(attribute(spans, own) + 1, minlength=len(own) + 1)
                    if not found[0]:
                        found, named = found[1:], own
                    else:
                        named = np.vstack([[[-1, -1]], own]) if len(own) else np.array([[-1, -1]])
                    place += [row] * len(found)
                    number += range(len(own) - len(found), len(own))
                    ranges.append(named)
                    counts.append(found)
                    totals += [len(tokens)] * len(found)
                spans = np.concatenate([np.reshape(x, (-1, 2)) for x in ranges])
                without = np.array(number) < 0
                yield pa.RecordBatch.from_arrays(
                    [
                        run.column("doc_id").take(pa.array(place, pa.int64())),
                        pa.array(np.array(number, np.int32), mask=without),
                        pa.array(spans[:, 0].astype(np.int64), mask=without),
                        pa.array(spans[:, 1].astype(np.int64), mask=without),
                        pa.array(np.concatenate(counts).astype(np.int64)),
                        pa.array(totals, pa.int64()),
                    ],
                    ["doc_id", "section", "start", "end", "n_tokens", "document_tokens"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, section int, start long, end long, n_tokens long, document_tokens long"
    return docs.select("doc_id", "text").mapInArrow(rows, schema)
