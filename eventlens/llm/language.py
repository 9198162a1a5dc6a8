"""Language identification by family first, then by language within the family.

A text is assigned to a language family, and only the languages of that family then
compete for it, so closely related languages are told apart by classifiers that never
saw the others.  Each decision is made by linear support vector machines, one for every
pair of families or of languages in a family, over hashed byte sequences of the whole text.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import linear

#: Family of each language code; a code that is not listed is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "fr": "romance", "es": "romance", "pt": "romance", "it": "romance", "ro": "romance", "ca": "romance",
    "ru": "slavic", "uk": "slavic", "pl": "slavic", "cs": "slavic", "bg": "slavic", "sr": "slavic",
}

#: Training texts of each language, at most.
TRAINING_TEXTS = 500
UNDETERMINED = "und"


@dataclass
class Duels:
    """One separator for each pair of names; the name with most support wins."""

    names: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    offsets: np.ndarray
    slopes: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Duels:
        names = sorted(set(labels))
        pairs = list(combinations(range(len(names)), 2))
        weights, offsets, slopes = [], [], []
        for a, b in pairs:
            own = (labels == names[a]) | (labels == names[b])
            first = labels[own] == names[a]
            weight, offset = linear.fit_separator(rows[own], first)
            weights.append(weight)
            offsets.append(offset)
            slopes.append(linear.fit_slope(rows[own] @ weight + offset, first))
        shape = (len(pairs), rows.shape[1])
        return cls(names, pairs, np.reshape(weights, shape).astype(np.float32), np.array(offsets), np.reshape(slopes, (len(pairs), 2)))

    def decide(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The winner's place in ``names`` and its mean probability over its duels."""
        support = np.zeros((len(rows), len(self.names)))
        if not self.pairs:
            return np.zeros(len(rows), int), np.ones(len(rows))
        margins = rows @ self.weights.T + self.offsets
        chances = linear.logistic(margins * self.slopes[:, 0] + self.slopes[:, 1])
        for (a, b), chance in zip(self.pairs, chances.T):
            support[:, a] += chance
            support[:, b] += 1 - chance
        winner = support.argmax(axis=1)
        return winner, support[np.arange(len(rows)), winner] / (len(self.names) - 1)


@dataclass
class LanguageModel:
    families: Duels
    languages: list[Duels]

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """A language and a score from 0 to 1 for each text; ``und`` and 0 without a letter."""
        names = np.full(len(column), UNDETERMINED, object)
        scores = np.zeros(len(column))
        readable = [i for i, text in enumerate(column) if self.languages and has_letter(text.as_py())]
        for start in range(0, len(readable), 256):
            at = np.array(readable[start : start + 256])
            rows = linear.gram_features(column.take(pa.array(at)))
            family, chance = self.families.decide(rows)
            for number in set(family):
                own = family == number
                language, within = self.languages[number].decide(rows[own])
                names[at[own]] = np.array(self.languages[number].names, object)[language]
                scores[at[own]] = chance[own] * within
        return names.tolist(), scores


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, str] = FAMILIES,
    per_language: int = TRAINING_TEXTS,
    key: str = "doc_id",
) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of a bounded sample of ``docs``.

    Rows with a null text or lang teach nothing.  A model without any labelled row finds every text undetermined.
    """
    labelled = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull()).select(key, "text", "lang")
    rows, labels = linear.sampled_features(linear.bounded_sample(labelled, "lang", key, per_language), "lang", linear.gram_features)
    family = np.array([families.get(name, name) for name in labels], object)
    top = Duels.fit(rows, family)
    return LanguageModel(top, [Duels.fit(rows[family == name], labels[family == name]) for name in top.names])


def predict_language(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` for each text."""

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        names, scores = model.predict(column)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    # Not to be evaluated again where a filter on its result is pushed down.
    return predict.asNondeterministic()(text)
