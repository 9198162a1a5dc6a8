"""Document quality from the text and from the company it keeps.

A classifier judges each text on its own.  Its mean verdict over all documents of a
site, and over each section of the site, then says how much to expect of a document
found there.  A site or section with few documents says little, so each level is
shrunk toward the one above it, and sites toward the whole corpus, with a strength
that the spread between groups sets (empirical Bayes).  The odds of text and place
multiply into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm import linear
from eventlens.llm.textarrays import hash_words, text_bytes
from eventlens.session import work_root

#: Labelled texts of each quality from which the classifier learns, at most.
TRAINING_TEXTS = 1500
#: Documents below this probability of being good are rejected.
MIN_PROBABILITY = 0.5
#: A group's mean can move a document's odds by this factor at most.
MAX_ODDS = 20.0
#: Documents that the level above counts for, at least and at most.
STRENGTH = (5.0, 5000.0)


def quality_features(column: pa.Array) -> np.ndarray:
    """Hashed byte sequences of each whole text, with its length and how often words repeat."""
    data, at = text_bytes(column)
    words, first = hash_words(data, at)
    extra = np.zeros((len(column), 4), np.float32)
    for row, (a, b) in enumerate(zip(first[:-1], first[1:])):
        own = words[a:b]
        if len(own):
            again = np.mean(own[1:] == own[:-1]) if len(own) > 1 else 0.0
            extra[row] = np.log1p(len(own)) / 10, len(np.unique(own)) / len(own), again, float(len(own) < 20)
    return np.hstack([linear.gram_features(column), extra])


@dataclass
class QualityModel:
    weights: np.ndarray
    offset: float
    slope: tuple[float, float]

    def probability(self, column: pa.Array) -> np.ndarray:
        """How likely each text is good; 0 for null texts and texts without a word."""
        scores = np.zeros(len(column))
        for start in range(0, len(column), 256):
            rows = quality_features(column.slice(start, 256))
            chance = linear.logistic((rows @ self.weights + self.offset) * self.slope[0] + self.slope[1])
            scores[start : start + 256] = np.where(rows[:, -4] > 0, chance, 0.0)
        return scores


def fit_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = TRAINING_TEXTS) -> QualityModel | None:
    """Learn from documents whose doc_id has a ``quality`` of 0 or 1 in ``labels``, a bounded sample of each.

    Rows with a null id, text or quality teach nothing.  Unless texts of both qualities are found there is no model.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = linear.bounded_sample(known, "quality", "doc_id", per_label)
    texts = docs.filter("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows, good = linear.sampled_features(linear.at_most(texts, "quality", "doc_id", per_label), "quality", quality_features)
    good = good.astype(float) == 1
    if not len(rows) or good.all() or not good.any():
        return None
    weights, offset = linear.fit_separator(rows, good)
    # Margins of texts that the separator has not seen are less certain than those it was fitted on.
    half = np.arange(len(rows)) % 2 == 0
    margins = np.zeros(len(rows))
    for part in (half, ~half):
        other = linear.fit_separator(rows[~part], good[~part])
        margins[part] = rows[part] @ other[0] + other[1]
    return QualityModel(weights.astype(np.float32), offset, linear.fit_slope(margins, good))


def text_quality(model: QualityModel, text: Column) -> Column:
    """Each text's own probability of being good."""

    @F.arrow_udf("double")
    def probability(column: pa.Array) -> pa.Array:
        return pa.array(model.probability(column))

    # Not to be evaluated again where a filter on its result is pushed down.
    return probability.asNondeterministic()(text)


def group_expectations(scored: DataFrame, levels: list[str], path: str) -> DataFrame:
    """Expected quality of each group of the last level, shrunk level by level.

    ``scored`` holds ``own`` (a probability) and the level columns, outermost first.
    Returns the levels, with nulls as groups of their own, and ``expected`` and ``overall``.
    Counts of the groups are kept at ``path``, so that each row is scored once.
    """
    names = [f"level{i}" for i in range(len(levels))]
    keys = [F.struct(F.col(level).alias("name")).alias(name) for level, name in zip(levels, names)]
    scored.groupBy(*keys).agg(F.count("*").alias("n"), F.sum("own").alias("good")).write.parquet(path)
    groups = scored.sparkSession.read.parquet(path)
    overall = groups.agg((F.sum("good") / F.sum("n")).alias("overall"))
    above, expected = [], "overall"
    for depth in range(1, len(levels) + 1):
        own = names[:depth]
        sums = groups.groupBy(*own).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        joined = sums.join(above, own[:-1]) if len(own) > 1 else sums.crossJoin(F.broadcast(overall))
        # Method of moments: what groups differ beyond chance sets how many documents the level above is worth.
        mean, base = F.col("good") / F.col("n"), F.col(expected)
        chance = base * (1 - base)
        spread = joined.agg(
            F.sum(F.col("n") * (mean - base) * (mean - base)).alias("seen"), F.sum(chance).alias("noise"), F.sum(F.col("n") * chance).alias("scale")
        ).select(
            F.least(
                F.lit(STRENGTH[1]),
                F.greatest(F.lit(STRENGTH[0]), F.coalesce(F.try_divide("scale", F.greatest(F.col("seen") - F.col("noise"), F.lit(0.0))), F.lit(STRENGTH[1]))),
            ).alias("strength")
        )
        name = f"expected{depth}"
        shrunk = (F.col("good") + F.col("strength") * base) / (F.col("n") + F.col("strength"))
        above = joined.crossJoin(F.broadcast(spread)).select(*own, "overall", shrunk.alias(name))
        expected = name
    return above.withColumnRenamed(expected, "expected")


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    levels: tuple[str, ...] = ("source", "lang"),
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """``docs`` with ``text_quality``, ``group_quality``, ``quality`` (0 to 1) and ``accepted``.

    ``levels`` names the site and the sections within it.  Null and empty texts have
    quality 0 and are rejected.  Null sites and sections are groups of their own.
    Repeated rows each count and are each returned.  Without labels of both qualities
    nothing speaks for or against a text, and all with a word have quality 0.5.
    Columns of ``docs`` with one of the four names are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("text_quality", "group_quality", "quality", "accepted")
    model = fit_quality_model(docs, labels)
    if model is None:
        even = F.when(F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)), 0.5).otherwise(0.0)
        scores = {name: even for name in ("text_quality", "group_quality", "quality")}
        return docs.withColumns(scores | {"accepted": even >= min_probability})
    own = text_quality(model, F.col("text"))
    root = work_root(spark, "quality")
    group_expectations(docs.select(*levels, own.alias("own")), list(levels), f"{root}/counts").write.parquet(f"{root}/groups")
    groups = spark.read.parquet(f"{root}/groups").withColumnsRenamed({f"level{i}": f"_level{i}" for i in range(len(levels))})

    logit = lambda p: F.log(p / (1 - p))
    held = lambda p: F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    pull = logit(held(F.col("_expected"))) - logit(held(F.col("_overall")))
    bound = float(np.log(MAX_ODDS))
    odds = logit(held(F.col("text_quality"))) + F.greatest(F.lit(-bound), F.least(F.lit(bound), pull))
    quality = F.when(F.col("text_quality") > 0, 1 / (1 + F.exp(-odds))).otherwise(0.0)
    same = F.lit(True)
    for i, level in enumerate(levels):
        same = same & (F.struct(F.col(level).alias("name")) == F.col(f"_level{i}"))
    return (
        docs.withColumn("text_quality", own)
        .join(groups.withColumnsRenamed({"expected": "_expected", "overall": "_overall"}), same, "left")
        .withColumn("quality", quality)
        .withColumn("accepted", F.col("quality") >= min_probability)
        .withColumnRenamed("_expected", "group_quality")
        .drop("_overall", *[f"_level{i}" for i in range(len(levels))])
    )
