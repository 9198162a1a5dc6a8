"""Linear classifiers over hashed features of whole texts, fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.llm.textarrays import text_bytes

#: Slots for hashed byte sequences, as a power of two.
SLOT_BITS = 12
LENGTHS = (1, 2, 3)
#: Parts in which the rows of one label are ordered for sampling, and in which a sample's features are computed.
SAMPLE_PARTS = 64


def gram_features(column: pa.Array) -> np.ndarray:
    """Unit-length rows of hashed counts of 1 to 3 adjacent bytes, over each whole text.

    A-Z counts as a-z, and digits and blanks each count as one character.  Counts enter
    by square root, so a phrase repeated all through a text does not outweigh the rest.
    """
    data, at = text_bytes(column)
    fold = np.arange(256, dtype=np.uint32)
    fold[65:91] += 32
    fold[48:58] = 48
    fold[[9, 10, 11, 12, 13]] = 32
    slots = 1 << SLOT_BITS
    rows = np.zeros((len(column), slots), np.float32)
    for row, (a, b) in enumerate(zip(at[:-1], at[1:])):
        counts = np.zeros(slots)
        for begin in range(a, b, 1 << 20):
            part = fold[data[begin : min(b, begin + (1 << 20) + max(LENGTHS) - 1)]]
            value = np.zeros(len(part), np.uint32)
            for length in LENGTHS:
                size = min(len(part) - length + 1, 1 << 20)
                if size <= 0:
                    break
                value = value[:size] * np.uint32(257) + part[length - 1 : length - 1 + size]
                hashed = (value * np.uint32(2654435761) + np.uint32(length * 40503)) >> np.uint32(32 - SLOT_BITS)
                counts += np.bincount(hashed, minlength=slots)
        rows[row] = np.sqrt(counts)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def fit_separator(rows: np.ndarray, positive: np.ndarray, decay: float = 1e-3, steps: int = 120) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine with squared hinge loss.

    Both classes weigh the same whatever their numbers.  Minimised by accelerated gradient steps.
    """
    sign = np.where(positive, np.float32(1), np.float32(-1))
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    # The last weight is the offset; ``rows`` is large and is never copied.
    weights = ahead = np.zeros(rows.shape[1] + 1, np.float32)
    steepest = decay + 4.0
    momentum = 1.0
    for _ in range(steps):
        slack = np.maximum(0, 1 - sign * (rows @ ahead[:-1] + ahead[-1]))
        pull = share * sign * slack
        slope = decay * ahead - 2 * np.append(pull @ rows, pull.sum())
        moved = ahead - slope / steepest
        following = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = moved + (momentum - 1) / following * (moved - weights)
        weights, momentum = moved, following
    return weights[:-1], float(weights[-1])


def fit_slope(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Scale and shift that turn margins into probabilities, by Newton steps on the log loss."""
    x = np.column_stack([margins, np.ones(len(margins))])
    # Targets held off 0 and 1 keep the slope finite when the classes part cleanly.
    n_pos, n_neg = positive.sum(), (~positive).sum()
    want = np.where(positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = logistic(x @ beta)
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + 1e-6 * np.eye(2), x.T @ (want - p))
        beta = beta + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def bounded_sample(docs: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """At most ``per_label`` rows of each label, those whose ``key`` hashes lowest.

    Only the narrow columns are ordered; the texts are read for the chosen rows alone.
    Null and repeated keys hash alike, so the rows chosen are cut to the limit once more.
    """
    place = F.xxhash64(key)
    lowest = docs.select(label, place.alias("place"))
    # Most rows may have one label, so the lowest of each part are found before those of the whole.
    for parts in ([F.pmod("place", F.lit(SAMPLE_PARTS))], []):
        order = Window.partitionBy(label, *parts).orderBy("place")
        lowest = lowest.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= per_label)
    limits = lowest.groupBy(label).agg(F.max("place").alias("limit")).collect()
    chosen = F.lit(False)
    for name, limit in limits:
        chosen = chosen | ((F.col(label) == F.lit(name)) & (place <= F.lit(limit)))
    return at_most(docs.filter(chosen), label, key, per_label)


def at_most(docs: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """The first ``per_label`` rows of each label in order of the hash of ``key``; each partition sends no more than that."""
    turn = F.row_number().over(Window.partitionBy(label).orderBy(F.xxhash64(key)))
    return docs.withColumn("_turn", turn).filter(F.col("_turn") <= per_label).drop("_turn")


def sampled_features(sample: DataFrame, label: str, features: Callable[[pa.Array], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The features and labels of a bounded sample, in the same order on every run.

    The texts are dealt over many tasks, so the driver receives their features in small parts.
    """

    def rows(batches):
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                values = features(part.column(1)).astype(np.float32)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([v.tobytes() for v in values], pa.binary())], ["label", "row"])

    kind = sample.schema[label].dataType.simpleString()
    place = F.xxhash64("text")
    dealt = sample.select(F.col(label).alias("label"), "text").repartition(SAMPLE_PARTS, place).sortWithinPartitions(place, "label")
    found = dealt.mapInArrow(rows, f"label {kind}, row binary").toArrow()
    if not len(found):
        return np.zeros((0, 0), np.float32), np.zeros(0, object)
    values = np.empty((len(found), len(found["row"][0].as_buffer()) // 4), np.float32)
    for row, packed in zip(values, found["row"]):
        row[:] = np.frombuffer(packed.as_buffer(), np.float32)
    return values, found["label"].to_numpy()
