"""Quality scores by a linear support-vector model on naive-Bayes-scaled n-grams.

A text is described by which n-grams occur in it.  Each n-gram's indicator is
scaled by its log-count ratio, how much more often good texts have it than bad
ones, and a linear model with hinge loss is fitted on these by dual coordinate
descent.  A word that repeats the one before it counts as a sign of its own, as
stuttering text has otherwise ordinary n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from depwatch.llm.ngrams import NgramIndicator
from depwatch.llm.sampling import sample_per_group

ORDERS, BITS = (1, 2, 3, 4), 17
#: Labelled texts of each class that the model learns from.
TEXTS_PER_CLASS = 2000
EPOCHS, COST = 12, 1.0


def signs(text: bytes | None) -> bytes:
    """The text's words with single spaces; a word equal to the one before it becomes one control character."""
    words = (text or b"").split()
    return b" " + b" ".join([b"\x01" if w == before else w for before, w in zip([b"", *words], words)]) + b" "


def log_count_ratios(found: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """For each n-gram bucket, the log of its share among good texts over that among bad ones."""
    counts = np.ones((2, 1 << BITS))
    for buckets, label in zip(found, good):
        counts[int(label), buckets] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(found: list[np.ndarray], scale: np.ndarray, good: np.ndarray, seed: int = 2) -> tuple[np.ndarray, float]:
    """Weights and offset that separate the classes, by dual coordinate descent.

    Row i is scale[found[i]] / sqrt(len(found[i])); a constant 1 stands for the offset.
    """
    rng = np.random.default_rng(seed)
    rows = [scale[f] / max(len(f), 1) ** 0.5 for f in found]
    curvature = np.array([r @ r + 1 for r in rows])
    side = np.where(good, 1.0, -1.0)
    dual, weights, offset = np.zeros(len(rows)), np.zeros(len(scale)), 0.0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(rows)):
            slope = side[i] * (weights[found[i]] @ rows[i] + offset) - 1
            new = min(max(dual[i] - slope / curvature[i], 0.0), COST)
            if new != dual[i]:
                step = (new - dual[i]) * side[i]
                dual[i] = new
                weights[found[i]] += step * rows[i]
                offset += step
    return weights, offset


class QualityModel:
    """Turns the n-grams of a text into the probability that it is good."""

    def __init__(self, found: list[np.ndarray], good: np.ndarray, share_good: float):
        fit = np.arange(len(found)) % 4 != 0  # the others calibrate the score
        if len(set(good[fit])) < 2 or len(set(good[~fit])) < 2:
            fit = np.ones(len(found), dtype=bool)
        train = [f for f, use in zip(found, fit) if use]
        ratios = log_count_ratios(train, good[fit])
        weights, self.offset = fit_hinge(train, ratios, good[fit])
        self.weights = (weights * ratios).astype(np.float32)
        rest = ~fit if not fit.all() else fit
        margins = np.array([self.margin(f) for f, use in zip(found, rest) if use])
        self.slope, self.shift = self._calibrated(margins, good[rest])
        # The sample holds as many good as bad texts; the corpus does not.
        share = np.clip(share_good, 0.01, 0.99)
        sampled = np.clip(good.mean(), 0.01, 0.99)
        self.shift += np.log(share / (1 - share)) - np.log(sampled / (1 - sampled))

    @staticmethod
    def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
        """Slope and shift of the logistic curve through the margins, by Newton steps with a weak prior."""
        x, theta = np.column_stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
            slope = x.T @ (p - good) + 0.1 * (theta - [1.0, 0.0])
            theta = theta - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
        return max(float(theta[0]), 0.1), float(theta[1])

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / max(len(found), 1) ** 0.5 + self.offset)

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.shift, -30, 30))))


def learn(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Fit a model on texts with a label (``quality``: 1 good, 0 bad); None unless both kinds occur.

    Reads at most TEXTS_PER_CLASS texts of each kind, chosen by hash.
    """

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicator = NgramIndicator(ORDERS, BITS)
        for batch in batches:
            rows = [indicator(signs(t.as_py())).astype("<i4").tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["quality", "found"])

    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    share = known.agg(F.avg("quality")).first()[0]
    # The sample has a fixed bound, so it can go to every executor.
    chosen = F.broadcast(sample_per_group(known, "doc_id", "quality", TEXTS_PER_CLASS))
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(chosen, "doc_id")
            .select("quality", "text").mapInArrow(described, "quality int, found binary").toPandas()
            .sort_values(["found", "quality"]))
    if rows["quality"].nunique() < 2:
        return None
    order = np.random.default_rng(1).permutation(len(rows))
    found = [np.frombuffer(b, dtype="<i4") for b in rows["found"].to_numpy()[order]]
    return QualityModel(found, rows["quality"].to_numpy()[order] == 1, share)


def score_quality(docs: DataFrame, model: QualityModel | None, whole_rows: bool = False) -> DataFrame:
    """doc_id, or with ``whole_rows`` every column in a struct ``row``, and ``score`` of every document.

    The score says how likely the whole text is good, from 0 to 1.  A null text
    counts as empty; an empty text gets the score of a text without n-grams.
    Without a model every score is 0.5.  Repeated rows score alike.
    """
    rows = docs.select(F.struct("*").alias("row") if whole_rows else "doc_id", F.col("text").cast("binary").alias("scored"))
    first = rows.columns[0]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicator = NgramIndicator(ORDERS, BITS)
        for batch in batches:
            scores = [model.score(indicator(signs(t.as_py()))) if model else 0.5 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [first, "score"])

    return rows.mapInArrow(scored, StructType([rows.schema[0], StructField("score", DoubleType())]))
