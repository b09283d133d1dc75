"""Rule statistics of documents, judged by an isolation forest.

Two fixed rules reject a document outright: too few words, or too many words
in repeated five-word windows.  The others are judged together: an isolation
forest separates rows by random splits on their rule statistics, and rows that
few splits isolate are anomalous.  The anomaly score at which a document is
rejected is calibrated on all labelled rows, so that hardly any document
labelled good is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from depwatch.llm.sampling import sample_per_group
from depwatch.llm.storage import stored

WINDOW = 5
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\v\f"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echo_words", "n_upper"]
#: Rows that the forest is fitted on at most: labelled good ones, and bad ones as a share of these.  Bad rows are
#: kept few, so that they stay easy to isolate.
GOOD_ROWS, BAD_SHARE = 4000, 0.04
TREES, ROWS_PER_TREE = 100, 256
#: Mean characters of a word in prose of languages that put spaces between words, and the factor by which it varies.
USUAL_LENGTH, USUAL_FACTOR = 5.5, 1.65


def words_in_repeated_windows(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found at least twice in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    if len(numbers) == len(words):
        return 0
    # Number the distinct runs of two words, then of three, and so on.
    runs = codes
    for n in range(1, window):
        runs = np.unique(runs[:-1] * len(numbers) + codes[n:], return_inverse=True)[1]
    repeated = np.bincount(runs)[runs] > 1
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    edges[:len(runs)] += repeated
    edges[window:] -= repeated
    return int(np.count_nonzero(np.cumsum(edges)))


def rule_counts(text: bytes | None) -> tuple[int, ...]:
    """The values of COUNTS for one text in UTF-8; all zero for a null or empty one."""
    text = text or b""
    words = text.split()
    spaces = len(text) - sum(map(len, words))
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    points = len(text.decode("utf-8", "replace"))
    return (len(words), points - spaces, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            words_in_repeated_windows(words), sum(map(bytes.__eq__, words, words[1:])),
            len(text) - len(text.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")))


def with_rule_counts(docs: DataFrame, whole_rows: bool = False) -> DataFrame:
    """doc_id, or with ``whole_rows`` every column in a struct ``row``, then COUNTS and ``base_failed``."""
    carried = F.struct("*").alias("row") if whole_rows else F.col("doc_id").cast("long").alias("doc_id")
    rows = docs.select(carried, F.col("text").cast("binary").alias("counted"))
    first = rows.columns[0]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([rule_counts(t.as_py()) for t in batch.column(1)], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in found.T)], [first, *COUNTS])

    schema = StructType([rows.schema[0], *(StructField(c, LongType()) for c in COUNTS)])
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return rows.mapInArrow(counted, schema).withColumn("base_failed", failed)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """What the forest splits on: rates, so that a long text is no anomaly.

    Repeated lines count with repeated windows, which short lines between others
    don't fill.  Mean word lengths near the usual one are all alike, so that only
    extreme ones stand out.
    """
    words = np.maximum(counts["n_words"], 1)
    length = np.maximum(counts["word_chars"], 1) / words
    return np.column_stack([
        np.log1p(100 * counts["n_symbols"] / words), (counts["n_repeat_words"] + counts["n_dup_lines"]) / words,
        counts["n_echo_words"] / words, counts["n_upper"] / np.maximum(counts["word_chars"], 1),
        np.maximum(np.abs(np.log(length / USUAL_LENGTH)) - math.log(USUAL_FACTOR), 0)])


class IsolationForest:
    """Random binary splits; the fewer it takes to single a row out, the more anomalous it is."""

    def __init__(self, rows: np.ndarray, trees: int = TREES, rows_per_tree: int = ROWS_PER_TREE, seed: int = 11):
        rng = np.random.default_rng(seed)
        size = min(rows_per_tree, len(rows))
        self._usual = self._mean_path(size)
        depth = max(1, math.ceil(math.log2(max(size, 2))))
        self._trees = [self._grow(rows[rng.choice(len(rows), size, replace=False)], depth, rng) for _ in range(trees)]

    @staticmethod
    def _mean_path(n: int) -> float:
        """Mean depth of a row in a random binary tree over ``n`` rows."""
        return 0.0 if n < 2 else 2 * (math.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0

    def _grow(self, rows: np.ndarray, depth: int, rng: np.random.Generator) -> tuple | float:
        low, high = (rows.min(axis=0), rows.max(axis=0)) if len(rows) else (np.zeros(1), np.zeros(1))
        open_columns = np.flatnonzero(high > low)
        if depth == 0 or not len(open_columns):
            return self._mean_path(len(rows))
        column = int(rng.choice(open_columns))
        cut = float(rng.uniform(low[column], high[column]))
        below = rows[:, column] <= cut
        return column, cut, self._grow(rows[below], depth - 1, rng), self._grow(rows[~below], depth - 1, rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Between 0 and 1; rows that are isolated after fewer splits than usual score above 0.5."""
        total = np.zeros(len(rows))
        for tree in self._trees:
            waiting = [(tree, np.arange(len(rows)), 0)]
            while waiting:
                node, chosen, depth = waiting.pop()
                if isinstance(node, tuple):
                    below = rows[chosen, node[0]] <= node[1]
                    waiting += [(node[2], chosen[below], depth + 1), (node[3], chosen[~below], depth + 1)]
                elif len(chosen):
                    total[chosen] += depth + node
        return np.exp2(-total / (len(self._trees) * max(self._usual, 1.0)))


class Judge(NamedTuple):
    """A fitted forest (None: the fixed rules decide alone) and the anomaly score up to which a document is kept."""

    forest: IsolationForest | None = None
    threshold: float = 1.0

    def anomalies(self, counts: DataFrame) -> DataFrame:
        """``counts`` with the column ``anomaly``."""
        forest, columns = self.forest, counts.columns
        if forest is None:
            return counts.withColumn("anomaly", F.lit(0.0))

        def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = features({c: batch.column(columns.index(c)).to_numpy() for c in COUNTS})
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.scores(rows))], [*columns, "anomaly"])

        return counts.mapInArrow(scored, StructType([*counts.schema, StructField("anomaly", DoubleType())]))

    def verdicts(self, counts: DataFrame) -> DataFrame:
        """``counts`` with the columns ``anomaly`` and ``kept``."""
        return self.anomalies(counts).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= self.threshold))


def learn(counts: DataFrame, labels: DataFrame, max_good_lost: float = 0.003) -> Judge:
    """Fit the forest on a bounded sample of labelled rows and the threshold on all labelled good ones.

    ``labels`` has doc_id and quality (1 good, 0 bad).  The threshold is the
    highest that loses at most ``max_good_lost`` of all labelled good documents
    that pass the fixed rules.
    """
    known = (labels.where(F.col("quality").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.max("quality").alias("quality")))
    labelled = counts.join(known, "doc_id")
    good, bad = F.col("quality") == 1, F.col("quality") == 0
    fit = sample_per_group(labelled.where(good), "doc_id", "quality", GOOD_ROWS).toPandas()
    few = max(1, int(BAD_SHARE * len(fit)))
    fit = pd.concat([fit, sample_per_group(labelled.where(bad), "doc_id", "quality", few).toPandas()])
    if fit.empty:
        return Judge()
    judge = Judge(IsolationForest(features({c: fit[c].to_numpy() for c in COUNTS})))
    # A histogram of at most 1,001 steps stands for the scores of all good rows.
    steps = (judge.anomalies(labelled.where(good & ~F.col("base_failed")).select(COUNTS))
             .groupBy(F.ceil(F.col("anomaly") * 1000).alias("step")).count().orderBy(F.desc("step")).collect())
    threshold, lost, allowed = 1.0, 0, max_good_lost * sum(r["count"] for r in steps)
    for r in steps:
        threshold = r["step"] / 1000
        lost += r["count"]
        if lost > allowed:
            break
    return judge._replace(threshold=threshold)


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule counts and verdict of every document.

    Returns doc_id, the columns of COUNTS, ``base_failed`` (under 10 words, or
    over 20 % of the words in repeated windows), ``anomaly`` (0 to 1) and
    ``kept``: a document is kept if it passes the fixed rules and its anomaly
    score does not exceed the learned threshold.

    A null or empty text has zero words and fails.  Repeated rows are judged
    alike, and a null doc_id like any other.  Without labelled rows the fixed
    rules decide alone.
    """
    counts = stored(with_rule_counts(docs), "rule-counts")
    return learn(counts, labels).verdicts(counts)


def passing(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns.

    Texts are counted a second time instead of being joined to their verdicts,
    so none is shuffled and rows need no key.
    """
    learned = learn(stored(with_rule_counts(docs), "rule-counts"), labels)
    return learned.verdicts(with_rule_counts(docs, whole_rows=True)).where("kept").select("row.*")
