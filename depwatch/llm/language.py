"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  For each bit a linear classifier on
byte n-grams predicts whether the text's language has a one there; all
predictions are then compared with all codewords.  The codeword with the least
loss names the language, each bit weighted by how reliable its classifier is,
so single wrong bits are corrected.  A text is ambiguous if another codeword is
nearly as close.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depwatch.llm.ngrams import NgramIndicator
from depwatch.llm.sampling import sample_per_group

UNDETERMINED = "und"
ORDERS, BITS = (2, 3, 4), 16
#: Texts of each language that the classifiers learn from, and single lines taken from each of these.
TEXTS_PER_LANGUAGE, LINES_PER_TEXT = 500, 8
EPOCHS = 6
NOT_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def letters(text: str) -> bytes:
    """The text in lower case with a space for everything in ASCII that is no letter."""
    return b" " + text.lower().encode("utf-8", "replace").translate(NOT_LETTERS) + b" "


def codewords(languages: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 for each language.

    Up to seven languages get every way to split them in two; more get random
    codes, the best of many draws by the smallest distance between two rows.
    """
    if languages <= 7:
        splits = [s for s in product((-1, 1), repeat=languages) if s[:1] == (1,) and -1 in s]
        return np.array(splits, dtype=np.float32).reshape(-1, languages).T
    rng = np.random.default_rng(seed)
    draws = (rng.choice(np.array([-1, 1], dtype=np.float32), size=(languages, int(10 * np.log2(languages))))
             for _ in range(200))
    return max(draws, key=lambda m: -np.max(m @ m.T - np.eye(languages) * 2 * m.shape[1]))


class LanguageModel:
    """Codewords, one classifier for each bit, and the bits' weights."""

    def __init__(self, names: list[str], examples: list[tuple[int, np.ndarray]], seed: int = 3):
        self.names, self.codes = names, codewords(len(names))
        bits = self.codes.shape[1]
        self.weights = np.zeros((1 << BITS, bits), dtype=np.float32)
        rng = np.random.default_rng(seed)
        for epoch in range(EPOCHS):
            right = np.zeros(bits)
            for k in rng.permutation(len(examples)):
                language, found = examples[k]
                wanted = self.codes[language]
                sure = self.margins(found) * wanted
                right += sure > 0
                # Hinge loss: only bits without a safe margin learn.
                self.weights[found] += (sure < 1) * wanted * np.float32(1 / (1 + epoch) / max(len(found), 1) ** 0.5)
        accuracy = np.clip(right / max(len(examples), 1), 0.5, 0.999)
        self.trust = np.log(accuracy / (1 - accuracy)) + 1e-3

    def margins(self, found: np.ndarray) -> np.ndarray:
        return self.weights[found].sum(axis=0) / max(len(found), 1) ** 0.5

    def predict(self, found: np.ndarray) -> tuple[str, float, bool]:
        """Language, score (0 to 1) and whether another language is nearly as likely."""
        if len(self.names) == 1:
            return self.names[0], 1.0, False
        loss = np.maximum(0, 1 - self.codes * self.margins(found)) @ (self.trust / self.trust.sum())
        likely = np.exp(4 * (loss.min() - loss))
        likely /= likely.sum()
        best = int(likely.argmax())
        return self.names[best], float(likely[best]), bool(np.partition(likely, -2)[-2] > likely[best] / 2)


def learn(docs: DataFrame) -> LanguageModel | None:
    """Fit a model on texts whose ``lang`` is known; None if there is none.

    Reads at most TEXTS_PER_LANGUAGE texts of each language, chosen by hash.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicator = NgramIndicator(ORDERS, BITS)
        for batch in batches:
            names, rows = [], []
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                lines = [x for x in text.as_py().split("\n") if any(map(str.isalpha, x))]
                for part in [text.as_py(), *lines[::max(1, -(-len(lines) // LINES_PER_TEXT))]] if lines else []:
                    names.append(name)
                    rows.append(indicator(letters(part)).astype("<i4").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(rows, pa.binary())], ["lang", "found"])

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    chosen = sample_per_group(known.select("doc_id", "lang"), "doc_id", "lang", TEXTS_PER_LANGUAGE)
    # The sample has a fixed bound for each language, so its ids can go to every executor.
    texts = known.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id").select("lang", "text")
    rows = texts.mapInArrow(examples, "lang string, found binary").toPandas().sort_values(["lang", "found"])
    names = sorted(rows["lang"].unique())
    if not names:
        return None
    number = {name: k for k, name in enumerate(names)}
    return LanguageModel(names, [(number[a], np.frombuffer(b, dtype="<i4")) for a, b in zip(rows["lang"], rows["found"])])


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) of every document, from its whole text alone.

    A text that is null or has no letter is undetermined, with score 0, as is
    every text if there is no model.  Repeated rows are judged alike.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indicator = NgramIndicator(ORDERS, BITS)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                if model is None or not any(map(str.isalpha, text)):
                    rows.append((UNDETERMINED, 0.0, True))
                else:
                    rows.append(model.predict(indicator(letters(text))))
            names, scores, ambiguous = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(ambiguous, pa.bool_())], ["doc_id", "lang_pred", "score", "ambiguous"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
            .mapInArrow(predicted, "doc_id long, lang_pred string, score double, ambiguous boolean"))
