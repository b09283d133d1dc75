"""Finding and removing benchmark passages in documents.

The items of a benchmark are cut into windows of ``length`` consecutive words.
Hashes of all windows form a set that every task gets; documents stream by, each
of their windows is looked up, and hits are verified word by word.  Benchmarks
are small and do not grow with the corpus.  One that is larger than
``WINDOWS_AT_ONCE`` is taken in parts, each in a pass of its own over the
documents, so that no task ever holds more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depwatch.llm.storage import stored

#: Words of benchmark items that one pass over the documents looks for; about 100 bytes of memory each.
WINDOWS_AT_ONCE = 1 << 20
BYTES_AT_ONCE = 1 << 20
#: A to Z lower-cased; every other ASCII character but digits and letters becomes a blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
FACTOR = np.uint64(0x9E3779B97F4A7C15)
#: The column that tells what was found: words of the document, hit runs of words (numbered from 0) and items.
FOUND = "contamination"
FOUND_TYPE = "struct<n_words: bigint, spans: array<struct<first: bigint, last: bigint>>, items: array<string>>"


def word_spans(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts and ends, in bytes."""
    inside = np.frombuffer(b" " + text.translate(WORD_BYTES) + b" ", np.uint8) != 32
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    return turns[::2], turns[1::2]


class Windows:
    """The word windows of benchmark items, to be looked up in documents."""

    def __init__(self, items: list[tuple[str | None, str | None]], length: int):
        self.length, self.ids = length, {}
        held: dict[tuple[int, ...], dict[str | None, None]] = {}
        for name, text in items:
            words = (text or "").encode().translate(WORD_BYTES).split()
            numbers = [self.ids.setdefault(word, len(self.ids) + 1) for word in words]
            for at in range(max(len(numbers) - length, 0) + 1 if numbers else 0):
                held.setdefault(tuple(numbers[at:at + length]), {})[name] = None
        self.sizes = sorted({len(window) for window in held})
        self.hashes, self.known = {}, {}
        for size in self.sizes:
            windows = [window for window in held if len(window) == size]
            hashes = self._hashed(np.array(windows, np.int64).reshape(-1), size)[::size]
            order = np.argsort(hashes, kind="stable")
            self.hashes[size] = hashes[order]
            self.known[size] = [(windows[k], list(held[windows[k]])) for k in order]
        # One bit of a hash in this table tells most other windows apart at once.
        self.bits = max(16, len(held).bit_length() + 6)
        self.maybe = np.zeros(1 << self.bits, bool)
        for hashes in self.hashes.values():
            self.maybe[hashes >> np.uint64(64 - self.bits)] = True

    @staticmethod
    def _hashed(numbers: np.ndarray, size: int) -> np.ndarray:
        """A hash of every window of ``size`` numbers."""
        numbers = numbers.astype(np.uint64)
        count = max(len(numbers) - size + 1, 0)
        hashes = np.zeros(count, np.uint64)
        for k in range(size):
            hashes = (hashes ^ numbers[k:k + count]) * FACTOR
            hashes ^= hashes >> np.uint64(29)
        return hashes * FACTOR

    def numbers(self, text: bytes) -> np.ndarray:
        """The benchmark's numbers of a text's words; 0 for words that no item has."""
        text, at, parts = text.translate(WORD_BYTES), 0, []
        while at < len(text):
            cut = text.find(b" ", at + BYTES_AT_ONCE)
            cut = len(text) if cut < 0 else cut
            parts.append(np.array([self.ids.get(word, 0) for word in text[at:cut].split()], np.int32))
            at = cut
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)

    def find(self, numbers: np.ndarray) -> tuple[np.ndarray, set[str | None]]:
        """Which words lie in a window of the benchmark, and the items that have one of these windows."""
        edges, items = np.zeros(len(numbers) + 1, np.int64), set()
        for size in self.sizes:
            hashes = self._hashed(numbers, size)
            for at in np.flatnonzero(self.maybe[hashes >> np.uint64(64 - self.bits)]).tolist():
                place = int(np.searchsorted(self.hashes[size], hashes[at]))
                while place < len(self.hashes[size]) and self.hashes[size][place] == hashes[at]:
                    window, names = self.known[size][place]
                    if tuple(numbers[at:at + size].tolist()) == window:
                        edges[at] += 1
                        edges[at + size] -= 1
                        items.update(names)
                    place += 1
        return np.cumsum(edges[:-1]) > 0, items


def _runs(hit: np.ndarray) -> list[dict[str, int]]:
    """The first and last number of each run of true values."""
    turns = np.flatnonzero(np.diff(np.concatenate(([False], hit, [False])).astype(np.int8)))
    return [{"first": a, "last": b - 1} for a, b in zip(turns[::2].tolist(), turns[1::2].tolist())]


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in parts of bounded size; a longer item is a part of its own."""
    part, size = [], 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toLocalIterator():
        words = len(text or "") // 2 + 1
        if part and size + words > WINDOWS_AT_ONCE:
            yield part
            part, size = [], 0
        part.append((item, text))
        size += words
    yield part


def mark_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """``docs`` with struct column ``contamination``: ``n_words``, ``spans`` and ``items``.

    Words are runs of ASCII letters and digits and of all other characters beyond
    ASCII; A to Z count as lower case.  Each window of ``length`` consecutive words
    of a benchmark text (``item_id``, ``text``), or the whole of a shorter one,
    marks every place where a document has the same words.  ``spans`` holds the
    marked runs of words and ``items`` the ids of all items with a window found.

    A null text has no words.  An item with a null id marks words and counts as
    one item without a name; items that share an id count once.  Repeated
    documents stay, and a column named ``contamination`` is replaced.
    """
    spark, marked = docs.sparkSession, docs.drop(FOUND)
    fields = [f"`{name}` {kind}" for name, kind in marked.dtypes]
    schema = ", ".join([*fields, f"{FOUND} {FOUND_TYPE}"])
    for number, part in enumerate(_parts(benchmark)):
        windows = spark.sparkContext.broadcast(Windows(part, length))
        if number:
            marked = stored(marked, "marked")
        marked = marked.mapInArrow(_marker(windows, number > 0), schema)
    return marked


def _marker(windows, again: bool):
    """Looks every document up in the broadcast windows, ``again`` if other windows were looked up before."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
                          ("items", pa.list_(pa.string()))])
        for batch in batches:
            before = batch.column(FOUND).to_pylist() if again else [None] * len(batch)
            found = []
            for text, old in zip(batch.column("text"), before):
                numbers = windows.value.numbers((text.as_py() or "").encode())
                hit, items = windows.value.find(numbers)
                if old:
                    items.update(old["items"])
                    for span in old["spans"]:
                        hit[span["first"]:span["last"] + 1] = True
                found.append({"n_words": len(numbers), "spans": _runs(hit), "items": list(items)})
            columns = {name: batch.column(name) for name in batch.schema.names} | {FOUND: pa.array(found, kind)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return mark


def remove_passages(docs: DataFrame, benchmark: DataFrame, length: int = 10, most: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    Marked words, and what stands between words of the same run, are cut out of
    the text.  Documents with more than the share ``most`` of their words marked
    are dropped whole.  Clean documents stay as they are, null texts included.
    """
    marked, names = mark_passages(docs, benchmark, length), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column(FOUND).to_pylist()):
                if found["spans"]:
                    text = text.encode()
                    starts, ends = word_spans(text)
                    for span in reversed(found["spans"]):
                        text = text[:starts[span["first"]]] + text[ends[span["last"]]:]
                    text = text.decode()
                texts.append(text)
            columns = {name: batch.column(name) for name in names} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return marked.where(marked_words() <= most * F.col(f"{FOUND}.n_words")).mapInArrow(cut, docs.schema)


def marked_words() -> Column:
    """How many words of a document lie in benchmark passages."""
    return F.aggregate(f"{FOUND}.spans", F.lit(0).cast("bigint"), lambda sum, x: sum + x["last"] - x["first"] + 1)
