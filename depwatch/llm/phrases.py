"""Phrases whose words occur together more often than chance, found in a weighted de Bruijn graph.

Texts are cut into pieces at punctuation and line ends.  The nodes of the graph
are pairs of neighbouring words; an edge leads from a pair to the pair one word
further on, so it stands for three words in a row.  Where a piece ends, an end
mark takes the place of the missing words.

* Only edges are counted in the texts, one for each word occurrence: the word,
  the next one and the one after it.  Nothing else is shuffled in full.
* Shorter counts follow from the flow: what leaves a node, end marks included,
  is how often the pair occurs; what starts with a word, how often it occurs.
* A pair that one edge enters and the same number of occurrences leave by one
  edge lies on an unary path.  Paths are compacted: such a pair is no phrase of
  its own, nor is one that a single longer phrase explains for the most part.

Edges and nodes below the least count are summed into one row for each word
before anything is joined, so all later steps handle frequent phrases only.
Every count is exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depwatch.llm.storage import stored

#: Words whose edges a task counts together, and bytes of a text that it splits at once.  Ids have 21 bits.
WORDS_AT_ONCE = BYTES_AT_ONCE = 1 << 20
ID_BITS = 21
#: Stands where a piece ends; the byte never occurs in UTF-8 text.
END = b"\xff"
#: Lower-cases A to Z, makes tabs blanks and every mark that ends a piece a line feed.
CLEANED = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 9)


def words_and_ends(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text with ``END`` after each piece, a bounded number at a time."""
    text = text.translate(CLEANED)
    at = 0
    while at < len(text):
        cut = text.find(b" ", at + BYTES_AT_ONCE)
        cut = len(text) if cut < 0 else cut
        yield text[at:cut].replace(b"\n", b" \xff ").split()
        at = cut
    yield [END, END]


def word_hashes(words: list[tuple[str, bytes]]) -> np.ndarray:
    """Signed 64-bit hashes of (language, word)."""
    seeds = {language: xxhash.xxh32_intdigest(language) for language in {x[0] for x in words}}
    return np.array([xxhash.xxh64_intdigest(word, seeds[language]) for language, word in words], np.uint64).view(np.int64)


class WordIds(dict):
    """Numbers of one language's words, which are their places in a list that all languages share."""

    def __init__(self, language: str, listed: list[tuple[str, bytes]]):
        super().__init__({END: 0})
        self.language, self.listed = language, listed

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.listed)
        self.listed.append((self.language, word))
        return number


class EdgeCounter:
    """Counts edges over a stream of texts in bounded memory."""

    def __init__(self):
        self._start([])

    def _start(self, before: list[tuple[str, bytes]]) -> None:
        self.listed, self.ids, self.totals, self.size = [("", END)], {}, Counter(), 0
        self.line = [np.array([self._ids(language)[word] for language, word in before], np.int64)]

    def _ids(self, language: str) -> WordIds:
        return self.ids.setdefault(language, WordIds(language, self.listed))

    def add(self, language: str, text: bytes) -> Iterator[pa.RecordBatch]:
        """Take a text in; yields counted edges whenever enough words have come together."""
        for words in words_and_ends(text):
            self.line.append(np.fromiter(map(self._ids(language).__getitem__, words), np.int64, len(words)))
            self.totals[language] += len(words) - words.count(END)
            self.size += len(words)
            if self.size >= WORDS_AT_ONCE:
                yield self.take()

    def take(self) -> pa.RecordBatch:
        """(first, second, third, n) of all edges so far; words are hashes, end marks 0.

        The last two words stay, as their edges need the words that follow.  A
        row that starts with the hash of a language has its number of words.
        """
        line = np.concatenate(self.line)
        first, second, third = line[:-2], line[1:-1], np.where(line[1:-1] == 0, 0, line[2:])
        edges, n = np.unique(((first << 2 * ID_BITS) | (second << ID_BITS) | third)[first > 0], return_counts=True)
        hashes = word_hashes(self.listed)
        hashes[0] = 0
        columns = [hashes[(edges >> shift) & ((1 << ID_BITS) - 1)] for shift in (2 * ID_BITS, ID_BITS, 0)]
        marks = np.array([xxhash.xxh64_intdigest(x, 42) for x in self.totals], np.uint64).view(np.int64)
        none = np.zeros(len(marks), np.int64)
        totals = [marks, none, none, np.array(list(self.totals.values()), np.int64)]
        self._start([self.listed[k] for k in line[-2:]])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(pair)) for pair in zip([*columns, n], totals)],
                                          ["first", "second", "third", "n"])


def count_edges(texts: DataFrame) -> DataFrame:
    """(first, second, third, n) of (language, text); the same edge can have several rows."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = EdgeCounter()
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from counter.add(language, text.as_py())
        yield counter.take()

    return texts.mapInArrow(counted, "first long, second long, third long, n long")


def frequent_graph(texts: DataFrame, least: int) -> DataFrame:
    """(first, second, third, n): edges and nodes with ``least`` occurrences or more.

    ``third`` is null in the row that sums a node's other edges, ``second`` too in
    the row that sums a word's other nodes, so sums over the rows are whole.
    """
    edges = (count_edges(texts).repartition("first", "second").groupBy("first", "second", "third")
             .agg(F.sum("n").alias("n")))
    node_stays = (F.col("second") != 0) & (F.col("flow") >= least)
    edge_stays = node_stays & (F.col("third") != 0) & (F.col("n") >= least)
    return (edges.withColumn("flow", F.sum("n").over(Window.partitionBy("first", "second")))
            .select("first", F.when(node_stays, F.col("second")).alias("second"),
                    F.when(edge_stays, F.col("third")).alias("third"), "n")
            .groupBy("first", "second", "third").agg(F.sum("n").alias("n")))


def spelled(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """(hash, language, word) of the hashes in ``wanted``."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: set[tuple[str, bytes]] = set()

        def rows() -> pa.RecordBatch:
            listed = [x for x in found if x[1] != END]
            found.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(word_hashes(listed)), pa.array([x[0] for x in listed], pa.string()),
                 pa.array([x[1].decode() for x in listed], pa.string())],
                ["hash", "language", "word"])

        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for part in words_and_ends(text.as_py()):
                    found.update((language, word) for word in set(part))
                    if len(found) >= WORDS_AT_ONCE // 4:
                        yield rows()
        yield rows()

    # Tasks repeat each other's words, so these are reduced before they meet the wanted ones.
    return (texts.mapInArrow(words, "hash long, language string, word string").dropDuplicates(["hash"])
            .join(wanted, "hash", "left_semi"))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 a a / (left right)) in decimals, as the products may pass 64 bits."""
    a, left, right = (x.cast("decimal(15,0)") for x in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, left * right)


def collocations(docs: DataFrame, least: int = 10, explained: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or three words of every language.

    A phrase that occurs ``a`` times and splits into parts that occur ``l`` and
    ``r`` times scores 1,000,000 a a / (l r), rounded down; the lowest-scoring cut
    counts, the first one in ties.  Phrases with fewer than ``least`` occurrences
    take no part, nor do pairs of which one longer phrase holds ``explained``
    percent or more.  Returns lang, rank, phrase, a, l, r, n (words of the
    language) and score; ties go to the higher ``a``, then to the phrase that
    sorts first.

    A null text is empty and a null language is ``und``.  Repeated rows count
    again.  Without phrases, or rows, the result is empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).cast("string").alias("language"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    graph = stored(frequent_graph(texts, least), "phrase-graph")
    word = graph.groupBy("first").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    node = graph.where("second is not null").groupBy("first", "second").agg(F.sum("n").alias("a"))
    edge = graph.where("third is not null").withColumnRenamed("n", "a")

    # The heaviest edge into or out of a node; on an unary path it has the node's whole flow.
    around = (edge.select("first", "second", "a").unionByName(edge.select(F.col("second").alias("first"), F.col("third").alias("second"), "a"))
              .groupBy("first", "second").agg(F.max("a").alias("longer")))
    pairs = (node.join(around, ["first", "second"], "left")
             .where(F.coalesce(100 * F.col("longer") < explained * F.col("a"), F.lit(True)))
             .select("first", "second", F.lit(None).cast("long").alias("third"), "a", F.lit(None).cast("long").alias("head"),
                     F.lit(None).cast("long").alias("rest")))
    head = node.withColumnRenamed("a", "head")
    rest = node.select(F.col("first").alias("second"), F.col("second").alias("third"), F.col("a").alias("rest"))
    triples = edge.join(head, ["first", "second"]).join(rest, ["second", "third"])
    last = F.coalesce("third", "second")
    found = (pairs.unionByName(triples).withColumn("last", last)
             .join(word.select("first", F.col("n").alias("f_first")), "first")
             .join(word.select(F.col("first").alias("last"), F.col("n").alias("f_last")), "last"))
    after_one = F.struct(_score(F.col("a"), F.col("f_first"), F.coalesce("rest", "f_last")).alias("score"), F.lit(1).alias("k"),
                         F.col("f_first").alias("l"), F.coalesce("rest", "f_last").alias("r"))
    after_two = F.when(F.col("third").isNotNull(), F.struct(
        _score(F.col("a"), F.col("head"), F.col("f_last")).alias("score"), F.lit(2).alias("k"),
        F.col("head").alias("l"), F.col("f_last").alias("r")))
    scored = stored(found.select("first", "second", "third", "a", F.least(after_one, after_two).alias("cut")), "phrases")
    return _ranked(scored, texts, word, top)


def _ranked(scored: DataFrame, texts: DataFrame, word: DataFrame, top: int) -> DataFrame:
    """Spell the phrases, then keep each language's first ``top``."""
    parts = [scored.select(F.col(c).alias("hash")) for c in ("first", "second", "third")]
    spelling = stored(spelled(texts, reduce(DataFrame.unionByName, parts).distinct()), "phrase-words")
    named = scored
    for c in ("first", "second", "third"):
        named = named.join(spelling.select(F.col("hash").alias(c), F.col("word").alias(f"{c}_word"),
                                           *(["language"] if c == "first" else [])), c, "left")
    phrase = F.concat_ws(" ", "first_word", "second_word", "third_word")
    # The best of each share of a language's phrases first, so that a large language keeps many tasks busy.
    kept = named.withColumn("phrase", phrase).withColumn("share", F.col("first") % 64)
    for group in (["language", "share"], ["language"]):
        best = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        kept = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = word.select(F.col("first").alias("mark"), "n")
    return (kept.join(totals, F.xxhash64("language") == F.col("mark"))
            .select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase", "a",
                    "cut.l", "cut.r", "n", "cut.score"))
