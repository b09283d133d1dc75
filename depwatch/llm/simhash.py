"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's fingerprint has 64 bits: each is 1 if it is set in over half the
hashes of the document's word shingles.  Fingerprints that differ in few bits
are linked, and linked documents form groups.

Finding all links exactly:

* The bits are dealt into six parts, and each pair of parts gets a vantage-point
  tree.  Two fingerprints within ``max_bits`` of each other are close on one pair
  at least: equal for up to four bits, within a small radius for more.
* A tree level compares the pair's bits with a vantage point and sends the
  fingerprint to the near or the far side.  By the triangle inequality, a
  partner can be on the other side only if the distance lies within the radius
  of the boundary; only then a copy visits the other side too.  All other
  branches are pruned.  With radius 0 nothing crosses, so a fingerprint has
  fifteen copies, however many there are in all.
* Each leaf is one shard.  It compares the fingerprints at home there with all
  of its visitors on all 64 bits and returns a spanning set of the links, so a
  group of thousands of near copies yields rows in proportion to its size.
* A leaf with too many fingerprints is cut into blocks, and each pair of blocks
  is compared on its own, so no task holds more than two blocks.

Exact copies share a fingerprint and take part once.  Leaves grow with the
number of distinct fingerprints that differ by a few bits, never with the
number of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depwatch.llm.storage import stored
from depwatch.operators.graphs import connected_components

HASH_SEED = 42
#: Distinct fingerprints that a leaf of a tree holds on average.
LEAF_ROWS = 1024
#: Fingerprints in one block of a larger leaf, about.
BLOCK_ROWS = 1 << 14
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, words: int) -> int:
    """SimHash of a text's shingles of ``words`` words, A to Z lower-cased; 0 for a text without words."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(len(found) - words, 0)
    spans = list(zip(starts[:last + 1].tolist(), (ends[min(words, len(found)) - 1:] - 1).tolist()))
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(spans), SHINGLES_AT_ONCE):
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans[at:at + SHINGLES_AT_ONCE]],
                          dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(spans), bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint long) of every document; a null text counts as empty."""

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(made.view(np.int64))], ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(fingerprints, "doc_id long, fingerprint long"))


class Forest:
    """One vantage-point tree for each pair of ``parts`` of the bits; all nodes of a level share a vantage point."""

    def __init__(self, max_bits: int, levels: int, parts: int = 6, seed: int = 7):
        rng = np.random.default_rng(seed)
        dealt = [np.bitwise_or.reduce(np.left_shift(np.uint64(1), part.astype(np.uint64)))
                 for part in np.array_split(rng.permutation(64), parts)]
        self.masks = [a | b for a, b in combinations(dealt, 2)]
        # What the two closest parts differ by at most, with the differing bits spread evenly.
        each, rest = divmod(max_bits, parts)
        self.radius = 2 * each + (rest == parts - 1)
        self.points = rng.integers(0, 1 << 64, size=(len(self.masks), levels), dtype=np.uint64)

    def shards(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For each tree: its number, row numbers, their leaves, and whether the row is at home there."""
        for tree, mask in enumerate(self.masks):
            border = int(np.bitwise_count(mask) - 1) // 2
            row = np.arange(len(prints))
            leaf, home = np.zeros(len(prints), dtype=np.int64), np.ones(len(prints), dtype=bool)
            for point in self.points[tree]:
                away = np.bitwise_count((prints[row] ^ point) & mask).astype(np.int64) - border
                far = away > 0
                # Of two partners at home on either side, the far one visits the near one; a visitor looks on both.
                crosses = (far & (away <= self.radius)) | (~far & ~home & (away > -self.radius))
                leaf = np.concatenate((2 * leaf + far, 2 * leaf[crosses] + ~far[crosses]))
                row = np.concatenate((row, row[crosses]))
                home = np.concatenate((home, np.zeros(int(crosses.sum()), dtype=bool)))
            yield tree, row, leaf, home


def leaf_links(nodes: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all rows of a leaf which chains of near fingerprints connect, one per joined row."""
    near = np.zeros(len(prints), dtype=bool)
    at_home = np.flatnonzero(home)
    step = max(1, (1 << 20) // len(prints))
    for at in range(0, len(at_home), step):
        rows = at_home[at:at + step]
        close = np.bitwise_count(prints[rows, None] ^ prints) <= max_bits
        close[np.arange(len(rows)), rows] = False
        near |= close.any(axis=0)
        near[rows] |= close.any(axis=1)
    links, left = [], np.flatnonzero(near)
    while len(left):
        first, waiting, left = left[0], [left[0]], left[1:]
        while waiting and len(left):
            close = np.bitwise_count(prints[left] ^ prints[waiting.pop()]) <= max_bits
            reached, left = left[close], left[~close]
            waiting.extend(reached)
            links.extend((int(nodes[first]), int(nodes[x])) for x in reached)
    return links


def in_blocks(placed: DataFrame) -> DataFrame:
    """``placed`` with ``low`` and ``high``: the pairs of blocks of its shard that a row takes part in.

    Shards of up to BLOCK_ROWS rows have one block.
    """
    large = stored(placed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")).where("blocks > 1"), "large-shards")
    cut = placed.join(large, "shard", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    return (cut.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .select("shard", "node", "fingerprint", "home", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest doc_id that links of at most ``max_bits`` differing bits reach,
    the document itself included.  Documents without words have fingerprint
    zero and are linked like any other.  Repeated rows stay; a null doc_id gets
    the component of its fingerprint.  An empty table gives an empty result.
    """
    prints = stored(with_fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    forest = Forest(max_bits, max(0, math.ceil(math.log2(max(distinct.count(), 1) / LEAF_ROWS))))

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for tree, row, leaf, home in forest.shards(keys.view(np.uint64)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf * len(forest.masks) + tree), pa.array(nodes[row]), pa.array(keys[row]), pa.array(home)],
                    ["shard", "node", "fingerprint", "home"])

    def solve(leaf: pd.DataFrame) -> pd.DataFrame:
        links = leaf_links(leaf["node"].to_numpy(), leaf["fingerprint"].to_numpy().view(np.uint64),
                           leaf["home"].to_numpy(), max_bits)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    placed = (distinct.where(F.col("node").isNotNull()).select("node", "fingerprint")
              .mapInArrow(to_shards, "shard long, node long, fingerprint long, home boolean"))
    links = in_blocks(placed).groupBy("shard", "low", "high").applyInPandas(solve, "a long, b long")
    groups = connected_components(links)
    classes = (distinct.join(groups, "node", "left")
               .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(classes, "fingerprint")
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))
