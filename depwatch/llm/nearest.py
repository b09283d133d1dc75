"""Exact search for the highest inner products by a Voronoi join.

Vectors are lifted by one component that makes them all equally long; the
highest inner product with a query is then the smallest distance to it.

* A bounded sample of vectors serves as pivots, and every vector goes to the
  cell of its nearest pivot.
* A summary of each cell (its radius, and its smallest distances to the pivot)
  gives every query an upper bound for the distance of its k-th neighbour, and
  for each cell a lower bound for the distance of anything in it.
* A query is sent only to the cells that its bounds don't rule out.  The queries
  are the smaller side, so they are replicated and the data stays where it is.
* Each cell is searched on its own and returns its best k for each query that
  came; the best k of these are the answer.

Large cells are cut into blocks, and so are the queries, so a vector that fills a
cell with copies keeps no task longer than others and no task holds all queries.  On data without structure the bounds rule nothing
out and all cells are searched, which an exact answer then needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depwatch.llm.storage import stored

PIVOTS = 64
#: Vectors that one task searches at most, on average.
BLOCK_ROWS = 100_000
#: Queries that one task holds at most, on average.
QUERY_ROWS = 100_000
SCORES_AT_ONCE = 1 << 22


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector binary): each component x as floor(scale * x), in 64-bit integers.

    Null vectors and those with a null or non-finite component are left out.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), F.lit(False)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.floor(scale * np.array(v.as_py(), dtype=np.float64)).astype("<i8").tobytes()
                       for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["vec_id", "vector"])

    return (rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(sound, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))
            .mapInArrow(packed, "vec_id long, vector binary"))


def _matrix(vectors: list[bytes], size: int) -> np.ndarray:
    """One row for each vector; missing components count as zero."""
    if all(len(v) == 8 * size for v in vectors):
        return np.frombuffer(b"".join(vectors), dtype="<i8").reshape(-1, size)
    return np.frombuffer(b"".join(v.ljust(8 * size, b"\0") for v in vectors), dtype="<i8").reshape(-1, size)


class Cells:
    """Pivots in the lifted space, and what the summary says about their cells."""

    def __init__(self, pivots: np.ndarray, longest: float):
        self.longest = longest
        self.pivots = self.lifted(pivots)

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        x = vectors.astype(np.float64)
        return np.column_stack([x, np.sqrt(np.maximum(self.longest ** 2 - (x * x).sum(axis=1), 0))])

    def distances(self, points: np.ndarray) -> np.ndarray:
        squares = (points ** 2).sum(axis=1)[:, None] + (self.pivots ** 2).sum(axis=1) - 2 * points @ self.pivots.T
        return np.sqrt(np.maximum(squares, 0))

    def summarise(self, radius: np.ndarray, nearest: np.ndarray) -> None:
        """``radius`` of each cell; ``nearest``: rows of the smallest distances to its pivot, padded with infinity."""
        self.radius, self.nearest = radius, nearest

    def needed(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Which cells (columns) may hold one of the k nearest neighbours of each query (rows)."""
        points = np.column_stack([queries.astype(np.float64), np.zeros(len(queries))])
        away = self.distances(points)
        # The query itself may be among the data, hence one more.
        reach = np.partition((away[:, :, None] + self.nearest).reshape(len(queries), -1), k, axis=1)[:, k]
        slack = 1e-6 * (1 + self.longest + away)  # for rounding
        return away - self.radius <= reach[:, None] + slack


def best_in_block(data: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray,
                  k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query id, vector id, score) of each query's k best rows of ``data``, itself left out."""
    largest = float(np.abs(data).max(initial=0)) * float(np.abs(queries).max(initial=0)) * data.shape[1]
    exact = np.float64 if largest < 2 ** 53 else np.int64  # floating point is faster, and exact up to here
    data, turned = data.astype(exact), queries.astype(exact)
    step = max(1, SCORES_AT_ONCE // max(len(data), 1))
    for at in range(0, len(queries), step):
        scores = turned[at:at + step] @ data.T
        own = query_ids[at:at + step, None] == ids
        lowest = np.iinfo(np.int64).min if exact is np.int64 else -np.inf
        scores[own] = lowest
        worst = np.partition(scores, max(len(ids) - k, 0), axis=1)[:, max(len(ids) - k, 0)]
        row, column = np.nonzero((scores >= worst[:, None]) & ~own)
        score = scores[row, column].astype(np.int64)
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < k
        yield query_ids[at + row[kept]], ids[column[kept]], score[kept]


def top_inner_products(rows: DataFrame, is_query, k: int = 5, pivots: int = PIVOTS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k highest inner products with all other rows.

    ``rows`` has vec_id and embedding; ``is_query`` is a column condition on
    vec_id.  Ranks start at 1 and ties go to the smaller vec_id.  Vectors that
    are null or hold a null or non-finite component take no part; shorter
    vectors count as if zeros followed.  Rows that share a vec_id are never each
    other's neighbours, and one of them stands for the query.  A query has fewer
    rows if there are fewer candidates.
    """
    vectors = stored(whole_vectors(rows), "vectors")
    sizes = vectors.agg(F.max(F.length("vector"))).first()[0]
    size = (sizes or 0) // 8

    def squared_length(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column(1).to_pylist(), size).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([(x * x).sum(axis=1).max(initial=0)])], ["longest"])

    longest = vectors.mapInArrow(squared_length, "longest double").agg(F.max("longest")).first()[0] or 0.0
    sample = vectors.orderBy(F.xxhash64(F.lit("pivot"), "vec_id"), "vec_id").limit(pivots).toPandas()
    cells = Cells(_matrix(list(sample["vector"]), size) if len(sample) else np.zeros((1, size)), longest ** 0.5)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = cells.distances(cells.lifted(_matrix(batch.column(1).to_pylist(), size)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(away.argmin(axis=1)), pa.array(away.min(axis=1))],
                                             ["vec_id", "vector", "cell", "away"])

    data = stored(vectors.mapInArrow(placed, "vec_id long, vector binary, cell long, away double"), "cells")
    # One row for each cell, whatever the table holds.
    summary = data.groupBy("cell").agg(F.count(F.lit(1)).alias("rows"), F.max("away").alias("radius")).toPandas()
    closest = (data.select("cell", "away").withColumn("place", F.row_number().over(Window.partitionBy("cell").orderBy("away")))
               .where(F.col("place") <= k + 1).toPandas())
    radius, nearest = np.full(len(cells.pivots), -np.inf), np.full((len(cells.pivots), k + 1), np.inf)
    radius[summary["cell"]] = summary["radius"]
    nearest[closest["cell"], closest["place"] - 1] = closest["away"]
    cells.summarise(radius, nearest)
    blocks = np.ones(len(cells.pivots), dtype=np.int64)
    blocks[summary["cell"]] = -(-summary["rows"] // BLOCK_ROWS)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, vectors = batch.column(0).to_numpy(), np.array(batch.column(1).to_pylist(), dtype=object)
            query, cell = np.nonzero(cells.needed(_matrix(list(vectors), size), k) & np.isfinite(cells.radius))
            query, cell = np.repeat(query, blocks[cell]), np.repeat(cell, blocks[cell])
            # Number the blocks of each cell: 0, 1, ... within every run of one query and cell.
            run = np.flatnonzero(np.r_[True, (np.diff(query) != 0) | (np.diff(cell) != 0)]) if len(query) else query
            block = np.arange(len(query)) - np.repeat(run, np.diff(np.r_[run, len(query)]))
            yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(vectors[query], pa.binary()), pa.array(cell),
                                              pa.array(block)], ["vec_id", "vector", "cell", "block"])

    def search(data: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = list(best_in_block(_matrix(list(data["vector"]), size), data["vec_id"].to_numpy(),
                                   _matrix(list(queries["vector"]), size), queries["vec_id"].to_numpy(), k)) \
            if len(data) and len(queries) else []
        columns = [np.concatenate(c) for c in zip(*found)] or [[], [], []]
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns))).astype("int64")

    spread = F.element_at(F.lit(blocks.tolist()), (F.col("cell") + 1).cast("int"))
    asked = stored(vectors.where(is_query).groupBy("vec_id").agg(F.min("vector").alias("vector")), "queries")
    parts = max(1, -(-asked.count() // QUERY_ROWS))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    dealt = data.select("vec_id", "vector", "cell", F.pmod(F.xxhash64("vec_id"), spread).alias("block"), every_part)
    queries = (asked.mapInArrow(sent, "vec_id long, vector binary, cell long, block long")
               .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")))
    where = ["cell", "block", "part"]
    found = (dealt.groupBy(*where).cogroup(queries.groupBy(*where))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
