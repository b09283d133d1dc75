"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mix over its
share of the corpus.  A document's number of copies follows a Poisson
distribution with that mean, found by inverting the distribution at uniform
numbers that a hash of the document and a seed gives.  Copies are thus drawn
for each document alone, in any order and on any machine, and a rerun gives the
same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depwatch.llm.storage import stored

#: A mean above this is the sum of several draws; the terms of one draw's distribution then fit in this many steps.
MEAN_PER_DRAW, STEPS = 8.0, 40


def source_sizes(docs: DataFrame) -> DataFrame:
    """(source, size): UTF-8 bytes of each source's texts, and one for each document."""
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(1)).alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """(source, weight): weights that even out sources, size to the power ``exponent``."""
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(exponent)).alias("weight"))


def poisson_count(mean: Column, key: Column, seed: int) -> Column:
    """A Poisson number with the given mean, a fixed function of ``key`` and ``seed``."""
    draws = F.ceil(mean / F.lit(MEAN_PER_DRAW)).cast("int")
    each = mean / F.greatest(draws, F.lit(1))
    # Sums of the distribution's terms up to k = 0, 1, 2, ...
    start = F.struct(F.exp(-each).alias("term"), F.exp(-each).alias("total"), F.lit(0).alias("count"))

    def one_draw(number: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), number, key), 11).cast("double")
                   + F.lit(0.5)) * F.lit(2.0 ** -53)

        def step(state: Column, k: Column) -> Column:
            term = state["term"] * each / k
            return F.struct(term.alias("term"), (state["total"] + term).alias("total"),
                            (state["count"] + (uniform > state["total"]).cast("int")).alias("count"))

        return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step, lambda state: state["count"])

    numbers = F.when(draws > 0, F.sequence(F.lit(1), draws)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(numbers, F.lit(0), lambda total, number: total + one_draw(number))


def mix(docs: DataFrame, weights: DataFrame, epochs: float = 1.0, seed: int = 1) -> DataFrame:
    """The corpus with each source repeated or thinned to its target weight, in random order.

    ``weights`` has source and weight (any positive scale).  In the mean, the
    mix holds ``epochs`` times the bytes of the sources that have a weight,
    dealt out by weight.  Returns the columns of ``docs`` and ``mix_copy`` (from
    1) and ``mix_order``: rows are dealt to partitions by the random
    ``mix_order`` and sorted by it within each.

    A source without a weight, or with weight zero, is left out.  A null source
    is a source of its own.  Repeated rows get equal numbers of copies.  An
    empty table gives an empty mix.  Columns of ``docs`` named like the two
    added ones give way to them.
    """
    sizes = source_sizes(docs)
    shares = (weights.where(F.col("weight") > 0).groupBy("source").agg(F.sum("weight").alias("weight"))
              .withColumnRenamed("source", "mixed_source"))
    rates = stored(sizes.join(shares, F.col("source").eqNullSafe(F.col("mixed_source"))), "source-rates")
    total, weight = rates.agg(F.sum("size"), F.sum("weight")).first()
    # Written first, the rates' true size tells the planner whether they can be broadcast.
    rates = rates.select("mixed_source", (F.col("weight") / F.lit(weight or 1.0) * F.lit(float(total or 0) * epochs)
                                          / F.col("size")).alias("mean"))
    carried = [c for c in docs.columns if c not in ("mix_copy", "mix_order")]
    rows = docs.select(F.struct(*carried).alias("row"), F.xxhash64("doc_id", "text").alias("key"))
    return (rows.join(rates, F.col("row.source").eqNullSafe(F.col("mixed_source")))
            .withColumn("copies", poisson_count(F.col("mean"), F.col("key"), seed)).where(F.col("copies") > 0)
            .withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*", "mix_copy", F.xxhash64(F.lit(seed), F.lit("order"), "key", "mix_copy").alias("mix_order"))
            .repartition("mix_order").sortWithinPartitions("mix_order"))
