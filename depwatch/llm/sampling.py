"""Bounded, repeatable samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_per_group(rows: DataFrame, key: str, group: str, per_group: int) -> DataFrame:
    """At most ``per_group`` rows of each value of ``group``, chosen by a hash of ``key``.

    Each group is first thinned to about twice that number, by its size, so a
    group that holds most rows sends no more of them to one task than others.
    The sizes, one row for each group, go to the rows, which stay where they are.
    Rows with a null group are left out.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    place = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), key), 11) * F.lit(2.0 ** -53)
    order = Window.partitionBy(group).orderBy("_order", key)
    return (rows.join(F.broadcast(sizes), group).withColumn("_order", place)
            .where(F.col("_order") * F.col("_size") < 2 * per_group + 20)
            .withColumn("_place", F.row_number().over(order))
            .where(F.col("_place") <= per_group).drop("_size", "_order", "_place"))
