"""Contiguous shards of equal size by prefix sums over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from depwatch.llm.storage import stored


def balanced_shards(rows: DataFrame, order: list[str], shards: int = 16) -> DataFrame:
    """Deal rows, sorted by ``order``, into contiguous shards of near-equal total ``size``.

    Rows are sorted over all partitions; the total of each partition gives the
    sum of everything before it, and a running sum within the partition gives
    each row its place in bytes.  The table is cut at equal targets, so shards
    differ by at most about one row's size.  Adds ``shard`` (0 to ``shards`` -
    1) and ``slot`` (the row's place in its shard, without gaps from 0).

    ``size`` must be positive.  Rows that tie in ``order`` stay together in any
    order.  Few rows may leave shards empty; an empty table stays empty.  Columns
    of ``rows`` named like the two added ones give way to them.
    """
    carried = [c for c in rows.columns if c not in ("shard", "slot")]
    order = [f"row.{c}" for c in order]
    ranged = stored(rows.select(F.struct(*carried).alias("row"), "size")
                    .repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_part", F.spark_partition_id()), "ranged")
    # One row for each partition, whatever the table holds.
    parts = ranged.groupBy("_part").agg(F.sum("size").alias("_bytes"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", *(F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before")
                                     for c in ("_bytes", "_rows")))
    total = ranged.agg(F.sum("size")).first()[0] or 1
    so_far = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (ranged.withColumns({"_end": F.sum("size").over(so_far), "_row": F.row_number().over(so_far)})
              .join(starts, "_part")
              # The middle of the row decides, in exact integers.
              .withColumn("_middle", 2 * (F.col("_bytes_before") + F.col("_end")) - F.col("size"))
              .withColumn("shard", F.expr(f"cast(cast(_middle as decimal(38, 0)) * {shards} div {2 * total} as int)"))
              .withColumn("_place", F.col("_rows_before") + F.col("_row") - 1))
    placed = stored(placed.select("row", "shard", "_place"), "placed")
    first = placed.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (placed.join(F.broadcast(first), "shard")  # one row for each shard
            .select("row.*", "shard", (F.col("_place") - F.col("_first")).alias("slot")))
