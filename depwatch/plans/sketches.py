"""Approximate reports: distinct counts, quantiles and heavy hitters.

Each uses a mergeable summary that Spark combines map-side (HyperLogLog++,
the Greenwald-Khanna quantile summary, partial counts), so only small
per-group summaries cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depwatch.functions.messages import as_text, utc_day
from depwatch.operators.topics import counting_rows
from depwatch.plans.analytics import sightings
from depwatch.sources.tables import read_table


def approx_daily_distinct_transactions(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct transaction ids per UTC day (HyperLogLog++, relative standard deviation ``rsd``)."""
    rows = counting_rows(read_table(spark, tables_dir, "raw_messages"))
    return (rows.groupBy(utc_day(F.col("timestamp")).alias("day"))
            .agg(F.approx_count_distinct("transaction", rsd).cast("double").alias("estimate")))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of deposit amounts per incoming currency.

    Over first sightings of each (address, transaction); the rank error is at
    most ``1 / accuracy`` of the group size.
    """
    seen = sightings(counting_rows(read_table(spark, tables_dir, "raw_messages")), ("incomingCoin", "incomingType"))
    values = seen.where(F.col("incomingCoin").isNotNull())
    q = F.percentile_approx("incomingCoin", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy(F.col("incomingType").alias("incoming_type"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("incoming_type", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99")))


def approx_top_polled_addresses(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Message keys making up at least ``share`` of the raw topic, with their row counts.

    Counts are combined map-side, so the shuffle carries one partial count
    per key and task; the total is a one-row aggregate joined by broadcast.
    """
    raw = read_table(spark, tables_dir, "raw_messages")
    total = raw.agg(F.count(F.lit(1)).alias("total"))
    counts = raw.where(F.col("key").isNotNull()).groupBy(as_text(F.col("key")).alias("key_address")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    return (counts.join(F.broadcast(total), how="cross")
            .where(F.col("rows") >= F.col("total") * F.lit(share))
            .select("key_address", F.col("rows").cast("double").alias("estimate")))
