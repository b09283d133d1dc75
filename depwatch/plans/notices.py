"""Notices to watchlists: each completed transaction of a watched address, told once to every list that watches it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depwatch import sql
from depwatch.functions.messages import as_text
from depwatch.functions.status import counting_status
from depwatch.plans.streams import _paths, written
from depwatch.sources.tables import read_table, table_path
from depwatch.streaming.runner import run_available
from depwatch.streaming.sources import topic_table_stream

KEY = ["list_name", "address", "transaction"]
NOTICE = "list_name string, address string, transaction string, value string, batch long"


def new_notices(batch: DataFrame, watches: DataFrame, told: DataFrame) -> DataFrame:
    """The notices due for a batch of raw messages that are not among ``told``.

    Watches and earlier notices grow with the topic, so neither is ever broadcast.
    """
    texts = batch.select("timestamp", as_text(F.col("value")).alias("text"))
    named = counting_status(texts, "text", "s").where("s.address is not null and s.transaction is not null")
    latest = named.groupBy("s.address", "s.transaction").agg(F.max(F.struct("timestamp", "text")).alias("reply"))
    due = (latest.join(watches.hint("merge"), "address")
           .where(F.col("since").isNull() | (F.col("reply.timestamp") >= F.col("since")))
           .select(*KEY, F.col("reply.text").alias("value")))
    told = told.select([F.col(c).alias(f"_{c}") for c in KEY])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in KEY])
    return due.join(told.hint("merge"), same, "left_anti")


def notify_lists(messages: DataFrame, watchlist: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Append notices for a stream of raw messages; returns all notices so far.

    A list hears of a transaction once per address, if a reply named it at or
    after the time from which the list watches the address.  The notices of a
    list stand in folders ``batch=<n>/list=<name>``.  A repeated micro-batch
    replaces its own notices and compares with earlier ones only, so restarts
    neither lose nor repeat any.

    Replies are reduced to the latest for each address and transaction before
    lists are looked up, so a busy address costs no more than others.
    """
    spark = messages.sparkSession
    # A listing without a date watches from the beginning.
    since = F.when(F.count_if(F.col("added_at").isNull()) == 0, F.min("added_at"))
    watches = watchlist.groupBy("list_name", "address").agg(since.alias("since"))

    def notify(batch: DataFrame, batch_id: int) -> None:
        told = written(spark, output, NOTICE, "list").where(F.col("batch") < batch_id)
        (new_notices(batch, watches, told).withColumn("list", F.col("list_name"))
         .write.mode("overwrite").partitionBy("list").parquet(f"{output}/batch={batch_id}"))

    run_available(messages.writeStream.foreachBatch(notify).option("checkpointLocation", checkpoint).queryName("notify_watchlists"))
    return written(spark, output, NOTICE, "list").drop("batch")


def notify_watchlists(spark: SparkSession, tables_dir: str, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Every notice due to a watchlist for the raw topic, as its replies arrive."""
    output, checkpoint = _paths(spark, "notices", output, checkpoint)
    return notify_lists(topic_table_stream(spark, table_path(tables_dir, "raw_messages")),
                        read_table(spark, tables_dir, "watchlist"), output, checkpoint)


# Equivalent SQL (DuckDB) for the notices, without the reply that each one quotes.
NOTICES_DUE_SQL = "WITH " + sql.COUNTING_CTE + """,
watch AS (
  SELECT list_name, address, CASE WHEN count(*) = count(added_at) THEN min(added_at) END AS since FROM watchlist GROUP BY ALL
)
SELECT DISTINCT list_name, c.address, c."transaction" FROM counting c JOIN watch w ON w.address = c.address
WHERE c."transaction" IS NOT NULL AND (since IS NULL OR c."timestamp" >= since)
"""
