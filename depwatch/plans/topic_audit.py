"""Health checks of a stored topic: copies, redeliveries, late arrivals and gaps.

Per-partition scans in offset order split each Kafka partition into offset
ranges (``OFFSET_BUCKET`` offsets each) so a partition is never one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depwatch import config
from depwatch.functions.messages import as_text, encode_transaction, floor_time
from depwatch.operators import sequence as Q
from depwatch.operators.topics import POSITION, counting_rows, unique_messages
from depwatch.plans.analytics import decimal_number
from depwatch.plans.streams import written
from depwatch.schemas import TRANSACTION_FIELDS
from depwatch.session import work_dir
from depwatch.sources.tables import read_table, table_path
from depwatch.streaming.sources import topic_table_stream
from depwatch.streaming.store import store_new_messages

OFFSET_BUCKET = 1 << 16
TOPIC = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_messages")


def repeated_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic positions held by two or more rows of the stored topic."""
    return (_raw(spark, tables_dir).groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages delivered again under new offsets with the same key, value and timestamp."""
    msgs = unique_messages(_raw(spark, tables_dir))
    groups = msgs.groupBy("key", "value", "timestamp").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("partition", "offset")).alias("first"))
    return groups.where(F.col("copies") >= 2).select(
        as_text(F.col("key")).alias("key"), as_text(F.col("value")).alias("value"), "timestamp", "copies",
        F.col("first.partition").alias("first_partition"), F.col("first.offset").alias("first_offset"))


def late_messages(spark: SparkSession, tables_dir: str, threshold_seconds: float = 60.0) -> DataFrame:
    """Messages whose timestamp is more than ``threshold_seconds`` before a lower offset's in the partition."""
    msgs = unique_messages(_raw(spark, tables_dir)).select("topic", "partition", "offset", "timestamp")
    msgs = msgs.withColumn("obucket", F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)))
    msgs = Q.running_max_before(msgs, ["topic", "partition"], ["offset"], "obucket", "timestamp", "prior_max")
    lateness = (F.unix_micros("prior_max") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return (msgs.withColumn("lateness_seconds", lateness)
            .where(F.col("lateness_seconds") > F.lit(threshold_seconds))
            .select("partition", "offset", "timestamp", "lateness_seconds"))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges between each partition's smallest and largest offset."""
    offsets = _raw(spark, tables_dir).select("topic", "partition", "offset").distinct()
    offsets = offsets.withColumn("obucket", F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)))
    offsets = Q.next_row(offsets, ["topic", "partition"], ["offset"], "obucket", ["offset"])
    gaps = offsets.where(F.col("next_offset") > F.col("offset") + 1)
    return gaps.select("topic", "partition", (F.col("offset") + 1).alias("gap_start"),
                       (F.col("next_offset") - 1).alias("gap_end"),
                       (F.col("next_offset") - F.col("offset") - 1).alias("missing"))


def reconcile_completed_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (address, transaction): replies that named it, messages published for it, and published ones no reply backs.

    ``published`` = 0 marks a missed transaction, above 1 a repeated one.  A
    published message is backed if one reply gave all of its details.
    """
    amount = decimal_number(F.col("outgoingCoin"))
    details = ["withdraw", "incomingCoin", "incomingType", "outgoingType", "transactionURL", "amount", "no_amount"]

    def side(table: str, counted: str) -> DataFrame:
        rows = counting_rows(read_table(spark, tables_dir, table)).withColumns(
            {"amount": amount, "no_amount": F.when(amount.isNull(), F.col("outgoingCoin"))})
        other = "published" if counted == "replies" else "replies"
        return unique_messages(rows.select(*POSITION, "timestamp", "address", "transaction", *details)).withColumns(
            {counted: F.lit(1), other: F.lit(0)})

    # First per set of details: those published without any reply are unbacked.
    time_of = lambda counted: F.min(F.when(F.col(counted) == 1, F.col("timestamp")))
    sets = (side("raw_messages", "replies").unionByName(side("completed_messages", "published"))
            .groupBy("address", "transaction", *details)
            .agg(F.sum("replies").alias("replies"), F.sum("published").alias("published"),
                 time_of("replies").alias("first_reply"), time_of("published").alias("first_published")))
    return sets.groupBy("address", "transaction").agg(
        F.sum("replies").alias("replies"), F.sum("published").alias("published"),
        F.min("first_reply").alias("first_reply"), F.min("first_published").alias("first_published"),
        F.sum(F.when(F.col("replies") == 0, F.col("published")).otherwise(0)).alias("unbacked"))


def backfill_completed_topic(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Publish each completed transaction that the completed topic lacks; returns what this run published.

    The messages are appended to the topic table ``<output>/completed``, which
    counts as part of the topic, so a second run publishes nothing.
    """
    output = output or work_dir(spark, "backfill")
    run, added = uuid.uuid4().hex, f"{output}/completed"
    names = {"withdraw": "withdraw", "incomingCoin": "incoming_coin", "incomingType": "incoming_type", "outgoingCoin": "outgoing_coin",
             "outgoingType": "outgoing_type", "transactionURL": "transaction_url"}
    published = read_table(spark, tables_dir, "completed_messages").select(*POSITION, "timestamp", "key", "value")
    # Both topics meet by address and transaction, where null is a value; only the earliest reply of a pair is shuffled.
    order = ["timestamp", "partition", "offset"]
    replies = counting_rows(read_table(spark, tables_dir, "raw_messages")).select(
        "address", "transaction", F.struct(*order, "status", *names).alias("reply"))
    known = counting_rows(published.unionByName(written(spark, added, TOPIC, "run"))) \
        .select("address", "transaction", F.lit(True).alias("known"))
    missing = (replies.unionByName(known, allowMissingColumns=True).groupBy("address", "transaction")
               .agg(F.min("reply").alias("reply"), F.max("known").alias("known")).where("known is null")
               .select("address", "transaction", "reply.*"))
    missing.write.parquet(f"{output}/rows/run={run}")
    missing = spark.read.parquet(f"{output}/rows/run={run}")
    value = encode_transaction(F.struct(*TRANSACTION_FIELDS)).cast("binary")
    missing.select(F.lit(None).cast("binary").alias("key"), value.alias("value"), F.lit(config.COMPLETED_TOPIC).alias("topic"), *order) \
        .write.parquet(f"{added}/run={run}")
    return missing.select("address", "transaction", *[F.col(f).alias(name) for f, name in names.items()])


def stream_late_rows(spark: SparkSession, tables_dir: str, batch_minutes: int = config.BATCH_MINUTES) -> DataFrame:
    """Streamed raw messages that arrived after their batch of message time was folded, and how late they were."""
    root = work_dir(spark, "late-rows")
    stream = topic_table_stream(spark, table_path(tables_dir, "raw_messages")).select(*POSITION, "timestamp")
    rows = store_new_messages(stream, f"{root}/positions", f"{root}/checkpoint", "late_rows")
    rows = rows.withColumn("range", F.floor(F.col("offset") / F.lit(OFFSET_BUCKET)))
    rows = Q.running_max_before(rows, ["partition"], ["offset"], "range", "timestamp", "latest")
    start = floor_time(F.col("timestamp"), batch_minutes)
    late = (F.unix_micros("latest") - F.unix_micros(start) - F.lit(60_000_000 * batch_minutes)) / F.lit(1_000_000.0)
    return rows.select("partition", "offset", "timestamp", start.alias("batch_start"), late.alias("late_seconds")) \
        .where(F.col("late_seconds") >= 0)


# Equivalent SQL (DuckDB) for the topic checks.
REPEATED_OFFSETS_SQL = """
SELECT topic, "partition", "offset", count(*) AS rows FROM raw_messages GROUP BY ALL HAVING count(*) >= 2
"""

REDELIVERED_MESSAGES_SQL = """
WITH msg AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value" FROM raw_messages)
SELECT try(decode("key")) AS key, try(decode("value")) AS value, "timestamp", copies,
       first_position."partition" AS first_partition, first_position."offset" AS first_offset
FROM (SELECT "key", "value", "timestamp", count(*) AS copies,
             min({'partition': "partition", 'offset': "offset"}) AS first_position
      FROM msg GROUP BY "key", "value", "timestamp" HAVING count(*) >= 2)
"""

LATE_MESSAGES_SQL = """
WITH msg AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM raw_messages),
prior AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
          FROM msg)
SELECT "partition", "offset", "timestamp", (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM prior WHERE (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 > 60
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM raw_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end, next_offset - "offset" - 1 AS missing
FROM n WHERE next_offset > "offset" + 1
"""
