"""Streaming jobs whose results depend on the order of messages in time.

Each job keeps its results by day (``depwatch.streaming.history``), so they equal
those of one pass over the whole topic however late messages arrive and however
often the job stops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depwatch import config
from depwatch.functions.messages import as_text, encode_transaction, utc_day
from depwatch.functions.status import counting_status
from depwatch.operators import detect as D
from depwatch.operators.topics import POSITION, counting_rows
from depwatch.plans.analytics import ORDER, failure_runs
from depwatch.plans.detection import PAYLOAD, sliding_detections
from depwatch.plans.messages import failure_messages
from depwatch.plans.streams import _paths
from depwatch.schemas import TOPIC_SCHEMA, TRANSACTION_FIELDS
from depwatch.sources.tables import table_path
from depwatch.streaming.history import keep_history
from depwatch.streaming.sources import topic_table_stream
from depwatch.streaming.store import ReadOffsets, Start


def _midnight(day: dt.date, days: int = 0) -> Column:
    """The start of a UTC day, whatever the session's time zone."""
    return F.timestamp_seconds(F.lit(((day - dt.date(1970, 1, 1)).days + days) * 86_400))


def detections_table(spark: SparkSession, topic_path: str, output: str | None = None, checkpoint: str | None = None,
                     expiry: str = "idle", timeout_minutes: int = config.STATE_TIMEOUT_MINUTES,
                     batch_minutes: int = config.BATCH_MINUTES, max_files_per_trigger: int | None = None,
                     backlog: DataFrame | None = None) -> DataFrame:
    """Stream a raw topic through the detector; returns all detections, as ``emitted_rows`` does.

    Replies are reduced to the earliest of each address, batch and transaction
    before they are logged, so a busy address costs no more than others.
    """
    output, checkpoint = _paths(spark, "detections", output, checkpoint)

    def shape(messages: DataFrame) -> DataFrame:
        return D.earliest_per_batch(counting_rows(messages, batch_minutes), PAYLOAD).withColumn("day", utc_day(F.col("batch_start")))

    def merge(rows: DataFrame) -> DataFrame:
        return rows.groupBy("address", "batch_start", "transaction").agg(F.min("first").alias("first"))

    def fold(earliest: DataFrame, before: DataFrame | None, day: dt.date) -> DataFrame:
        # What has expired by the start of the day can be forgotten.
        state = before if before is None else before.where(F.col("expires_at").isNull() | (F.col("expires_at") > _midnight(day)))
        return D.detect_onwards(earliest, state, expiry, timeout_minutes)

    # The earliest reply stays the earliest if copies of it arrive.
    stream = topic_table_stream(spark, topic_path, max_files_per_trigger)
    return D.emitted_rows(keep_history(stream, shape, "address", fold, output, checkpoint, "detections", once=False,
                                       backlog=backlog, merge=merge))


def detect_from_start(spark: SparkSession, topic_path: str, output: str, checkpoint: str, start: Start = "latest") -> DataFrame:
    """A detector that skips the backlog: the first run only stores where it starts and returns nothing.

    Every later run detects in what has arrived since then and publishes the new
    transactions to the topic table ``<output>/completed``, which a late reply corrects.
    """
    offsets = ReadOffsets(spark, checkpoint)
    if offsets.after(-1) is None:
        offsets.subscribe(spark.read.schema(TOPIC_SCHEMA).parquet(topic_path), start)
        return spark.createDataFrame([], "address string, batch_start timestamp, transaction string")
    found = detections_table(spark, topic_path, f"{output}/detections", f"{checkpoint}/stream", backlog=offsets.after(-1))
    completed_messages(found).write.mode("overwrite").parquet(f"{output}/completed")
    return found.select("address", "batch_start", "transaction")


#: When the registered detector was first started.
STARTED_AT = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def detect_from_latest(spark: SparkSession, tables_dir: str, started_at: dt.datetime = STARTED_AT) -> DataFrame:
    """Detection over what reached the raw topic after the detector was first started."""
    output, checkpoint = _paths(spark, "detect-from-latest", None, None)
    for _ in ("the first start", "the next run"):
        found = detect_from_start(spark, table_path(tables_dir, "raw_messages"), output, checkpoint, started_at)
    return found


def completed_messages(detections: DataFrame, topic: str = config.COMPLETED_TOPIC) -> DataFrame:
    """Detections as completed-topic messages: compact JSON value and topic, no key."""
    fields = [F.col(f if f in ("address", "transaction") else f"first.{f}").alias(f) for f in TRANSACTION_FIELDS]
    return detections.select(encode_transaction(F.struct(*fields)).alias("value"), F.lit(topic).alias("topic"))


def detect_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detection over the raw topic as a stream, with 60-minute idle expiry, as completed-topic messages."""
    return completed_messages(detections_table(spark, table_path(tables_dir, "raw_messages")))


def stream_sliding_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly sliding totals, every 10 minutes, of newly detected transactions from the detection stream."""
    return sliding_detections(detections_table(spark, table_path(tables_dir, "raw_messages"), expiry="none"))


def failure_alerts_table(spark: SparkSession, topic_path: str, output: str | None = None, checkpoint: str | None = None,
                         min_run: int = 3, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw topic; returns one alert per run of ``min_run`` consecutive failed lookups of a key.

    A day leaves the next one the first failures of each run that is still going on.
    """
    output, checkpoint = _paths(spark, "failure-alerts", output, checkpoint)

    def shape(messages: DataFrame) -> DataFrame:
        texts = messages.select(*POSITION, "timestamp", as_text(F.col("key")).alias("key_address"),
                                as_text(F.col("value")).alias("value_text")).where(F.col("key_address").isNotNull())
        return failure_messages(texts).select(*POSITION, "timestamp", "key_address", "is_failure",
                                              utc_day(F.col("timestamp")).alias("day"))

    def fold(rows: DataFrame, before: DataFrame | None, day: dt.date) -> DataFrame:
        lookups = rows.select("key_address", "is_failure", *ORDER)
        if before is not None:
            lookups = lookups.unionByName(before.where("is_failure").select(*lookups.columns))
        alerts = failure_runs(lookups, min_run).where(F.col("alert_at") >= _midnight(day)).select("key_address", "run_start", "alert_at")
        ended = lookups.where(~F.col("is_failure")).groupBy("key_address").agg(F.max(F.struct(*ORDER)).alias("ended"))
        nth = F.row_number().over(Window.partitionBy("key_address").orderBy(*ORDER))
        going_on = (lookups.where("is_failure").join(ended, "key_address", "left")
                    .where(F.col("ended").isNull() | (F.struct(*ORDER) > F.col("ended")))
                    .withColumn("nth", nth).where(F.col("nth") <= min_run).select(*lookups.columns))
        return alerts.unionByName(going_on, allowMissingColumns=True)

    stream = topic_table_stream(spark, topic_path, max_files_per_trigger)
    found = keep_history(stream, shape, "key_address", fold, output, checkpoint, "failure_alerts")
    return found.where(F.col("alert_at").isNotNull()).select("key_address", "run_start", "alert_at")


def stream_failure_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert per key when its lookups fail three times in a row, as the raw stream arrives."""
    return failure_alerts_table(spark, table_path(tables_dir, "raw_messages"))


def sessions_of_day(rows: DataFrame, before: DataFrame | None, day: dt.date, gap_minutes: int) -> DataFrame:
    """A day's sessions, and those that may go on the next day as one row per transaction (``n`` is not null).

    A session that may go on is stated by the row of its first transaction.
    ``before`` comes from the day before.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    # ``first`` is where a session so far began.
    replies = rows.select("address", "transaction", "timestamp", F.col("timestamp").alias("first"), F.lit(1).cast("long").alias("n"))
    if before is not None:
        replies = replies.unionByName(before.where("n is not null").select(*replies.columns))
    # Replies in one slot as long as the gap belong to one session, so only slots need to be put in order.
    slot = F.floor(F.unix_micros("timestamp") / F.lit(gap_minutes * 60_000_000)).cast("long")
    slots = replies.groupBy("address", slot.alias("slot"), "transaction").agg(
        F.min("first").alias("first"), F.min("timestamp").alias("since"), F.max("timestamp").alias("last"), F.sum("n").alias("n"))
    in_order = Window.partitionBy("address").orderBy("slot")
    slots = (slots.withColumn("before", F.max("last").over(in_order.rangeBetween(Window.unboundedPreceding, -1)))
             .withColumn("since", F.min("since").over(Window.partitionBy("address", "slot"))))
    begins = F.col("before").isNull() | (F.col("since") >= F.col("before") + gap)
    named = (slots.withColumn("session", F.max(F.when(begins, F.col("slot"))).over(in_order))
             .groupBy("address", "session", "transaction")
             .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")))
    by_name = Window.partitionBy("address", "session").orderBy("transaction")
    whole = by_name.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sessions = named.select(
        "address", "transaction", "n", F.min("first").over(whole).alias("first"), F.max("last").over(whole).alias("timestamp"),
        F.sum("n").over(whole).alias("messages"), F.count("transaction").over(whole).alias("distinct_transactions"),
        F.row_number().over(by_name).alias("nth"))
    states = (F.col("nth") == 1) & (F.col("timestamp") >= _midnight(day))
    goes_on = F.col("timestamp") + gap > _midnight(day, 1)
    return sessions.where(states | goes_on).select(
        "address", F.when(states, F.col("first")).alias("session_start"), F.when(states, F.col("timestamp") + gap).alias("session_end"),
        *[F.when(states, F.col(c)).alias(c) for c in ("messages", "distinct_transactions")],
        *[F.when(goes_on, F.col(c)).alias(c) for c in ("transaction", "timestamp", "first", "n")])


def activity_sessions_table(spark: SparkSession, topic_path: str, output: str | None = None, checkpoint: str | None = None,
                            gap_minutes: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a raw topic; returns session windows of completed replies per address, closed by ``gap_minutes`` of silence.

    A day leaves the next one the sessions that may go on, as one row per transaction.
    """
    output, checkpoint = _paths(spark, "sessions", output, checkpoint)

    def shape(messages: DataFrame) -> DataFrame:
        texts = messages.select(*POSITION, "timestamp", as_text(F.col("value")).alias("value_text"))
        return (counting_status(texts, "value_text", "s").where(F.col("s.address").isNotNull())
                .select(*POSITION, "timestamp", "s.address", "s.transaction", utc_day(F.col("timestamp")).alias("day")))

    def fold(rows: DataFrame, before: DataFrame | None, day: dt.date) -> DataFrame:
        return sessions_of_day(rows, before, day, gap_minutes)

    stream = topic_table_stream(spark, topic_path, max_files_per_trigger)
    found = keep_history(stream, shape, "address", fold, output, checkpoint, "activity_sessions")
    # A session over midnight stands under each of its days; the last one has it whole.
    whole = F.max(F.struct("session_end", "messages", "distinct_transactions")).alias("whole")
    return (found.where(F.col("session_start").isNotNull()).groupBy("address", "session_start").agg(whole)
            .select("address", "session_start", "whole.*"))


def stream_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session windows of completed replies per address, closing after 30 minutes without one."""
    return activity_sessions_table(spark, table_path(tables_dir, "raw_messages"))
