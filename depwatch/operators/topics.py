"""Operators over topics stored in Kafka's column layout.

A topic row carries ``key``/``value`` bytes plus ``topic``, ``partition``,
``offset`` and ``timestamp``.  Rows that share ``(topic, partition, offset)``
are copies of one message (a doubled export), so jobs that count messages
collapse them with ``unique_messages``.  Copies are identical; parse, filter and
project first, so that only narrow rows of the messages that matter are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depwatch.functions.messages import as_text, floor_time
from depwatch.functions.status import counting_status, with_status

POSITION = ["topic", "partition", "offset"]


def unique_messages(topic_df: DataFrame) -> DataFrame:
    """One row per message position; copies of a message collapse into one."""
    return topic_df.dropDuplicates(POSITION)


def decode_text(topic_df: DataFrame) -> DataFrame:
    """Add ``key_text`` and ``value_text``: the key and value bytes read as UTF-8."""
    return topic_df.withColumn("key_text", as_text(F.col("key"))).withColumn(
        "value_text", as_text(F.col("value")))


def parsed_messages(topic_df: DataFrame) -> DataFrame:
    """Decode key and value and parse the value as a status reply into struct column ``s``."""
    return with_status(decode_text(topic_df), "value_text", "s")


def counting_rows(topic_df: DataFrame, batch_minutes: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages whose reply is a readable status exactly ``complete``.

    Output columns: ``partition``, ``offset``, ``timestamp``, ``key_text``, the
    ten status fields flattened, the columns in ``keep``, and ``batch_start`` when
    ``batch_minutes`` is given.  Copies of one message are *not* collapsed here; callers that count
    messages apply ``unique_messages`` to the result, callers that keep the
    earliest row per key or distinct ids need not.
    """
    parsed = counting_status(decode_text(topic_df), "value_text", "s")
    out = parsed.select(
        "topic", "partition", "offset", "timestamp", "key_text", *keep, "s.*").drop("corrupt", "reason")
    if batch_minutes is not None:
        out = out.withColumn("batch_start", floor_time(F.col("timestamp"), batch_minutes))
    return out
