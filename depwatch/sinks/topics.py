"""Writing messages to topics: tables in Kafka's layout, or Kafka itself.

Rows carry ``key``, ``value`` and ``topic``; the ``topic`` column of each
row picks its destination, as a Kafka producer does per record.  The Kafka
writers need the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


def publish_by_topic(messages: DataFrame, root: str) -> None:
    """Append a batch of (key, value, topic) rows; each lands in the table of the topic it names."""
    messages.select("key", "value", "topic").write.mode("append").partitionBy("topic").parquet(root)


def topic_stream_writer(messages: DataFrame, root: str, checkpoint: str, output_mode: str = "append") -> DataStreamWriter:
    """A stream writer to topic tables under ``root``; the file sink makes appends exactly-once."""
    return (messages.writeStream.format("parquet").outputMode(output_mode).partitionBy("topic")
            .option("path", root).option("checkpointLocation", checkpoint))


def kafka_batch_writer(messages: DataFrame, bootstrap_servers: str):
    """Publish a batch to Kafka; each row's ``topic`` column picks the topic."""
    return (messages.select("key", "value", "topic").write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers))


def kafka_stream_writer(messages: DataFrame, bootstrap_servers: str, checkpoint: str,
                        output_mode: str = "append") -> DataStreamWriter:
    """Publish a stream to Kafka in ``output_mode``, offsets and state kept in ``checkpoint``."""
    return (messages.select("key", "value", "topic").writeStream.format("kafka").outputMode(output_mode)
            .option("kafka.bootstrap.servers", bootstrap_servers).option("checkpointLocation", checkpoint))
