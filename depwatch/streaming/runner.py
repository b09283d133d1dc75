"""Running a streaming query over everything available, then stopping."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def run_available(writer: DataStreamWriter, spark: SparkSession | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` with an available-now trigger and wait until it has processed all input; raises if it fails.

    ``partitions`` limits the shuffle and state partitions of a stream with small
    micro-batches, which would else spend their time on empty ones.  A stream takes
    this setting from ``spark`` when it first starts and keeps it in its checkpoint.
    """
    writer = writer.trigger(availableNow=True)
    if partitions is None:
        query = writer.start()
    else:
        usual = spark.conf.get(SHUFFLE_PARTITIONS)
        spark.conf.set(SHUFFLE_PARTITIONS, str(min(int(usual), partitions)))
        try:
            query = writer.start()
        finally:
            spark.conf.set(SHUFFLE_PARTITIONS, usual)
    query.awaitTermination()
    return query
