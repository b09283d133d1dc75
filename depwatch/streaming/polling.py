"""Polling the whole watchlist on a fixed schedule as a stream.

The ``rate-micro-batch`` source emits a counter; each micro-batch carries the
next ``rounds_per_batch`` round numbers.  Live, a processing-time trigger
sets the pace (one round per trigger); a bounded run starts the query with
an available-now trigger once per micro-batch, as a scheduler would.  ``foreachBatch`` expands the
rounds over the watchlist, looks every entry up and writes the messages
partitioned by round with dynamic partition overwrite, so a retried batch
rewrites only its own rounds.  The checkpoint stores the counter: after a
restart, rounds already written are not polled again.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depwatch.streaming.runner import run_available

# Looks up one micro-batch of (round_no, address) entries; returns round_no, key, value, topic.
RoundLookup = Callable[[DataFrame], DataFrame]


def poll_rounds(spark: SparkSession, watchlist: DataFrame, lookup: RoundLookup, output: str, checkpoint: str,
                rounds: int | None = None, rounds_per_batch: int = 1, interval: str = "35 minutes") -> DataFrame:
    """Run polling rounds until ``rounds`` rounds are written (forever when ``None``); returns the messages.

    ``watchlist`` has ``address``; each listing is repeated once per round
    of the micro-batch.  ``lookup`` receives the entries of one micro-batch
    (``round_no``, ``address``) and returns their messages.
    """
    ticks = (spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rounds_per_batch))
             .option("numPartitions", "1").load())
    if rounds is not None:
        ticks = ticks.where(F.col("value") < F.lit(rounds))
    listings = watchlist.select("address")

    def write_rounds(batch: DataFrame, batch_id: int) -> None:
        # The rate source numbers rounds consecutively; each listing is repeated for this batch's range.
        low, high = batch.agg(F.min("value"), F.max("value")).first()
        if low is None:
            return
        entries = listings.select("address", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("round_no"))
        messages = lookup(entries)
        messages.write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))

    writer = ticks.writeStream.foreachBatch(write_rounds).option("checkpointLocation", checkpoint) \
        .queryName("poll_rounds")
    if rounds is None:
        writer.trigger(processingTime=interval).start().awaitTermination()
        return spark.read.parquet(output).drop("batch")
    # A bounded run: each available-now start polls the next rounds_per_batch rounds and stops, as a
    # scheduler would start one round per interval.  The source's offset is the number of rounds begun.
    done = 0
    while done < rounds:
        progress = json.loads(run_available(writer).lastProgress.json)
        done = progress["sources"][0]["endOffset"]["offset"]
    return spark.read.parquet(output).drop("batch")
