"""Streaming jobs over stored topics, run to completion.

Each job builds a Structured Streaming query, runs it with an available-now
trigger into a sink under the session's shared checkpoint folder, and
returns the sink's contents as a DataFrame.  Running the same job again with
the same ``checkpoint`` and ``output`` resumes from the saved offsets and
state: nothing is lost or repeated.
"""

from __future__ import annotations

import os
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depwatch import config, sql
from depwatch.functions.messages import as_text, document_id
from depwatch.functions.status import FAILURE_PREFIX, field_absent, is_json_object, with_status
from depwatch.operators.topics import POSITION
from depwatch.plans.messages import failure_messages
from depwatch.schemas import STATUS_FIELDS
from depwatch.plans.indexing import BOTH_TOPICS_CTE, INDEX_COLUMNS, as_documents, both_topics
from depwatch.session import work_dir
from depwatch.sinks.index import index_stream, merge_documents, read_index
from depwatch.sources.tables import read_table, table_path
from depwatch.streaming import detect as SD
from depwatch.streaming.capped import read_capped
from depwatch.streaming.runner import run_available
from depwatch.streaming.store import store_new_messages
from depwatch.streaming.sources import topic_table_stream, topics_stream


def _paths(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    root = work_dir(spark, name) if output is None or checkpoint is None else None
    return (output or os.path.join(root, "output"), checkpoint or os.path.join(root, "checkpoint"))


def detect_from_status_files(lines: DataFrame, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Detect new completed transactions in a stream of status-file lines and publish them.

    ``lines`` comes from ``status_file_stream``, or has its columns.
    """
    spark = lines.sparkSession
    output, checkpoint = _paths(spark, "detect-files", output, checkpoint)
    detections = SD.file_detections(lines)
    run_available(SD.completed_messages(detections).writeStream.format("parquet").outputMode("append")
                  .option("path", output).option("checkpointLocation", checkpoint).queryName("detect_from_files"),
                  spark, config.FILE_STATE_PARTITIONS)
    return spark.read.parquet(output)


def read_status_files(lines: DataFrame, output: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Store each non-blank line of a stream of status files parsed, with its line number.

    Line numbers count every line of a file, blank ones included.
    """
    spark = lines.sparkSession
    output, checkpoint = _paths(spark, "status-files", output, checkpoint)

    filled = lines.withColumn("line", F.trim(F.col("text"), F.lit(" \t\n\r\f\u000b"))).where(F.col("line") != F.lit(""))
    parsed = with_status(filled, "line", "s").select(
        "path", "line_no", *[F.col(f"s.{f}") for f in STATUS_FIELDS], F.col("s.corrupt").alias("corrupt"))
    run_available(parsed.writeStream.format("parquet").outputMode("append").option("path", output)
                  .option("checkpointLocation", checkpoint).queryName("read_status_files"))
    return spark.read.schema(parsed.schema).parquet(output)


def mirror_topic(spark: SparkSession, source_path: str, target: str, output: str | None = None,
                 checkpoint: str | None = None) -> DataFrame:
    """Append every message of a stored topic once to another topic table, across restarts and however late.

    The target keeps each message's place in the source beside the message.
    """
    output, checkpoint = _paths(spark, "mirror", output, checkpoint)
    columns = [F.lit(None).cast("binary").alias("key"), F.col("value"), F.lit(target).alias("topic"), F.col("timestamp"),
               *(F.col(c).alias(f"source_{c}") for c in POSITION)]
    return store_new_messages(topic_table_stream(spark, source_path), output, checkpoint, "mirror_topic", columns=columns)


def mirror_completed_topic(spark: SparkSession, tables_dir: str,
                           target: str = "completed_deposits_mirror") -> DataFrame:
    """Stream the completed topic into another topic in append mode."""
    return mirror_topic(spark, table_path(tables_dir, "completed_messages"), target).select("value", "topic")


def _outcomes(stream: DataFrame) -> DataFrame:
    """Each message's outcome: complete, failure, unreadable (not a JSON object) or other."""
    decoded = stream.select("topic", "partition", "offset", "timestamp", as_text(F.col("value")).alias("value_text"))
    parsed = failure_messages(with_status(decoded, "value_text", "s", keep_json="j"))
    outcome = (F.when((~F.col("s.corrupt")) & (F.col("s.status") == F.lit("complete")), F.lit("complete"))
               .when(F.col("is_failure"), F.lit("failure"))
               .when(~is_json_object(F.col("j")), F.lit("unreadable"))
               .otherwise(F.lit("other")))
    return parsed.select("topic", "partition", "offset", "timestamp", outcome.alias("outcome"))


def status_counts_table(spark: SparkSession, topic_path: str, output: str | None = None,
                        checkpoint: str | None = None, window_minutes: int = 10) -> DataFrame:
    """Stream message counts per window of message time and outcome; every message counts, however late.

    Each micro-batch stores the outcomes of messages not counted before, which
    changes the counts of their windows; the counts are sums over the stored
    outcomes, so they survive restarts.
    """
    output, checkpoint = _paths(spark, "status-counts", output, checkpoint)
    outcomes = store_new_messages(topic_table_stream(spark, topic_path), output, checkpoint, "stream_status_counts",
                                  shape=_outcomes)
    counts = outcomes.groupBy(F.window("timestamp", f"{window_minutes} minutes").alias("w"), "outcome") \
        .agg(F.count(F.lit(1)).alias("messages"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "outcome", "messages")


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming counts of raw messages per 10-minute window and outcome."""
    return status_counts_table(spark, table_path(tables_dir, "raw_messages"))


def load_indexes(spark: SparkSession, topic_paths: list[str], index_path: str, checkpoint: str,
                 older: DataFrame | None = None) -> DataFrame:
    """Stream every message of the given topics, from the earliest offset, into the daily indexes.

    ``older`` holds documents stored elsewhere; they are compared with but not
    copied.  Returns all documents after the load (without the parsed payload).
    """
    index_stream(topics_stream(spark, topic_paths), index_path, checkpoint, older)
    loaded = read_index(spark, index_path).select(*INDEX_COLUMNS)
    return loaded if older is None else older.select(*INDEX_COLUMNS).unionByName(loaded)


def daily_index_upsert(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Append the raw topic's documents that no index holds yet; returns all that were ever added under ``output``.

    A rerun with the same ``output`` adds nothing.
    """
    output = output or work_dir(spark, "index-additions")
    docs = as_documents(read_table(spark, tables_dir, "raw_messages"))
    merge_documents(spark, docs, output, older=read_table(spark, tables_dir, "index_docs"))
    return read_index(spark, output).select("index_name", "doc_id", "partition", "offset", "day", "raw")


def rebuild_index(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write a new index in which every message stands once, under the day of its own time.

    Replays on later days left documents under several daily indexes.  What the
    topics still hold is taken from them; of other documents the copy stored
    first is kept.  The old index stays as it is.
    """
    output = output or work_dir(spark, "rebuilt-index")
    current = as_documents(both_topics(spark, tables_dir)).select(*POSITION, "day", "raw")
    gone = (read_table(spark, tables_dir, "index_docs").join(current.select(*POSITION), POSITION, "left_anti")
            .groupBy(*POSITION).agg(F.min(F.struct("ingested_at", "index_name", "day", "raw")).alias("kept"))
            .select(*POSITION, "kept.day", "kept.raw"))
    docs = current.unionByName(gone).select(
        F.concat("topic", F.lit("-"), F.date_format("day", "yyyy.MM.dd")).alias("index_name"),
        document_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("doc_id"), *POSITION, "day", "raw")
    docs.write.mode("overwrite").partitionBy("topic", "day").parquet(output)
    return spark.read.schema(docs.schema).parquet(output).select(*INDEX_COLUMNS)


def split_topic(spark: SparkSession, topic_path: str, output: str | None = None, checkpoint: str | None = None,
                cap: int = config.MAX_OFFSETS_PER_TRIGGER) -> DataFrame:
    """Stream a raw topic into four tables: ``complete``, ``failure``, ``unreadable`` and ``other`` messages.

    Each output has a stream with a checkpoint of its own and reads at most ``cap``
    messages at a time.  The job ends when one of them fails; a rerun continues
    each where it stopped, without repeats.
    """
    output, checkpoint = _paths(spark, "split-topic", output, checkpoint)
    kind = (F.when(F.col("s.corrupt"), F.lit("unreadable")).when(F.col("s.status") == "complete", F.lit("complete"))
            .when(field_absent(F.col("j"), "status") & F.col("s.error").startswith(FAILURE_PREFIX), F.lit("failure"))
            .otherwise(F.lit("other")))
    columns = ["output", *POSITION, "timestamp", "key", "value"]

    def only(name: str):
        def shape(messages: DataFrame) -> DataFrame:
            parsed = with_status(messages.withColumn("value_text", as_text(F.col("value"))), "value_text", "s", keep_json="j")
            return parsed.withColumn("output", kind).where(F.col("output") == name).select("step", *columns)
        return shape

    def write_to(name: str):
        return lambda messages, step: messages.drop("step").write.mode("overwrite").parquet(f"{output}/{name}/step={step}")

    names = ("complete", "failure", "unreadable", "other")
    with ThreadPoolExecutor(len(names)) as pool:
        running = [pool.submit(read_capped, spark, topic_path, write_to(name), f"{checkpoint}/{name}", f"split_{name}", cap,
                               shape=only(name))
                   for name in names]
        wait(running, return_when=FIRST_EXCEPTION)
        if any(r.done() and r.exception() for r in running):
            for query in spark.streams.active:
                if query.name in [f"split_{name}" for name in names]:
                    query.stop()
    for r in running:
        r.result()
    schema = "output string, topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    return reduce(DataFrame.unionByName, [written(spark, f"{output}/{name}", schema) for name in names])


def written(spark: SparkSession, path: str, schema: str, part: str = "step") -> DataFrame:
    """The table that the steps or runs of a job have written so far, empty before the first one."""
    try:
        return spark.read.schema(f"{schema}, {part} string").parquet(path).drop(part)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def split_raw_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw message with the output it went to, read at most 10,000 messages at a time."""
    return split_topic(spark, table_path(tables_dir, "raw_messages")).select("output", "partition", "offset", "key", "value")


def index_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both topics loaded beside the stored index; a replay adds nothing."""
    root = work_dir(spark, "index")
    return load_indexes(spark, [table_path(tables_dir, "raw_messages"), table_path(tables_dir, "completed_messages")],
                        os.path.join(root, "index"), os.path.join(root, "checkpoint"),
                        older=read_table(spark, tables_dir, "index_docs"))


# Equivalent SQL (DuckDB) for the streamed results.
STREAM_STATUS_COUNTS_SQL = "WITH " + sql.MESSAGES_CTE + sql.REASONS_CTE_TAIL + """
SELECT to_timestamp(floor(epoch_us("timestamp") / 600000000) * 600) AS window_start,
       to_timestamp(floor(epoch_us("timestamp") / 600000000) * 600 + 600) AS window_end,
       CASE WHEN reason IS NULL AND json_extract_string(j, '$.status') = 'complete' THEN 'complete'
            WHEN j IS NOT NULL AND json_extract_string(j, '$.status') IS NULL
                 AND json_type(j, '$.error') = 'VARCHAR'
                 AND starts_with(json_extract_string(j, '$.error'), 'unable to obtain response from ')
              THEN 'failure'
            WHEN j IS NULL THEN 'unreadable'
            ELSE 'other' END AS outcome,
       count(*) AS messages
FROM reasons GROUP BY ALL
"""

MIRROR_COMPLETED_TOPIC_SQL = """
SELECT "value", 'completed_deposits_mirror' AS topic
FROM (SELECT DISTINCT topic, "partition", "offset", "value" FROM completed_messages)
"""


INDEX_TOPICS_SQL = "WITH " + BOTH_TOPICS_CTE + """
SELECT * FROM loaded
"""

DAILY_INDEX_UPSERT_SQL = "WITH " + BOTH_TOPICS_CTE + """
SELECT index_name, doc_id, "partition", "offset", day, raw FROM docs d
WHERE topic = 'raw_deposit_status' AND NOT EXISTS (
  SELECT 1 FROM index_docs i WHERE i.index_name = d.index_name AND i.doc_id = d.doc_id)
"""
