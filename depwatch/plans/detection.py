"""Detection jobs over the raw topic, replayed in fixed 10-minute batches.

Each job reads ``raw_messages`` (and ``saved_state`` where stated), keeps the
counting rows (readable replies with status exactly ``complete``), cuts them
into batches by message time and runs the detector of
``depwatch.operators.detect``.  The body's ``address`` is the state key; the
message key is ignored.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from depwatch import config, sql
from depwatch.functions.messages import encode_transaction, floor_time, utc_day
from depwatch.operators import detect as D
from depwatch.operators import sequence as Q
from depwatch.operators.topics import POSITION, counting_rows, unique_messages
from depwatch.schemas import TRANSACTION_FIELDS
from depwatch.session import work_dir
from depwatch.sinks.topics import publish_by_topic
from depwatch.sources.tables import read_table

PAYLOAD = ("incomingCoin", "incomingType", "outgoingCoin", "withdraw", "outgoingType",
           "status", "transactionURL")
# Offsets of a topic partition that one task scans in order.
OFFSETS_AT_ONCE = 1 << 16


def batched_counting_rows(spark: SparkSession, tables_dir: str,
                          batch_minutes: int = config.BATCH_MINUTES) -> DataFrame:
    """Counting rows of the raw topic with their ``batch_start``."""
    return counting_rows(read_table(spark, tables_dir, "raw_messages"), batch_minutes)


def _new_transactions(spark: SparkSession, tables_dir: str, expiry: str = "none",
                      timeout_minutes: int = config.STATE_TIMEOUT_MINUTES,
                      range_days: int = config.FOLDED_DAYS, only: DataFrame | None = None) -> DataFrame:
    """Detections over the whole topic, folded ``range_days`` at a time; a shorter topic needs one fold.

    ``only`` stands for the counting rows to detect in, if not all of the topic's.
    """
    rows = batched_counting_rows(spark, tables_dir) if only is None else only
    times = read_table(spark, tables_dir, "raw_messages").agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).first()
    if times["first"] is None or times["last"] - times["first"] < dt.timedelta(days=range_days):
        return D.emitted_rows(D.detect(rows, PAYLOAD, expiry=expiry, timeout_minutes=timeout_minutes))
    found, _ = D.detect_by_range(rows, work_dir(spark, "detections"), PAYLOAD, expiry, timeout_minutes, range_minutes=range_days * 24 * 60)
    return found


def detect_new_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address and batch, the completed transactions not among the ids emitted last (no expiry).

    Each emitted id carries amounts, currency and payout address from the
    batch's earliest row with that address and id.
    """
    out = _new_transactions(spark, tables_dir)
    return out.select(
        "address", "batch_start", "transaction",
        F.col("first.incomingCoin").alias("incoming_coin"),
        F.col("first.incomingType").alias("incoming_type"),
        F.col("first.outgoingCoin").alias("outgoing_coin"),
        F.col("first.withdraw").alias("withdraw"),
    )


def detect_with_idle_expiry(spark: SparkSession, tables_dir: str,
                            timeout_minutes: int = config.STATE_TIMEOUT_MINUTES) -> DataFrame:
    """Detection where an address's state is forgotten after ``timeout_minutes`` without completed replies."""
    out = _new_transactions(spark, tables_dir, expiry="idle", timeout_minutes=timeout_minutes)
    return out.select("address", "batch_start", "transaction")


def detect_with_repeat_cancel(spark: SparkSession, tables_dir: str,
                              timeout_minutes: int = config.STATE_TIMEOUT_MINUTES) -> DataFrame:
    """Detection with a deadline set only on emission and cleared by a batch of repeats."""
    out = _new_transactions(spark, tables_dir, expiry="cancel_on_repeat", timeout_minutes=timeout_minutes)
    return out.select("address", "batch_start", "transaction")


def detect_first_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (address, transaction) once, at the batch where it first appears (every id remembered)."""
    rows = batched_counting_rows(spark, tables_dir)
    seen = D.first_sightings(rows, ("incomingCoin",))
    return seen.select(
        "address", "transaction", "batch_start",
        F.col("first.timestamp").alias("first_seen"),
        F.col("first.incomingCoin").alias("incoming_coin"),
    )


def dedup_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each batch, the earliest counting row per body address and transaction id."""
    rows = batched_counting_rows(spark, tables_dir)
    first = D.earliest_per_batch(rows, ("incomingCoin",))
    return first.select(
        "batch_start", "address", "transaction",
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("first.timestamp").alias("timestamp"),
        F.col("first.incomingCoin").alias("incoming_coin"),
    )


def final_detector_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address that emitted, the ids emitted last, when, and how many batches emitted."""
    rows = batched_counting_rows(spark, tables_dir)
    folded = D.detect(rows, ())
    return folded.where(F.col("emissions") > 0).select(
        "address",
        F.sort_array("ids").alias("latest_ids"),
        F.col("last_emit"),
        F.col("emissions"),
    )


def _saved_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_state")


def _resumed(spark: SparkSession, tables_dir: str, output: str, timeout_minutes: int) -> DataFrame:
    """Detection from the saved state on, folded once and stored for the steps that read it."""
    folded = D.detect(batched_counting_rows(spark, tables_dir), PAYLOAD, expiry="idle", timeout_minutes=timeout_minutes,
                      initial_state=_saved_state(spark, tables_dir))
    folded.select("address", "emitted", "ids", "emissions", "last_batch").write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


AS_OF = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def state_after(folded: DataFrame, saved: DataFrame, as_of: dt.datetime, timeout_minutes: int) -> DataFrame:
    """The saved state table after a run: touched addresses replaced, others kept as they were."""
    timeout = F.expr(f"INTERVAL {int(timeout_minutes)} MINUTES")
    touched = folded.select(F.col("address").alias("_t_address"), "emissions", "ids", "last_batch",
                            F.lit(True).alias("_touched"))
    merged = touched.join(saved, touched["_t_address"].eqNullSafe(saved["address"]), "full_outer")
    hit = F.col("_touched").isNotNull()
    return merged.select(
        F.when(hit, F.col("_t_address")).otherwise(F.col("address")).alias("address"),
        F.when(hit & (F.col("emissions") > 0), F.sort_array("ids")).otherwise(F.col("latest_ids")).alias("latest_ids"),
        F.when(hit, F.col("last_batch") + timeout).otherwise(F.col("expires_at")).alias("expires_at"),
        F.when(hit, F.lit(as_of).cast("timestamp")).otherwise(F.col("saved_at")).alias("saved_at"),
    )


def resume_detection(spark: SparkSession, tables_dir: str, output: str | None = None,
                     timeout_minutes: int = config.STATE_TIMEOUT_MINUTES, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Detection that starts from the saved per-address ids and deadlines, with idle expiry.

    Writes under ``output``: ``completed`` (the new messages of the completed
    topic), and for the next start ``state`` and ``offsets`` (the first offset
    of each partition that was not read).  A rerun replaces them.
    """
    output = output or work_dir(spark, "resume-detection")
    folded = _resumed(spark, tables_dir, f"{output}/run", timeout_minutes)
    found = D.emitted_rows(folded)
    fields = F.struct(*[F.col(f if f in ("address", "transaction") else f"first.{f}").alias(f) for f in TRANSACTION_FIELDS])
    found.select(encode_transaction(fields).alias("value"), F.lit(config.COMPLETED_TOPIC).alias("topic")) \
        .write.mode("overwrite").parquet(f"{output}/completed")
    state_after(folded, _saved_state(spark, tables_dir), as_of, timeout_minutes) \
        .write.mode("overwrite").parquet(f"{output}/state")
    (read_table(spark, tables_dir, "raw_messages").groupBy("topic", "partition")
     .agg((F.max("offset") + 1).alias("next_offset")).write.mode("overwrite").parquet(f"{output}/offsets"))
    return found.select("address", "batch_start", "transaction")


def merge_detector_state(spark: SparkSession, tables_dir: str, output: str | None = None, as_of: dt.datetime = AS_OF,
                         timeout_minutes: int = config.STATE_TIMEOUT_MINUTES) -> DataFrame:
    """Write the saved state table as it is after a resumed run; a rerun replaces the written table."""
    output = output or work_dir(spark, "detector-state")
    folded = _resumed(spark, tables_dir, f"{output}/run", timeout_minutes)
    state_after(folded, _saved_state(spark, tables_dir), as_of, timeout_minutes) \
        .write.mode("overwrite").parquet(f"{output}/state")
    return spark.read.parquet(f"{output}/state")


def exclude_saved_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counting messages whose transaction is not already in the saved state of their address."""
    rows = unique_messages(counting_rows(read_table(spark, tables_dir, "raw_messages"))
                           .select("topic", "partition", "offset", "address", "transaction")).drop("topic")
    return D.exclude_known(rows, _saved_state(spark, tables_dir))


def daily_new_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily count of detected new transactions per currency pair."""
    out = _new_transactions(spark, tables_dir)
    return (
        out.select(utc_day(F.col("batch_start")).alias("day"),
                   F.col("first.incomingType").alias("incoming_type"),
                   F.col("first.outgoingType").alias("outgoing_type"), "address")
        .groupBy("day", "incoming_type", "outgoing_type")
        .agg(F.count(F.lit(1)).alias("emitted"),
             F.count_distinct(F.struct("address")).alias("addresses"))
    )


def late_positions(messages: DataFrame, batch_minutes: int = config.BATCH_MINUTES) -> DataFrame:
    """Positions of messages that reached their partition after one from a later batch."""
    rows = unique_messages(messages.select(*POSITION, "timestamp")).withColumn("range", F.floor(F.col("offset") / F.lit(OFFSETS_AT_ONCE)))
    rows = Q.running_max_before(rows, ["topic", "partition"], ["offset"], "range", "timestamp", "latest")
    return rows.where(floor_time(F.col("latest"), batch_minutes) > floor_time(F.col("timestamp"), batch_minutes)).select(*POSITION)


def correct_late_detections(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """What late replies change in the detections: transactions ``missed`` without them, and reports to be ``withdrawn``.

    Detection is repeated with and without late replies, but only for addresses
    that have some.  The corrections go to a topic table of their own,
    ``<output>/messages``, keyed by address; ``output`` must be a new folder.
    """
    output = output or work_dir(spark, "corrections")
    late = late_positions(read_table(spark, tables_dir, "raw_messages")).withColumn("late", F.lit(True))
    rows = batched_counting_rows(spark, tables_dir).join(late, POSITION, "left").checkpoint()
    concerned = rows.where("late").select(F.col("address").alias("_address")).distinct()
    rows = rows.join(concerned, rows["address"].eqNullSafe(concerned["_address"]), "left_semi")
    key = ["address", "batch_start", "transaction"]
    found = lambda only, change: _new_transactions(spark, tables_dir, only=only).select(*key, F.lit(change).alias("change"))
    both = found(rows, "missed").unionByName(found(rows.where("late is null"), "withdrawn"))
    (both.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("change").alias("change")).where("n = 1").drop("n")
     .write.parquet(f"{output}/rows"))
    corrections = spark.read.parquet(f"{output}/rows")
    publish_by_topic(corrections.select(F.col("address").cast("binary").alias("key"), F.to_json(F.struct("*")).cast("binary").alias("value"),
                                        F.lit(config.CORRECTIONS_TOPIC).alias("topic")), f"{output}/messages")
    return corrections


def state_size_by_day(spark: SparkSession, tables_dir: str, output: str | None = None,
                      timeout_minutes: int = config.STATE_TIMEOUT_MINUTES) -> DataFrame:
    """Addresses and ids in the detector's state at the end of each day, for every expiry mode.

    Each state adds to the day it begins in and is taken off the day it ends in;
    sums of these changes give the sizes, so nothing is repeated for every day.
    """
    output = output or work_dir(spark, "state-size")
    span, start = Observation(), F.unix_micros("batch_start")
    batched_counting_rows(spark, tables_dir).select("address", "batch_start", "transaction").distinct() \
        .observe(span, F.min(start).alias("first"), F.max(start).alias("last")).write.mode("overwrite").parquet(f"{output}/batches")
    named, (first, last) = spark.read.parquet(f"{output}/batches"), (span.get[c] for c in ("first", "last"))
    if first is None:
        return spark.createDataFrame([], "day date, expiry string, addresses long, ids long")
    emitted, _ = D.detect_by_range(named.withColumn("first", F.lit(None).cast("int")), f"{output}/emitted", expiry=D.EXPIRY_MODES,
                                   timeout_minutes=timeout_minutes, range_minutes=7 * 24 * 60, span=(first, last))
    # All modes read the same columns of one shuffle, so it is written once.
    batches = (named.select("address", "batch_start", F.lit(None).cast("string").alias("expiry"))
               .unionByName(emitted.select("address", "batch_start", "expiry"))
               .repartition("address").groupBy("address", "batch_start")
               .agg(*[F.count_if(F.col("expiry") == expiry).alias(expiry) for expiry in D.EXPIRY_MODES]))
    changes = []
    for expiry in D.EXPIRY_MODES:
        held = D.state_lifetimes(batches.select("address", "batch_start", F.col(expiry).alias("ids")), expiry, timeout_minutes)
        # A deadline at midnight still counts for the day before; a batch at midnight belongs to the new day.
        until = utc_day(F.when(F.col("expired"), F.col("until") - F.expr("INTERVAL 1 MICROSECOND")).otherwise(F.col("until")))
        change = F.explode(F.array(F.struct(utc_day(F.col("since")).alias("day"), F.lit(1).alias("sign")),
                                   F.struct(until.alias("day"), F.lit(-1).alias("sign")))).alias("c")
        changes.append(held.select("ids", change).where("c.day is not null").groupBy("c.day")
                       .agg(F.sum("c.sign").alias("addresses"), F.sum(F.col("ids") * F.col("c.sign")).alias("ids"))
                       .withColumn("expiry", F.lit(expiry)))
    days = spark.range(1).select(
        F.explode(F.sequence(*[utc_day(F.timestamp_micros(F.lit(t))) for t in (first, last)])).alias("day"),
        F.array(*map(F.lit, D.EXPIRY_MODES)).alias("modes")).select("day", F.explode("modes").alias("expiry"))
    so_far = Window.partitionBy("expiry").orderBy("day")
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c)
    return days.join(reduce(DataFrame.unionByName, changes), ["day", "expiry"], "left").select("day", "expiry", total("addresses"), total("ids"))


def sliding_detections(detections: DataFrame, window_minutes: int = 60, slide_minutes: int = 10) -> DataFrame:
    """Hourly totals every 10 minutes of detections (needs ``batch_start`` and ``address``)."""
    win = F.window("batch_start", f"{window_minutes} minutes", f"{slide_minutes} minutes")
    return (
        detections.groupBy(win.alias("w"))
        .agg(F.count(F.lit(1)).alias("emitted"), F.count_distinct(F.struct("address")).alias("addresses"))
        .select(F.col("w.start").alias("window_start"), "emitted", "addresses")
    )


def stream_sliding_detections_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding hourly detection totals computed over the replayed detections."""
    return sliding_detections(_new_transactions(spark, tables_dir))


# Equivalent SQL (DuckDB) for the detection jobs.
DETECT_NEW_TRANSACTIONS_SQL = ("SELECT address, batch_start, \"transaction\", incoming_coin, incoming_type, "
                               "outgoing_coin, withdraw FROM (" + sql.detection_sql("none") + ")")
DETECT_WITH_IDLE_EXPIRY_SQL = ("SELECT address, batch_start, \"transaction\" FROM ("
                               + sql.detection_sql("idle") + ")")
DETECT_WITH_REPEAT_CANCEL_SQL = ("SELECT address, batch_start, \"transaction\" FROM ("
                                 + sql.detection_sql("cancel_on_repeat") + ")")
RESUME_DETECTION_SQL = ("SELECT address, batch_start, \"transaction\" FROM ("
                        + sql.detection_sql("idle", resume=True) + ")")
FINAL_DETECTOR_STATE_SQL = sql.detection_sql("none", output="state")
MERGE_DETECTOR_STATE_SQL = sql.detection_sql("idle", resume=True, output="merged")

DETECT_FIRST_SIGHTINGS_SQL = "WITH " + sql.COUNTING_CTE + """
SELECT address, "transaction", min(batch_start) AS batch_start, min("timestamp") AS first_seen,
       arg_min_null(incoming_coin, ("timestamp", "partition", "offset")) AS incoming_coin
FROM counting GROUP BY address, "transaction"
"""

DEDUP_PER_BATCH_SQL = "WITH " + sql.COUNTING_CTE + """
SELECT batch_start, address, "transaction", "partition", "offset", "timestamp", incoming_coin FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start, address, "transaction"
                               ORDER BY "timestamp", "partition", "offset") AS rn
  FROM counting) WHERE rn = 1
"""

EXCLUDE_SAVED_IDS_SQL = "WITH " + sql.COUNTING_CTE + """
SELECT c."partition", c."offset", c.address, c."transaction" FROM counting c
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT address, unnest(latest_ids) AS id FROM saved_state) s
  WHERE s.address IS NOT DISTINCT FROM c.address AND s.id IS NOT DISTINCT FROM c."transaction")
"""

DAILY_NEW_TRANSACTIONS_SQL = "WITH new_rows AS (" + sql.detection_sql("none") + """)
SELECT DATE '1970-01-01' + CAST(floor(epoch_us(batch_start) / 86400000000) AS INTEGER) AS day,
       incoming_type, outgoing_type, count(*) AS emitted, count(DISTINCT coalesce(address, chr(0))) AS addresses
FROM new_rows GROUP BY ALL
"""

STREAM_SLIDING_DETECTIONS_BATCH_SQL = "WITH new_rows AS (" + sql.detection_sql("none") + """),
windows AS (
  SELECT batch_start - k * INTERVAL 10 MINUTE AS window_start, address
  FROM new_rows, range(0, 6) AS r(k)
)
SELECT window_start, count(*) AS emitted, count(DISTINCT coalesce(address, chr(0))) AS addresses
FROM windows GROUP BY window_start
"""
