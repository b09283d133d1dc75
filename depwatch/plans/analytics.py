"""Reports over the raw topic, the watchlist and the saved detector state.

"Sightings" are the first appearance of each (body address, transaction):
the earliest counting row by (timestamp, partition, offset).  Reports that
count money use sightings so that repeated polls of one deposit count once.
Ordered per-address scans use ``depwatch.operators.sequence`` so that a busy
address is split over many tasks by hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depwatch.functions.messages import floor_time, utc_day
from depwatch.functions.status import (field_present, is_json_object, string_field, with_object_fields,
                                       with_status)
from depwatch.operators import sequence as Q
from depwatch.operators.topics import POSITION, counting_rows, decode_text, unique_messages
from depwatch.plans.messages import failure_messages
from depwatch import sql
from depwatch.sources.tables import read_table

ORDER = ["timestamp", "partition", "offset"]
HOUR = 60


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_messages")


def _counting(spark: SparkSession, tables_dir: str, unique: bool = True) -> DataFrame:
    rows = counting_rows(_raw(spark, tables_dir))
    return unique_messages(rows) if unique else rows


def decimal_number(text: Column) -> Column:
    """Text read as a finite decimal number in double, null when unreadable."""
    number = text.try_cast("double")
    return F.when(F.isnan(number) | (F.abs(number) == F.lit(float("inf"))), F.lit(None)).otherwise(number)


def sightings(rows: DataFrame, payload: tuple[str, ...]) -> DataFrame:
    """One row per (address, non-null transaction): the earliest row's time, position and ``payload``."""
    first = F.min(F.struct(*[F.col(c) for c in ORDER], *[F.col(c) for c in payload]))
    return (rows.where(F.col("transaction").isNotNull())
            .groupBy("address", "transaction").agg(first.alias("f"))
            .select("address", "transaction", "f.*"))


def address_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per body address and UTC day: messages, completed replies and distinct transactions."""
    msgs = with_status(decode_text(_raw(spark, tables_dir)), "value_text", "s", keep_json="j")
    msgs = msgs.select(
        *POSITION,
        string_field(F.col("j"), "address").alias("address"),
        is_json_object(F.col("j")).alias("is_object"),
        utc_day(F.col("timestamp")).alias("day"),
        "timestamp",
        ((~F.col("s.corrupt")) & (F.col("s.status") == F.lit("complete"))).alias("counting"),
        F.col("s.transaction").alias("transaction"),
    ).where(F.col("is_object") & F.col("address").isNotNull())
    return unique_messages(msgs).groupBy("address", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("counting"), F.lit(1))).alias("complete_messages"),
        F.count_distinct(F.when(F.col("counting"), F.col("transaction"))).alias("distinct_transactions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def deposit_volume_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deposit and payout volume per incoming currency, each transaction counted once."""
    seen = sightings(_counting(spark, tables_dir, unique=False), ("incomingCoin", "incomingType", "outgoingCoin"))
    return (seen.select(utc_day(F.col("timestamp")).alias("day"), F.col("incomingType").alias("incoming_type"),
                        "incomingCoin", decimal_number(F.col("outgoingCoin")).alias("out_num"))
            .groupBy("day", "incoming_type")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("incomingCoin").alias("incoming_total"),
                 F.sum("out_num").alias("outgoing_total")))


def conversion_rates_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statistics of the implied payout-over-deposit rate per currency pair."""
    seen = sightings(_counting(spark, tables_dir, unique=False),
                     ("incomingCoin", "incomingType", "outgoingCoin", "outgoingType"))
    rate = decimal_number(F.col("outgoingCoin")) / F.col("incomingCoin")
    rated = seen.select(
        utc_day(F.col("timestamp")).alias("day"), F.col("incomingType").alias("incoming_type"),
        F.col("outgoingType").alias("outgoing_type"),
        F.when(F.col("incomingCoin") > 0, rate).alias("rate"),
    ).where(F.col("rate").isNotNull())
    return rated.groupBy("day", "incoming_type", "outgoing_type").agg(
        F.count(F.lit(1)).alias("pairs"), F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
        F.avg("rate").alias("avg_rate"), F.median("rate").alias("median_rate"))


def top_payout_addresses(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The payout addresses receiving the most distinct completed transactions (top ``top``)."""
    pairs = (_counting(spark, tables_dir, unique=False)
             .where(F.col("withdraw").isNotNull() & F.col("transaction").isNotNull())
             .select("withdraw", "address", "transaction").distinct())
    per = pairs.groupBy("withdraw").agg(F.count(F.lit(1)).alias("transactions"),
                                       F.count_distinct("address").alias("deposit_addresses"))
    best = per.orderBy(F.col("transactions").desc(), F.col("withdraw").asc()).limit(top)
    w = Window.orderBy(F.col("transactions").desc(), F.col("withdraw").asc())
    return best.select(F.row_number().over(w).alias("rank"), "withdraw", "transactions", "deposit_addresses")


def shared_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids reported under two or more body addresses."""
    pairs = (_counting(spark, tables_dir, unique=False).where(F.col("transaction").isNotNull())
             .select("transaction", "address").distinct())
    return (pairs.groupBy("transaction")
            .agg(F.count(F.lit(1)).alias("addresses"), F.sort_array(F.collect_list("address")).alias("address_list"))
            .where(F.col("addresses") >= 2))


def _complete_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _counting(spark, tables_dir, unique=False).select("address").where(F.col("address").isNotNull()).distinct()


def silent_watchlist_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist addresses (exact text) that never got a completed reply."""
    listed = read_table(spark, tables_dir, "watchlist").groupBy("address").agg(F.count(F.lit(1)).alias("listings"))
    return listed.join(_complete_addresses(spark, tables_dir), "address", "left_anti")


def unwatched_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body addresses of completed replies that no watchlist entry names exactly."""
    counts = (_counting(spark, tables_dir).where(F.col("address").isNotNull())
              .groupBy("address").agg(F.count(F.lit(1)).alias("messages")))
    listed = read_table(spark, tables_dir, "watchlist").select("address").distinct()
    return counts.join(listed, "address", "left_anti")


def stale_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed replies whose transaction returns after a different one was already reported."""
    rows = _counting(spark, tables_dir).select("partition", "offset", "timestamp", "address", "transaction")
    rows = rows.withColumn("hour", floor_time(F.col("timestamp"), HOUR))
    rows = Q.previous_row(rows, ["address"], ORDER, "hour", ["transaction"])
    first_seen = (rows.groupBy("address", "transaction").agg(F.min(F.struct(*ORDER)).alias("_first"))
                  .select(F.col("address").alias("_fa"), F.col("transaction").alias("_ft"), "_first"))
    joined = rows.join(first_seen.hint("merge"), rows["address"].eqNullSafe(first_seen["_fa"])
                       & rows["transaction"].eqNullSafe(first_seen["_ft"]), "inner")
    is_first = F.struct(*[F.col(c) for c in ORDER]) == F.col("_first")
    stale = F.col("has_prev") & ~F.col("transaction").eqNullSafe(F.col("prev_transaction")) & ~is_first
    return joined.where(stale).select("partition", "offset", "address", "transaction", "timestamp")


def watchlist_state_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses watched without saved state ("added") and saved states no longer watched ("dropped")."""
    listed = read_table(spark, tables_dir, "watchlist").select("address").distinct()
    saved = read_table(spark, tables_dir, "saved_state").select("address").distinct()
    added = listed.join(saved, "address", "left_anti").withColumn("change", F.lit("added"))
    dropped = saved.join(listed, "address", "left_anti").withColumn("change", F.lit("dropped"))
    return added.unionByName(dropped)


def transaction_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time between an address's consecutive new transactions, by first sighting."""
    seen = (_counting(spark, tables_dir, unique=False)
            .where(F.col("address").isNotNull() & F.col("transaction").isNotNull())
            .groupBy("address", "transaction").agg(F.min("timestamp").alias("first_seen")))
    seen = seen.withColumn("day", floor_time(F.col("first_seen"), 24 * 60))
    seen = Q.previous_row(seen, ["address"], ["first_seen", "transaction"], "day", ["transaction", "first_seen"])
    gap = (F.unix_micros("first_seen") - F.unix_micros("prev_first_seen")) / F.lit(1_000_000.0)
    return seen.select("address", "transaction", "first_seen",
                       F.col("prev_transaction").alias("previous_transaction"), gap.alias("gap_seconds"))


def first_complete_after_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each watchlist entry, the first completed reply for its address at or after it was added.

    An as-of lookup split by hour.  Entries and replies of one address and hour
    are sorted together, and each entry takes the next reply after it; for later
    hours a per-address grid of hourly first replies carries the earliest one.
    No entry is paired with more than one reply, and a busy address never has
    all of its replies in one place.
    """
    entries = (read_table(spark, tables_dir, "watchlist").where(F.col("added_at").isNotNull())
               .select("address", "added_at").distinct()
               .withColumn("hour", floor_time(F.col("added_at"), HOUR)))
    replies = (_counting(spark, tables_dir, unique=False).where(F.col("address").isNotNull())
               .select("address", "timestamp").withColumn("hour", floor_time(F.col("timestamp"), HOUR)))
    moments = (entries.withColumn("timestamp", F.lit(None).cast("timestamp"))
               .unionByName(replies.distinct().withColumn("added_at", F.lit(None).cast("timestamp"))))
    # From the latest to the earliest moment; of equal ones, the reply comes before the entry.
    backward = (Window.partitionBy("address", "hour")
                .orderBy(F.coalesce("added_at", "timestamp").desc(), F.col("added_at").isNotNull())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    entries = (moments.withColumn("same_first", F.last("timestamp", ignorenulls=True).over(backward))
               .where(F.col("added_at").isNotNull()).drop("timestamp"))
    hourly = replies.groupBy("address", "hour").agg(F.min("timestamp").alias("hour_first"))
    grid = (hourly.unionByName(entries.select("address", "hour", F.lit(None).cast("timestamp").alias("hour_first")))
            .groupBy("address", "hour").agg(F.min("hour_first").alias("hour_first")))
    later = Window.partitionBy("address").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.select("address", "hour", F.min("hour_first").over(later).alias("later_first"))
    out = (entries.join(grid.hint("merge"), ["address", "hour"], "left")
           .select("address", "added_at", F.coalesce("same_first", "later_first").alias("first_complete")))
    wait = (F.unix_micros("first_complete") - F.unix_micros("added_at")) / F.lit(1_000_000.0)
    return out.withColumn("wait_seconds", wait)


def activity_sessions(rows: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per address: a row joins the current session when it is less than ``gap_minutes`` after the previous."""
    rows = rows.withColumn("hour", floor_time(F.col("timestamp"), HOUR))
    rows = Q.previous_row(rows, ["address"], ORDER, "hour", ["timestamp"])
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    starts = (~F.col("has_prev") | (F.col("timestamp") >= F.col("prev_timestamp") + gap)).cast("long")
    rows = Q.running_total(rows, ["address"], ORDER, "hour", starts, "session_no")
    return rows.groupBy("address", "session_no").agg(
        F.min("timestamp").alias("session_start"),
        (F.max("timestamp") + gap).alias("session_end"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("transaction").alias("distinct_transactions"),
    ).drop("session_no")


def stream_activity_sessions_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session windows of completed replies per address, over the whole table."""
    rows = _counting(spark, tables_dir).where(F.col("address").isNotNull()) \
        .select("address", "transaction", *ORDER)
    return activity_sessions(rows)


def address_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stretch of an address's replies without change in status or transaction; the open one is current."""
    rows = with_object_fields(decode_text(_raw(spark, tables_dir)), "value_text", ("status", "address", "transaction"), "j")
    text = {f: string_field(F.col("j"), f) for f in ("status", "address", "transaction")}
    rows = rows.select("topic", *ORDER, *(c.alias(f) for f, c in text.items()),
                       field_present(F.col("j"), "transaction").alias("named"))
    rows = unique_messages(rows.where("status is not null and address is not null and (transaction is not null or not named)"))
    rows = rows.withColumn("hour", floor_time(F.col("timestamp"), HOUR))
    rows = Q.previous_row(rows, ["address"], ORDER, "hour", ["status", "transaction"])
    same = (F.col("has_prev") & F.col("status").eqNullSafe(F.col("prev_status"))
            & F.col("transaction").eqNullSafe(F.col("prev_transaction")))
    rows = Q.running_total(rows, ["address"], ORDER, "hour", (~same).cast("long"), "stretch")
    stretches = (rows.groupBy("address", "stretch")
                 .agg(F.min(F.struct(*ORDER, "status", "transaction")).alias("first"), F.count(F.lit(1)).alias("replies"))
                 .select("address", "first.*", "replies").withColumn("hour", floor_time(F.col("timestamp"), HOUR)))
    stretches = Q.next_row(stretches, ["address"], ORDER, "hour", ["timestamp"])
    return stretches.select("partition", "offset", "address", "status", "transaction",
                            F.col("timestamp").alias("valid_from"), F.col("next_timestamp").alias("valid_to"), "replies")


def failure_runs(msgs: DataFrame, min_run: int = 3) -> DataFrame:
    """Maximal runs of consecutive failed lookups per key, at least ``min_run`` long.

    ``msgs`` needs ``key_address``, ``is_failure`` and the order columns.
    Gaps and islands: within a run the running count of non-failures stays
    constant, so (key, that count) names the run.  ``alert_at`` is the time
    of the run's ``min_run``-th failure.
    """
    msgs = msgs.withColumn("hour", floor_time(F.col("timestamp"), HOUR))
    msgs = Q.running_total(msgs, ["key_address"], ORDER, "hour", (~F.col("is_failure")).cast("long"), "island")
    fails = msgs.where(F.col("is_failure"))
    in_run = Window.partitionBy("key_address", "island").orderBy(*ORDER)
    fails = fails.withColumn("nth", F.row_number().over(in_run))
    return (fails.groupBy("key_address", "island")
            .agg(F.min("timestamp").alias("run_start"), F.max("timestamp").alias("run_end"),
                 F.count(F.lit(1)).alias("failures"),
                 F.min(F.when(F.col("nth") == min_run, F.col("timestamp"))).alias("alert_at"))
            .where(F.col("failures") >= min_run)
            .drop("island"))


def _keyed_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    msgs = failure_messages(decode_text(_raw(spark, tables_dir)).where(F.col("key_text").isNotNull()))
    return unique_messages(msgs.select("topic", F.col("key_text").alias("key_address"), "is_failure", *ORDER)).drop("topic")


def consecutive_failure_runs(spark: SparkSession, tables_dir: str, min_run: int = 3) -> DataFrame:
    """Runs of ``min_run`` or more consecutive failed lookups of one key in the raw topic."""
    return failure_runs(_keyed_failures(spark, tables_dir), min_run).select(
        "key_address", "run_start", "run_end", "failures")


def stream_failure_alerts_batch(spark: SparkSession, tables_dir: str, min_run: int = 3) -> DataFrame:
    """One alert per run of ``min_run`` consecutive failures of a key, at its ``min_run``-th failure."""
    return failure_runs(_keyed_failures(spark, tables_dir), min_run).select("key_address", "run_start", "alert_at")


# Equivalent SQL (DuckDB) for the reports.
_DAY = "DATE '1970-01-01' + CAST(floor(epoch_us({0}) / 86400000000) AS INTEGER)"

ADDRESS_DAILY_ACTIVITY_SQL = "WITH " + sql.MESSAGES_CTE + sql.REASONS_CTE_TAIL + f"""
SELECT json_extract_string(j, '$.address') AS address, {_DAY.format('"timestamp"')} AS day,
       count(*) AS messages,
       count(*) FILTER (WHERE reason IS NULL AND json_extract_string(j, '$.status') = 'complete') AS complete_messages,
       count(DISTINCT json_extract_string(j, '$.transaction'))
         FILTER (WHERE reason IS NULL AND json_extract_string(j, '$.status') = 'complete') AS distinct_transactions,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM reasons
WHERE j IS NOT NULL AND json_type(j, '$.address') = 'VARCHAR'
GROUP BY ALL
"""

_SIGHTINGS = """,
sightings AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY address, "transaction" ORDER BY "timestamp", "partition", "offset") AS rn
    FROM counting WHERE "transaction" IS NOT NULL) WHERE rn = 1
)"""

DEPOSIT_VOLUME_BY_CURRENCY_SQL = "WITH " + sql.COUNTING_CTE + _SIGHTINGS + """
SELECT day, incoming_type, count(*) AS transactions, sum(incoming_coin) AS incoming_total,
       sum(CASE WHEN isfinite(TRY_CAST(outgoing_coin AS DOUBLE)) THEN TRY_CAST(outgoing_coin AS DOUBLE) END)
         AS outgoing_total
FROM sightings GROUP BY ALL
"""

CONVERSION_RATES_DAILY_SQL = "WITH " + sql.COUNTING_CTE + _SIGHTINGS + """,
rates AS (
  SELECT day, incoming_type, outgoing_type,
         CASE WHEN incoming_coin > 0 AND isfinite(TRY_CAST(outgoing_coin AS DOUBLE))
              THEN TRY_CAST(outgoing_coin AS DOUBLE) / incoming_coin END AS rate
  FROM sightings
)
SELECT day, incoming_type, outgoing_type, count(*) AS pairs, min(rate) AS min_rate, max(rate) AS max_rate,
       avg(rate) AS avg_rate, quantile_cont(rate, 0.5) AS median_rate
FROM rates WHERE rate IS NOT NULL GROUP BY ALL
"""

TOP_PAYOUT_ADDRESSES_SQL = "WITH " + sql.COUNTING_CTE + """,
pairs AS (SELECT DISTINCT withdraw, address, "transaction" FROM counting
          WHERE withdraw IS NOT NULL AND "transaction" IS NOT NULL),
per AS (SELECT withdraw, count(*) AS transactions, count(DISTINCT address) AS deposit_addresses
        FROM pairs GROUP BY withdraw)
SELECT CAST(row_number() OVER (ORDER BY transactions DESC, withdraw ASC) AS INTEGER) AS rank,
       withdraw, transactions, deposit_addresses
FROM per ORDER BY rank LIMIT 20
"""

SHARED_TRANSACTION_IDS_SQL = "WITH " + sql.COUNTING_CTE + """,
pairs AS (SELECT DISTINCT "transaction", address FROM counting WHERE "transaction" IS NOT NULL)
SELECT "transaction", count(*) AS addresses, list_sort(list(address) FILTER (WHERE address IS NOT NULL)) AS address_list
FROM pairs GROUP BY "transaction" HAVING count(*) >= 2
"""

SILENT_WATCHLIST_ADDRESSES_SQL = "WITH " + sql.COUNTING_CTE + """
SELECT address, count(*) AS listings FROM watchlist
WHERE address NOT IN (SELECT address FROM counting WHERE address IS NOT NULL)
GROUP BY address
"""

UNWATCHED_ADDRESSES_SQL = "WITH " + sql.COUNTING_CTE + """
SELECT address, count(*) AS messages FROM counting
WHERE address IS NOT NULL AND address NOT IN (SELECT address FROM watchlist)
GROUP BY address
"""

STALE_REPLIES_SQL = "WITH " + sql.COUNTING_CTE + """,
ordered AS (
  SELECT *, lag(coalesce("transaction", chr(0))) OVER w AS prev_tx,
         row_number() OVER w AS pos,
         min(row_number) OVER (PARTITION BY address, coalesce("transaction", chr(0))) AS first_pos
  FROM (SELECT *, row_number() OVER (PARTITION BY address ORDER BY "timestamp", "partition", "offset") AS row_number
        FROM counting)
  WINDOW w AS (PARTITION BY address ORDER BY "timestamp", "partition", "offset")
)
SELECT "partition", "offset", address, "transaction", "timestamp" FROM ordered
WHERE prev_tx IS NOT NULL AND prev_tx <> coalesce("transaction", chr(0)) AND pos > first_pos
"""

WATCHLIST_STATE_DIFF_SQL = """
SELECT DISTINCT address, 'added' AS change FROM watchlist WHERE address NOT IN (SELECT address FROM saved_state)
UNION ALL
SELECT DISTINCT address, 'dropped' AS change FROM saved_state WHERE address NOT IN (SELECT address FROM watchlist)
"""

TRANSACTION_INTERVALS_SQL = "WITH " + sql.COUNTING_CTE + """,
seen AS (SELECT address, "transaction", min("timestamp") AS first_seen FROM counting
         WHERE address IS NOT NULL AND "transaction" IS NOT NULL GROUP BY ALL)
SELECT address, "transaction", first_seen,
       lag("transaction") OVER w AS previous_transaction,
       (epoch_us(first_seen) - epoch_us(lag(first_seen) OVER w)) / 1e6 AS gap_seconds
FROM seen WINDOW w AS (PARTITION BY address ORDER BY first_seen, "transaction")
"""

FIRST_COMPLETE_AFTER_WATCH_SQL = "WITH " + sql.COUNTING_CTE + """,
entries AS (SELECT DISTINCT address, added_at FROM watchlist WHERE added_at IS NOT NULL),
firsts AS (
  SELECT e.address, e.added_at, min(c."timestamp") AS first_complete
  FROM entries e LEFT JOIN counting c ON c.address = e.address AND c."timestamp" >= e.added_at
  GROUP BY ALL
)
SELECT address, added_at, first_complete, (epoch_us(first_complete) - epoch_us(added_at)) / 1e6 AS wait_seconds
FROM firsts
"""

_FAILURES = sql.MESSAGES_CTE + """,
keyed AS (
  SELECT key_text AS key_address, "timestamp", "partition", "offset",
         coalesce(j IS NOT NULL AND json_extract_string(j, '$.status') IS NULL
                  AND json_type(j, '$.error') = 'VARCHAR'
                  AND starts_with(json_extract_string(j, '$.error'), 'unable to obtain response from '), false)
           AS is_failure
  FROM obj WHERE key_text IS NOT NULL
),
islands AS (
  SELECT *, sum(CASE WHEN is_failure THEN 0 ELSE 1 END)
              OVER (PARTITION BY key_address ORDER BY "timestamp", "partition", "offset") AS island
  FROM keyed
),
runs AS (
  SELECT key_address, island, min("timestamp") AS run_start, max("timestamp") AS run_end, count(*) AS failures,
         list("timestamp" ORDER BY "timestamp", "partition", "offset")[3] AS alert_at
  FROM islands WHERE is_failure GROUP BY ALL HAVING count(*) >= 3
)"""

CONSECUTIVE_FAILURE_RUNS_SQL = "WITH " + _FAILURES + """
SELECT key_address, run_start, run_end, failures FROM runs
"""

STREAM_FAILURE_ALERTS_BATCH_SQL = "WITH " + _FAILURES + """
SELECT key_address, run_start, alert_at FROM runs
"""

STREAM_ACTIVITY_SESSIONS_BATCH_SQL = "WITH " + sql.COUNTING_CTE + """,
marked AS (
  SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                   OR "timestamp" >= lag("timestamp") OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM counting WHERE address IS NOT NULL
  WINDOW w AS (PARTITION BY address ORDER BY "timestamp", "partition", "offset")
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY address ORDER BY "timestamp", "partition", "offset") AS session_no
  FROM marked
)
SELECT address, min("timestamp") AS session_start, max("timestamp") + INTERVAL 30 MINUTE AS session_end,
       count(*) AS messages, count(DISTINCT "transaction") AS distinct_transactions
FROM numbered GROUP BY address, session_no
"""


def detection_lag(spark: SparkSession, tables_dir: str, batch_minutes: int = 10) -> DataFrame:
    """How long after its first completed reply each transaction was reported, and how often.

    Per (address, transaction) reported by ``detect_new_transactions``:
    ``first_seen`` is its earliest completed reply, ``first_reported`` the
    end of the first batch that emitted it, ``lag_seconds`` the difference,
    and ``reports`` how many batches emitted it (more than one when an old id
    returned after another id was reported).
    """
    from depwatch.plans.detection import detect_new_transactions
    emitted = detect_new_transactions(spark, tables_dir).select("address", "transaction", "batch_start")
    reports = emitted.groupBy("address", "transaction").agg(F.min("batch_start").alias("first_batch"),
                                                            F.count(F.lit(1)).alias("reports"))
    seen = (_counting(spark, tables_dir, unique=False)
            .groupBy("address", "transaction").agg(F.min("timestamp").alias("first_seen")))
    joined = reports.join(seen, reports["address"].eqNullSafe(seen["address"])
                          & reports["transaction"].eqNullSafe(seen["transaction"]))
    reported = F.col("first_batch") + F.expr(f"INTERVAL {int(batch_minutes)} MINUTES")
    return joined.select(
        reports["address"], reports["transaction"], "first_seen", reported.alias("first_reported"),
        ((F.unix_micros(reported) - F.unix_micros("first_seen")) / F.lit(1_000_000.0)).alias("lag_seconds"),
        "reports")


def watchlist_coverage_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: watched addresses, how many were polled and how many got a completed reply.

    An address counts as polled when a raw message keyed by its exact text
    arrived that day, and as completed when a completed reply's body names it.
    """
    watched = read_table(spark, tables_dir, "watchlist").select("address").distinct()
    raw = decode_text(_raw(spark, tables_dir))
    polled = raw.select(F.col("key_text").alias("address"), utc_day(F.col("timestamp")).alias("day")).distinct()
    done = (_counting(spark, tables_dir, unique=False)
            .select("address", utc_day(F.col("timestamp")).alias("day")).distinct()
            .withColumn("completed", F.lit(True)))
    days = polled.select("day").distinct()
    per_day = (polled.join(watched, "address").join(done, ["address", "day"], "left")
               .groupBy("day").agg(F.count(F.lit(1)).alias("polled"),
                                   F.count(F.when(F.col("completed"), F.lit(1))).alias("completed")))
    total = watched.agg(F.count(F.lit(1)).alias("watched"))
    return (days.join(per_day, "day", "left").join(F.broadcast(total), how="cross")
            .select("day", "watched", F.coalesce("polled", F.lit(0)).alias("polled"),
                    F.coalesce("completed", F.lit(0)).alias("completed"),
                    (F.coalesce("polled", F.lit(0)) / F.col("watched")).alias("polled_share"),
                    (F.coalesce("completed", F.lit(0)) / F.col("watched")).alias("completed_share")))


DETECTION_LAG_SQL = "WITH new_rows AS (" + sql.detection_sql("none") + "), " + sql.COUNTING_CTE + """,
reports AS (SELECT address, "transaction", min(batch_start) AS first_batch, count(*) AS reports
            FROM new_rows GROUP BY ALL),
seen AS (SELECT address, "transaction", min("timestamp") AS first_seen FROM counting GROUP BY ALL)
SELECT r.address, r."transaction", s.first_seen, r.first_batch + INTERVAL 10 MINUTE AS first_reported,
       (epoch_us(r.first_batch + INTERVAL 10 MINUTE) - epoch_us(s.first_seen)) / 1e6 AS lag_seconds, r.reports
FROM reports r JOIN seen s
  ON s.address IS NOT DISTINCT FROM r.address AND s."transaction" IS NOT DISTINCT FROM r."transaction"
"""

WATCHLIST_COVERAGE_DAILY_SQL = "WITH " + sql.COUNTING_CTE + f""",
watched AS (SELECT DISTINCT address FROM watchlist),
polled AS (SELECT DISTINCT try(decode("key")) AS address, {_DAY.format('"timestamp"')} AS day FROM raw_messages),
done AS (SELECT DISTINCT address, day FROM counting),
days AS (SELECT DISTINCT day FROM polled),
per_day AS (
  SELECT p.day, count(*) AS polled, count(d.address) AS completed
  FROM polled p JOIN watched w ON w.address = p.address
  LEFT JOIN done d ON d.address = p.address AND d.day = p.day
  GROUP BY p.day
)
SELECT days.day, (SELECT count(*) FROM watched) AS watched, coalesce(polled, 0) AS polled,
       coalesce(completed, 0) AS completed,
       coalesce(polled, 0) / (SELECT count(*) FROM watched) AS polled_share,
       coalesce(completed, 0) / (SELECT count(*) FROM watched) AS completed_share
FROM days LEFT JOIN per_day USING (day)
"""
