"""Studies over the stored topics: what deposits were worth, how often to poll, and who mentioned an address."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depwatch import sql
from depwatch.functions.messages import as_text, floor_time, utc_day
from depwatch.functions.status import is_counting
from depwatch.operators.topics import POSITION, counting_rows, parsed_messages
from depwatch.plans.analytics import ORDER, decimal_number, sightings
from depwatch.sources.tables import read_table

DAY_MINUTES = 24 * 60
#: Share of a group's rows on either side of the middle that the estimate of its median may miss by.
MEDIAN_MARGIN = 0.001


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys`` and ``median``: the middle value of each group, or the mean of the middle two.

    Mergeable estimates bracket the middle of every group first.  Only the
    distinct values in the bracket are sorted, so a group of any size fits.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    near = lambda share: F.percentile_approx(value, F.lit(share), F.lit(10_000))
    bounds = rows.where(F.col(value).isNotNull()).groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.count(F.lit(1)).alias("_size"), near(0.5 - MEDIAN_MARGIN).alias("_low"), near(0.5 + MEDIAN_MARGIN).alias("_high"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    placed = counts.join(bounds, same).where(F.col(value) <= F.col("_high"))
    # Everything below the bracket counts as one value, which comes first.
    inner = F.when(F.col(value) >= F.col("_low"), F.col(value))
    steps = placed.groupBy(*keys, "_size", inner.alias("_value")).agg(F.sum("_n").alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy(F.col("_value").asc_nulls_first()))
    steps = steps.withColumn("_upto", upto)
    holds = lambda place: (F.col("_upto") - F.col("_n") < place) & (place <= F.col("_upto"))
    lower, upper = F.floor((F.col("_size") + 1) / 2), F.floor(F.col("_size") / 2) + 1
    middle = lambda place: F.max(F.when(holds(place), F.col("_value")))
    return steps.groupBy(*keys).agg(((middle(lower) + middle(upper)) / 2).alias("median"))


def value_deposits_in_btc(spark: SparkSession, tables_dir: str, unit: str = "BTC") -> DataFrame:
    """Every deposit in one currency, at the rates that the conversions of its day imply.

    A currency's rate on a day is the median price of the day's conversions
    between it and ``unit``, in either direction.  Days without one take the
    latest rate before; deposits older than the first rate have no value.
    """
    seen = sightings(counting_rows(read_table(spark, tables_dir, "raw_messages")),
                     ("incomingCoin", "incomingType", "outgoingCoin", "outgoingType"))
    paid = decimal_number(F.col("outgoingCoin"))
    deposits = seen.select("address", "transaction", utc_day(F.col("timestamp")).alias("day"),
                           F.col("incomingType").alias("incoming_type"), F.col("incomingCoin").alias("incoming_coin"),
                           F.col("outgoingType").alias("outgoing_type"),
                           F.when((paid > 0) & (F.col("incomingCoin") > 0), paid / F.col("incomingCoin")).alias("price"))
    into, out_of = F.col("outgoing_type") == unit, F.col("incoming_type") == unit
    prices = deposits.where((into | out_of) & F.col("price").isNotNull()).select(
        "day", F.when(into, F.col("incoming_type")).otherwise(F.col("outgoing_type")).alias("currency"),
        F.when(into, F.col("price")).otherwise(1 / F.col("price")).alias("price")) \
        .where(F.col("currency") != unit)
    rates = exact_medians(prices, ["currency", "day"], "price").withColumn("rate_day", F.col("day"))
    # One row per currency and day with deposits or a rate: the latest rate is carried forward there, not on the deposits.
    days = deposits.select(F.col("incoming_type").alias("currency"), "day").where("currency is not null").distinct()
    so_far = Window.partitionBy("currency").orderBy("day")
    rate = F.last(F.when(F.col("rate_day").isNotNull(), F.struct("rate_day", "median")), ignorenulls=True).over(so_far)
    known = (days.join(rates, ["currency", "day"], "full_outer").withColumn("rate", rate)
             .select(F.col("currency").alias("incoming_type"), "day", "rate"))
    is_unit = F.col("incoming_type") == unit
    per_coin = F.when(is_unit, F.lit(1.0)).otherwise(F.col("rate.median"))
    return deposits.join(known, ["incoming_type", "day"], "left").select(
        "address", "transaction", "day", "incoming_type", "incoming_coin",
        F.when(is_unit, F.col("day")).otherwise(F.col("rate.rate_day")).alias("rate_day"),
        (F.col("incoming_coin") * per_coin).alias("btc_value"))


def poll_interval_study(spark: SparkSession, tables_dir: str,
                        intervals: tuple[int, ...] = (10, 30, 60, 180, 720, 1440)) -> DataFrame:
    """What polling each address only once per interval (in minutes) would have found, missed and delayed.

    Intervals are multiples of the shortest and divide a day.  Polls are reduced
    to the shortest interval before anything else, so a busy address costs as
    much as its days.
    """
    if any(DAY_MINUTES % n or n % min(intervals) for n in intervals):
        raise ValueError("intervals must divide a day and be multiples of the shortest")
    parsed = parsed_messages(read_table(spark, tables_dir, "raw_messages").where(F.col("key").isNotNull()))
    named = F.when(is_counting(F.col("s")), F.col("s.transaction"))
    polls = parsed.select("key", named.alias("transaction"), F.struct(*ORDER).alias("poll"),
                          floor_time(F.col("timestamp"), min(intervals)).alias("slot"))
    polls = polls.groupBy("key", "slot", "transaction").agg(F.min("poll").alias("poll"))
    # All slots of a day lie in one partition, so the poll kept in each is found without another shuffle.
    polls = polls.withColumn("day", floor_time(F.col("slot"), DAY_MINUTES)).repartition("key", "day")
    for n in intervals:
        slot = Window.partitionBy("key", "day", floor_time(F.col("slot"), n))
        polls = polls.withColumn(f"kept_{n}", F.col("poll") == F.min("poll").over(slot))
    at = F.unix_micros("poll.timestamp")
    finds = polls.groupBy("key", "transaction").agg(
        F.min(at).alias("first"), *[F.count_if(f"kept_{n}").alias(f"polls_{n}") for n in intervals],
        *[F.min(F.when(F.col(f"kept_{n}"), at)).alias(f"first_{n}") for n in intervals])
    known = F.col("transaction").isNotNull()
    found = lambda n: known & F.col(f"first_{n}").isNotNull()
    delay = lambda n: F.when(found(n), F.col(f"first_{n}") - F.col("first")) / F.lit(1_000_000.0)
    totals = finds.agg(*[F.struct(
        F.lit(n).alias("interval_minutes"), F.coalesce(F.sum(f"polls_{n}"), F.lit(0)).alias("polls"),
        F.count_if(found(n)).alias("found"), F.count_if(known & ~found(n)).alias("missed"),
        F.avg(delay(n)).alias("mean_delay_seconds")).alias(f"row_{n}") for n in intervals])
    return totals.select(F.inline(F.array(*[f"row_{n}" for n in intervals])))


def gather_address_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored message in whose text a watched address stands as a word, wherever that is.

    Failed lookups, broken replies and archived documents count too.  Only words
    as long as some watched address are compared.
    """
    bare = F.regexp_replace("address", r"(?U)^\s+|\s+\z", "")
    watched = (read_table(spark, tables_dir, "watchlist").select(bare.alias("address"))
               .where(F.col("address").rlike("^[A-Za-z0-9]+$")).distinct())
    # One number for each length that addresses have.
    lengths = sorted(r.n for r in watched.select(F.length("address").alias("n")).distinct().collect())
    topics = [read_table(spark, tables_dir, t).select(*POSITION, as_text(F.col("value")).alias("text"), F.lit(True).alias("in_topic"))
              for t in ("raw_messages", "completed_messages")]
    texts = topics[0].unionByName(topics[1]).withColumn("in_index", F.lit(False)).unionByName(
        read_table(spark, tables_dir, "index_docs").select(
            *POSITION, F.col("raw").alias("text"), F.lit(False).alias("in_topic"), F.lit(True).alias("in_index")))
    words = F.array_distinct(F.filter(F.regexp_extract_all("text", F.lit("[A-Za-z0-9]+"), F.lit(0)),
                                      lambda w: F.length(w).isin(lengths)))
    mentions = texts.select(*POSITION, F.explode(words).alias("address")).join(watched, "address").distinct()
    kept_in = texts.groupBy(*POSITION).agg(F.max("in_topic").alias("in_topic"), F.max("in_index").alias("in_index"))
    return mentions.join(kept_in, POSITION).select("address", *POSITION, "in_topic", "in_index")


# Equivalent SQL (DuckDB) for the studies.
VALUE_DEPOSITS_IN_BTC_SQL = "WITH " + sql.COUNTING_CTE + """,
deposit AS (
  SELECT address, "transaction", day, incoming_type, incoming_coin, outgoing_type,
         CASE WHEN incoming_coin > 0 AND TRY_CAST(outgoing_coin AS DOUBLE) > 0
              THEN TRY_CAST(outgoing_coin AS DOUBLE) / incoming_coin END AS price
  FROM (SELECT *, row_number() OVER (PARTITION BY address, "transaction" ORDER BY "timestamp", "partition", "offset") AS n
        FROM counting WHERE "transaction" IS NOT NULL) WHERE n = 1
),
rate AS (
  SELECT currency, day, median(price) AS rate FROM (
    SELECT incoming_type AS currency, day, price FROM deposit WHERE outgoing_type = 'BTC' AND price IS NOT NULL
    UNION ALL
    SELECT outgoing_type, day, 1 / price FROM deposit WHERE incoming_type = 'BTC' AND price IS NOT NULL)
  WHERE currency <> 'BTC' GROUP BY ALL
)
SELECT d.address, d."transaction", d.day, d.incoming_type, d.incoming_coin,
       CASE WHEN d.incoming_type = 'BTC' THEN d.day ELSE r.day END AS rate_day,
       d.incoming_coin * CASE WHEN d.incoming_type = 'BTC' THEN 1 ELSE r.rate END AS btc_value
FROM deposit d ASOF LEFT JOIN rate r ON r.currency = d.incoming_type AND d.day >= r.day
"""

POLL_INTERVAL_STUDY_SQL = "WITH " + sql.COUNTING_CTE + """,
poll AS (
  SELECT m."key", m."timestamp", m."partition", m."offset", c."transaction"
  FROM msg m LEFT JOIN counting c ON c."partition" = m."partition" AND c."offset" = m."offset"
  WHERE m."key" IS NOT NULL
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY n, "key", epoch_us("timestamp") // (CAST(60000000 AS BIGINT) * n)
                                 ORDER BY "timestamp", "partition", "offset") AS place
    FROM poll, (SELECT unnest([10, 30, 60, 180, 720, 1440]) AS n)) WHERE place = 1
),
find AS (SELECT "key", "transaction", min("timestamp") AS first FROM poll WHERE "transaction" IS NOT NULL GROUP BY ALL),
found AS (SELECT n, "key", "transaction", min("timestamp") AS first FROM kept WHERE "transaction" IS NOT NULL GROUP BY ALL)
SELECT k.n AS interval_minutes, k.polls, coalesce(f.found, 0) AS found,
       (SELECT count(*) FROM find) - coalesce(f.found, 0) AS missed, f.delay AS mean_delay_seconds
FROM (SELECT n, count(*) AS polls FROM kept GROUP BY n) k
LEFT JOIN (SELECT n, count(*) AS found, avg((epoch_us(found.first) - epoch_us(find.first)) / 1e6) AS delay
           FROM found JOIN find USING ("key", "transaction") GROUP BY n) f USING (n)
"""

GATHER_ADDRESS_EVIDENCE_SQL = """
WITH texts AS (
  SELECT topic, "partition", "offset", try(decode("value")) AS text, true AS in_topic FROM raw_messages
  UNION ALL SELECT topic, "partition", "offset", try(decode("value")), true FROM completed_messages
  UNION ALL SELECT topic, "partition", "offset", raw, false FROM index_docs
),
word AS (SELECT DISTINCT topic, "partition", "offset", unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS address FROM texts)
SELECT address, topic, "partition", "offset", any_value(t.in_topic), any_value(t.in_index)
FROM word JOIN (SELECT DISTINCT trim(address) AS address FROM watchlist) USING (address)
JOIN (SELECT topic, "partition", "offset", bool_or(in_topic) AS in_topic, bool_or(NOT in_topic) AS in_index
      FROM texts GROUP BY ALL) t USING (topic, "partition", "offset")
GROUP BY ALL
"""
