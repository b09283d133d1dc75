"""Document ids and daily index names follow the message time in UTC, whatever the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from depwatch.functions.messages import daily_index_name, document_id, floor_time, utc_day

LATE_EVENING = dt.datetime(2024, 12, 30, 23, 59, 59, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_names_use_utc(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([("raw", 0, 7, LATE_EVENING), ("raw", 0, 8, LATE_EVENING)],
                                   "topic string, partition int, offset long, ts timestamp")
        rows = df.select(
            document_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("doc_id"),
            daily_index_name(F.col("topic"), F.col("ts")).alias("index_name"),
            utc_day(F.col("ts")).alias("day"),
            F.unix_micros(floor_time(F.col("ts"), 10)).alias("slot"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.doc_id for r in rows] == ["raw+0+7", "raw+0+8"]
    assert {r.index_name for r in rows} == {"raw-2024.12.30"}
    assert {r.day for r in rows} == {dt.date(2024, 12, 30)}
    slot = dt.datetime(2024, 12, 30, 23, 50, tzinfo=dt.timezone.utc)
    assert {r.slot for r in rows} == {int(slot.timestamp()) * 1_000_000}
