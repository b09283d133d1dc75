"""Streaming jobs: results equal the batch replay, and restarts neither lose nor repeat output."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from depwatch.plans import streams
from depwatch.sources.tables import read_table


def _pairs(df) -> Counter:
    return Counter((v.get("address"), v.get("transaction")) for v in (json.loads(r.value) for r in df.collect()))


def _topic_rows(spark, rows):
    """Messages made up for the tests: (offset, day of March, value)."""
    return spark.createDataFrame([(None, v.encode("latin-1"), "t", 0, n, dt.datetime(2026, 3, day)) for n, day, v in rows],
                                 "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_empty_watchlist_ends_at_once(spark, tmp_path):
    from depwatch.streaming.polling import poll_rounds
    nobody = spark.createDataFrame([], "address string")
    lookup = lambda entries: entries.select("round_no", F.col("address").alias("key"))
    assert poll_rounds(spark, nobody, lookup, str(tmp_path / "o"), str(tmp_path / "c"), rounds=3, rounds_per_batch=2).count() == 0


def test_mirror_is_exactly_once(spark, small_dir, tmp_path):
    source = os.path.join(small_dir, "completed_messages.parquet")
    out, ckpt = str(tmp_path / "mirror"), str(tmp_path / "ckpt")
    first = streams.mirror_topic(spark, source, "mirror", out, ckpt).count()
    second = streams.mirror_topic(spark, source, "mirror", out, ckpt).count()
    positions = read_table(spark, small_dir, "completed_messages").select("partition", "offset").distinct().count()
    assert first == second == positions


def test_status_counts_equal_batch_counts(spark, small_dir):
    got = {(r.window_start, r.outcome): r.messages for r in streams.stream_status_counts(spark, small_dir).collect()}
    assert sum(got.values()) == read_table(spark, small_dir, "raw_messages") \
        .select("partition", "offset").distinct().count()
    assert all(v > 0 for v in got.values())
    assert {o for _, o in got} <= {"complete", "failure", "unreadable", "other"}
