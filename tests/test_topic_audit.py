"""Topic health checks on a built topic with gaps, copies, redeliveries and late messages."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from depwatch.plans import topic_audit
from depwatch.schemas import TOPIC_SCHEMA

T0 = dt.datetime(2026, 3, 2, 12, 0)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    def t(seconds: int) -> dt.datetime:
        return T0 + dt.timedelta(seconds=seconds)

    rows = [
        (b"k1", b'{"v":1}', "raw", 0, 10, t(0)),
        (b"k1", b'{"v":1}', "raw", 0, 10, t(0)),        # copy of one position
        (b"k2", b'{"v":2}', "raw", 0, 11, t(100)),
        (b"k2", b'{"v":2}', "raw", 0, 14, t(100)),      # redelivered under a new offset; 12-13 missing
        (b"k3", b'{"v":3}', "raw", 0, 15, t(10)),       # 90 s late
        (None, None, "raw", 0, 16, t(200)),
        (b"k4", b'{"v":4}', "raw", 1, 5, t(50)),
        (b"k4", b'{"v":5}', "raw", 1, 9, t(40)),        # 6-8 missing, 10 s late (below threshold)
    ]
    folder = str(tmp_path_factory.mktemp("topic"))
    spark.createDataFrame(rows, TOPIC_SCHEMA).write.parquet(os.path.join(folder, "raw_messages.parquet"))
    return folder


def test_offset_gaps(spark, tables):
    got = {tuple(r) for r in topic_audit.offset_gaps(spark, tables).collect()}
    assert got == {("raw", 0, 12, 13, 2), ("raw", 1, 6, 8, 3)}


def test_repeated_offsets(spark, tables):
    assert [tuple(r) for r in topic_audit.repeated_offsets(spark, tables).collect()] == [("raw", 0, 10, 2)]


def test_redelivered(spark, tables):
    got = [(r.key, r.copies, r.first_partition, r.first_offset)
           for r in topic_audit.redelivered_messages(spark, tables).collect()]
    assert got == [("k2", 2, 0, 11)]


def test_late_messages(spark, tables):
    got = [(r.partition, r.offset, r.lateness_seconds) for r in topic_audit.late_messages(spark, tables).collect()]
    assert got == [(0, 15, 90.0)]
