"""Status histories, reconciliation, late rows, splitting and index rebuilds against plain Python over stored tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from depwatch.plans import analytics, streams, topic_audit
from depwatch.plans.histories import sessions_of_day
from tests import model as M

DETAILS = ["withdraw", "incomingCoin", "incomingType", "outgoingType", "transactionURL"]


@pytest.fixture(scope="module")
def messages(mid_dir):
    """The raw topic's messages by (partition, offset), with their value as text."""
    rows = pq.read_table(os.path.join(mid_dir, "raw_messages.parquet")).to_pylist()
    return {(r["partition"], r["offset"]): r for r in rows}


def _object(value):
    import json
    try:
        found = json.loads(value.decode("utf-8", "replace")) if value is not None else None
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def test_status_history(spark, mid_dir, messages):
    polls = defaultdict(list)
    for (partition, offset), r in messages.items():
        reply = _object(r["value"]) or {}
        status, address, transaction = (reply.get(f) for f in ("status", "address", "transaction"))
        if isinstance(status, str) and isinstance(address, str) and isinstance(transaction, str | None):
            polls[address].append((r["timestamp"], partition, offset, status, transaction))
    want = {}
    for address, replies in polls.items():
        stretches = []
        for reply in sorted(replies, key=lambda x: x[:3]):
            if stretches and stretches[-1][0][3:] == reply[3:]:
                stretches[-1][1] += 1
            else:
                stretches.append([reply, 1])
        for (first, n), after in zip(stretches, [*stretches[1:], None]):
            want[first[1:3]] = (address, *first[3:], n, after is None)
    got = {(r.partition, r.offset): (r.address, r.status, r.transaction, r.replies, r.valid_to is None)
           for r in analytics.address_status_history(spark, mid_dir).collect()}
    assert got == want


def test_reconciliation(spark, mid_dir):
    def amount(text):
        try:
            return float(text)
        except (TypeError, ValueError):
            return text

    def pairs(table):
        found = defaultdict(list)
        for r in M.counting(mid_dir, table=table):
            o = r["obj"]
            found[o.get("address"), o.get("transaction")].append((*(o.get(f) for f in DETAILS), amount(o.get("outgoingCoin"))))
        return found

    replies, published = pairs("raw_messages"), pairs("completed_messages")
    want = {k: (len(replies[k]), len(published[k]), sum(d not in replies[k] for d in published[k]))
            for k in {*replies, *published}}
    rows = topic_audit.reconcile_completed_topic(spark, mid_dir).collect()
    assert len(rows) == len(want)
    assert {(r.address, r.transaction): (r.replies, r.published, r.unbacked) for r in rows} == want


def test_late_rows(spark, mid_dir, messages):
    want, latest = {}, {}
    for (partition, offset), r in sorted(messages.items()):
        seen = latest.get(partition)
        end = r["timestamp"].replace(minute=r["timestamp"].minute // 10 * 10, second=0, microsecond=0) + timedelta(minutes=10)
        if seen is not None and seen >= end:
            want[partition, offset] = (seen - end).total_seconds()
        latest[partition] = max(seen or r["timestamp"], r["timestamp"])
    got = {(r.partition, r.offset): r.late_seconds for r in topic_audit.stream_late_rows(spark, mid_dir).collect()}
    assert got == want and want


def test_every_message_goes_to_one_output(spark, mid_dir, messages):
    rows = streams.split_raw_topic(spark, mid_dir).collect()
    assert {(r.partition, r.offset): r.value for r in rows} == {k: r["value"] for k, r in messages.items()}
    assert len(rows) == len(messages)
    for r in rows:
        reply = _object(r.value)
        if r.output == "failure":
            assert "status" not in reply and reply["error"].startswith("unable to obtain response from ")
        elif r.output == "complete":
            assert reply["status"] == "complete"
        elif r.output == "other":
            assert reply is not None and reply.get("status") != "complete"


def test_rebuilt_index_holds_each_message_once(spark, mid_dir, tmp_path):
    first = streams.rebuild_index(spark, mid_dir, str(tmp_path / "index")).toPandas()
    assert first.doc_id.is_unique
    tables = {t: pq.read_table(os.path.join(mid_dir, f"{t}.parquet")).to_pylist()
              for t in ("raw_messages", "completed_messages", "index_docs")}
    position = lambda r: (r["topic"], r["partition"], r["offset"])
    assert set(zip(first.topic, first.partition, first.offset)) == {position(r) for rows in tables.values() for r in rows}
    days = {position(r): r["timestamp"].date() for t in ("raw_messages", "completed_messages") for r in tables[t]}
    for r in first.itertuples():
        assert r.day == days.get((r.topic, r.partition, r.offset), r.day)
        assert r.index_name == f"{r.topic}-{r.day:%Y.%m.%d}"


def test_a_day_of_sessions_orders_slots_instead_of_replies(spark):
    # Made-up replies: 29 and 30 minutes apart, and one that follows a session of the day before.
    at = lambda minute: dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    rows = spark.createDataFrame([("a", "t1", at(10)), ("a", "t2", at(39)), ("a", "t2", at(69)), ("b", None, at(5))],
                                 "address string, transaction string, timestamp timestamp")
    before = spark.createDataFrame([("a", "t1", 2, at(-50), at(-15))],
                                   "address string, transaction string, n long, first timestamp, timestamp timestamp")
    found = sessions_of_day(rows, before, dt.date(2026, 3, 3), 30)
    # Sessions and what the next day needs come from one pass over the slots.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2
    minutes = "cast((unix_seconds({}) - unix_seconds(timestamp'2026-03-03 00:00:00+00:00')) / 60 as int)"
    sessions = found.where("session_start is not null").selectExpr(
        "address", minutes.format("session_start"), minutes.format("session_end"), "messages", "distinct_transactions")
    assert sorted(map(tuple, sessions.collect())) == [("a", -50, 69, 4, 2), ("a", 69, 99, 1, 1), ("b", 5, 35, 1, 0)]


def test_a_session_over_midnight_is_stated_and_left_to_the_next_day(spark):
    # Made-up replies: one session ends in time, one may go on, and one is left from the day before but is over.
    at = lambda minute: dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    rows = spark.createDataFrame([("a", "t1", at(600)), ("a", None, at(1425)), ("a", "t2", at(1435)), ("a", "t2", at(1436))],
                                 "address string, transaction string, timestamp timestamp")
    before = spark.createDataFrame([("b", "t1", 2, at(-50), at(-15))],
                                   "address string, transaction string, n long, first timestamp, timestamp timestamp")
    found = sessions_of_day(rows, before, dt.date(2026, 3, 3), 30)
    minute = "cast((unix_seconds({}) - unix_seconds(timestamp'2026-03-03 00:00:00+00:00')) / 60 as int)"
    sessions = found.where("session_start is not null").selectExpr("address", minute.format("session_start"), "messages", "distinct_transactions")
    assert sorted(map(tuple, sessions.collect())) == [("a", 600, 1, 1), ("a", 1425, 3, 1)]
    left = found.where("n is not null").selectExpr("address", "transaction", "n", minute.format("first"), minute.format("timestamp"))
    assert sorted(map(tuple, left.collect()), key=str) == [("a", "t2", 2, 1425, 1436), ("a", None, 1, 1425, 1436)]
