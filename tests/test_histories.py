"""Order-dependent streams equal one pass over the whole topic, however late messages arrive and wherever they stop."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from depwatch.plans import analytics, detection, histories
from depwatch.sources.tables import read_table
from depwatch.streaming.history import History
from tests.sqlcheck import rows_of_spark

PLACE = ["address", "batch_start", "transaction"]

#: Each stream with the batch job that states its result.
JOBS = {
    "detections without expiry": (lambda *a: histories.detections_table(*a, expiry="none").select(*PLACE),
                                  lambda *a: detection.detect_new_transactions(*a).select(*PLACE)),
    "detections": (lambda *a: histories.detections_table(*a).select(*PLACE), detection.detect_with_idle_expiry),
    "detections with cancelled expiry": (lambda *a: histories.detections_table(*a, expiry="cancel_on_repeat").select(*PLACE),
                                         detection.detect_with_repeat_cancel),
    "sessions": (histories.activity_sessions_table, analytics.stream_activity_sessions_batch),
    "alerts": (histories.failure_alerts_table, analytics.stream_failure_alerts_batch),
}


@pytest.fixture(scope="module")
def late_topic(spark, small_dir):
    """The stored topic in three runs: most messages, then the latest ones, then some that are days or hours late."""
    raw = read_table(spark, small_dir, "raw_messages")
    late = F.col("offset") % 9 == 0
    newest = F.col("timestamp") >= F.lit(dt.datetime(2026, 3, 7, 13))
    return raw, [raw.where(~late & ~newest), raw.where(~late & newest), raw.where(late | (F.col("offset") % 50 == 1))]


@pytest.mark.parametrize("name", JOBS)
def test_late_messages_change_the_result_as_if_in_time(spark, late_topic, tmp_path, name):
    raw, runs = late_topic
    stream, batch = JOBS[name]
    for rows in runs:
        rows.coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw_messages.parquet")
        got = stream(spark, f"{tmp_path}/raw_messages.parquet", f"{tmp_path}/output", f"{tmp_path}/checkpoint")
        assert rows_of_spark(got) == rows_of_spark(batch(spark, str(tmp_path)))
    assert rows_of_spark(stream(spark, f"{tmp_path}/raw_messages.parquet", f"{tmp_path}/output", f"{tmp_path}/checkpoint")) \
        == rows_of_spark(batch(spark, str(tmp_path)))


def test_registered_streams_equal_their_batch_jobs(spark, small_dir):
    assert rows_of_spark(histories.stream_sliding_detections(spark, small_dir)) \
        == rows_of_spark(detection.stream_sliding_detections_batch(spark, small_dir))
    published = [json.loads(r.value) for r in histories.detect_from_topic(spark, small_dir).collect()]
    want = detection.detect_with_idle_expiry(spark, small_dir).collect()
    assert sorted((str(v.get("address")), str(v.get("transaction"))) for v in published) \
        == sorted((str(r.address), str(r.transaction)) for r in want)


def test_empty_topic(spark, late_topic, tmp_path):
    late_topic[0].limit(0).write.parquet(f"{tmp_path}/topic")
    for name, (stream, _) in JOBS.items():
        assert stream(spark, f"{tmp_path}/topic", f"{tmp_path}/{name}", f"{tmp_path}/{name} checkpoint").count() == 0


def test_detection_that_skips_the_backlog(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "raw_messages")
    started_at = dt.datetime(2026, 3, 5)
    starts = raw.where(F.col("timestamp") >= F.lit(started_at)).groupBy("partition").agg(F.min("offset").alias("start"))
    raw.join(starts, "partition").where("offset >= start").select(raw.columns).write.parquet(f"{tmp_path}/raw_messages.parquet")
    want = rows_of_spark(detection.detect_with_idle_expiry(spark, str(tmp_path)))
    assert rows_of_spark(histories.detect_from_latest(spark, small_dir)) == want != []

    topic, run = f"{tmp_path}/topic", lambda: histories.detect_from_start(spark, f"{tmp_path}/topic", f"{tmp_path}/o", f"{tmp_path}/c")
    raw.join(starts, "partition").where("offset < start").select(raw.columns).write.parquet(topic)
    assert run().isEmpty() and run().isEmpty()
    spark.read.parquet(f"{tmp_path}/raw_messages.parquet").coalesce(1).write.mode("append").parquet(topic)
    assert rows_of_spark(run()) == rows_of_spark(run()) == want
    assert spark.read.parquet(f"{tmp_path}/o/completed").count() == len(want)


def test_keys_are_looked_up_only_to_change_a_day_that_has_a_table(spark, tmp_path, monkeypatch):
    lookups, frame = [], type(spark.range(0))
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *a: lookups.append(self.columns) or checkpoint(self, *a))
    schema = "name string, day date"
    rows = lambda *days: spark.createDataFrame([(name, dt.date(2026, 3, day)) for day in days for name in ("a", None)], schema)
    counted = lambda new, before, day: new.groupBy("name").count()
    history = History(spark, str(tmp_path), "name", counted, rows(1).schema)
    for batch, (days, wanted) in enumerate([((1, 2), 0), ((), 0), ((4,), 0), ((2, 3), 1)]):
        history.add(rows(*days) if days else rows(1).limit(0), batch)
        assert len(lookups) == wanted
    assert sorted(r["count"] for r in history.tables().collect()) == [1, 1, 1, 1, 1, 1, 2, 2]


def test_rows_are_merged_only_for_a_day_that_several_micro_batches_had(spark, tmp_path):
    merged = []
    rows = lambda *days: spark.createDataFrame([("a", dt.date(2026, 3, day)) for day in days], "name string, day date")
    history = History(spark, str(tmp_path), "name", lambda new, before, day: new.groupBy("name").count(), rows(1).schema,
                      lambda logged: merged.append(1) or logged.distinct())
    for batch, (days, wanted) in enumerate([((1, 2), 0), ((3,), 0), ((3,), 1)]):
        history.add(rows(*days), batch)
        assert len(merged) == wanted
    assert [r["count"] for r in history.tables().collect()] == [1, 1, 1]
