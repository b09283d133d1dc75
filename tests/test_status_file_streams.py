"""Streams that take one status file at a time."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from depwatch import config
from depwatch.plans import streams


@pytest.fixture
def lines(spark, tmp_path):
    """Three files of made-up replies, read one at a time."""
    folder = f"{tmp_path}/files"
    for n in range(3):
        reply = json.dumps({"status": "complete", "address": f"a{n}", "transaction": f"t{n}"})
        rows = [(f"f{n}", dt.datetime(2026, 3, 2, n), 1, f" {reply} "), (f"f{n}", dt.datetime(2026, 3, 2, n), 2, " ")]
        spark.createDataFrame(rows, "path string, file_time timestamp, line_no int, text string") \
            .coalesce(1).write.mode("append").parquet(folder)
    return lambda: (spark.readStream.schema("path string, file_time timestamp, line_no int, text string")
                    .option("maxFilesPerTrigger", "1").parquet(folder))


def test_files_are_stored_by_one_sink_and_only_once(lines, tmp_path):
    for _ in range(2):
        found = streams.read_status_files(lines(), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
        assert sorted((r.path, r.line_no, r.transaction, r.corrupt) for r in found.collect()) == [
            (f"f{n}", 1, f"t{n}", False) for n in range(3)]
    # The sink's log names the files, so a table of many small micro-batches needs no listing.
    assert os.path.isdir(f"{tmp_path}/out/_spark_metadata")


def test_detection_in_files_keeps_few_state_partitions(spark, lines, tmp_path):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    found = streams.detect_from_status_files(lines(), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert sorted(json.loads(r.value)["transaction"] for r in found.collect()) == ["t0", "t1", "t2"]
    kept = [name for name in os.listdir(f"{tmp_path}/checkpoint/state/0") if name.isdigit()]
    assert len(kept) == config.FILE_STATE_PARTITIONS < int(usual) == int(spark.conf.get("spark.sql.shuffle.partitions"))
