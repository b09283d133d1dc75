"""Corrections, notices and medians against plain Python and SQL."""

from __future__ import annotations

import datetime as dt
import json
import random
import shutil
from collections import defaultdict
from statistics import median

from pyspark.sql import functions as F

from depwatch.plans import detection, notices, studies
from depwatch.schemas import TOPIC_SCHEMA
from depwatch.sources.tables import read_table
from tests import model
from tests.sqlcheck import duck, norm


def test_medians_are_exact_in_groups_of_any_size(spark):
    draw = random.Random(3)
    rows = [(k, float(draw.randrange(spread)) if draw.random() < 0.9 else None)
            for k, n, spread in (("a", 1, 5), ("b", 2, 5), ("c", 7, 3), ("d", 20_000, 10 ** 9), ("e", 20_001, 4), (None, 6, 9))
            for _ in range(n)] + [("f", None)]
    groups = defaultdict(list)
    for k, v in rows:
        if v is not None:
            groups[k].append(v)
    found = studies.exact_medians(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").collect()
    assert {r.k: r["median"] for r in found} == {k: median(v) for k, v in groups.items()} and len(found) == len(groups)


def test_corrections_are_what_late_replies_change(spark, mid_dir, tmp_path):
    latest, late = {}, set()
    for r in sorted(model.read(mid_dir, "raw_messages"), key=lambda r: (r["partition"], r["offset"])):
        batch, before = model.micros(r["timestamp"]) // model.TEN_MINUTES_US, latest.get(r["partition"], -1)
        if before > batch:
            late.add((r["partition"], r["offset"]))
        latest[r["partition"]] = max(before, batch)
    rows = model.counting(mid_dir)
    right = set(model.detect(rows)[0])
    published = set(model.detect([r for r in rows if (r["partition"], r["offset"]) not in late])[0])
    want = {(*k, "missed") for k in right - published} | {(*k, "withdrawn") for k in published - right}
    found = detection.correct_late_detections(spark, mid_dir, f"{tmp_path}/corrections")
    got = [(r.address, norm(r.batch_start)[1] // model.TEN_MINUTES_US, r.transaction, r.change) for r in found.collect()]
    assert len(got) == len(want) > 0 and set(got) == want
    sent = spark.read.parquet(f"{tmp_path}/corrections/messages").select(F.get_json_object(F.col("value").cast("string"), "$.change"))
    assert sorted(r[0] for r in sent.collect()) == sorted(w[3] for w in want)


def test_each_list_is_told_once(spark, small_dir):
    found = [tuple(r) for r in notices.notify_watchlists(spark, small_dir).collect()]
    assert sorted(map(repr, (r[:3] for r in found))) == sorted(map(repr, duck(small_dir).sql(notices.NOTICES_DUE_SQL).fetchall()))
    assert all((json.loads(v)["address"], json.loads(v)["transaction"]) == (a, t) for _, a, t, v in found)


def test_mentions_count_whole_words_anywhere(spark, tmp_path):
    at = dt.datetime(2026, 3, 2)
    # Made-up texts: a broken reply, a longer word, another case, an escape.
    texts = ['{"error": "no answer from https://x/Ab1"', "Ab12", "ab1", "\\u0041b1", None, "Ab1,Ab1"]
    write = lambda df, name: df.write.parquet(f"{tmp_path}/{name}.parquet")
    write(spark.createDataFrame([(" Ab1 ",), ("Ab1",), ("",), ("x y",)], "address string"), "watchlist")
    topic = [(None, t and t.encode(), "raw", 0, n, at) for n, t in enumerate(texts)]
    write(spark.createDataFrame(topic, TOPIC_SCHEMA), "raw_messages")
    write(spark.createDataFrame([], TOPIC_SCHEMA), "completed_messages")
    write(spark.createDataFrame([("raw", 0, 1, "Ab1"), ("raw", 0, 9, "-Ab1-"), ("raw", 0, 0, None)],
                                "topic string, partition int, offset long, raw string"), "index_docs")
    found = studies.gather_address_evidence(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == [("Ab1", "raw", 0, 0, True, True), ("Ab1", "raw", 0, 1, True, True),
                                         ("Ab1", "raw", 0, 5, True, False), ("Ab1", "raw", 0, 9, False, True)]
    assert read_table(spark, str(tmp_path), "raw_messages").count() == 6


def test_empty_tables(spark, small_dir, tmp_path):
    for name in ("raw_messages", "completed_messages", "index_docs", "watchlist"):
        read_table(spark, small_dir, name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (studies.value_deposits_in_btc, studies.gather_address_evidence, detection.correct_late_detections,
                notices.notify_watchlists):
        assert job(spark, str(tmp_path)).count() == 0
    assert {tuple(r)[1:] for r in studies.poll_interval_study(spark, str(tmp_path)).collect()} == {(0, 0, 0, None)}
