"""The size of the detector's state at the end of each day, against a plain simulation."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from depwatch.operators import detect as D
from depwatch.plans import detection

HOUR = dt.timedelta(hours=1)


def plain_sizes(batches, expiry):
    """{day: (addresses, ids)} from {address: {batch start: ids}}."""
    times = [t for named in batches.values() for t in named]
    sizes, day = {}, min(times).date()
    while day <= max(times).date():
        midnight = dt.datetime.combine(day + dt.timedelta(days=1), dt.time())
        held = []
        for named in batches.values():
            state, deadline = set(), None
            for start in sorted(t for t in named if t < midnight):
                state = set() if deadline is not None and start >= deadline else state
                new = named[start] - state
                state = new or state
                deadline = start + HOUR if expiry == "idle" or (expiry == "cancel_on_repeat" and new) else None
            held.append(len(state) if deadline is None or deadline > midnight else 0)
        sizes[day] = (sum(n > 0 for n in held), sum(held))
        day += dt.timedelta(days=1)
    return sizes


@pytest.fixture(scope="module")
def sizes(spark, tmp_path_factory):
    """Made-up replies: some addresses are polled often, some rarely; null addresses and ids are values too."""
    rng, folder = random.Random(6), tmp_path_factory.mktemp("tables")
    batches, rows = {}, []
    for address in [None, *"abcdefgh"]:
        start = dt.datetime(2026, 3, 2, 20, 10)
        for _ in range(60):
            start += dt.timedelta(minutes=rng.choice([10, 10, 20, 50, 60, 70, 500 if address in ("a", "b") else 30]))
            ids = {rng.choice([None, "x", "y", "z"]) for _ in range(rng.choice([1, 1, 2]))}
            batches.setdefault(address, {})[start] = ids
            for one in ids:
                fields = {"status": "complete", "address": address, "transaction": one}
                text = "{" + ",".join(f'"{k}":"{v}"' for k, v in fields.items() if v is not None) + "}"
                rows.append((None, text.encode(), "raw", 0, len(rows), start + dt.timedelta(minutes=3)))
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/raw_messages.parquet")
    found = detection.state_size_by_day(spark, str(folder))
    return batches, found.collect(), found._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("expiry", ["none", "idle", "cancel_on_repeat"])
def test_state_sizes_match_a_simulation(sizes, expiry):
    batches, rows, _ = sizes
    assert {r.day: (r.addresses, r.ids) for r in rows if r.expiry == expiry} == plain_sizes(batches, expiry)


def test_expiry_modes_share_one_scan_of_the_batches(sizes):
    final_plan = sizes[2].split("Initial Plan")[0]
    assert final_plan.count("ReusedExchange") == len(D.EXPIRY_MODES) - 1
    assert final_plan.count("FileScan parquet") == 2  # the batches, and the detections of all modes


def test_no_counting_rows_give_no_days(spark, tmp_path):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    broken = [(None, b"{", "raw", 0, 0, dt.datetime(2026, 3, 2))]
    for name, rows in (("empty", []), ("broken", broken)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/raw_messages.parquet")
        assert detection.state_size_by_day(spark, f"{tmp_path}/{name}").collect() == []


def test_states_share_one_shuffle_by_address(spark):
    batches = spark.createDataFrame([], "address string, batch_start timestamp, ids long").repartition("address")
    for expiry in D.EXPIRY_MODES:
        plan = D.state_lifetimes(batches, expiry)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") <= 1
