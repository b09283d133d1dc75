"""Graph jobs against brute-force computations, approximate jobs against exact counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from depwatch.plans import sketches
from tests import model as M


@pytest.fixture(scope="module")
def complete_rows(mid_dir):
    return M.counting(mid_dir)


def test_approx_distinct_within_bound(spark, mid_dir):
    exact = defaultdict(set)
    for r in M.counting(mid_dir, unique=False):
        tx = r["obj"].get("transaction")
        day = r["timestamp"].date()
        exact.setdefault(day, set())
        if tx is not None:
            exact[day].add(tx)
    got = {r.day: r.estimate for r in sketches.approx_daily_distinct_transactions(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for day, ids in exact.items():
        assert abs(got[day] - len(ids)) <= 0.05 * len(ids)


def test_heavy_hitters(spark, mid_dir):
    rows = M.read(mid_dir, "raw_messages")
    counts = Counter(r["key"].decode("utf-8", "replace") for r in rows if r["key"] is not None)
    total = len(rows)
    got = {r.key_address: r.estimate for r in sketches.approx_top_polled_addresses(spark, mid_dir).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[k] >= 0.009 * total and abs(v - counts[k]) <= 0.001 * total for k, v in got.items())


def test_quantiles_within_rank_bound(spark, mid_dir, complete_rows):
    first = {}
    for r in complete_rows:
        key = (r["obj"].get("address"), r["obj"].get("transaction"))
        if key[1] is None:
            continue
        order = (r["timestamp"], r["partition"], r["offset"])
        if key not in first or order < first[key][0]:
            first[key] = (order, r["obj"])
    values = defaultdict(list)
    for _, obj in first.values():
        if obj.get("incomingCoin") is not None:
            values[obj.get("incomingType")].append(float(obj["incomingCoin"]))
    got = {r.incoming_type: r for r in sketches.approx_amount_quantiles(spark, mid_dir).collect()}
    assert set(got) == set(values)
    for kind, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[kind].n == n
        for q, est in ((0.5, got[kind].q50), (0.9, got[kind].q90), (0.99, got[kind].q99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_long_chains_get_one_label(spark):
    from depwatch.operators.graphs import connected_components
    chains = [(f"{c}{k:04d}", f"{c}{k + 1:04d}") for c in "ab" for k in range(350)] + [("z", "z"), (None, "a0000")]
    found = connected_components(spark.createDataFrame(chains, "a string, b string")).collect()
    assert {r.node: r.component for r in found} == {f"{c}{k:04d}": f"{c}0000" for c in "ab" for k in range(351)}


def test_components_are_joined_without_broadcasts(spark):
    from depwatch.operators.graphs import bipartite_components

    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y")], "left string, right string")
    for labels in bipartite_components(edges, edges.select("left"), edges.select("right")):
        assert {r.label for r in labels.collect()} == {"a", "c"}  # afterwards the plan shows the joins as they were run
        assert "BroadcastHashJoin" not in labels._jdf.queryExecution().executedPlan().toString()
