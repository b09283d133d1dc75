"""Detector behaviour on built batch sequences: replacement, repeats, expiry and null ids."""

from __future__ import annotations

import datetime as dt

import pytest

from depwatch.operators import detect as D

T0 = dt.datetime(2026, 3, 2, 0, 0)
A, B, C = "tx-1", "tx-12", "tx-13"


def _rows(spark, batches, address="addr-1"):
    """``batches`` is a list of (minute, [ids]); one row per id, in order."""
    rows, offset = [], 0
    for minute, ids in batches:
        start = T0 + dt.timedelta(minutes=minute)
        for tx in ids:
            rows.append((address, tx, start, start + dt.timedelta(seconds=offset), 0, offset, 1.0))
            offset += 1
    schema = "address string, transaction string, batch_start timestamp, timestamp timestamp, " \
             "partition int, offset long, incomingCoin double"
    return spark.createDataFrame(rows, schema)


def _emitted(spark, batches, expiry="none", address="addr-1"):
    folded = D.detect(_rows(spark, batches, address), ("incomingCoin",), expiry=expiry)
    out = {}
    for r in D.emitted_rows(folded).collect():
        minute = int((r.batch_start - T0).total_seconds() // 60)
        out.setdefault(minute, set()).add(r.transaction)
    return [out.get(m, set()) for m, _ in batches]


@pytest.mark.parametrize("batches,want", [
    ([(0, [A]), (10, [A, B, B])], [{A}, {B}]),
    ([(0, [A, B]), (10, [B]), (20, [C])], [{A, B}, set(), {C}]),
    ([(0, [A]), (10, [A]), (20, [A])], [{A}, set(), set()]),
    ([(0, [A]), (10, [B]), (20, [A])], [{A}, {B}, {A}]),
    ([(0, [A, B, A])], [{A, B}]),
    ([(0, [A]), (10, [A, B]), (20, [A, B]), (30, [A, B])], [{A}, {B}, {A}, {B}]),
    ([(0, [None]), (10, [None]), (20, [A]), (30, [None])], [{None}, set(), {A}, {None}]),
])
def test_state_is_replaced(spark, batches, want):
    assert _emitted(spark, batches) == want


@pytest.mark.parametrize("batches,idle,cancel", [
    ([(0, [A]), (80, [A])], [{A}, {A}], [{A}, {A}]),
    ([(0, [A]), (10, [A]), (80, [A])], [{A}, set(), {A}], [{A}, set(), set()]),
    ([(0, [A]), (10, [A]), (20, [A]), (30, [A]), (40, [A]), (50, [A]), (60, [A]), (70, [A])],
     [{A}] + [set()] * 7, [{A}] + [set()] * 7),
    ([(0, [A]), (60, [A])], [{A}, {A}], [{A}, {A}]),
    ([(0, [A]), (50, [A])], [{A}, set()], [{A}, set()]),
])
def test_expiry_modes(spark, batches, idle, cancel):
    assert _emitted(spark, batches, expiry="idle") == idle
    assert _emitted(spark, batches, expiry="cancel_on_repeat") == cancel


def test_remember_every_id(spark):
    rows = _rows(spark, [(0, [A]), (10, [B]), (20, [A])])
    seen = {r.transaction: r.batch_start for r in D.first_sightings(rows).collect()}
    assert seen == {A: T0, B: T0 + dt.timedelta(minutes=10)}


def test_same_id_under_two_addresses(spark):
    both = _rows(spark, [(0, [A])], "addr-1").unionByName(_rows(spark, [(0, [A])], "addr-2"))
    out = {(r.address, r.transaction) for r in D.emitted_rows(D.detect(both)).collect()}
    assert out == {("addr-1", A), ("addr-2", A)}


def test_null_address_is_one_key(spark):
    rows = _rows(spark, [(0, [A]), (10, [A])], address=None)
    out = [(r.address, r.transaction) for r in D.emitted_rows(D.detect(rows)).collect()]
    assert out == [(None, A)]


def test_resume_from_saved_state(spark):
    rows = _rows(spark, [(0, [A, B]), (10, [C])])
    saved = spark.createDataFrame(
        [("addr-1", [A, A, None], None)], "address string, latest_ids array<string>, expires_at timestamp")
    out = {r.transaction for r in D.emitted_rows(D.detect(rows, initial_state=saved, expiry="idle")).collect()}
    assert out == {B, C}
    expired = spark.createDataFrame([("addr-1", [A], T0)], "address string, latest_ids array<string>, expires_at timestamp")
    out = {r.transaction for r in D.emitted_rows(D.detect(rows, initial_state=expired, expiry="idle")).collect()}
    assert out == {A, B, C}


def test_unknown_expiry_is_rejected(spark):
    with pytest.raises(ValueError):
        D.detect(_rows(spark, [(0, [A])]), expiry="sometimes")


def test_range_by_range_replay_equals_one_fold(spark, mid_dir, tmp_path):
    from depwatch.plans.detection import batched_counting_rows
    rows = batched_counting_rows(spark, mid_dir)
    for expiry in ("none", "idle", "cancel_on_repeat"):
        whole = {(r.address, r.batch_start, r.transaction)
                 for r in D.emitted_rows(D.detect(rows, expiry=expiry)).collect()}
        ranged, state = D.detect_by_range(rows, str(tmp_path / expiry), expiry=expiry, range_minutes=6 * 60)
        assert {(r.address, r.batch_start, r.transaction) for r in ranged.collect()} == whole
        assert state.count() == rows.select("address").distinct().count()


def test_modes_folded_together_equal_modes_folded_alone(spark, tmp_path):
    rows = _rows(spark, [(0, [A, B]), (10, [None]), (20, [A]), (90, [A]), (150, [A, C]), (210, [A]), (280, [C])])
    saved = spark.createDataFrame([("addr-1", [A, A, None], None), ("quiet", [B], None)],
                                  "address string, latest_ids array<string>, expires_at timestamp")
    for initial in (None, saved):
        run = lambda expiry, name: [df.collect() for df in D.detect_by_range(
            rows, f"{tmp_path}/{name}-{initial is None}", expiry=expiry, initial_state=initial, range_minutes=60)]
        together = run(D.EXPIRY_MODES, "together")
        for expiry in D.EXPIRY_MODES:
            for alone, every in zip(run(expiry, expiry), together):
                plain = lambda found: sorted(repr({k: v for k, v in r.asDict(True).items() if k != "expiry"}) for r in found)
                assert plain(alone) == plain(r for r in every if r.expiry == expiry) != []
