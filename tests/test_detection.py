"""Detection jobs compared with the plain-Python detector on stored tables."""

from __future__ import annotations

import pytest

from depwatch.plans import detection as P
from tests import model as M


def _batch(ts) -> int:
    return M.micros(ts) // M.TEN_MINUTES_US


@pytest.mark.parametrize("which", ["small_dir", "mid_dir"])
def test_detect_new_transactions_matches_model(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {
        (r.address, _batch(r.batch_start), r.transaction): (r.incoming_coin, r.incoming_type, r.outgoing_coin, r.withdraw)
        for r in P.detect_new_transactions(spark, tables).collect()
    }
    emitted, _ = M.detect(M.counting(tables))
    want = {
        k: (v["obj"].get("incomingCoin"), v["obj"].get("incomingType"),
            v["obj"].get("outgoingCoin") if not isinstance(v["obj"].get("outgoingCoin"), (int, float))
            else repr(v["obj"].get("outgoingCoin")), v["obj"].get("withdraw"))
        for k, v in emitted.items()
    }
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == pytest.approx(want[k][0]) if want[k][0] is not None else got[k][0] is None
        assert got[k][1] == want[k][1] and got[k][3] == want[k][3]


@pytest.mark.parametrize("expiry,job", [("idle", P.detect_with_idle_expiry),
                                        ("cancel_on_repeat", P.detect_with_repeat_cancel)])
def test_detect_with_expiry_matches_model(spark, mid_dir, expiry, job):
    got = {(r.address, _batch(r.batch_start), r.transaction) for r in job(spark, mid_dir).collect()}
    emitted, _ = M.detect(M.counting(mid_dir), expiry=expiry)
    assert got == set(emitted)


def test_final_detector_state_matches_model(spark, mid_dir):
    got = {r.address: (r.latest_ids, _batch(r.last_emit), r.emissions)
           for r in P.final_detector_state(spark, mid_dir).collect()}
    _, state = M.detect(M.counting(mid_dir))
    want = {a: (sorted(ids, key=lambda x: (x is not None, x or "")), le, n)
            for a, (ids, le, n, _) in state.items() if n > 0}
    assert got == want


def test_resume_detection_matches_model(spark, mid_dir):
    initial = {}
    for r in M.read(mid_dir, "saved_state"):
        deadline = None if r["expires_at"] is None else -(-M.micros(r["expires_at"]) // M.TEN_MINUTES_US)
        initial[r["address"]] = (set(r["latest_ids"]), deadline)
    got = {(r.address, _batch(r.batch_start), r.transaction) for r in P.resume_detection(spark, mid_dir).collect()}
    emitted, _ = M.detect(M.counting(mid_dir), expiry="idle", initial=initial)
    assert got == set(emitted)


def test_long_topics_are_folded_by_ranges(spark, small_dir):
    for expiry in ("none", "idle", "cancel_on_repeat"):
        whole = P._new_transactions(spark, small_dir, expiry)
        ranges = P._new_transactions(spark, small_dir, expiry, range_days=2).select(whole.columns)
        assert whole.count() > 0 and whole.exceptAll(ranges).isEmpty() and ranges.exceptAll(whole).isEmpty()
