"""Plain-Python models of the jobs, used as brute-force checks in tests.

They read the stored Parquet tables with pyarrow and follow the job
definitions literally, one row at a time.
"""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq

TEXT = ["status", "address", "error", "withdraw", "incomingType", "outgoingType", "transaction", "transactionURL"]
TEN_MINUTES_US = 600_000_000


def read(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def parse(value: bytes | None):
    """The status object, or None when the reply cannot be read under the schema."""
    if value is None:
        return None
    try:
        obj = json.loads(value.decode("utf-8", "replace"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    ic = obj.get("incomingCoin")
    if ic is not None and (isinstance(ic, bool) or not isinstance(ic, (int, float))):
        return None
    oc = obj.get("outgoingCoin")
    if oc is not None and (isinstance(oc, bool) or not isinstance(oc, (int, float, str))):
        return None
    for f in TEXT:
        x = obj.get(f)
        if x is not None and not isinstance(x, str):
            return None
    return obj


def micros(ts) -> int:
    return int(ts.timestamp()) * 1_000_000 + ts.microsecond


def counting(tables_dir: str, unique: bool = True, table: str = "raw_messages") -> list[dict]:
    """Counting rows: one per message position, readable, status exactly complete."""
    seen = set()
    out = []
    for r in read(tables_dir, table):
        pos = (r["topic"], r["partition"], r["offset"])
        if unique and pos in seen:
            continue
        seen.add(pos)
        obj = parse(r["value"])
        if obj is None or obj.get("status") != "complete":
            continue
        out.append({**r, "obj": obj, "batch": micros(r["timestamp"]) // TEN_MINUTES_US})
    return out


def detect(rows: list[dict], expiry: str = "none", timeout_batches: int = 6, initial=None):
    """Plain-Python detector: returns {(address, batch, id): earliest row}, final state per address."""
    per = defaultdict(lambda: defaultdict(dict))
    for r in rows:
        a, b, tx = r["obj"].get("address"), r["batch"], r["obj"].get("transaction")
        order = (r["timestamp"], r["partition"], r["offset"])
        cur = per[a][b].get(tx)
        if cur is None or order < cur[0]:
            per[a][b][tx] = (order, r)
    emitted = {}
    state = {}
    for a, batches in per.items():
        ids, deadline = set(), None
        if initial and a in initial:
            ids, deadline = set(initial[a][0]), initial[a][1]
        last_emit, emissions = None, 0
        for b in sorted(batches):
            if deadline is not None and b >= deadline:
                ids = set()
            fresh = set(batches[b]) - ids
            if fresh:
                for tx in fresh:
                    emitted[(a, b, tx)] = batches[b][tx][1]
                ids = fresh
                last_emit, emissions = b, emissions + 1
                deadline = b + timeout_batches if expiry != "none" else None
            elif expiry == "idle":
                deadline = b + timeout_batches
            elif expiry == "cancel_on_repeat":
                deadline = None
        state[a] = (ids, last_emit, emissions, max(batches))
    return emitted, state
