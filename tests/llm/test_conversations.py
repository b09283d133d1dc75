"""Conversation repair against all repairs of a plain forward search; the chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from depwatch.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns):
    """(cost, initials of the edits, repaired lines): the cheapest for each last role, turn by turn."""
    def with_inserts(best):
        for _ in range(3):
            for last, (cost, edits, lines) in list(best.items()):
                for role in FOLLOWS[last].replace("s", ""):
                    better(best, role, (cost + 5, edits + "I", [*lines, {"u": "user:", "a": "assistant:"}[role]]))
        return best

    def better(best, last, found):
        if last not in best or found[:2] < best[last][:2]:
            best[last] = found

    best, seen = {"": (0, "", [])}, set()
    for role, text in turns:
        said = (text or "").rstrip(" \t\n\x0b\x0c\r")
        must_go = not said or (role, text) in seen
        seen.add((role, text))
        broken, then = 5 * (said[-1:] not in (".", "!", "?")), {}
        for last, (cost, edits, lines) in with_inserts(best).items():
            better(then, last, (cost + 2, edits + "D", lines))
            for new in "" if must_go else FOLLOWS[last]:
                if (role or "")[:1] == new:
                    better(then, new, (cost + broken, edits + "K", [*lines, f"{role}:{text}"]))
                elif new != "s":
                    better(then, new, (cost + 1 + broken, edits + "R", [*lines, {"u": "user:", "a": "assistant:"}[new] + text]))
        best = then
    best = with_inserts(best)
    return min(best[last] for last in ("", "a") if last in best)


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(8)
    texts = ["Yes.", "No!", "Why?", "well", "", " \n", None, "Ünder way. ", "cut of"]
    rows = []
    for conversation in [None, *range(60)]:
        for turn in range(300 if conversation == 7 else rng.randint(1, 14)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(texts) if rng.random() < .4 else f"Turn {turn}."
            rows += [(conversation, rng.choice([turn, turn, turn, None]), role, text, "taken name")] * rng.choice([1, 1, 1, 2])
    edits = C.repair(spark.createDataFrame(rows, SCHEMA).repartition(4)).cache()
    nulls_first = lambda value: (value is not None, value if value is not None else 0)
    by_turn = lambda r: (nulls_first(r[0]), nulls_first(r[1]), r[2] is not None, r[2] or "", r[3] is not None, (r[3] or "").encode())
    audits = {r.conv_id: r for r in C.audits(edits).collect()}
    lines = {}
    for r in edits.where("edit <> 'Delete'").orderBy("conv_id", "place").collect():
        lines.setdefault(r.conv_id, []).append(f"{r.new_role}:{r.text}")
    for conversation, turns in groupby(sorted(rows, key=by_turn), key=lambda r: r[0]):
        cost, initials, repaired = plain_repair([r[2:4] for r in turns])
        found = audits[conversation]
        assert (found.cost, found.audit, lines.get(conversation, [])) == (cost, initials, repaired)
        assert found.repaired_sha256 == hashlib.sha256("\n".join(repaired).encode()).hexdigest()


def test_faults_are_counted_once(spark):
    rows = [(1, 0, "user", "Hi."), (1, 2, "user", "Hi."), (1, 2, "assistant", "and"), (1, 5, "assistant", "\t"), (1, None, "user", "So")]
    got = C.audits(C.repair(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))).first()
    # Turns 1, 3 and 4 are missing.  In order: user, user, assistant, user (said before), assistant (blank).
    assert (got.gaps, got.blank, got.duplicate, got.truncated, got.illegal) == (3, 1, 1, 2, 1)


def test_checkpoints_lie_further_and_further_apart():
    turns = ({"conv_id": 1, "turn": -k, "role": "user", "text": "x.", "seen": False} for k in range(5000))
    kept = [t["left"] for t in C.costs_at_checkpoints(turns) if t["costs"]]
    assert len(kept) <= 101 and max(b - a for a, b in zip(kept, kept[1:])) <= 101


def test_no_turns(spark):
    assert C.audits(C.repair(spark.createDataFrame([], SCHEMA))).select(F.count("*")).first()[0] == 0
