"""Repairing the turn order of conversations with the cheapest edits.

Chat models learn from conversations in which user and assistant take turns,
perhaps after a system message.  Blank and repeated turns, lost turns and wrong
roles break that order.  A dynamic program over each conversation finds the
cheapest way to keep, rerole, delete and insert turns so that it holds again.

Costs to the end of a conversation are computed backwards, but edits are chosen
forwards, as ties go to the edits whose initials sort first.  Keeping all costs
would take memory in proportion to the conversation.  So the backward pass
stores the cost vector only at checkpoints, which lie further and further apart:
a conversation of n turns has about sqrt(2 n) of them, with no more than that
many turns between two.  The forward pass reads the turns up to the next
checkpoint, computes their costs again, and walks on.

Both passes stream over sorted rows, so a task holds a few turns at a time
however long a conversation is.  One shuffle serves both.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, count, groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: What each edit costs, by its initial, in the order in which ties are decided.
COSTS = {"Delete": 2, "Insert": 5, "Keep": 0, "Rerole": 1}
#: Added for a turn that breaks off and isn't deleted.
TRUNCATED_COST = 5
NEVER = 1 << 60

#: A repaired conversation is empty or has user and assistant in turn, perhaps after one system message.
#: States: nothing yet, after system, after user, after assistant.  The role that leads on from each:
NEXT_STATE = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
MAY_END = (0, NEVER, NEVER, 0)
ROLES = {"u": "user", "a": "assistant"}
BLANKS = " \t\n\x0b\x0c\r"


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs of each state when turns can also be inserted before the next one."""
    user, assistant = (min(costs[k], COSTS["Insert"] + costs[5 - k]) for k in (2, 3))
    return (min(costs[0], COSTS["Insert"] + user), min(costs[1], COSTS["Insert"] + user), user, assistant)


def turn_edits(state: int, initial: str, fault: str | None) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of everything that can be done with a turn in a state, but inserts before it."""
    yield "Delete", COSTS["Delete"], state
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        if initial in NEXT_STATE[state]:
            yield "Keep", COSTS["Keep"] + extra, NEXT_STATE[state][initial]
        for role in ROLES:
            if role != initial and role in NEXT_STATE[state]:
                yield "Rerole", COSTS["Rerole"] + extra, NEXT_STATE[state][role]


def costs_before(initial: str, fault: str | None, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs to the end from before a turn, by state, given those from after it."""
    return with_inserts([min(cost + after[then] for _, cost, then in turn_edits(state, initial, fault)) for state in range(4)])


def next_edit(state: int, initial: str, fault: str | None, before: tuple[int, ...],
              after: tuple[int, ...]) -> tuple[str, int]:
    """The first step of the cheapest edits from before a turn, and the state after it; in ties, what sorts first."""
    choices = [(edit, then) for edit, cost, then in turn_edits(state, initial, fault) if cost + after[then] == before[state]]
    then = _inserted(state)
    if COSTS["Insert"] + before[then] == before[state]:
        choices.append(("Insert", then))
    return min(choices)


def _inserted(state: int) -> int:
    """The state after a user or assistant turn that is put in."""
    return next(then for role, then in NEXT_STATE[state].items() if role in ROLES)


def _role_of(state: int) -> str:
    return ROLES["u" if state == 2 else "a"]


def fault_of(text: str | None, seen: bool) -> str | None:
    """What is wrong with a turn: ``blank``, ``duplicate``, ``truncated`` or nothing."""
    text = (text or "").rstrip(BLANKS)
    return "blank" if not text else "duplicate" if seen else None if text[-1] in ".!?" else "truncated"


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _batches(rows: Iterator[dict], schema: pa.Schema, at_once: int = 1000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while part := list(islice(rows, at_once)):
        yield pa.RecordBatch.from_pylist(part, schema)


def costs_at_checkpoints(latest_first: Iterator[dict]) -> Iterator[dict]:
    """Backward pass: adds ``fault``, ``left`` (turns that follow) and, at checkpoints, ``costs`` from after the turn."""
    for _, turns in groupby(latest_first, itemgetter("conv_id")):
        costs, checkpoint, gap = with_inserts(MAY_END), 0, 1
        for left, (turn, earlier) in enumerate(pairwise(chain(turns, [None]))):
            again = earlier is not None and all(turn[c] == earlier[c] for c in ("turn", "role", "text"))
            turn["fault"], turn["left"] = fault_of(turn["text"], turn["seen"] or again), left
            turn["costs"] = list(costs) if left == checkpoint else None
            if left == checkpoint:
                checkpoint, gap = checkpoint + gap, gap + 1
            costs = costs_before((turn["role"] or "")[:1], turn["fault"], costs)
            yield turn


def cheapest_edits(earliest_first: Iterator[dict]) -> Iterator[dict]:
    """Forward pass: a row for each edit, in order."""
    for _, turns in groupby(earliest_first, itemgetter("conv_id")):
        state, block, place = 0, [], count()
        for turn in turns:
            block.append(turn)
            if turn["costs"] is None:
                continue
            costs = [tuple(turn["costs"])]
            for held in reversed(block):
                costs.append(costs_before((held["role"] or "")[:1], held["fault"], costs[-1]))
            for held in block:
                before = costs.pop()
                edit = "Insert"
                while edit == "Insert":
                    edit, state = next_edit(state, (held["role"] or "")[:1], held["fault"], before, costs[-1])
                    if edit == "Insert":
                        yield _inserted_turn(held, next(place), state)
                role = {"Keep": held["role"], "Rerole": _role_of(state)}.get(edit)
                yield held | {"place": next(place), "edit": edit, "new_role": role}
            last, block = block[-1], []
        while MAY_END[state]:
            state = _inserted(state)
            yield _inserted_turn(last, next(place), state)


def _inserted_turn(beside: dict, place: int, state: int) -> dict:
    return {"conv_id": beside["conv_id"], "place": place, "text": "", "edit": "Insert", "new_role": _role_of(state)}


def repair(turns: DataFrame) -> DataFrame:
    """One row per edit: conv_id, place, turn, role, text, fault, edit and new_role.

    ``turns`` has conv_id, turn, role and text.  Turns are taken by ``turn``, nulls
    first, equal ones by role and text.  ``fault`` is the first that holds of ``blank``
    (white space only, or null), ``duplicate`` (role and text came earlier) and
    ``truncated`` (the text doesn't end in a full stop, exclamation or question mark).
    Blank and repeated turns are deleted; all other edits are the cheapest ones.  The repaired conversation is every row but the deleted
    ones, by ``place``, with ``new_role`` and ``text``; an inserted turn has no text yet.

    Rows with a null conv_id form one conversation; a null role counts as a wrong
    one.  A partition has whole conversations, in order.  An empty table gives an
    empty result.
    """
    said = F.md5(F.to_json(F.struct("role", "text")))
    rows = turns.select("conv_id", "turn", "role", "text", said.alias("said"))
    repeated = (rows.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("times"))
                .where(F.col("times") > 1).select(F.col("conv_id").alias("in_conv"), F.col("said").alias("was_said"), "first"))
    marked = (rows.join(repeated, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("was_said")), "left")
              .select("conv_id", "turn", "role", "text",
                      (F.col("first").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first.turn"))).alias("seen")))

    kinds = dict(turns.dtypes)
    read = f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, fault string"
    with_costs, edits = f"{read}, left bigint, costs array<bigint>", f"{read}, place bigint, edit string, new_role string"
    forms = [to_arrow_schema(StructType.fromDDL(x)) for x in (with_costs, edits)]
    latest_first = [F.col("conv_id"), *(F.col(c).desc_nulls_last() for c in ("turn", "role", "text"))]
    return (marked.repartition("conv_id").sortWithinPartitions(*latest_first)
            .mapInArrow(lambda batches: _batches(costs_at_checkpoints(_rows(batches)), forms[0]), with_costs)
            .sortWithinPartitions("conv_id", F.desc("left"))
            .mapInArrow(lambda batches: _batches(cheapest_edits(_rows(batches)), forms[1]), edits)
            .select("conv_id", "place", "turn", "role", "text", "fault", "edit", "new_role"))


def audits(edits: DataFrame) -> DataFrame:
    """One row per repaired conversation with counts of its faults, the cost and a digest.

    Takes the result of ``repair`` as it is.  ``gaps`` counts missing turn numbers and
    ``illegal`` neighbouring turns whose roles don't follow each other, both before the
    repair; ``audit`` has the initials of all edits in order, and ``repaired_sha256`` is
    the hash of the repaired ``role:text`` lines.
    """
    form = ("conv_id {}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
            "audit string, repaired_sha256 string").format(dict(edits.dtypes)["conv_id"])
    schema = to_arrow_schema(StructType.fromDDL(form))
    return edits.mapInArrow(lambda batches: _batches(_audited(_rows(batches)), schema), form)


def _audited(edits: Iterator[dict]) -> Iterator[dict]:
    for conversation, rows in groupby(edits, itemgetter("conv_id")):
        found, audit, digest, numbers, roles = Counter(), [], hashlib.sha256(), [], None
        for row in rows:
            edit, fault = row["edit"], row["fault"]
            audit.append(edit[0])
            found["cost"] += COSTS[edit] + TRUNCATED_COST * (fault == "truncated" and edit != "Delete")
            if edit != "Delete":
                digest.update(f"{chr(10) * (found['kept'] > 0)}{row['new_role']}:{row['text']}".encode())
                found["kept"] += 1
            if edit != "Insert":
                initial = (row["role"] or "")[:1]
                found["illegal"] += roles is not None and roles + initial not in ("su", "ua", "au")
                roles = initial
                found[fault] += 1
                if row["turn"] is not None and row["turn"] not in numbers[-1:]:
                    numbers = [*numbers[:1], row["turn"]]
                    found["turns"] += 1
        gaps = numbers[-1] - numbers[0] + 1 - found["turns"] if numbers else 0
        yield {"conv_id": conversation, "gaps": gaps, "audit": "".join(audit), "repaired_sha256": digest.hexdigest(),
               **{name: found[name] for name in ("blank", "duplicate", "truncated", "illegal", "cost")}}
