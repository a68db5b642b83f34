"""Repairs the order of speakers in conversations by the cheapest edits.

A conversation should run user, assistant, user, assistant, ..., with at most one system turn
before them.  Turns can be kept (K), given another role (R) or deleted (D), and empty turns can be
inserted (I).  The cheapest edits are a shortest path through a graph of (turns read, last role).
The weight of a path is one integer: its high digits are the cost, its low digits the letters of its edits,
first letter highest, with zeros after the last.  The smallest integer is therefore the cheapest path and,
of equally cheap ones, the one whose letters come first in the alphabet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxtrend.llm.common import text_or_empty

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3  # costs; the last is added for a truncated turn that stays

LETTERS = " DIKR"  # by digit; 0 is the padding
DIGIT_BITS = 3

# States are the last role so far; a user is next after all but a user.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}

# From any state, edits worth at most this much lead to where another state would go on.
CATCH_UP = DELETE + INSERT

# Turns whose letters share one integer; longer conversations take several.
BLOCK_TURNS = 500

BLANKS = " \t\n\v\f\r"
OUTPUT = "place long, turn long, fault string, illegal boolean, edit string, cost int, role string, text string"
BATCH_ROWS, BATCH_CHARS = 5000, 4_000_000


def kept_state(state: int, role: str) -> int | None:
    """The state after a turn that keeps its role, or None if the role can't follow."""
    if state == START and role[:1] == "s":
        return SYSTEM
    return NEXT[state] if role[:1] == ROLES[NEXT[state]][0] else None


def cheapest_paths(turns: list[dict], before: list[tuple[int, int]]) -> dict[int, tuple[int, int, str]]:
    """Per state reached after ``turns``: cost, which of ``before`` the path comes from, letters of its edits.

    ``before`` lists (state, cost) in the alphabetical order of the paths that lead there.
    """
    width = 2 * len(turns)  # a path inserts at most one turn before each
    letters_at = DIGIT_BITS * width
    cost_at = letters_at + DIGIT_BITS

    def extended(path: tuple[int, int], cost: int, letter: str) -> tuple[int, int]:
        weight, length = path
        return weight + (cost << cost_at) + (LETTERS.index(letter) << DIGIT_BITS * (width - 1 - length)), length + 1

    paths = {state: ((cost << cost_at) + (origin << letters_at), 0) for origin, (state, cost) in enumerate(before)}
    for turn in turns:
        starts = [*paths.items(), *((NEXT[s], extended(p, INSERT, "I")) for s, p in paths.items())]
        stays, found = CUT_OFF * (turn["fault"] == "truncated"), []
        for state, path in starts:
            found.append((state, extended(path, DELETE, "D")))
            if turn["fault"] not in ("blank", "duplicate"):
                found.append((NEXT[state], extended(path, REROLE + stays, "R")))
                if (kept := kept_state(state, turn["role"])) is not None:
                    found.append((kept, extended(path, stays, "K")))
        paths = {}
        for state, path in found:
            paths[state] = min(path, paths.get(state, path))
    return {state: (weight >> cost_at, weight >> letters_at & 7,
                    "".join(LETTERS[weight >> DIGIT_BITS * (width - 1 - i) & 7] for i in range(length)))
            for state, (weight, length) in paths.items()}


def edited(turns: list[dict], letters: str, state: int, place: int) -> Iterator[dict]:
    """One row per edit, from ``state`` and ``place`` on."""
    turns = iter(turns)
    for place, letter in enumerate(letters, place):
        turn = {"fault": None, "role": "", "text": ""} if letter == "I" else next(turns)
        cost = {"D": DELETE, "I": INSERT, "R": REROLE, "K": 0}[letter]
        if letter == "D":
            turn = turn | {"role": None, "text": None}
        else:
            cost += CUT_OFF * (turn["fault"] == "truncated")
            if letter == "K":
                state = kept_state(state, turn["role"])
            else:
                state = NEXT[state]
                turn = turn | {"role": ROLES[state]}
        yield turn | {"place": place, "edit": letter, "cost": cost, "state": state}


def repaired(turns: Iterable[dict]) -> Iterator[dict]:
    """The edits of one conversation, in order.

    Turns are held back only while it is open which path through them will be the cheapest.
    """
    turns, held = iter(turns), []
    paths = {START: (0, "")}  # cost and letters of the turns held, by state
    state = place = 0
    while block := list(islice(turns, BLOCK_TURNS)):
        before = sorted(paths.items(), key=lambda x: x[1][1])
        found = cheapest_paths(block, [(s, cost) for s, (cost, _) in before])
        least = min(cost for cost, _, _ in found.values())
        found = {s: p for s, p in found.items() if p[0] <= least + CATCH_UP}
        if len(origins := {origin for _, origin, _ in found.values()}) == 1:  # all go on from the same path
            for row in edited(held, before[origins.pop()][1][1], state, place):
                yield row
                state, place = row["state"], row["place"] + 1
            held, paths = block, {s: (cost - least, letters) for s, (cost, _, letters) in found.items()}
        else:
            held, paths = held + block, {s: (cost - least, before[o][1][1] + letters) for s, (cost, o, letters) in found.items()}
    ends = [paths[s] for s in (START, ASSISTANT) if s in paths]
    ends += [(paths[s][0] + INSERT, paths[s][1] + "I") for s in (USER,) if s in paths]
    yield from edited(held, min(ends)[1], state, place)


def with_faults(turns: Iterable[dict]) -> Iterator[dict]:
    """Adds each turn's first fault, and whether its role can't follow the one before."""
    before = None
    for turn in turns:
        said = turn["text"].strip(BLANKS)
        turn["fault"] = "blank" if not said else "duplicate" if turn["repeated"] else "truncated" if said[-1] not in ".!?" else None
        turn["illegal"] = before is not None and before + turn["role"][:1] not in ("su", "ua", "au")
        before = turn["role"][:1]
        yield turn


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that give each conversation a legal order: one row per edit.

    conv_id and ``place`` (from 0) order the edits; ``edit`` is K, R, D or I.  ``role`` and ``text`` are
    those of the repaired turn, NULL if deleted.  ``turn``, ``fault`` and ``illegal`` describe the turn
    found: blank, duplicate (role and text came before) or truncated (no sentence end), and
    whether its role can't follow the one before.  Blank and duplicate turns are always deleted.

    Turns go by ``turn``, NULL first, then by role and text.  NULL roles and texts count as
    empty; rows without conv_id are one conversation.  Other columns aren't read.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), text_or_empty("role").alias("role"), text_or_empty().alias("text"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    key = turns.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {key}, {OUTPUT}"
    names = [part.split()[0] for part in schema.split(", ")]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, rows, chars = None, [], 0

        def batch():
            kinds = [kind, pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.int32(), pa.string(), pa.string()]
            return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds))))

        def read():
            nonlocal kind
            for b in batches:
                kind = b.column(0).type
                yield from b.to_pylist()

        for conversation, own in groupby(read(), lambda turn: turn["conv_id"]):
            for edit in repaired(with_faults(own)):
                rows.append(edit | {"conv_id": conversation})
                chars += len(edit["text"] or "")
                if len(rows) >= BATCH_ROWS or chars >= BATCH_CHARS:
                    yield batch()
                    rows, chars = [], 0
        if rows:
            yield batch()

    return (rows.withColumn("repeated", again).repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text", "repeated").mapInArrow(repair, schema))
