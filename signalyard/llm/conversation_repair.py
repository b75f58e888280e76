"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn and then user and assistant turns in
alternation, ending with the assistant.  Blank turns and repeats must go; other turns can stay, get
another role, or go, and turns without a text can be put in.  The cheapest edits are found by
iterative-deepening A*: a depth-first search that tries edits in the order of their letters and
gives up where the cost so far and the least that the other turns will cost pass a bound.  The bound
rises until a path is accepted; so that path is the cheapest, and of several such the first in order.
Positions that failed are remembered with what was left to spend, and not searched again for less.

One task holds one conversation at a time.  Conversations are dealt to tasks by their id and read in
order, so a task's memory grows with its longest conversation and not with their number.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

DELETE, INSERT, KEEP, REROLE = "DIKR"  # tried in this order
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

_LAST_CHARACTER = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")

#: Where a conversation stands, by the initial of its last role ("" at the start), and which may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

RESULT = (
    "turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role:string,text:string>>"
)


@dataclass(frozen=True)
class Turn:
    """What the search has to know of a turn."""

    initial: str
    must_go: bool = False
    truncated: bool = False

    @property
    def least(self) -> int:
        """What the turn costs at best, whatever stands around it."""
        if self.must_go:
            return DELETE_COST
        return self.truncated * TRUNCATED_COST + (0 if self.initial in FOLLOWS and self.initial else REROLE_COST)


def least_costs(turns: list[Turn]) -> list[int]:
    """For every turn, a bound below what it and all later ones cost.

    Each turn costs its own least.  Two turns in a row that can't stand side by side cost an edit more;
    such pairs count where they don't overlap.
    """
    rest, pairs, ahead = [0] * (len(turns) + 1), [0] * (len(turns) + 1), len(turns)
    for i in range(len(turns) - 1, -1, -1):
        turn = turns[i]
        rest[i] = rest[i + 1] + turn.least
        pairs[i] = pairs[i + 1]
        if turn.must_go:
            continue
        if turn.initial not in ("s", "u", "a"):  # what becomes of it may settle both sides
            ahead = len(turns)
            continue
        # ``ahead`` is the next turn that doesn't have to go
        if ahead < len(turns) and turns[ahead].initial not in FOLLOWS[turn.initial]:
            pairs[i] = max(pairs[i], pairs[ahead + 1] + min(INSERT_COST, REROLE_COST, DELETE_COST - TRUNCATED_COST))
        ahead = i
    return [a + b for a, b in zip(rest, pairs)]


def _edits(turns: list[Turn], at: int, last: str, left: int) -> Iterator[tuple[str, int, str, int]]:
    """(edit, next turn, last role's initial, what is left to spend), in the order of the edits' letters."""
    turn = turns[at] if at < len(turns) else None
    other = "a" if last == "u" else "u"  # the only role that an edit can give here
    if turn:
        yield DELETE, at + 1, last, left - DELETE_COST
    yield INSERT, at, other, left - INSERT_COST
    if turn and not turn.must_go:
        left -= turn.truncated * TRUNCATED_COST
        if turn.initial and turn.initial in FOLLOWS[last]:
            yield KEEP, at + 1, turn.initial, left
        yield REROLE, at + 1, other, left - REROLE_COST


def cheapest_edits(turns: list[Turn]) -> tuple[int, str]:
    """The least cost, and the edits' letters in order: of equally cheap ones the first by ASCII."""
    least = least_costs(turns)  # deleting every turn is always a way, so some bound is enough
    failed: dict[tuple[int, str], int] = {}  # the most that was left to spend in vain
    for bound in itertools.count(least[0]):
        path, steps, places = [], [iter([("", 0, "", bound)])], []
        while steps:
            step = next(steps[-1], None)
            if step is None:
                steps.pop()
                if places:
                    at, last, left = places.pop()
                    failed[at, last] = left
                    path.pop()
                continue
            edit, at, last, left = step
            if left < least[at] or failed.get((at, last), -1) >= left:
                continue
            path.append(edit)
            if at == len(turns) and last in ENDS:
                return bound - left, "".join(path)
            places.append((at, last, left))
            steps.append(_edits(turns, at, last, left))


def repair(turns: list[tuple[int | None, str, str]]) -> dict:
    """One conversation, its (turn, role, text) in order: what was wrong, the edits, and the sound form."""
    seen, found, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        end = _LAST_CHARACTER.search(text)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[0] not in ".!?" else None
        seen.add((role, text))
        found.append(Turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        if fault:
            faults[fault] += 1
    numbers = {n for n, _, _ in turns if n is not None}
    cost, audit = cheapest_edits(found)
    repaired, at, last = [], 0, ""
    for edit in audit:
        if edit != DELETE:
            kept = edit == KEEP
            last = found[at].initial if kept else "a" if last == "u" else "u"
            repaired.append({"role": turns[at][1] if kept else ROLES[last], "text": "" if edit == INSERT else turns[at][2]})
        at += edit != INSERT
    return {
        "turns": len(turns),
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **faults,
        "illegal": sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in itertools.pairwise(found)),
        "cost": cost,
        "audit": audit,
        "repaired": repaired,
    }


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row for every conversation of ``turns`` (id, turn, role, text): its faults and its cheapest repair.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault; ``illegal`` counts neighbours whose roles can't follow one another; ``audit``
    has the edits' initials (Delete, Insert, Keep, Rerole) in order; ``repaired`` is the sound form.

    Turns are taken by number, those without one first, and by role and text within one number.  A
    null role is one that can't stay, a null text is blank, and turns with a null id are one
    conversation.  Other columns are ignored; an empty table gives no rows.
    """
    key = turns.schema[id_col].dataType
    schema = StructType([StructField(id_col, key), *StructType.fromDDL(RESULT).fields])
    arrow = to_arrow_schema(schema)

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        groups = ({id_col: conv} | repair([r[1:] for r in rows]) for conv, rows in itertools.groupby(rows, key=lambda r: r[0]))
        for some in itertools.batched(groups, 500):
            yield pa.RecordBatch.from_pylist(list(some), schema=arrow)

    text = F.coalesce("text", F.lit(""))
    needed = turns.select(F.col(id_col).alias("id"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))
    return needed.repartition("id").sortWithinPartitions("id", "turn", "role", "text").mapInArrow(repaired, schema)
