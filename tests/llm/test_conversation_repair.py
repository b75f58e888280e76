"""Conversation repair against a search through every possible edit.  All turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from signalyard.llm.conversation_repair import Turn, cheapest_edits, least_costs, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?\Z")


def by_trying_all(turns: list[Turn]) -> tuple[int, str]:
    """The cheapest and then first edits among all that stay within a rising limit."""

    def ways(at: int, roles: str, cost: int, edits: str, limit: int):
        if cost > limit:
            return
        if at == len(turns) and SOUND.match(roles):
            yield cost, edits
        for role in "ua":
            yield from ways(at, roles + role, cost + 2, edits + "I", limit)
        if at < len(turns):
            turn = turns[at]
            yield from ways(at + 1, roles, cost + 3, edits + "D", limit)
            if not turn.must_go:
                cost += turn.truncated
                yield from ways(at + 1, roles + (turn.initial or "?"), cost, edits + "K", limit)
                for role in "ua":
                    yield from ways(at + 1, roles + role, cost + 2, edits + "R", limit)

    return next(min(found) for limit in itertools.count() if (found := [*ways(0, "", 0, "", limit)]))


def test_edits_are_the_cheapest_and_first():
    for seed in range(300):
        some = random.Random(seed)
        turns = [Turn(some.choice(["s", "u", "u", "a", "a", "t", ""]), some.random() < 0.2, some.random() < 0.3) for _ in range(seed % 5)]
        cost, edits = by_trying_all(turns)
        assert cheapest_edits(turns) == (cost, edits)
        assert least_costs(turns)[0] <= cost


def test_long_conversation():
    turns = [Turn("ua"[i % 2]) for i in range(20_000) if i % 7]
    cost, edits = cheapest_edits(turns)
    assert cost > 0 and len(edits) >= len(turns)


def test_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."), (1, 5, "user", "So"),
        (2, None, "user", None), (None, 0, None, "Hello."), (None, 1, "assistant", "Yes."), (3, 0, "user", " \t"),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'x' AS audit", "1 AS id")
    found = {r.conv_id: r for r in repair_conversations(df).collect()}
    first = found[1]
    assert (first.turns, first.gaps, first.blank, first.duplicate, first.truncated, first.illegal) == (5, 2, 0, 1, 1, 1)
    assert (first.cost, first.audit) == (6, "KKDKD")
    assert [tuple(t) for t in first.repaired] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because.")]
    assert (found[2].audit, found[2].gaps, found[2].blank, found[2].repaired) == ("D", 0, 1, [])
    assert (found[None].audit, [tuple(t) for t in found[None].repaired]) == ("RK", [("user", "Hello."), ("assistant", "Yes.")])
    assert found[3].audit == "D"
    assert repair_conversations(df.where("false")).count() == 0
