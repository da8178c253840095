"""Conversation repair against an exhaustive search. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from tarmac.llm import conversations

WHITE = " \t\n\x0b\f\r"
TEXTS = ["Yes.", "No!", "Why?", "and then", "ok", "", " \n", "Yes. ", None]
SCHEMA = "conv_id long, turn long, role string, text string, part int, script string"


def cheapest_repair(turns: list[tuple[str, str]]) -> dict:
    """All states after each turn, each with the best (cost, audit, repaired lines) that leads there."""
    seen, faults = set(), []
    for turn in turns:
        solid = turn[1].rstrip(WHITE)
        faults.append("blank" if not solid else "duplicate" if turn in seen else "" if solid[-1] in ".!?" else "truncated")
        seen.add(turn)

    def better(table, state, option):
        table[state] = min(table.get(state, option), option)

    def with_inserts(table):
        for _ in range(3):
            for state, (cost, audit, out) in list(table.items()):
                role = "assistant" if state == "u" else "user"
                better(table, role[0], (cost + 5, audit + "I", [*out, f"{role}:"]))
        return table

    best = with_inserts({"": (0, "", [])})
    for (role, text), fault in zip(turns, faults):
        after = {}
        for state, (cost, audit, out) in best.items():
            better(after, state, (cost + 2, audit + "D", out))
            if fault in ("", "truncated"):
                extra = 5 if fault else 0
                if state + role[:1] in ("s", "u", "su", "ua", "au"):
                    better(after, role[:1], (cost + extra, audit + "K", [*out, f"{role}:{text}"]))
                other = "assistant" if state == "u" else "user"
                better(after, other[0], (cost + extra + 1, audit + "R", [*out, f"{other}:{text}"]))
        best = with_inserts(after)
    cost, audit, out = min(best[s] for s in ("", "a") if s in best)
    initials = [r[:1] for r, _ in turns]
    return {
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256("\n".join(out).encode()).hexdigest(),
    }


def made_up_conversations() -> dict[int | None, list[tuple]]:
    rng = random.Random(5)
    found = {}
    for conv in range(120):
        roles = ["system", "user", "assistant", "tool", None] if conv % 3 else ["user", "assistant"]
        found[conv] = [(t, rng.choice(roles), rng.choice(TEXTS) if rng.random() < 0.5 else f"{t}!") for t in range(rng.randint(1, 9))]
    # Longer than a part, with gaps, a missing turn number and a very long text.
    found[500] = [(t * 3, ("user", "assistant")[(t + t // 50) % 2], f"{t}" + "." * (t % 9 > 0)) for t in range(700)]
    found[501] = [(None, "user", "Hi."), (4, "user", "x" * 300_000 + "."), (9, "assistant", "Bye.")]
    found[None] = [(0, "user", "Hm?"), (1, "assistant", "Hm.")]
    return found


def test_repairs_are_the_cheapest_ones(spark):
    made_up = made_up_conversations()
    rows = [(conv, *turn, 1, "K") for conv, turns in made_up.items() for turn in turns]
    report = conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    found = {r.conv_id: r.asDict() for r in report}
    assert found.keys() == made_up.keys() and len(report) == len(made_up)
    for conv, turns in made_up.items():
        want = cheapest_repair([(role or " ", " " if text is None else text) for _, role, text in turns])
        numbers = {t for t, _, _ in turns if t is not None}
        want["gaps"] = max(numbers) - min(numbers) + 1 - len(numbers)
        assert {k: found[conv][k] for k in want} == want, conv


def test_turns_with_one_number_and_repeated_rows(spark):
    rows = [(1, 0, "user", "Hi.", 1, ""), (1, 0, "user", "Hi.", 1, ""), (1, 0, "assistant", "Hello.", 1, ""), (1, None, "user", "", 1, "")]
    found = conversations.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.blank, r.duplicate, r.truncated, r.gaps) for r in found] == [(1, 1, 0, 0)]
    assert sum(found[0].audit.count(x) for x in "DRK") == 4


def test_no_conversation(spark):
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("roles, faults", [("uaua", "    "), ("suauaa", "  t b "), ("aauuxs", "td  t "), ("uuuuuu", "      ")])
def test_lower_bounds_hold(roles, faults):
    bounds = conversations.lower_bounds(roles, faults, True)
    for row in range(len(roles) + 1):
        for state in conversations.STATES:
            cost, _ = conversations.cheapest_edits(roles[row:], faults[row:], state, "^a", True) or (10**9, "")
            assert bounds[row][state] <= cost
