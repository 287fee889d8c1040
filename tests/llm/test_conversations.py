"""Repair of conversations against all possible edits.  All turns are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

from pagetables.llm.conversations import repair, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(turns, most):
    """Cost and edits of all repairs with at most so many turns.  A turn is its initial and its fault."""
    ways = {("", 0): {(0, "")}}
    for i in range(len(turns) + 1):
        for length in range(most + 1):
            for (order, at), found in [w for w in ways.items() if w[0][1] == i and len(w[0][0]) == length]:
                for cost, audit in found:
                    steps = [(order + r, i, 3, "I") for r in "ua"] if length < most else []
                    if i < len(turns):
                        initial, fault = turns[i]
                        steps.append((order, i + 1, 4, "D"))
                        if fault not in ("blank", "duplicate") and length < most:
                            extra = 3 * (fault == "truncated")
                            steps += [(order + initial, i + 1, extra, "K")]
                            steps += [(order + r, i + 1, 3 + extra, "R") for r in "ua" if r != initial]
                    for new, to, more, edit in steps:
                        ways.setdefault((new, to), set()).add((cost + more, audit + edit))
    return min(w for (order, at), found in ways.items() if at == len(turns) and SOUND.fullmatch(order) for w in found)


def test_cheapest_edits_equal_brute_force():
    rng = np.random.default_rng(3)
    texts = {None: "fine {}.", "truncated": "cut {}", "blank": " \n"}
    for _ in range(150):
        n = rng.integers(1, 5)
        roles = rng.choice(["system", "user", "assistant", "tool"], n, p=[0.2, 0.35, 0.35, 0.1])
        faults = rng.choice([None, "truncated", "blank"], n, p=[0.7, 0.2, 0.1])
        found = repair([(i, r, texts[f].format(i)) for i, (r, f) in enumerate(zip(roles, faults))])
        expected = every_repair([(r[0], f) for r, f in zip(roles, faults)], n + 2)
        assert (found["cost"], found["audit"]) == expected
        assert SOUND.fullmatch("".join(t["role"][0] for t in found["repaired"]))


def test_long_conversation():
    rows = [(i, "user" if i % 2 else "assistant", f"turn {i}.") for i in range(400)]
    found = repair(rows)
    assert found["cost"] == 6 and found["audit"] == "I" + "K" * 400 + "I"


@pytest.mark.parametrize("rows", [
    [], [(1, None, None, None), (1, 0, "user", "Hello."), (1, 0, "user", "Hello."), (None, 5, "assistant", "Yes"), (None, 2, "user", "?")],
])
def test_odd_rows(spark, rows):
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in repair_conversations(turns).collect()}
    assert set(found) == {r[0] for r in rows}
    if rows:
        assert found[1][1:8] == (0, 1, 1, 0, 2, 11, "DKDI")
        assert found[None].gaps == 2 and found[None].truncated == 1
