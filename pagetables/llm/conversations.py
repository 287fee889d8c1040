"""Repair of damaged conversations: the fewest, cheapest edits that restore their order.

In a sound conversation a user and the assistant take turns, with at most one system
turn before them.  Written as initials, that is nothing, or ``ua`` repeated, perhaps
after an ``s``.  The turns are aligned with such a string of each feasible length by
edit distance, and the cheapest alignment wins.

All these strings end alike, so one table of costs, from the last turn to the first,
serves every length.  A simple repair gives a first cost; only cells that a cheaper
alignment can reach are filled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.operators.arrow import arrow_schema, ship_package

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
ROLES = {"u": "user", "a": "assistant"}
_LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
_NEVER = 1 << 60

REPAIRED = (
    T.StructType().add("gaps", T.LongType()).add("blank", T.LongType()).add("duplicate", T.LongType())
    .add("truncated", T.LongType()).add("illegal", T.LongType()).add("cost", T.LongType()).add("audit", T.StringType())
    .add("repaired", T.ArrayType(T.StructType().add("role", T.StringType()).add("text", T.StringType())))
)


@dataclass(slots=True)
class Turn:
    """What the alignment knows of a turn: its role's initial, and what keeping it costs."""

    initial: str
    keep: int = 0  # _NEVER for a turn that must go


def _expected(left: int) -> str:
    """The initial that stands so many places before the end."""
    return "a" if left % 2 else "u"


def simple_cost(turns: list[Turn]) -> int:
    """What it costs to delete the turns that must go and give the others their roles in order."""
    kept = [t for t in turns if t.keep < _NEVER]
    start = len(kept) > 2 and kept[0].initial == "s"
    rest = kept[start:]
    length = len(rest) + len(rest) % 2
    wrong = sum(t.initial != _expected(length - i) for i, t in enumerate(rest))
    cost = sum(t.keep for t in kept) + REROLE * wrong + INSERT * (len(rest) % 2)
    return DELETE * (len(turns) - len(kept)) + min(cost, DELETE * len(kept))


def align(turns: list[Turn]) -> tuple[int, str]:
    """The lowest cost, and the edits (``K``, ``R``, ``D``, ``I``) that first reach it in ASCII order."""
    n, limit = len(turns), simple_cost(turns)
    fewer, more = limit // DELETE, limit // INSERT
    # costs[i][r]: turns i and later, aligned with the last r places.
    costs: list[dict[int, int]] = [{} for _ in range(n + 1)]
    costs[n] = {r: INSERT * r for r in range(more + 1)}
    for i in range(n - 1, -1, -1):
        turn, below, row = turns[i], costs[i + 1], costs[i]
        for r in range(max(0, n - i - fewer), n - i + more + 1):
            best = DELETE + below.get(r, _NEVER)
            if r:
                best = min(best, INSERT + row.get(r - 1, _NEVER))
                changed = 0 if turn.initial == _expected(r) else REROLE
                best = min(best, turn.keep + changed + below.get(r - 1, _NEVER))
            row[r] = best

    # A system turn may stand first: all turns before it go.
    begun = {}
    for i, turn in enumerate(turns):
        if turn.initial == "s" and turn.keep < _NEVER:
            for r, cost in costs[i + 1].items():
                if r and r % 2 == 0:
                    begun.setdefault(r, []).append((DELETE * i + turn.keep + cost, i))
    found = [(cost, None, r) for r, cost in costs[0].items() if r % 2 == 0]
    found += [(cost, i, r) for r, ways in begun.items() for cost, i in ways]
    least = min(cost for cost, _, _ in found)
    return least, min(_audit(turns, costs, start, r) for cost, start, r in found if cost == least)


def _audit(turns: list[Turn], costs: list[dict[int, int]], start: int | None, r: int) -> str:
    """The edits of one cheapest alignment, the first in ASCII order at each step."""
    edits = [] if start is None else ["D" * start + "K"]
    i = 0 if start is None else start + 1
    while i < len(turns) or r:
        cost = costs[i][r]
        if i < len(turns) and cost == DELETE + costs[i + 1].get(r, _NEVER):
            edits.append("D")
            i += 1
        elif r and cost == INSERT + costs[i].get(r - 1, _NEVER):
            edits.append("I")
            r -= 1
        else:
            edits.append("K" if turns[i].initial == _expected(r) else "R")
            i, r = i + 1, r - 1
    return "".join(edits)


def apply_edits(rows: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The repaired turns."""
    left = len(audit) - audit.count("D")
    waiting, repaired = iter(rows), []
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(waiting)
        if edit == "D":
            continue
        repaired.append({"role": role if edit == "K" else ROLES[_expected(left)], "text": text})
        left -= 1
    return repaired


def repair(rows: list[tuple[int | None, str, str]]) -> dict:
    """Faults, edits and repaired turns of one conversation, given as turn, role and text in order."""
    faults, turns, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, [], set()
    for _, role, text in rows:
        last, keep = _LAST.search(text), 0
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None
        if fault:
            faults[fault] += 1
            keep = TRUNCATED if fault == "truncated" else _NEVER
        seen.add((role, text))
        turns.append(Turn(role[:1], keep))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit = align(turns)
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, **faults,
        "illegal": sum(a.initial + b.initial not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])),
        "cost": cost, "audit": audit, "repaired": apply_edits([(role, text) for _, role, text in rows], audit),
    }


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row per conversation of ``turns`` (id, ``turn``, ``role``, ``text``).

    Counts turns that are ``blank``, ``duplicate`` (of an earlier one) or ``truncated``
    (no ``.``, ``!`` or ``?`` at the end), each by its first fault, ``gaps`` in the turn
    numbers and neighbours in an ``illegal`` order.  Blank and duplicate turns are always
    deleted.  ``cost`` and ``audit`` are the cheapest edits, and ``repaired`` the result.

    Turns are taken by number, null first, and those with one number by role and text.
    Null roles and texts count as one space.  Rows of a null id are one conversation.
    The turns of one conversation are held by one task.
    """
    ship_package(turns.sparkSession)
    space = F.lit(" ")
    rows = turns.select(
        F.col(conv_id).alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
    )
    schema = T.StructType([rows.schema["conv_id"], *REPAIRED.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        each = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        done = []
        for key, own in groupby(each, key=lambda row: row[0]):
            done.append({"conv_id": key, **repair([row[1:] for row in own])})
            if len(done) == 256:
                yield pa.RecordBatch.from_pylist(done, arrow_schema(schema))
                done = []
        yield pa.RecordBatch.from_pylist(done, arrow_schema(schema))

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(run, schema).withColumnRenamed("conv_id", conv_id)
