"""Repair of chat conversations so that user and assistant take turns, at the least cost.

A repaired conversation is an optional system turn followed by pairs of a user and an
assistant turn, or nothing. Its audit says how it came about, a letter for each edit: K keeps
a turn, R gives it the other role, D deletes it and I inserts an empty one.

The cheapest repair is a shortest path through the turns, where a node is a turn and the
role before it. A path's weight is a single integer. Its high digits are the cost. Its low
digits are the audit: each turn has room for three letters, up to two inserted turns and
the edit of its own, filled up with zeros at the end. Comparing two weights therefore compares
costs and then audits, and taking the smallest integer decides everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import slices

WHITE = " \t\n\x0b\f\r"
LETTERS = {"D": 1, "I": 2, "K": 3, "R": 4}
SPELLED = {ord("0"): None, **{ord(str(digit)): letter for letter, digit in LETTERS.items()}}
RETYPE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
# What came before: nothing, the system, the user or the assistant; and what an inserted or retyped turn makes of it.
NOTHING, SYSTEM, USER, ASSISTANT, END = range(5)
FOLLOWING = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
# Turns whose letters are in the weights at once; of those before, only the order of their audits is kept.
BLOCK = 128
SLOT = 9
HIGH = SLOT * BLOCK + 3


def _slot(letters: str) -> int:
    return int("".join(str(LETTERS[x]) for x in letters).ljust(3, "0"), 8)


def _edits(initial: str, fault: str) -> list[tuple[int, int, int, int]]:
    """All edits of a turn as (role before, role after, cost, letters)."""
    edits = []
    for before in FOLLOWING:
        edits.append((before, before, DELETE, _slot("D")))
        if fault in ("blank", "duplicate"):
            continue
        state, extra = before, TRUNCATED * (fault == "truncated")
        for inserted in range(3):
            kept = INITIALS.get(initial)
            if kept == FOLLOWING[state] or (kept == SYSTEM and state == NOTHING):
                edits.append((before, kept, extra + INSERT * inserted, _slot("I" * inserted + "K")))
            edits.append((before, FOLLOWING[state], extra + INSERT * inserted + RETYPE, _slot("I" * inserted + "R")))
            state = FOLLOWING[state]
    return edits


EDITS = {(initial, fault): _edits(initial, fault) for initial in ("s", "u", "a", "") for fault in ("", "blank", "duplicate", "truncated")}
# After the last turn a conversation is complete, or its pair is filled up.
EDITS["end", ""] = [(NOTHING, END, 0, 0), (ASSISTANT, END, 0, 0), (USER, END, INSERT, _slot("I")), (SYSTEM, END, 2 * INSERT, _slot("II"))]


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and audit of the cheapest repair of turns given as (role's initial, fault); of equal costs the first audit in ASCII order."""
    turns = [*turns, ("end", "")]
    weights, audits = {NOTHING: 0}, [""]
    for start in range(0, len(turns), BLOCK):
        for place, turn in enumerate(turns[start:start + BLOCK], 1):
            reached: dict[int, int] = {}
            for before, after, cost, letters in EDITS[turn]:
                if before in weights:
                    weight = weights[before] + (cost << HIGH) + (letters << SLOT * (BLOCK - place))
                    if after not in reached or weight < reached[after]:
                        reached[after] = weight
            weights = reached
        # Each weight's first digit says which earlier audit it continues.
        low = {state: format(weight & (1 << HIGH) - 1, "o").zfill(HIGH // 3) for state, weight in weights.items()}
        spelled = {state: audits[int(digits[0])] + digits[1:].translate(SPELLED) for state, digits in low.items()}
        audits = sorted(set(spelled.values()))
        weights = {state: (weight >> HIGH << HIGH) + (audits.index(spelled[state]) << SLOT * BLOCK) for state, weight in weights.items()}
    return weights[END] >> HIGH, audits[0]


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn given as (role, text): blank, duplicate, truncated or none."""
    seen, found = set(), []
    for turn in turns:
        text = turn[1].strip(WHITE)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def edited(turns: list[tuple[str, str]], audit: str) -> list[dict[str, str]]:
    """The turns that ``audit`` makes of ``turns``."""
    before, rest, result = NOTHING, iter(turns), []
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(rest)
        if letter == "D":
            continue
        before = INITIALS[role[0]] if letter == "K" else FOLLOWING[before]
        result.append({"role": role if letter == "K" else ROLES[before], "text": text})
    return result


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 200):
        rows = []
        for conv_id, gaps, given in zip(*(batch[c].to_pylist() for c in ("conv_id", "gaps", "given")), strict=True):
            turns = [(t["role"] or "", t["text"] or "") for t in given]
            found = faults(turns)
            initials = [role[:1] for role, _ in turns]
            cost, audit = cheapest([(i if i in INITIALS else "", fault) for i, fault in zip(initials, found, strict=True)])
            rows.append({"conv_id": conv_id, "gaps": gaps, **{kind: found.count(kind) for kind in ("blank", "duplicate", "truncated")},
                         "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
                         "cost": cost, "audit": audit, "turns": edited(turns, audit)})
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
            ("conv_id", batch["conv_id"].type), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
            ("audit", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), with its faults and its repair.

    Turns are taken in the order of ``turn``, nulls first, and turns of one number by role and text. Returns ``conv_id``,
    ``gaps`` (numbers missing between the first and last turn), ``blank``, ``duplicate`` and ``truncated`` (turns by their
    first fault), ``illegal`` (neighbouring turns that may not follow each other), ``cost``, ``audit`` and ``turns``, the repaired
    turns as an array of role and text. Deleting costs 3, inserting and changing a role 2, and a truncated turn
    that stays 1. Blank and duplicate turns are always deleted.

    A role counts by its first letter; turns with another role than system, user and assistant need a new one. Null roles
    and texts count as empty, a null id as an id. A conversation is one row of the result, so one task holds
    its turns; the time to repair it grows with their number.
    """
    numbers = F.array_distinct(F.filter(F.transform("given", lambda t: t["turn"]), lambda t: t.isNotNull()))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(F.col("turn").cast("long").alias("turn"), "role", "text"))).alias("given"))
    gaps = F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers), F.lit(0)).cast("long")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return grouped.select("conv_id", gaps.alias("gaps"), "given").mapInArrow(
        _repaired, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                   "audit string, turns array<struct<role string, text string>>")
