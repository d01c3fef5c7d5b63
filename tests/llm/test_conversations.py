"""Repaired conversations against every possible repair of small ones. All turns are made up for the test."""

import random
import re

import pytest

from reelmetrics.llm import conversations
from reelmetrics.llm.conversations import cheapest, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string, given string"
WELL_FORMED = re.compile("(s?(ua)+)?")


def best(turns):
    """Try all edits that cost no more than deleting everything."""
    found = [(3 * len(turns), "D" * len(turns))]

    def go(i, cost, audit, roles):
        if cost > min(found)[0]:
            return
        if i == len(turns) and WELL_FORMED.fullmatch(roles):
            found.append((cost, audit))
        if not audit.endswith("III"):
            for role in "ua":
                go(i, cost + 2, audit + "I", roles + role)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, cost + 3, audit + "D", roles)
            if fault not in ("blank", "duplicate"):
                extra = int(fault == "truncated")
                if initial:
                    go(i + 1, cost + extra, audit + "K", roles + initial)
                for role in "ua":
                    go(i + 1, cost + extra + 2, audit + "R", roles + role)

    go(0, 0, "", "")
    return min(found)


def invented(rng, n):
    return [(rng.choice(["s", "u", "a", "u", "a", ""]), rng.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(n)]


def test_cheapest_repair_of_all():
    rng = random.Random(1)
    for n in range(6):
        for _ in range(60):
            turns = invented(rng, n)
            assert cheapest(turns) == best(turns), turns


def test_long_conversations_are_repaired_block_by_block(monkeypatch):
    turns = invented(random.Random(2), 500)
    whole = cheapest(turns)
    monkeypatch.setattr(conversations, "BLOCK", 8)
    monkeypatch.setattr(conversations, "HIGH", 8 * conversations.SLOT + 3)
    assert cheapest(turns) == whole


@pytest.fixture(scope="module")
def repaired(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."),
        (2, 5, "user", "Hello."), (2, 2, "system", "Be kind"), (2, 5, "user", "Hello."), (2, 6, "tool", "Yes!"),
        (3, None, None, None), (3, 4, "assistant", " \n"),
        (4, 0, "assistant", "One."), (4, 1, "assistant", "Two."), (4, 2, "user", "Three?"),
        (None, 1, "user", "Who?"),
        *((5, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(600))]
    return {r.conv_id: r for r in repair_conversations(spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3)).collect()}


@pytest.mark.parametrize("conv_id, faults, cost, audit, turns", [
    (1, (0, 0, 0, 0, 0), 0, "KK", ["user:Hello.", "assistant:Hi."]),
    (2, (2, 0, 1, 1, 2), 6, "KKDR", ["system:Be kind", "user:Hello.", "assistant:Yes!"]),
    (3, (0, 2, 0, 0, 1), 6, "DD", []),
    (4, (0, 0, 0, 0, 1), 4, "RKKI", ["user:One.", "assistant:Two.", "user:Three?", "assistant:"]),
    (None, (0, 0, 0, 0, 0), 2, "KI", ["user:Who?", "assistant:"]),
])
def test_faults_and_repairs(repaired, conv_id, faults, cost, audit, turns):
    row = repaired[conv_id]
    assert (row.gaps, row.blank, row.duplicate, row.truncated, row.illegal) == faults
    assert (row.cost, row.audit, [f"{t.role}:{t.text}" for t in row.turns]) == (cost, audit, turns)


def test_a_long_sound_conversation_is_kept(repaired):
    assert (repaired[5].cost, repaired[5].audit, len(repaired[5].turns)) == (0, "K" * 600, 600)


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
