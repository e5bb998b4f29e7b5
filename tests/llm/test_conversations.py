"""Conversation repair against every possible edit, and whole conversations in Spark.

All turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import re
from itertools import product

import pytest

from aerotally.llm.conversations import audit_conversations, cheapest_edits, repaired_turns, transcript_digests

TURNS = {"s": 1, "u": 2, "a": 3, "x": 0, "U": 2 | 12, "A": 3 | 12, "b": 2 | 4, "d": 3 | 8}


def _every_edit(turns, longest):
    """The cheapest sound result of all edit strings up to a length."""
    best = None
    for size in range(len(turns), longest + 1):
        for edits in product("DIKR", repeat=size):
            if sum(e != "I" for e in edits) != len(turns):
                continue
            roles, cost, rest = [""], 0, iter(turns)
            for edit in edits:
                new = ["a" if role[-1:] == "u" else "u" for role in roles]
                if edit == "I":
                    roles, cost = [r + n for r, n in zip(roles, new)], cost + 2
                    continue
                turn = next(rest)
                if edit == "D":
                    cost += 3
                    continue
                if turn in "bd":
                    break
                cost += (turn in "UA") + 2 * (edit == "R")
                roles = [r + (turn.lower() if edit == "K" else n) for r, n in zip(roles, new)]
            else:
                if re.fullmatch("(s?(ua)+)?", roles[0]):
                    best = min(best or (cost, "".join(edits)), (cost, "".join(edits)))
    return best


@pytest.mark.parametrize("size", range(4))
def test_as_every_edit(size):
    for turns in product(TURNS, repeat=size):
        assert cheapest_edits(bytes(TURNS[t] for t in turns)) == _every_edit(turns, size + 2), turns


def test_long_conversation():
    cost, edits = cheapest_edits(bytes([2, 3] * 5000 + [2]))
    assert (cost, edits) == (2, "K" * 10001 + "I")


def _turns(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")


def test_faults_and_repair(spark):
    rows = [
        (1, 0, "system", "Be kind.", None), (1, 1, "user", "Hello?", None), (1, 1, "user", "Hello?", None),
        (1, 5, "assistant", "Well", None), (1, 6, "assistant", " \t\n", None),
        (2, None, "user", "One.", None), (2, None, None, "Two.", None),
        (3, 1, "user", None, None), (None, 1, "user", "Who?", None), (None, 2, "assistant", "You.  ", None),
    ]
    turns = _turns(spark, rows)
    audits = audit_conversations(turns)
    got = {r[0]: tuple(r)[1:] for r in audits.collect()}
    assert got == {
        1: (3, 1, 1, 1, 2, 7, "KKDKD"),
        2: (0, 0, 0, 0, 1, 4, "RR"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = repaired_turns(turns, audits)
    left = sorted(map(tuple, repaired.where("conv_id = 1").collect()))
    assert left == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Well")]
    digests = {r["conv_id"]: r["sha256"] for r in transcript_digests(repaired).collect()}
    assert digests[None] == hashlib.sha256(b"user:Who?\nassistant:You.  ").hexdigest()
    assert 3 not in digests


def test_no_rows(spark):
    turns = _turns(spark, [])
    audits = audit_conversations(turns)
    assert audits.collect() == [] and repaired_turns(turns, audits).collect() == []
