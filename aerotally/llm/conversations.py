"""Repair of chat conversations whose roles don't alternate.

A sound conversation has an optional system turn, then user and assistant turns
in pairs; an empty one is sound too.  The cheapest edits that get there are found
by dynamic programming over the turns: after every turn there are four states
(nothing yet, after system, after user, after assistant), and a state's cost is
that of repairing all that follows.

Costs are computed from the last turn back, but kept only at every square root
of the number of turns.  Walking forward, the block up to the next kept costs is
computed again, and at each step the edit that comes first in ASCII is taken
among those that reach the lowest total.  So memory beyond a byte for each turn
and each edit grows with the square root of a conversation.

Turns stream through their task in order; no conversation's texts are held.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby, islice
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.session import shuffle_partitions

# The characters that don't make a text, and those that end a sentence.
BLANKS = " \t\n\x0b\x0c\r"
ENDS = (".", "!", "?")

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 3, 2, 2, 1

_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
# The state that a new or changed turn leads to, and its role.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_NEW_ROLE = ("user", "user", "assistant", "user")
_IMPOSSIBLE = 1 << 60

_STATES = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_NEIGHBOURS = {(_SYSTEM, _USER), (_USER, _ASSISTANT), (_ASSISTANT, _USER)}

# Comes before every turn number.
NO_TURN = -(1 << 63)
ROWS_AT_ONCE = 1000

# A turn as one byte: the state its role leads to (0: none), and its first fault.
SOUND, BLANK, DUPLICATE, TRUNCATED = 0, 4, 8, 12


def _follows(state: int, role: int) -> bool:
    return role == _NEXT[state] or (role == _SYSTEM and state == _NOTHING)


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    nothing, system, user, assistant = costs
    user, assistant = min(user, INSERT_COST + assistant), min(assistant, INSERT_COST + user)
    return min(nothing, INSERT_COST + user), min(system, INSERT_COST + user), user, assistant


_AT_END = _with_inserts([0, _IMPOSSIBLE, _IMPOSSIBLE, 0])


def _moves(turn: int, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn: the edit, its cost and the state after it."""
    role, fault = turn & 3, turn & 12
    yield DELETE, DELETE_COST, state
    if fault in (SOUND, TRUNCATED):
        left = TRUNCATED_COST if fault else 0
        if _follows(state, role):
            yield KEEP, left, role
        yield REROLE, REROLE_COST + left, _NEXT[state]


def _before(turn: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from ``turn`` on, given those after it."""
    return _with_inserts([min(cost + after[to] for _, cost, to in _moves(turn, state)) for state in range(4)])


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The lowest cost of repairing ``turns``, and the first edits in ASCII order of that cost."""
    block = isqrt(len(turns)) + 1
    kept, costs = {len(turns): _AT_END}, _AT_END
    for i in reversed(range(len(turns))):
        costs = _before(turns[i], costs)
        if i % block == 0:
            kept[i] = costs
    total, edits, state = costs[_NOTHING], [], _NOTHING
    for start in range(0, len(turns) + 1, block):
        end = min(start + block, len(turns))
        ahead = [kept[end]]
        for i in reversed(range(start, end)):
            ahead.append(_before(turns[i], ahead[-1]))
        for i in range(start, end + (end == len(turns))):
            now, edit = ahead[end - i], INSERT
            while edit == INSERT and (i < len(turns) or now[state]):
                moves = [(INSERT, INSERT_COST + now[_NEXT[state]], _NEXT[state])]
                if i < len(turns):
                    moves += [(edit, cost + ahead[end - i - 1][to], to) for edit, cost, to in _moves(turns[i], state)]
                edit, _, state = min(move for move in moves if move[1] == now[state])
                edits.append(edit)
    return total, "".join(edits)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _streamed(work: Callable[[Iterator[tuple]], Iterator[tuple]], columns: str) -> Callable:
    """``work`` over the rows of a task, as a function over its batches.

    Its results begin with a ``conv_id`` and have ``columns``, text or long.
    """
    kinds = [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, columns.split(", "))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first in batches:
            schema = pa.schema([("conv_id", first.schema.field("conv_id").type), *kinds])
            results = work(_rows(chain([first], batches)))
            while some := list(islice(results, ROWS_AT_ONCE)):
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    return run


def _by_conversation(rows: DataFrame, *order: str) -> DataFrame:
    parts = shuffle_partitions(rows.sparkSession)
    return rows.repartition(parts, "conv_id").sortWithinPartitions("conv_id", *order)


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with ``at``, their place in time, and a ``digest`` of their text."""
    return turns.select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(NO_TURN)).alias("at"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    ).withColumn("digest", F.sha2("text", 256))


def _state_of(role: Column) -> Column:
    initial = F.substring(role, 1, 1)
    return F.when(initial == "s", _SYSTEM).when(initial == "u", _USER).when(initial == "a", _ASSISTANT).otherwise(0)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``(conv_id, turn, role, text)``.

    Turns are taken in order of ``turn``, nulls first; those of one number by
    role and text.  The first fault of a turn counts: ``blank`` (nothing but
    blanks), ``duplicate`` (role and text stood earlier in the conversation) or
    ``truncated`` (no end of a sentence).  ``gaps`` counts missing turn numbers
    and ``illegal`` neighbours whose roles can't follow each other.  ``cost``
    and ``audit`` are those of the cheapest edits: ``K`` keeps a turn (free),
    ``R`` makes it a user or assistant turn (2), ``D`` deletes it (3, a must for
    blank and repeated turns) and ``I`` inserts one without text (2); a truncated
    turn that stays adds 1.  Roles count by their initial.  A null role or text
    counts as a space, and rows that repeat are turns that repeat.
    """
    rows = _prepared(turns)
    # Without its last blanks: empty if there is nothing else.
    shown = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(shown == "", BLANK).when(F.right(shown, F.lit(1)).isin(*ENDS), SOUND).otherwise(TRUNCATED)
    rows = rows.select("conv_id", "at", "role", "digest", (_state_of(F.col("role")) + fault).alias("code"))
    said = [F.col("conv_id").alias("_conversation"), F.col("role").alias("_role"), F.col("digest").alias("_digest")]
    repeated = rows.groupBy(*said).agg(F.min("at").alias("earliest"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same = F.expr("conv_id <=> _conversation AND role = _role AND digest = _digest")
    marked = rows.join(repeated, same, "left").select(*rows.columns, "earliest")
    columns = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    ordered = _by_conversation(marked, "at", "role", "digest")
    return ordered.mapInArrow(_streamed(_audits, columns), f"conv_id {dict(turns.dtypes)['conv_id']}, {columns}")


def _audits(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, turns in groupby(rows, key=itemgetter(0)):
        codes, numbers, low, high, last = bytearray(), 0, 0, None, None
        for _, at, role, digest, code, earliest in turns:
            again = earliest is not None and (at != earliest or last == (at, role, digest))
            codes.append(code & 3 | DUPLICATE if again and code & 12 != BLANK else code)
            last = at, role, digest
            if at not in (NO_TURN, high):
                low, high, numbers = low if numbers else at, at, numbers + 1
        faults = bytes(code & 12 for code in codes)
        states = bytes(code & 3 for code in codes)
        illegal = sum(pair not in _NEIGHBOURS for pair in zip(states, states[1:]))
        gaps = high - low + 1 - numbers if numbers else 0
        yield conversation, gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(bytes(codes))


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns ``(conv_id, place, role, text)`` that the edits of ``audits`` leave.

    ``place`` counts from 0.  Each task has whole conversations, in order.
    """
    # The row with the edits has no place in time and so comes first.
    rows = audits.select("conv_id", "audit").unionByName(_prepared(turns), allowMissingColumns=True)
    ordered = _by_conversation(rows, "at", "role", "digest").select("conv_id", "audit", "role", "text")
    columns = "place long, role string, text string"
    return ordered.mapInArrow(_streamed(_edited, columns), f"conv_id {dict(turns.dtypes)['conv_id']}, {columns}")


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, turns in groupby(rows, key=itemgetter(0)):
        state, place = _NOTHING, 0
        edits = next(turns)[1]
        for edit in edits:
            role, text = _NEW_ROLE[state], ""
            if edit != INSERT:
                _, _, old_role, text = next(turns)
                role = old_role if edit == KEEP else role
            if edit != DELETE:
                yield conversation, place, role, text
                state, place = _STATES[role[0]], place + 1


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the ``role:text`` lines of every conversation of ``repaired_turns``."""
    columns = "sha256 string"
    return repaired.mapInArrow(_streamed(_digests, columns), f"conv_id {dict(repaired.dtypes)['conv_id']}, {columns}")


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, turns in groupby(rows, key=itemgetter(0)):
        digest = hashlib.sha256()
        for _, place, role, text in turns:
            digest.update(("\n" * (place > 0) + f"{role}:{text}").encode())
        yield conversation, digest.hexdigest()
