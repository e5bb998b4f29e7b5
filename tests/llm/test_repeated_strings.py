"""Repeated strings against a plain scan over all substrings."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from aerotally.llm import repeated_strings
from aerotally.llm.repeated_strings import without_repeated_strings


def _expected(texts, length):
    """What is left of every text, and the spans that go."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        goes = bytearray(len(d) + 1)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                goes[i : i + length] = b"\1" * length
        left = bytes(b for b, g in zip(d, goes) if not g)
        spans = [i for i in range(len(d) + 1) if goes[i] != (goes[i - 1] if i else 0)]
        out.append((left, list(zip(spans[::2], spans[1::2]))))
    return out


def _check(spark, texts, length):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = without_repeated_strings(docs, length).orderBy("doc_id").collect()
    assert [(bytes(r["kept"]), [tuple(x) for x in r["removed"]]) for r in got] == _expected(texts, length)


def _texts(seed):
    """Random texts made up for the test: shared passages between text of their own."""
    pick = random.Random(seed)
    text = lambda n: "".join(pick.choice("abcdé fgh\n") for _ in range(n))
    shared = [text(pick.randrange(10, 90)) for _ in range(6)]
    made = [text(pick.randrange(40)) + pick.choice(shared) + text(pick.randrange(30)) + pick.choice(shared) for _ in range(40)]
    return made + [made[0], made[0][:50], made[1] + "z", "ab" * 60, "x" * 70, "x" * 31, "", None, "short"]


@pytest.mark.parametrize("length", [16, 25, 40])
def test_as_a_plain_scan(spark, length):
    _check(spark, _texts(length), length)


def test_long_texts_in_pieces(monkeypatch):
    monkeypatch.setattr(repeated_strings, "SLAB", 64)
    data, borders = repeated_strings._bytes_of(pa.array([t or "" for t in _texts(7)]))
    places = [
        borders[text] + start + i
        for run in repeated_strings._runs(data, borders, 24)
        for text, start, count in zip(run["text"], run["start"], run["places"])
        for i in range(count)
    ]
    assert places == [p for a, b in zip(borders, borders[1:]) for p in range(a, b - 24 + 1)]


def test_places_travel_in_few_numbers(spark):
    texts = spark.createDataFrame(
        [(7, 1, "0123456789abcdefghij0123456789abcdefghij", [(0, 3, False), (20, 1, True)])],
        "doc_id long, version int, text string, runs array<struct<start: int, places: int, known: boolean>>",
    )
    moved = repeated_strings._single_places(texts, 20, "doc_id long")
    assert [kind for _, kind in moved.dtypes].count("bigint") == 3 and len(moved.columns) == 5
    rows = pa.Table.from_batches(repeated_strings._with_starts(moved.toArrow().to_batches()))
    assert rows["start"].to_pylist() == [0, 1, 2, 20]
    ranks = list(zip(rows["rank"].to_pylist(), rows["more"].to_pylist()))
    assert ranks[0] == ranks[3] and len(set(ranks)) == 3


def test_ranks_tell_apart_which_half_is_which():
    first, second = np.array([[1, 2, 1, 1], [2, 1, 1, 3]], np.uint64)
    for part in repeated_strings._joint_rank(first, second):
        assert len(set(part.tolist())) == 4


def test_repeated_rows_clashing_names_and_nulls(spark):
    line = "the same words stand here and there"
    rows = [(1, line, "a", 1), (1, line, "a", 1), (1, "something else under the same id", "b", 2), (None, line, "c", 3), (2, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, version int")
    got = without_repeated_strings(docs, 20)
    assert got.columns == [*docs.columns, "kept", "removed"]
    left = sorted((str(r["doc_id"]), r["_id"] or "", bytes(r["kept"]).decode()) for r in got.collect())
    assert left == [("1", "a", ""), ("1", "a", ""), ("1", "b", rows[2][1]), ("2", "", ""), ("None", "c", "")]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeated_strings(docs).collect() == []


def test_short_length_is_refused(spark):
    with pytest.raises(ValueError):
        without_repeated_strings(spark.createDataFrame([], "doc_id long, text string"), 8)
