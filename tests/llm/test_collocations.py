"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import pickle
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from aerotally.llm import collocations as module
from aerotally.llm.collocations import collocations


def _expected(rows, least, longest, k):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n, rows = totals[lang], []
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in found.items():
            inside = any(
                b >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, b in found.items()
            )
            if not inside:
                score, _, l, r = min((1000 * a * n // (f[p[:c]] * f[p[c:]]), c, f[p[:c]], f[p[c:]]) for c in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:k], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(out)


def _texts(seed):
    """Random texts made up for the test, from few words so that phrases repeat."""
    pick = random.Random(seed)
    words = ["Zé", "of", "THE", "x\x00y", "új", "a", "new york", "in the end of", "ß"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n"]
    text = lambda: "".join(pick.choice(words) + pick.choice(gaps) for _ in range(pick.randrange(60)))
    return [(pick.choice(["en", "fr", None]), text()) for _ in range(150)] + [("en", None), ("en", ""), ("de", " ,"), ("x\ty", "a b a b a b a b")]


@pytest.mark.parametrize("k", [7, 2000])
@pytest.mark.parametrize("most_pairs", [0, 10**6])
def test_as_a_plain_count(spark, monkeypatch, k, most_pairs):
    monkeypatch.setattr(module, "MOST_PAIRS", most_pairs)
    rows = _texts(3)
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(tuple(r) for r in collocations(docs, 3, 5, k).collect())
    assert got == _expected(rows, 3, 5, k)


def test_large_counts_are_exact(spark):
    row = "SELECT 90000000000001 AS a, 90000000000007 AS n, 90000000000003 AS l, 90000000000002 AS r"
    assert spark.sql(row).selectExpr(module.SCORE).first()[0] == 1000 * 90000000000001 * 90000000000007 // (90000000000003 * 90000000000002)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_phrase_counts_travel_packed():
    """Sent between tasks, a counted phrase takes far less than three whole numbers (random words made up for the test)."""
    pick = random.Random(5)
    text = " ".join(f"w{int(pick.paretovariate(0.7)) % 3000}" for _ in range(50_000))
    labels, piece, names = module._words(pa.array([text]), pa.array(["en"]))
    levels = module._transducer(labels, piece[1:] == piece[:-1], len(names), 2)
    parts = list(module._by_range(levels, names, np.arange(len(names)) * 4 // len(names), 4))
    assert len(pickle.dumps(parts)) < 5 * sum(len(level[0]) for level in levels)
