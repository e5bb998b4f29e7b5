"""The n-gram join against a comparison of all pairs on small invented texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from aerotally.llm import ngram_join
from aerotally.llm.shingles import WordHasher, shingle_set


def brute(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    low = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if sets[a] and 100 * both >= percent * len(sets[a] | sets[b]) and low[a] != low[b] and both:
                    low[a] = low[b] = min(low[a], low[b])
                    changed = True
    return sorted((i, len(s), low[i]) for i, s in sets.items())


def copies(seed):
    """Invented texts: near copies with a few changed words, short ones and odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    rows = []
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.choice([3, 9, 12, 30, 80, 300, 900]))
        for _ in range(rng.choice([1, 2, 6])):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(text) // 40))):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            rows.append(" ".join(text))
    rows += [None, "", " \n\t", "One", "one", "a b", "A\vb", "a b", "x" * 5000, rows[0].upper(), rows[0]]
    return [(100 - i, text) for i, text in enumerate(rows)]


@pytest.mark.parametrize("words,percent,block", [(3, 90, 300_000), (5, 80, 400)])
def test_same_groups_as_all_pairs(spark, monkeypatch, words, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    rows = copies(words)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, keys string, tile int")
    got = sorted(map(tuple, ngram_join.similar_texts(docs, words, percent).collect()))
    assert got == brute(rows, words, percent)


def test_null_ids_repeats_and_empty_table(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c"), (5, "a b c"), (5, "a b c"), (3, "A b c"), (4, None)], schema)
    got = ngram_join.similar_texts(docs).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in got if r.doc_id) == [(3, 3), (4, 4), (5, 3), (5, 3)]
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert ngram_join.similar_texts(spark.createDataFrame([], schema)).collect() == []


def test_texts_under_one_id_are_told_apart(spark):
    rng = random.Random(3)
    one, two, three = (" ".join(f"w{rng.randrange(9000)}" for _ in range(60)) for _ in range(3))
    rows = [(1, one), (5, f"{one} end"), (5, two), (7, three), (7, three), (8, f"{three} end"), (None, one), (9, ""), (9, "")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    groups = sorted((r.doc_id, r.component_id) for r in ngram_join.similar_texts(docs).collect() if r.doc_id)
    assert groups == [(1, 1), (5, 1), (5, 5), (7, 7), (7, 7), (8, 7), (9, 9), (9, 9)]
    kept = [(r.doc_id, r.text) for r in ngram_join.one_of_similar(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (5, two), (7, three), (None, one), (9, ""), (9, "")], key=str)


def test_linked_sets_share_a_range_key():
    rng = np.random.default_rng(7)
    for percent in (80, 90):
        keys = ngram_join.RangeKeys(percent)
        for size in [5, 9, 10, 19, 28, 60, 200, 2000] * 25:
            a = np.unique(rng.integers(0, 2**64, size, dtype=np.uint64))
            drop = int(len(a) * (100 - percent) / 100)
            b = np.sort(rng.permutation(a)[: len(a) - drop])
            if drop:
                assert np.intersect1d(keys(a), keys(b)).size


def test_sketches_of_linked_sets_nearly_agree():
    rng = np.random.default_rng(3)
    for percent in (80, 90):
        limit = ngram_join.most_differing_bits(percent)
        for size in [10, 40, 300, 3000] * 20:
            a = rng.integers(0, 2**64, size, dtype=np.uint64)
            b, other = a[: size * percent // 100], rng.integers(0, 2**64, size, dtype=np.uint64)
            bits = np.array([ngram_join.sketch(x).view(np.uint64) for x in (a, b, other)])
            apart = np.bitwise_count(bits[1:] ^ bits[0]).sum(1)
            assert apart[0] <= limit < apart[1] - 40


def test_near_sketches_groups_every_near_pair():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 2**64, (6, 8), dtype=np.uint64)
    rows = centres[rng.integers(0, 6, 200)]
    for row in rows:
        for bit in rng.integers(0, 512, rng.integers(0, 60)):
            row[bit // 64] ^= np.uint64(1) << np.uint64(bit % 64)
    links = ngram_join.near_sketches(rows, 80)
    apart = np.bitwise_count(rows[:, None] ^ rows[None]).sum(2)
    for i, j in zip(*np.nonzero(apart <= 80)):
        assert links.root(int(i)) == links.root(int(j))
    assert len({links.root(i) for i in range(200)}) == 6


def test_words_longer_than_a_piece():
    hasher = WordHasher()
    text = ("a" * 1_500_000 + " b " + "c" * 10).encode()
    words = hasher(np.frombuffer(text, dtype=np.uint8))
    assert len(words) == 3 and len(shingle_set(words, 3)) == 1
