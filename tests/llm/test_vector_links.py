"""Vector links against a comparison of all pairs."""

from __future__ import annotations

import os

import numpy as np
import pytest

from aerotally.llm import vector_links
from aerotally.llm.jobs import near_duplicate_vectors


def brute(ids, vectors, cosine=0.95):
    good = [i for i, v in enumerate(vectors) if v is not None and len(v) and np.isfinite(np.array(v, float)).all() and any(v)]
    links = {i: set() for i in ids}
    for a in good:
        for b in good:
            x, y = np.array(vectors[a], float), np.array(vectors[b], float)
            if a != b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= cosine:
                links[ids[a]].add(ids[b])
    low = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            at = todo.pop()
            if at not in low:
                low[at] = start
                todo += links[at]
    return sorted((i, len(links[i]), low[i], low[i] == i) for i in ids)


@pytest.mark.parametrize("block", [1000, 7])
def test_same_links_as_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", block)
    rng = np.random.default_rng(5)
    vectors = []
    for size in [1, 2, 3, 40, 1, 5]:
        centre = rng.standard_normal(16)
        vectors += [(centre + 0.1 * rng.standard_normal(16)).tolist() for _ in range(size)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]], None, [], [0.0] * 16, [float("nan")] * 16,
                [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 0.0], [1.0, 0.01]]
    ids = rng.permutation(len(vectors)).tolist()
    table = spark.createDataFrame(list(zip(ids, vectors, ids)), "vec_id int, embedding array<double>, bits int")
    expected = brute(ids, [None if v and None in v else v for v in vectors])
    assert sorted(map(tuple, vector_links.near_vectors(table).collect())) == expected
    assert vector_links.near_vectors(table.limit(0)).collect() == []


def test_recall_on_a_stored_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()
    unit = np.array([r.embedding for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = dict(zip([r.vec_id for r in rows], ((unit @ unit.T >= 0.95).sum(1) - 1).tolist()))
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(spark, folder).collect()}
    assert got.keys() == true.keys() and all(got[i] <= true[i] for i in true)
    assert sum(got.values()) >= 0.98 * sum(true.values())


def test_larger_tables_take_more_passes():
    needed = [vector_links.passes_needed(10**k, 0.95) for k in range(9)]
    assert needed[0] == 16 and needed == sorted(needed) and needed[6] > 20 and needed[8] > 45


def test_neighbours_in_different_tasks_meet(spark):
    rows = spark.range(300).selectExpr("id AS vec_id", "id DIV 150 AS run", "id AS word", "0L AS second", "0L AS third")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r.a, r.b) for r in vector_links._candidates(rows).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got >= {(a, b) for a in range(300) for b in range(max(0, a - 16), a) if a // 150 == b // 150}


def test_planted_pairs_among_unrelated_vectors(spark):
    rng = np.random.default_rng(9)
    unit = rng.standard_normal((20_000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    aside = rng.standard_normal((500, 64))
    aside -= (aside * unit[:500]).sum(1, keepdims=True) * unit[:500]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    unit[-500:] = 0.951 * unit[:500] + np.sqrt(1 - 0.951**2) * aside
    table = spark.createDataFrame(list(enumerate(unit.tolist())), "vec_id long, embedding array<double>")
    linked = {(r.vec_id, r.component_id) for r in vector_links.near_vectors(table).where("NOT kept").collect()}
    planted = {(19_500 + k, k) for k in range(500)}
    assert linked <= planted and len(linked) >= 0.98 * len(planted)
