"""Properties checked against brute force on random small inputs built here."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from aerotally.operators import cotravel, graph, itinerary, pair_totals
from aerotally.schema import FLIGHT_SCHEMA, PASSENGER_SCHEMA
from helpers import rows, sorted_rows

COUNTRIES = ["UK", "FR", "DE", "uk", "UK ", None]


def _random_flights(seed, n=300, passengers=12, flights=15):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        pid = rnd.choice([str(i) for i in range(passengers)] + [None, "0", "0"])
        fid = rnd.choice([f"F{i}" for i in range(flights)] + [None])
        day = rnd.choice([dt.date(2023, 1, d) for d in range(1, 6)] + [None])
        out.append((pid, fid, rnd.choice(COUNTRIES), rnd.choice(COUNTRIES), day))
    return out + out[: n // 20]  # some exact repeats


def _brute_row_pairs(data):
    by_flight = defaultdict(list)
    for p, f, _, _, _ in data:
        if p is not None and f is not None:
            by_flight[f].append(p)
    counts = Counter()
    for ps in by_flight.values():
        for a in ps:
            for b in ps:
                if a < b:
                    counts[(a, b)] += 1
    return counts


@pytest.mark.parametrize("seed", range(3))
@pytest.mark.parametrize("block_size", [2, 5, 2048])
def test_row_pair_counts_equal_brute_force(spark, seed, block_size):
    data = _random_flights(seed)
    df = spark.createDataFrame(data, FLIGHT_SCHEMA)
    got = {(a, b): n for a, b, n in rows(cotravel.pair_counts(df, block_size))}
    assert got == dict(_brute_row_pairs(data))


@pytest.mark.parametrize("seed", range(3))
def test_distinct_shared_flights_equal_brute_force(spark, seed):
    data = _random_flights(seed)
    df = spark.createDataFrame(data, FLIGHT_SCHEMA)
    on = defaultdict(set)
    for p, f, _, _, d in data:
        if None not in (p, f, d):
            on[(f, d)].add(p)
    shared = defaultdict(set)
    for (f, _), ps in on.items():
        for a in ps:
            for b in ps:
                if a < b:
                    shared[(a, b)].add(f)
    expected = {k: len(v) for k, v in shared.items()}
    for block_size in (3, 2048):
        got = {(a, b): n for a, b, n, _, _ in rows(cotravel.shared_flights(df, block_size))}
        assert got == expected


def _pairs_on_one_flight(spark, passengers):
    rows_ = [(str(i), "F", "FR", "UK", dt.date(2023, 1, 1)) for i in range(passengers)]
    return spark.createDataFrame(rows_, FLIGHT_SCHEMA)


@pytest.mark.parametrize(
    "totals",
    [
        cotravel.flown_together,
        cotravel.pair_shared_span,
        cotravel.top_pairs,
        cotravel.approx_top_pairs,
        cotravel.companion_counts,
        graph.travel_groups,
        lambda f: cotravel.named_pairs(f, f.sparkSession.createDataFrame([], PASSENGER_SCHEMA)),
        lambda f: cotravel.flown_together_between(f, 3, "2023-01-01", "2023-12-31"),
        lambda f: cotravel.companions_between(f, 3, "2023-01-01", "2023-12-31"),
        lambda f: cotravel.flown_together_between_rows(f, 3, "2023-01-01", "2023-12-31"),
        lambda f: cotravel.between_count_diff(f, "2023-01-01", "2023-12-31"),
    ],
)
def test_totals_need_no_row_for_each_pair(spark, monkeypatch, totals):
    def built(*args, **kwargs):
        raise AssertionError("pair rows were built")

    monkeypatch.setattr(cotravel, "pair_rows", built)
    totals(_pairs_on_one_flight(spark, 5)).collect()


@pytest.mark.parametrize("k", [1, 5, 40])
def test_top_pairs_in_small_steps_equal_brute_force(spark, monkeypatch, k):
    monkeypatch.setattr(pair_totals, "STEP", 20)
    data = _random_flights(7)
    expected = sorted(((a, b, n) for (a, b), n in _brute_row_pairs(data).items()), key=lambda r: (-r[2], r[0], r[1]))
    assert rows(cotravel.top_pairs(spark.createDataFrame(data, FLIGHT_SCHEMA), k)) == expected[:k]


def test_more_pairs_get_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(pair_totals, "PAIRS_PER_TASK", 100)
    sizes = cotravel.flight_sizes(_pairs_on_one_flight(spark, 60))
    assert pair_totals.pair_tasks(sizes) == 18


def _rule(values, home="UK"):
    best = cur = 0
    for v in values:
        cur = 0 if v == home else cur + 1
        best = max(best, cur)
    return best


def _leg_key(r):
    return tuple((x is not None, x or "") for x in (r[4], r[1], r[3], r[2]))


@pytest.mark.parametrize("seed", range(4))
def test_longest_runs_equal_brute_force(spark, seed):
    data = _random_flights(seed, n=400, passengers=6)
    df = spark.createDataFrame(data, FLIGHT_SCHEMA)
    legs = defaultdict(list)
    for r in data:
        legs[r[0]].append(r)
    skip_null = {p: _rule([r[3] for r in sorted(v, key=_leg_key) if r[3] is not None]) for p, v in legs.items()}
    keep_null = {p: _rule([r[3] for r in sorted(v, key=_leg_key)]) for p, v in legs.items()}
    assert dict(rows(itinerary.longest_run_outside(df))) == skip_null
    assert dict(rows(itinerary.longest_run_array(df))) == keep_null


@pytest.mark.parametrize("seed", range(3))
def test_distinct_countries_equal_brute_force(spark, seed):
    data = _random_flights(seed, n=300, passengers=6)
    df = spark.createDataFrame(data, FLIGHT_SCHEMA)
    legs = defaultdict(list)
    for r in data:
        legs[r[0]].append(r)
    expected = {}
    for p, v in legs.items():
        ordered = sorted(v, key=_leg_key)
        places = [x for x in [ordered[0][2]] + [r[3] for r in ordered] if x is not None]
        best, cur = 0, set()
        for x in places:
            if x == "UK":
                cur = set()
            else:
                cur.add(x)
                best = max(best, len(cur))
        expected[p] = best
    assert dict(rows(itinerary.distinct_countries_outside(df))) == expected


@pytest.mark.parametrize("seed", range(3))
def test_components_equal_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = [str(i) for i in range(60)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(45)]
    df = spark.createDataFrame(edges, "a string, b string")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in list(parent):
        members[find(n)].append(n)
    expected = sorted((n, min(m)) for m in members.values() for n in m if len(m) > 1)
    got = sorted(rows(graph.connected_components(df)))
    assert got == expected


def test_travel_groups_sizes(spark):
    text = [("a", f"F{i}", "X", "Y", dt.date(2023, 1, 1)) for i in range(4)]
    text += [("b", f"F{i}", "X", "Y", dt.date(2023, 1, 1)) for i in range(4)]
    text += [("c", f"F{i}", "X", "Y", dt.date(2023, 1, 1)) for i in range(2)]
    df = spark.createDataFrame(text, FLIGHT_SCHEMA)
    assert sorted_rows(graph.travel_groups(df)) == [("a", "a", 2), ("b", "a", 2)]


def test_results_do_not_depend_on_partitioning(spark):
    data = _random_flights(11)
    one = spark.createDataFrame(data, FLIGHT_SCHEMA).coalesce(1)
    many = spark.createDataFrame(data, FLIGHT_SCHEMA).repartition(7)
    for op in (cotravel.pair_counts, itinerary.longest_run_outside, itinerary.distinct_countries_outside):
        assert sorted_rows(op(one)) == sorted_rows(op(many))


def test_table_diff_sets_and_bags(spark):
    left = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3)], "k string, v int")
    right = spark.createDataFrame([("a", 1), ("b", None), ("d", 4), ("d", 4)], "k string, v int")
    assert sorted_rows(cotravel.table_diff(left, right)) == [
        ("left_only", "c", 3),
        ("right_only", "d", 4),
    ]
    expected_bags = sorted(
        [tuple(["left_only"]) + tuple(r) for r in left.exceptAll(right).collect()]
        + [tuple(["right_only"]) + tuple(r) for r in right.exceptAll(left).collect()],
        key=lambda r: tuple((x is None, str(x)) for x in r),
    )
    assert sorted_rows(cotravel.table_diff(left, right, bags=True)) == expected_bags
