"""Estimates against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from aerotally.operators import cotravel, traffic
from aerotally.sources.tables import read_flights
from helpers import rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def con(folder):
    c = duckdb.connect()
    c.execute(f"CREATE VIEW flight_data AS SELECT * FROM '{folder}/flight_data.parquet'")
    return c


def test_flyers_per_month_within_five_percent(spark, folder, con):
    exact = dict(con.execute(traffic.DISTINCT_FLYERS_PER_MONTH_SQL).fetchall())
    got = dict(rows(traffic.approx_flyers_per_month(read_flights(spark, folder))))
    assert got.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_distinct_pairs_within_two_percent(spark, folder, con):
    exact = con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT a.passengerId, b.passengerId FROM flight_data a "
        "JOIN flight_data b ON a.flightId = b.flightId AND a.passengerId < b.passengerId)"
    ).fetchone()[0]
    (got,) = rows(cotravel.approx_distinct_pairs(read_flights(spark, folder)))[0]
    assert abs(got - exact) <= 0.02 * exact


def test_quantiles_within_rank_error(spark, folder, con):
    counts = sorted(
        n for (n,) in con.execute(
            "SELECT count(*) FROM flight_data WHERE passengerId IS NOT NULL GROUP BY passengerId"
        ).fetchall()
    )
    n = len(counts)
    got = dict(rows(traffic.flights_per_passenger_quantiles(read_flights(spark, folder))))
    assert sorted(got) == [0.5, 0.9, 0.99, 0.999]
    for q, value in got.items():
        assert value in counts
        assert sum(c <= value for c in counts) >= (q - 0.001) * n
        assert sum(c < value for c in counts) <= (q + 0.001) * n


def test_top_pairs_estimates_bound(spark, folder, con):
    exact = {
        (a, b): c
        for a, b, c in con.execute(cotravel.FLOWN_TOGETHER_SQL.format(min_flights=1)).fetchall()
    }
    total = sum(exact.values())
    got = rows(cotravel.approx_top_pairs(read_flights(spark, folder)))
    assert len(got) == min(100, len(exact))
    for a, b, e in got:
        assert exact[(a, b)] <= e <= exact[(a, b)] + 0.0001 * total
    hundredth = sorted(exact.values(), reverse=True)[99]
    listed = {(a, b) for a, b, _ in got}
    assert all(p in listed for p, c in exact.items() if c > hundredth + 0.0001 * total)
