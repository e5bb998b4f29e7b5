"""Physical plans: filters and columns reach the scan, no Python runs per
row, no cross product, and top-k cuts happen before the shuffle."""

from __future__ import annotations

import os

import pytest

from aerotally.operators import cotravel, itinerary, traffic
from aerotally.sources.tables import read_flights, read_passengers


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    return read_flights(spark, folder), read_passengers(spark, folder)


def test_date_range_reaches_parquet_scan(tables):
    plan = _plan(traffic.flights_between(tables[0], "2023-01-01", "2023-03-31"))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2023-01-01)" in plan


def test_only_needed_columns_are_read(tables):
    plan = _plan(traffic.flights_per_month(tables[0]))
    assert "ReadSchema: struct<date:date>" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda f, p: cotravel.pair_counts(f),
        lambda f, p: cotravel.flown_together_between(f, 3, "2023-01-01", "2023-12-31"),
        lambda f, p: itinerary.longest_run_outside(f),
        lambda f, p: itinerary.distinct_countries_outside(f),
        lambda f, p: traffic.frequent_flyers(f, p),
    ],
)
def test_no_python_and_no_cross_product(tables, build):
    plan = _plan(build(*tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_top_k_is_taken_before_the_merge(tables):
    assert "TakeOrderedAndProject" in _plan(traffic.frequent_flyers(*tables))


def test_ranking_per_year_limits_rows_per_task(tables):
    assert "WindowGroupLimit" in _plan(traffic.top_flyers_per_year(tables[0]))


def test_pairs_share_one_partitioning(tables):
    text = cotravel.pair_rows(tables[0])._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression" in text
