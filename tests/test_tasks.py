"""Large tables are spread over more tasks, and brought together once."""

from __future__ import annotations

import datetime as dt

import pytest

from aerotally import session
from aerotally.operators import itinerary, quality, residence, traffic
from helpers import flights_df, passengers_df


@pytest.fixture
def flights(spark):
    return flights_df(spark, " ".join(f"{i % 5},f{i},UK,US,2023-01-{i + 1:02}" for i in range(20)))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("answer", [
    itinerary.longest_run_outside,
    lambda flights: itinerary.longest_run_top(flights, passengers_df(flights.sparkSession, "1,Ann,Lee")),
    itinerary.normalized_longest_run_outside,
    itinerary.longest_run_array,
    itinerary.distinct_countries_outside,
    quality.duplicate_boardings,
    traffic.route_traffic,
    residence.days_outside_per_year,
])
def test_tasks_follow_the_number_of_rows(flights, monkeypatch, answer):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    assert ", 20), REPARTITION_BY_NUM" in _plan(answer(flights))


@pytest.mark.parametrize("answer", [itinerary.distinct_countries_outside, quality.duplicate_boardings])
def test_rows_are_moved_once(flights, answer):
    assert _plan(answer(flights)).count("Exchange") == 1
