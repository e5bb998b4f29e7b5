"""Stretches abroad stay the same when the days of busy passengers are cut up."""

from __future__ import annotations

import pytest

from aerotally.operators import itinerary
from aerotally.sources.tables import read_flights
from helpers import sorted_rows


@pytest.mark.parametrize("answer", [
    itinerary.longest_run_outside, itinerary.longest_run_array, itinerary.distinct_countries_outside,
])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_in_slices(spark, data_dir, answer, folder):
    flights = read_flights(spark, f"{data_dir}/{folder}")
    assert sorted_rows(answer(flights, most_legs=3)) == sorted_rows(answer(flights))


def test_a_busy_day_is_in_several_slices(spark, data_dir):
    flights = read_flights(spark, f"{data_dir}/sf0.001").where("passengerId = '0'")
    sliced = itinerary.in_slices(flights, most_legs=10)
    assert sliced.select("slice").distinct().count() > 1
    assert {r["slice"] for r in itinerary.in_slices(flights).select("slice").distinct().collect()} == {0}
