"""Worked examples of each question and its edge cases, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from aerotally.operators import cotravel, itinerary, traffic
from helpers import flights_df, passengers_df, rows, sorted_rows

D = dt.date
JAN = ("2023-01-01", "2023-01-31")


def test_flights_per_month_counts_boardings_of_all_years(spark):
    f = flights_df(
        spark,
        "ada,N10,DE,IT,2021-07-04 bo,N10,DE,IT,2021-07-04 ada,N11,IT,DE,2021-12-24 cy,N12,DE,SE,2022-07-30",
    )
    out = traffic.flights_per_month(f)
    assert out.columns == ["Month", "numberOfFlights"]
    assert dict(out.dtypes) == {"Month": "int", "numberOfFlights": "bigint"}
    assert rows(out) == [(7, 3), (12, 1)]


def test_frequent_flyers_most_boardings_first_then_by_id(spark):
    boardings = {"max": 2, "lee": 4, "kim": 2}
    f = flights_df(spark, " ".join(f"{p},{p}{k},NO,SE,2020-04-{k + 1:02}" for p, n in boardings.items() for k in range(n)))
    p = passengers_df(spark, "kim,Kim,Ode lee,Lee,Fay max,Max,Ito")
    out = traffic.frequent_flyers(f, p)
    assert out.columns == ["passengerId", "numberOfFlights", "firstName", "lastName"]
    assert rows(out) == [("lee", 4, "Lee", "Fay"), ("kim", 2, "Kim", "Ode"), ("max", 2, "Max", "Ito")]


def itinerary_of(passenger: str, *countries: str) -> str:
    """One leg a day through the countries."""
    legs = zip(countries, countries[1:])
    return " ".join(f"{passenger},{passenger}{k},{a},{b},2024-03-{k + 1:02}" for k, (a, b) in enumerate(legs))


def test_longest_run_outside(spark):
    trips = [
        itinerary_of("away", "NO", "SE", "FI", "EE", "LV", "LT"),
        itinerary_of("loop", "UK", "IE", "UK", "ES", "PT", "UK", "IE"),
        itinerary_of("home", "IE", "UK"),
    ]
    out = itinerary.longest_run_outside(flights_df(spark, " ".join(trips)))
    assert dict(out.dtypes) == {"passengerId": "string", "longestRun": "int"}
    assert rows(out) == [("away", 5), ("loop", 2), ("home", 0)]


def crews(*flights: str) -> str:
    """One flight a day, each given as its passengers' letters."""
    return " ".join(f"{p},G{k},AT,CH,2024-05-{k + 1:02}" for k, crew in enumerate(flights) for p in crew)


def test_flown_together_more_than_three(spark):
    out = cotravel.flown_together(flights_df(spark, crews("abc", "abc", "abc", "ab", "ab")))
    assert out.columns == ["passenger1Id", "passenger2Id", "numberOfFlightsTogether"]
    assert rows(out) == [("a", "b", 5)]


def test_flown_together_exactly_three_is_not_kept(spark):
    assert rows(cotravel.flown_together(flights_df(spark, crews("xyz", "zyx", "yxz", "x", "y")))) == []


def test_flown_together_empty_input(spark):
    assert rows(cotravel.flown_together(flights_df(spark, ""))) == []


def test_flown_together_between_includes_both_ends_and_labels_them(spark):
    f = flights_df(spark, crews("ef", "efg", "f", "ef", "eg", "ef"))
    out = cotravel.flown_together_between(f, 3, "2024-05-01", "2024-05-04")
    assert dict(out.dtypes)["From"] == "date"
    assert rows(out) == [("e", "f", 3, D(2024, 5, 1), D(2024, 5, 4))]


def test_null_dates_and_years(spark):
    f = flights_df(spark, "1,A,X,Y,2022-01-05 2,A,X,Y,2022-01-05 1,B,X,Y,2023-01-05 1,C,X,Y,null")
    assert rows(traffic.flights_per_month(f)) == [(None, 1), (1, 3)]
    assert rows(traffic.distinct_flights_per_month(f)) == [(None, 1), (1, 2)]


def test_text_order_missing_and_duplicate_passengers(spark):
    f = flights_df(spark, "2,A,X,Y,2023-01-01 10,A,X,Y,2023-01-01 7,B,X,Y,2023-01-01")
    p = passengers_df(spark, "2,a,b 2,c,d 10,e,f 9,g,h")
    assert rows(traffic.frequent_flyers(f, p)) == [
        ("10", 1, "e", "f"),
        ("2", 1, "a", "b"),
        ("2", 1, "c", "d"),
    ]
    assert rows(cotravel.flown_together(f, 1)) == [("10", "2", 1)]


E3 = (
    "1,A,US,FR,2023-01-01 1,B,FR,DE,2023-01-02 1,C,DE,FR,2023-01-03 1,D,FR,DE,2023-01-04 "
    "2,E,FR,UK,2023-01-01 3,F,UK,FR,2023-01-01 3,G,FR,null,2023-01-02 3,H,FR,uk,2023-01-03 "
    "4,I,UK,null,2023-01-01"
)


def test_runs_count_repeats_and_skip_null_destinations(spark):
    f = flights_df(spark, E3)
    assert sorted_rows(itinerary.longest_run_outside(f)) == [("1", 4), ("2", 0), ("3", 2), ("4", 0)]
    assert sorted_rows(itinerary.distinct_countries_outside(f)) == [
        ("1", 3),
        ("2", 1),
        ("3", 2),
        ("4", 0),
    ]


def test_same_day_legs_order_by_flight(spark):
    f = flights_df(spark, "1,A,UK,FR,2023-01-01 1,C,DE,UK,2023-01-02 1,B,FR,DE,2023-01-02")
    assert rows(itinerary.longest_run_outside(f)) == [("1", 2)]


@pytest.mark.parametrize(
    "text, q4, q5, q6",
    [
        (
            "1,A,X,Y,2023-01-01 1,A,X,Y,2023-01-01 2,A,X,Y,2023-01-01 2,A,X,Y,2023-01-01",
            [("1", "2", 4)],
            [("1", "2", 1)],
            [("1", "2", 4)],
        ),
        ("1,A,X,Y,2023-01-01 2,A,X,Y,2023-01-02", [("1", "2", 1)], [], [("1", "2", 1)]),
        (
            "1,A,X,Y,2023-01-01 2,A,X,Y,2023-01-01 1,A,X,Y,2023-01-02 2,A,X,Y,2023-01-02",
            [("1", "2", 4)],
            [("1", "2", 1)],
            [("1", "2", 4)],
        ),
        (
            "1,A,X,Y,2022-12-31 2,A,X,Y,2022-12-31 1,B,X,Y,2023-01-01 2,B,X,Y,2023-01-01 "
            "1,C,X,Y,2023-01-31 2,C,X,Y,2023-01-31 1,D,X,Y,2023-02-01 2,D,X,Y,2023-02-01",
            [("1", "2", 4)],
            [("1", "2", 2)],
            [("1", "2", 2)],
        ),
        ("1,null,X,Y,2023-01-01 2,null,X,Y,2023-01-01 null,A,X,Y,2023-01-01 1,A,X,Y,2023-01-01", [], [], []),
    ],
)
def test_pair_counts_differ_as_specified(spark, text, q4, q5, q6):
    f = flights_df(spark, text)
    assert rows(cotravel.flown_together(f, 1)) == q4
    between = cotravel.flown_together_between(f, 1, *JAN)
    assert [r[:3] for r in rows(between)] == q5
    assert all(r[3:] == (D(2023, 1, 1), D(2023, 1, 31)) for r in rows(between))
    assert rows(cotravel.flown_together_between_rows(f, 1, *JAN)) == q6


def test_between_requires_positive_minimum(spark):
    with pytest.raises(ValueError):
        cotravel.flown_together_between(flights_df(spark, ""), 0, *JAN)
