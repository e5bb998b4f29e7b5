"""Tracing, residence and route questions on small made-up boardings."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from aerotally.operators import exposure, residence
from helpers import flights_df, sorted_rows


def _day(n):
    return dt.date(2024, 6, 1) + dt.timedelta(days=n)


def _traced(rows, origin, outbreak, end, window):
    """Day by day: the fewest links of everyone exposed on that day."""
    found = {}
    for n in range(end + 1):
        on_board = {}
        for p, f, start, _, day in rows:
            if day == _day(n) and p not in (None, "0") and f:
                on_board.setdefault(f, {}).setdefault(p, False)
                on_board[f][p] |= start == origin
        today = {}
        for people in on_board.values():
            for p in people:
                links = [found[q, m] + 1 for q in people if q != p for m in range(n - window, n) if (q, m) in found]
                if n <= outbreak and any(people.values()):
                    links.append(0)
                if links:
                    today[p, n] = min(today.get((p, n), 99), min(links))
        found |= today
    people = {p for p, _ in found}
    return sorted(
        (p, _day(min(n for q, n in found if q == p)), sum(q == p for q, _ in found), min(v for (q, _), v in found.items() if q == p))
        for p in people
    )


@pytest.mark.parametrize("seed", range(3))
def test_exposure_as_day_by_day(spark, seed):
    pick = random.Random(seed)
    people = [*"123456789", "0", "null"]
    rows = [(pick.choice(people), f"F{pick.randrange(9)}", pick.choice(["US", "FR", "null"]), "UK", pick.randrange(-3, 40)) for _ in range(150)]
    rows += rows[:20]
    text = " ".join(f"{p},{f},{a},{b},{_day(n)}" for p, f, a, b, n in rows)
    expected = _traced([(None if p == "null" else p, f, a, b, _day(n)) for p, f, a, b, n in rows], "US", 4, 30, 5)
    got = exposure.exposure_trace(flights_df(spark, text), "US", _day(0), _day(4), _day(30), days=5)
    assert sorted_rows(got) == expected


def test_nobody_exposed(spark):
    boardings = flights_df(spark, "1,A,FR,UK,2024-06-02 2,A,FR,UK,2024-06-02")
    assert exposure.exposure_trace(boardings, "US", "2024-06-01", "2024-06-30", "2024-07-31").isEmpty()


def test_stay_over_the_end_of_a_year(spark):
    boardings = flights_df(spark, "1,A,UK,fr,2022-12-30 1,A,UK,fr,2022-12-30 1,B,FR,UK,2023-01-03 2,C,UK,FR,2023-05-01 2,D,FR,UK,null")
    assert sorted_rows(residence.days_outside_per_year(boardings)) == [("1", 2022, 2, 2), ("1", 2023, 3, 2), ("2", 2023, 1, 1)]
