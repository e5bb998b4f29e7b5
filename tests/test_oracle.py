"""Each analysis against its SQL statement of the same question, run by DuckDB
over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from aerotally.operators import cotravel, itinerary, quality
from aerotally.sources.tables import  read_flights, read_passengers, read_range_requests
from helpers import rows

TABLES = ("flight_data", "passengers", "boarding_feed", "csv_lines", "range_requests")
YEAR = {"start": "2023-01-01", "end": "2023-12-31"}


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con

TRACE = {"start": "2023-03-01", "outbreak_end": "2023-03-20", "trace_end": "2023-05-10"}

# Small scale for the two whose output grows with the square of a group.
SMALL_ONLY = {
    "itinerary_so_far": (
        lambda f, p, r: itinerary.itinerary_so_far(f),
        itinerary.ITINERARY_SO_FAR_SQL,
        False,
    ),
    "flight_pairs": (lambda f, p, r: cotravel.flight_pairs(f), cotravel.FLIGHT_PAIRS_SQL, False),
}


def _check(spark, folder, case):
    build, sql, ordered = case
    f, p = read_flights(spark, folder), read_passengers(spark, folder)
    r = read_range_requests(spark, folder)
    got = rows(build(f, p, r))
    expected = [tuple(x) for x in _duck(folder).execute(sql).fetchall()]
    if not ordered:
        got, expected = sorted(got, key=_key), sorted(expected, key=_key)
    assert len(got) == len(expected)
    assert got == expected


@pytest.mark.parametrize("name", sorted(SMALL_ONLY))
def test_matches_sql_at_sf0_001(spark, data_dir, name):
    _check(spark, os.path.join(data_dir, "sf0.001"), SMALL_ONLY[name])
