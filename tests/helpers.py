"""Small builders for test inputs and result comparison."""

from __future__ import annotations

import datetime as dt

from aerotally.schema import FLIGHT_SCHEMA, PASSENGER_SCHEMA


def _value(text: str):
    return None if text == "null" else text


def flights_df(spark, text: str):
    """Boardings from 'passenger,flight,from,to,date' items separated by spaces."""
    rows = []
    for item in text.split():
        p, f, a, b, d = item.split(",")
        date = None if d == "null" else dt.date.fromisoformat(d)
        rows.append((_value(p), _value(f), _value(a), _value(b), date))
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def passengers_df(spark, text: str):
    rows = [tuple(_value(x) for x in item.split(",")) for item in text.split()]
    return spark.createDataFrame(rows, PASSENGER_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def sorted_rows(df):
    return sorted(rows(df), key=lambda r: tuple((x is None, str(x)) for x in r))
