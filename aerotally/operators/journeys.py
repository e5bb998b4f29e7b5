"""Days on which one passenger ID flew more than one person can have flown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.countries import country_as_read


def _connected(routes: Column) -> Column:
    """The countries of a day's routes, as one array for each connected part."""

    def add(parts: Column, route: Column) -> Column:
        ends = F.array(route["from"], route["to"])
        touched = F.filter(parts, lambda part: F.arrays_overlap(part, ends))
        others = F.filter(parts, lambda part: ~F.arrays_overlap(part, ends))
        return F.concat(others, F.array(F.array_distinct(F.concat(F.flatten(touched), ends))))

    return F.aggregate(routes, F.array().cast("array<array<string>>"), add)


def _people(routes: Column) -> Column:
    """The fewest persons who can have taken all legs.

    Each person's legs form one trail.  A connected part needs as many trails as
    departures exceed arrivals, summed over the countries where they do, and one
    where they nowhere do.
    """

    def starting(country: Column) -> Column:
        """Departures from a country beyond the arrivals there."""
        surplus = F.aggregate(
            routes,
            F.lit(0).cast("bigint"),
            lambda n, r: n + F.when(r["from"] == country, r["n"]).otherwise(0) - F.when(r["to"] == country, r["n"]).otherwise(0),
        )
        return F.greatest(surplus, F.lit(0).cast("bigint"))

    def trails(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("bigint"), lambda n, country: n + starting(country))

    one = F.lit(1).cast("bigint")
    return F.aggregate(_connected(routes), F.lit(0).cast("bigint"), lambda n, part: n + F.greatest(trails(part), one))


def impossible_travel(flights: DataFrame) -> DataFrame:
    """Passenger IDs and dates whose legs need at least two people.

    A leg is a distinct (flight ID, from, to) of the day.  One person can take
    legs that follow each other, each from the country where the last one ended.
    Legs are counted per route before a day is put together, so a day holds no
    more than the pairs of countries, however many flights one ID has.
    """
    legs = (
        flights.select("passengerId", "date", "flightId", country_as_read("from").alias("from"), country_as_read("to").alias("to"))
        .dropna()
        .distinct()
    )
    days = (
        legs.groupBy("passengerId", "date", "from", "to").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("passengerId", "date")
        .agg(F.sum("n").alias("legs"), F.collect_list(F.struct("from", "to", "n")).alias("routes"))
        .where("legs > 1")
    )
    return days.select("passengerId", "date", "legs", _people(F.col("routes")).alias("people")).where("people > 1")


# Over boardings with their countries as read (``COUNTRIES_AS_READ_SQL``).
IMPOSSIBLE_TRAVEL_SQL = """
WITH RECURSIVE legs AS (
  SELECT DISTINCT passengerId AS p, "date" AS d, flightId, "from" AS a, "to" AS b FROM flight_data
  WHERE passengerId IS NOT NULL AND "date" IS NOT NULL AND flightId IS NOT NULL AND "from" IS NOT NULL AND "to" IS NOT NULL
), links AS (
  SELECT DISTINCT p, d, a, b FROM legs UNION SELECT p, d, b, a FROM legs UNION SELECT p, d, a, a FROM legs
), reach AS (
  SELECT p, d, a, b FROM links
  UNION SELECT r.p, r.d, r.a, l.b FROM reach r JOIN links l ON r.p = l.p AND r.d = l.d AND r.b = l.a
), parts AS (SELECT p, d, a AS place, min(b) AS part FROM reach GROUP BY 1, 2, 3),
surplus AS (
  SELECT p, d, place, sum(n) AS n FROM (
    SELECT p, d, a AS place, 1 AS n FROM legs UNION ALL SELECT p, d, b, -1 FROM legs) GROUP BY 1, 2, 3
), people AS (
  SELECT p, d, sum(n) AS people FROM (
    SELECT p, d, part, greatest(1, sum(greatest(n, 0))) AS n FROM surplus JOIN parts USING (p, d, place) GROUP BY 1, 2, 3)
  GROUP BY 1, 2
)
SELECT p AS passengerId, d AS "date", count(*) AS legs, CAST(any_value(people) AS BIGINT) AS people
FROM legs JOIN people USING (p, d) GROUP BY 1, 2 HAVING any_value(people) > 1
"""
