"""Traffic counts: boardings and flights per month, frequent flyers, routes.

A boarding is one row: one passenger on one flight.  "Flights per month"
therefore counts boardings unless it says distinct flights.  All counts are
plain aggregates, so Spark combines them map-side before the shuffle and a
hot key (the placeholder passenger, the busiest route) costs no more than a
cold one.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.countries import country_as_read
from aerotally.session import row_tasks

DateLike = _dt.date | str


def _date(value: DateLike) -> _dt.date:
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(value)


def flights_between(flights: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Boardings whose date lies in ``[start, end]``, both ends included.

    Null dates fall outside every range.  The predicate is a plain column
    comparison, so it reaches the Parquet scan as a pushed filter.
    """
    return flights.where(F.col("date").between(F.lit(_date(start)), F.lit(_date(end))))


def flights_per_month(flights: DataFrame) -> DataFrame:
    """Boardings per month of year, years merged; null dates form a null month."""
    return (
        flights.groupBy(F.month("date").cast("int").alias("Month"))
        .agg(F.count(F.lit(1)).alias("numberOfFlights"))
        .orderBy(F.asc_nulls_first("Month"))
    )


def distinct_flights_per_month(flights: DataFrame) -> DataFrame:
    """Distinct flight IDs per month of year (a flight counts once per month)."""
    return (
        flights.groupBy(F.month("date").cast("int").alias("Month"))
        .agg(F.count_distinct("flightId").alias("numberOfFlights"))
        .orderBy(F.asc_nulls_first("Month"))
    )


def distinct_flyers_per_month(flights: DataFrame) -> DataFrame:
    """Distinct passenger IDs per month of year."""
    return (
        flights.groupBy(F.month("date").cast("int").alias("Month"))
        .agg(F.count_distinct("passengerId").alias("passengers"))
        .orderBy(F.asc_nulls_first("Month"))
    )


def approx_flyers_per_month(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct passengers per month of year (HyperLogLog++).

    Each task keeps one small sketch per month, so no passenger ID is
    shuffled; ``rsd`` is the relative standard deviation of the estimate.
    """
    return (
        flights.groupBy(F.month("date").cast("int").alias("Month"))
        .agg(F.approx_count_distinct("passengerId", rsd).cast("double").alias("passengers"))
        .orderBy(F.asc_nulls_first("Month"))
    )


def flights_per_year_month(flights: DataFrame) -> DataFrame:
    """Boardings and distinct flights per calendar month, years apart."""
    return (
        flights.groupBy(
            F.year("date").cast("int").alias("year"),
            F.month("date").cast("int").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("boardings"),
            F.count_distinct("flightId").alias("flights"),
        )
        .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))
    )


def boardings_per_passenger(flights: DataFrame) -> DataFrame:
    """Rows per non-null passenger ID, repeats included."""
    return (
        flights.where(F.col("passengerId").isNotNull())
        .groupBy("passengerId")
        .agg(F.count(F.lit(1)).alias("numberOfFlights"))
    )


def top_named_flyers(counts: DataFrame, passengers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` named passengers with the greatest ``numberOfFlights`` of
    ``counts``, one row per passenger.

    The join comes before the cut: a flyer without a passenger row takes no
    place, and an ID with two passenger rows takes two.  Ties break on ID,
    first and last name, as text.  ``orderBy().limit()`` is planned as a
    per-partition top-k merged in one task, so only ``k`` rows per partition
    travel.
    """
    names = passengers.where(F.col("passengerId").isNotNull()).select(
        "passengerId", "firstName", "lastName"
    )
    return (
        counts.join(names, "passengerId", "inner")
        .select("passengerId", "numberOfFlights", "firstName", "lastName")
        .orderBy(
            F.desc("numberOfFlights"),
            F.asc_nulls_first("passengerId"),
            F.asc_nulls_first("firstName"),
            F.asc_nulls_first("lastName"),
        )
        .limit(k)
    )


def frequent_flyers(flights: DataFrame, passengers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` named passengers with the most boardings, counted before
    names are joined."""
    return top_named_flyers(boardings_per_passenger(flights), passengers, k)


def frequent_flyers_between(
    flights: DataFrame,
    passengers: DataFrame,
    start: DateLike,
    end: DateLike,
    k: int = 100,
) -> DataFrame:
    """``frequent_flyers`` over the boardings of an inclusive date range."""
    return frequent_flyers(flights_between(flights, start, end), passengers, k)


def frequent_flyers_per_route(flights: DataFrame, passengers: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` named passengers with the most boardings on each route.

    Countries are read as ``country_as_read`` has them; rows without one of
    the two are left out.  Names and ties are treated as in
    ``top_named_flyers``.  The rank limit is applied per partition before the
    shuffle by route, so a busy route sends few rows.
    """
    counts = (
        flights.where(F.col("passengerId").isNotNull())
        .select(country_as_read("from").alias("from"), country_as_read("to").alias("to"), "passengerId")
        .where(F.col("from").isNotNull() & F.col("to").isNotNull())
        .groupBy("from", "to", "passengerId")
        .agg(F.count(F.lit(1)).alias("numberOfFlights"))
    )
    best_first = Window.partitionBy("from", "to").orderBy(
        F.desc("numberOfFlights"),
        F.asc_nulls_first("passengerId"),
        F.asc_nulls_first("firstName"),
        F.asc_nulls_first("lastName"),
    )
    return (
        counts.join(passengers.select("passengerId", "firstName", "lastName"), "passengerId")
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("from", "to", "rank", "passengerId", "numberOfFlights", "firstName", "lastName")
    )


def top_flyers_per_year(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` passengers with most boardings in each calendar year.

    ``row_number() <= k`` lets Spark insert a partial per-partition group
    limit before the shuffle, so each year's ranking receives at most ``k``
    rows per task rather than every passenger of the year.
    """
    counts = (
        flights.where(F.col("date").isNotNull() & F.col("passengerId").isNotNull())
        .groupBy(F.year("date").cast("int").alias("year"), "passengerId")
        .agg(F.count(F.lit(1)).alias("boardings"))
    )
    w = Window.partitionBy("year").orderBy(F.desc("boardings"), F.asc("passengerId"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("year", "rank", "passengerId", "boardings")
    )


def route_traffic(flights: DataFrame) -> DataFrame:
    """Boardings, distinct flights and distinct passengers per (from, to) as
    recorded; null is a route end of its own."""
    tasks = row_tasks(flights)

    def distinct(column: str, name: str) -> DataFrame:
        # Rows are spread by the counted value too, as a busy route is too much for one task.
        seen = flights.select("from", "to", column).repartition(tasks, "from", "to", column)
        return seen.groupBy("from", "to", column).agg(F.count(F.lit(1)).alias("n")).select(
            "from", "to", "n", F.col(column).isNotNull().cast("long").alias(name)
        )

    per_flight = distinct("flightId", "flights").withColumn("passengers", F.lit(0).cast("long"))
    per_passenger = distinct("passengerId", "passengers").withColumn("n", F.lit(0).cast("long")).withColumn("flights", F.lit(0).cast("long"))
    return per_flight.unionByName(per_passenger).groupBy("from", "to").agg(
        F.sum("n").alias("boardings"), F.sum("flights").alias("flights"), F.sum("passengers").alias("passengers")
    )


def flights_per_passenger_quantiles(
    flights: DataFrame,
    quantiles=(0.5, 0.9, 0.99, 0.999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of boardings per passenger.

    ``percentile_approx`` merges per-task Greenwald-Khanna summaries; its
    rank error is at most ``1 / accuracy`` of the number of passengers, and
    every value returned is an observed count.
    """
    qs = [float(q) for q in quantiles]
    values = boardings_per_passenger(flights).agg(
        F.percentile_approx("numberOfFlights", qs, accuracy).alias("v")
    )
    return values.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v")))
    ).select(
        F.col("col.q").alias("quantile"), F.col("col.v").cast("bigint").alias("value")
    )


FLIGHTS_PER_MONTH_SQL = """
SELECT CAST(month("date") AS INTEGER) AS "Month", count(*) AS "numberOfFlights"
FROM flight_data GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DISTINCT_FLIGHTS_PER_MONTH_SQL = """
SELECT CAST(month("date") AS INTEGER) AS "Month",
       count(DISTINCT flightId) AS "numberOfFlights"
FROM flight_data GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

DISTINCT_FLYERS_PER_MONTH_SQL = """
SELECT CAST(month("date") AS INTEGER) AS "Month",
       count(DISTINCT passengerId) AS passengers
FROM flight_data GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

FLIGHTS_PER_YEAR_MONTH_SQL = """
SELECT CAST(year("date") AS INTEGER) AS "year", CAST(month("date") AS INTEGER) AS "month",
       count(*) AS boardings, count(DISTINCT flightId) AS flights
FROM flight_data GROUP BY 1, 2
"""

FLIGHTS_BETWEEN_SQL = """
SELECT passengerId, flightId, "from", "to", "date" FROM flight_data
WHERE "date" BETWEEN DATE '{start}' AND DATE '{end}'
"""

FREQUENT_FLYERS_SQL = """
WITH counts AS (
  SELECT passengerId, count(*) AS numberOfFlights FROM flight_data
  WHERE passengerId IS NOT NULL {where} GROUP BY passengerId
)
SELECT c.passengerId, c.numberOfFlights, p.firstName, p.lastName
FROM counts c JOIN passengers p ON c.passengerId = p.passengerId
ORDER BY numberOfFlights DESC, c.passengerId NULLS FIRST, firstName NULLS FIRST,
         lastName NULLS FIRST
LIMIT {k}
"""

FREQUENT_FLYERS_PER_ROUTE_SQL = """
SELECT "from", "to", CAST(row_number() OVER (
         PARTITION BY "from", "to"
         ORDER BY n DESC, c.passengerId NULLS FIRST, firstName NULLS FIRST, lastName NULLS FIRST) AS INTEGER) AS rank,
       c.passengerId, n AS numberOfFlights, firstName, lastName
FROM (SELECT "from", "to", passengerId, count(*) AS n FROM flight_data
      WHERE "from" IS NOT NULL AND "to" IS NOT NULL GROUP BY ALL) c
JOIN passengers p ON c.passengerId = p.passengerId
QUALIFY rank <= {k}
"""

TOP_FLYERS_PER_YEAR_SQL = """
WITH counts AS (
  SELECT CAST(year("date") AS INTEGER) AS "year", passengerId, count(*) AS boardings
  FROM flight_data WHERE "date" IS NOT NULL AND passengerId IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY "year"
         ORDER BY boardings DESC, passengerId) AS INTEGER) AS "rank" FROM counts
)
SELECT "year", "rank", passengerId, boardings FROM ranked WHERE "rank" <= {k}
"""

ROUTE_TRAFFIC_SQL = """
SELECT "from", "to", count(*) AS boardings, count(DISTINCT flightId) AS flights,
       count(DISTINCT passengerId) AS passengers
FROM flight_data GROUP BY 1, 2
"""
