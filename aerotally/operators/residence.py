"""Where passengers stay between flights: days spent outside a country, per year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.countries import country_as_read
from aerotally.session import row_tasks


def days_outside_per_year(flights: DataFrame, country: str = "UK") -> DataFrame:
    """Per passenger and calendar year: the days on which their place is known,
    and those of them outside ``country``.

    A passenger is where their last flight so far went, from their first flight
    day to their last; of one day's flights the last by flight ID counts.  Each
    stay is one interval, cut at the ends of years; no row stands for a day.
    """
    last = F.max(F.struct("flightId", country_as_read("to").alias("place")))
    tasks = row_tasks(flights)
    stays = (
        flights.where("passengerId IS NOT NULL AND date IS NOT NULL AND to IS NOT NULL")
        .select("passengerId", "date", "flightId", "to")
        .repartition(tasks, "passengerId", "date")
        .groupBy("passengerId", "date").agg(last["place"].alias("place"))
        .repartition(tasks, "passengerId")
    )
    # One row a day and passenger at most, so a window holds no more than the calendar.
    following = F.lead("date").over(Window.partitionBy("passengerId").orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.col("date"))
    by_year = stays.withColumn("until", until).withColumn(
        "year", F.explode(F.sequence(F.year("date"), F.year("until")))
    )
    first = F.greatest("date", F.make_date("year", F.lit(1), F.lit(1)))
    final = F.least("until", F.make_date("year", F.lit(12), F.lit(31)))
    days = F.datediff(final, first) + 1
    return by_year.groupBy("passengerId", "year").agg(
        F.sum(days).cast("int").alias("daysKnown"),
        F.sum(F.when(F.col("place") != country, days).otherwise(0)).cast("int").alias("daysOutside"),
    )


# Over boardings with their countries as read (``COUNTRIES_AS_READ_SQL``), day by day.
DAYS_OUTSIDE_PER_YEAR_SQL = """
WITH legs AS (
  SELECT passengerId, "date", "to", row_number() OVER (
    PARTITION BY passengerId, "date" ORDER BY flightId DESC NULLS LAST, "to" DESC) AS n
  FROM flight_data WHERE passengerId IS NOT NULL AND "date" IS NOT NULL AND "to" IS NOT NULL
), days AS (
  SELECT passengerId, unnest(generate_series(min("date"), max("date"), INTERVAL 1 DAY))::DATE AS "day"
  FROM legs GROUP BY passengerId
)
SELECT d.passengerId, CAST(year("day") AS INT) AS "year", CAST(count(*) AS INT) AS daysKnown,
       CAST(count(*) FILTER (l."to" <> '{country}') AS INT) AS daysOutside
FROM days d ASOF JOIN (SELECT * FROM legs WHERE n = 1) l ON d.passengerId = l.passengerId AND d."day" >= l."date"
GROUP BY 1, 2
"""
