"""Contact tracing: who may have caught an infection on a flight, and from how far.

Exposures spread along time only: whoever was exposed on one day may pass it on
to everyone else on the flights they take within the following days.  So each
exposure is a (passenger, date), and its number of links is that of the round of
the search that finds it first.  A round looks only at what the last one found:
the flights that these passengers boarded within the window, then the others on
board.  Every round's findings are checkpointed, so its plan doesn't hold the
rounds before it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.traffic import DateLike, _date, flights_between
from aerotally.session import ensure_checkpoint_dir

# Stands for unidentified travellers, who can't be traced.
UNIDENTIFIED = "0"


def exposure_trace(
    flights: DataFrame, origin: str, start: DateLike, outbreak_end: DateLike, trace_end: DateLike, days: int = 14
) -> DataFrame:
    """Everyone exposed from the outbreak's flights on, until ``trace_end``.

    All on a flight from ``origin`` during the outbreak are exposed with 0
    links.  Later on, all on a flight are exposed when someone else on it was
    exposed 1 to ``days`` days before, with one link more.  Per passenger:
    the first exposure, the number of days with one, and the fewest links.
    """
    ensure_checkpoint_dir(flights.sparkSession)
    boarded = (
        flights_between(flights, start, trace_end)
        .where(F.col("flightId").isNotNull() & (F.col("passengerId") != UNIDENTIFIED))
        .groupBy("passengerId", "flightId", "date")
        .agg(F.coalesce(F.max(F.col("from") == origin), F.lit(False)).alias("leaves"))
        .checkpoint()
    )
    sources = boarded.where(F.col("leaves") & (F.col("date") <= F.lit(_date(outbreak_end)))).select("flightId", "date")
    found = _on_board(boarded, sources.distinct()).checkpoint()
    rounds = []
    while not found.isEmpty():
        rounds.append(found.withColumn("links", F.lit(len(rounds))))
        known = reduce(DataFrame.unionByName, rounds)
        found = _next_exposures(boarded, found, days).join(known, ["passengerId", "date"], "left_anti").checkpoint()
    exposures = reduce(DataFrame.unionByName, rounds) if rounds else found.withColumn("links", F.lit(0))
    # The rounds never find the same passenger and date twice.
    return exposures.groupBy("passengerId").agg(
        F.min("date").alias("firstExposed"), F.count(F.lit(1)).alias("exposedDays"), F.min("links").alias("links")
    )


def _on_board(boarded: DataFrame, flights: DataFrame) -> DataFrame:
    return boarded.join(flights, ["flightId", "date"], "left_semi").select("passengerId", "date").distinct()


def _next_exposures(boarded: DataFrame, found: DataFrame, days: int) -> DataFrame:
    """Passengers and dates exposed by those ``found`` in the last round."""
    earlier = found.select(F.col("passengerId").alias("carrier"), F.col("date").alias("since"))
    within = F.datediff("date", "since").between(1, days)
    carried = boarded.join(earlier, (F.col("passengerId") == F.col("carrier")) & within, "left_semi")
    # With a single carrier on board, everyone but the carrier is exposed.
    infected = carried.groupBy("flightId", "date").agg(F.min("passengerId").alias("one"), F.max("passengerId").alias("other"))
    return (
        boarded.join(infected, ["flightId", "date"])
        .where((F.col("passengerId") != F.col("one")) | (F.col("passengerId") != F.col("other")))
        .select("passengerId", "date").distinct()
    )


# Keeps every number of links by which an exposure can be reached, not only the fewest.
EXPOSURE_TRACE_SQL = """
WITH RECURSIVE b AS (
  SELECT passengerId AS p, flightId AS f, "date" AS d, max(coalesce("from" = '{origin}', false)) AS leaves
  FROM flight_data WHERE passengerId <> '0' AND flightId IS NOT NULL
    AND "date" BETWEEN DATE '{start}' AND DATE '{trace_end}' GROUP BY ALL
), e AS (
  SELECT DISTINCT x.p, x.d, 0 AS links FROM b x JOIN b y ON x.f = y.f AND x.d = y.d
  WHERE y.leaves AND y.d <= DATE '{outbreak_end}'
  UNION
  SELECT x.p, x.d, e.links + 1 FROM e JOIN b y ON y.p = e.p AND y.d - e.d BETWEEN 1 AND {days}
    JOIN b x ON x.f = y.f AND x.d = y.d AND x.p <> y.p
)
SELECT p AS passengerId, min(d) AS firstExposed, count(DISTINCT d) AS exposedDays, CAST(min(links) AS INT) AS links
FROM e GROUP BY p
"""
