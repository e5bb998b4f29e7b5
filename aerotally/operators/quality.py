"""Data-quality checks on boardings and passengers.

All checks are aggregates or anti-joins on the ID columns, with text
compared exactly: "12" and "12 " are different passengers, "UK" and "uk"
different countries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.schema import FLIGHT_COLUMNS
from aerotally.session import row_tasks

# Reasons a boarding is unusable, in the order they are checked.
MISSING_REASONS = (
    ("passengerId", "missing passengerId"),
    ("flightId", "missing flightId"),
    ("date", "missing date"),
)

# A country code: exactly two capital letters A to Z.
COUNTRY_CODE_PATTERN = r"^[A-Z]{2}\z"


def duplicate_boardings(flights: DataFrame) -> DataFrame:
    """(passenger, flight) combinations recorded more than once.

    ``rows`` counts the group's rows, ``identical`` the rows that repeat
    another row of the group in all five columns, ``dates`` the distinct
    non-null dates.
    """
    usable = flights.where(F.col("passengerId").isNotNull() & F.col("flightId").isNotNull())
    # Brought together once, by the two columns that all counts are about.
    together = usable.repartition(row_tasks(flights), "passengerId", "flightId")
    same = together.groupBy(*[F.col(f"`{c}`") for c in FLIGHT_COLUMNS]).agg(F.count(F.lit(1)).alias("copies"))
    return (
        same.groupBy("passengerId", "flightId")
        .agg(
            F.sum("copies").alias("rows"),
            F.sum(F.col("copies") - 1).alias("identical"),
            F.count_distinct("date").alias("dates"),
        )
        .where(F.col("rows") > 1)
    )


def flyers_without_passenger(flights: DataFrame, passengers: DataFrame) -> DataFrame:
    """Passenger IDs that fly but have no passenger row, with their boardings."""
    counts = (
        flights.where(F.col("passengerId").isNotNull())
        .groupBy("passengerId")
        .agg(F.count(F.lit(1)).alias("boardings"))
    )
    known = passengers.select("passengerId").where(F.col("passengerId").isNotNull())
    return counts.join(known, "passengerId", "left_anti")


def idle_passengers(passengers: DataFrame, flights: DataFrame) -> DataFrame:
    """Passenger rows (non-null ID) of people who never appear in the boardings."""
    # Combined before the shuffle, so a passenger with very many rows sends one per task.
    flyers = flights.select("passengerId").where(F.col("passengerId").isNotNull()).distinct()
    return (
        passengers.where(F.col("passengerId").isNotNull())
        .join(flyers, "passengerId", "left_anti")
        .select("passengerId", "firstName", "lastName")
    )


def passenger_duplicates(passengers: DataFrame) -> DataFrame:
    """Passenger IDs with more than one row; ``variants`` counts the distinct
    (first, last) name combinations, null being a value of its own."""
    return (
        passengers.where(F.col("passengerId").isNotNull())
        .groupBy("passengerId")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct("firstName", "lastName")).alias("variants"),
        )
        .where(F.col("rows") > 1)
    )


def country_code_audit(flights: DataFrame) -> DataFrame:
    """Country values of ``from`` and ``to`` that are not two capital letters
    (null included), with the number of rows carrying each."""
    values = flights.select(
        F.explode(
            F.array(
                F.struct(F.lit("from").alias("field"), F.col("from").alias("value")),
                F.struct(F.lit("to").alias("field"), F.col("to").alias("value")),
            )
        ).alias("v")
    ).select("v.field", "v.value")
    bad = F.col("value").isNull() | ~F.col("value").rlike(COUNTRY_CODE_PATTERN)
    return values.where(bad).groupBy("field", "value").agg(F.count(F.lit(1)).alias("rows"))


def quarantine_reason(flights: DataFrame) -> DataFrame:
    """Every boarding with ``reason``: null when usable, else the first of
    passengerId, flightId, date that is missing.  Blank text is not missing."""
    reason = F.lit(None).cast("string")
    for col, text in reversed(MISSING_REASONS):
        reason = F.when(F.col(col).isNull(), F.lit(text)).otherwise(reason)
    return flights.select(*[F.col(f"`{c}`") for c in FLIGHT_COLUMNS], reason.alias("reason"))


def write_quarantine(checked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write usable rows to ``clean_path`` and the others, with their reason,
    to ``quarantine_path``; both must be new paths."""
    checked.where(F.col("reason").isNull()).drop("reason").write.parquet(clean_path)
    checked.where(F.col("reason").isNotNull()).write.parquet(quarantine_path)


DUPLICATE_BOARDINGS_SQL = """
SELECT passengerId, flightId, count(*) AS "rows",
       count(*) - count(DISTINCT ("passengerId", flightId, "from", "to", "date")) AS identical,
       count(DISTINCT "date") AS dates
FROM flight_data WHERE passengerId IS NOT NULL AND flightId IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""

FLYERS_WITHOUT_PASSENGER_SQL = """
SELECT passengerId, count(*) AS boardings FROM flight_data f
WHERE passengerId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM passengers p WHERE p.passengerId = f.passengerId)
GROUP BY 1
"""

IDLE_PASSENGERS_SQL = """
SELECT passengerId, firstName, lastName FROM passengers p
WHERE passengerId IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM flight_data f WHERE f.passengerId = p.passengerId)
"""

PASSENGER_DUPLICATES_SQL = """
SELECT passengerId, count(*) AS "rows", count(DISTINCT (firstName, lastName)) AS variants
FROM passengers WHERE passengerId IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

COUNTRY_CODE_AUDIT_SQL = """
WITH v AS (SELECT 'from' AS field, "from" AS value FROM flight_data
           UNION ALL SELECT 'to', "to" FROM flight_data)
SELECT field, value, count(*) AS "rows" FROM v
WHERE value IS NULL OR NOT regexp_full_match(value, '[A-Z]{2}')
GROUP BY 1, 2
"""

QUARANTINE_SQL = """
SELECT passengerId, flightId, "from", "to", "date",
       CASE WHEN passengerId IS NULL THEN 'missing passengerId'
            WHEN flightId IS NULL THEN 'missing flightId'
            WHEN "date" IS NULL THEN 'missing date' END AS reason
FROM flight_data
"""
