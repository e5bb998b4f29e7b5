"""One clean boardings table from all places where boardings are recorded."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.countries import country_as_read
from aerotally.schema import FLIGHT_COLUMNS

# What a boarding can't do without.
NEEDED = ("passengerId", "flightId", "date")


def _filled(name: str) -> Column:
    """Text without outer spaces; null where nothing is left."""
    return F.nullif(F.trim(name), F.lit(""))


def cleaned(boardings: DataFrame, source: str) -> DataFrame:
    """Boardings in the common form, marked with where they come from."""
    return boardings.select(
        _filled("passengerId").alias("passengerId"),
        _filled("flightId").alias("flightId"),
        country_as_read(_filled("from")).alias("from"),
        country_as_read(_filled("to")).alias("to"),
        "date",
        F.lit(source).alias("source"),
    )


def earliest_deliveries(feed: DataFrame) -> DataFrame:
    """The boarding of each feed event, as first delivered."""
    first = F.min_by(F.struct(*FLIGHT_COLUMNS), "receivedAt").alias("first")
    return feed.groupBy("eventId").agg(first).select("first.*")


def unify_boardings(table: DataFrame, feed: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Write ``folder/boardings`` and ``folder/set_aside``; return the boardings.

    Boardings that agree in every column after cleaning become one row, with
    how often the stored table, the feed's events and the files' lines had it.
    Rows without a passenger, flight or date are set aside with their source
    and the names of what they lack; both tables together account for all rows.
    """
    rows = cleaned(table, "table").unionByName(cleaned(earliest_deliveries(feed), "feed")).unionByName(cleaned(files, "files"))
    lacking = F.array_compact(F.array(*[F.when(F.col(name).isNull(), F.lit(name)) for name in NEEDED]))
    usable = F.size(lacking) == 0
    unified = rows.where(usable).groupBy(*FLIGHT_COLUMNS).agg(
        *[F.count_if(F.col("source") == source).alias(name)
          for source, name in (("table", "tableRows"), ("feed", "feedEvents"), ("files", "fileLines"))]
    )
    unified.write.parquet(os.path.join(folder, "boardings"))
    rows.where(~usable).withColumn("lacking", lacking).write.parquet(os.path.join(folder, "set_aside"))
    return table.sparkSession.read.parquet(os.path.join(folder, "boardings"))


# Over the table and the feed; ``{files}`` names the boardings read from files.
UNIFIED_BOARDINGS_SQL = """
WITH sources AS (
  SELECT passengerId, flightId, "from", "to", "date", 1 AS t, 0 AS e, 0 AS l FROM flight_data
  UNION ALL SELECT passengerId, flightId, "from", "to", "date", 0, 1, 0 FROM (
    SELECT *, row_number() OVER (PARTITION BY eventId ORDER BY receivedAt) AS rn FROM boarding_feed) WHERE rn = 1
  UNION ALL SELECT passengerId, flightId, "from", "to", "date", 0, 0, 1 FROM {files}
), clean AS (
  SELECT nullif(trim(passengerId, ' '), '') AS passengerId, nullif(trim(flightId, ' '), '') AS flightId,
         nullif(upper(trim("from", ' ')), '') AS "from", nullif(upper(trim("to", ' ')), '') AS "to", "date", t, e, l
  FROM sources
)
SELECT passengerId, flightId, CASE "from" WHEN 'UNITED KINGDOM' THEN 'UK' ELSE "from" END AS "from",
       CASE "to" WHEN 'UNITED KINGDOM' THEN 'UK' ELSE "to" END AS "to", "date",
       CAST(sum(t) AS BIGINT) AS tableRows, CAST(sum(e) AS BIGINT) AS feedEvents, CAST(sum(l) AS BIGINT) AS fileLines
FROM clean WHERE passengerId IS NOT NULL AND flightId IS NOT NULL AND "date" IS NOT NULL
GROUP BY ALL
"""
