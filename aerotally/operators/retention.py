"""How many of the passengers who first flew in a month keep flying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def flyer_retention(flights: DataFrame) -> DataFrame:
    """Per month of first flights and number of months since: the passengers
    who flew then, beside all who began in that first month.

    A passenger's months are gathered once and are no more than the calendar's,
    so one shuffle by passenger finds both the first month and the later ones.
    """
    months = F.collect_set(F.trunc("date", "month").alias("month"))
    flown = (
        flights.where("passengerId IS NOT NULL AND date IS NOT NULL")
        .groupBy("passengerId").agg(months.alias("months"))
        .select(F.array_min("months").alias("cohortMonth"), F.explode("months").alias("month"))
    )
    later = (F.year("month") - F.year("cohortMonth")) * 12 + F.month("month") - F.month("cohortMonth")
    counted = flown.groupBy("cohortMonth", later.cast("int").alias("monthsLater")).agg(F.count(F.lit(1)).alias("flyers"))
    # All of a cohort fly in its first month, so that count is the largest.
    return counted.withColumn("cohortSize", F.max("flyers").over(Window.partitionBy("cohortMonth")))


FLYER_RETENTION_SQL = """
WITH firsts AS (
  SELECT passengerId, date_trunc('month', min("date"))::DATE AS cohortMonth
  FROM flight_data WHERE passengerId IS NOT NULL AND "date" IS NOT NULL GROUP BY 1
), sizes AS (SELECT cohortMonth, count(*) AS cohortSize FROM firsts GROUP BY 1)
SELECT cohortMonth, CAST(date_diff('month', cohortMonth, "date") AS INT) AS monthsLater,
       count(DISTINCT passengerId) AS flyers, any_value(cohortSize) AS cohortSize
FROM flight_data JOIN firsts USING (passengerId) JOIN sizes USING (cohortMonth)
WHERE "date" IS NOT NULL GROUP BY 1, 2
"""
