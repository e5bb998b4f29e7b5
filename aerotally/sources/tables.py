"""Reading the stored Parquet tables of a data folder.

Every reader returns a lazy DataFrame; Catalyst prunes columns and pushes
filters into the Parquet scan, so a query that needs two columns reads two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerotally.schema import as_feed, as_flights, as_passengers


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Any table of the folder, as stored."""
    return spark.read.parquet(table_path(root, name))


def read_flights(spark: SparkSession, root: str) -> DataFrame:
    """Boardings: one row per passenger on one flight."""
    return as_flights(read_table(spark, root, "flight_data"))


def read_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Passenger names; the ID is not unique."""
    return as_passengers(read_table(spark, root, "passengers"))


def read_feed(spark: SparkSession, root: str) -> DataFrame:
    """The boarding feed as a batch table (deliveries, copies included)."""
    return as_feed(read_table(spark, root, "boarding_feed"))


def read_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV text, one row per physical line of each file."""
    return read_table(spark, root, "csv_lines")


def read_range_requests(spark: SparkSession, root: str) -> DataFrame:
    """Stored parameter sets for the pairs-in-a-date-range question."""
    return read_table(spark, root, "range_requests")
