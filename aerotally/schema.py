"""Column layouts of the boarding, passenger and feed tables.

IDs are text and compare as text ("10" sorts before "2"); they are never
cast to numbers.  Binding is by column name, so extra columns are ignored and
a reordered source still lines up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLIGHT_COLUMNS = ("passengerId", "flightId", "from", "to", "date")
PASSENGER_COLUMNS = ("passengerId", "firstName", "lastName")
FEED_COLUMNS = ("eventId",) + FLIGHT_COLUMNS + ("receivedAt",)

FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("passengerId", T.StringType()),
        T.StructField("flightId", T.StringType()),
        T.StructField("from", T.StringType()),
        T.StructField("to", T.StringType()),
        T.StructField("date", T.DateType()),
    ]
)

PASSENGER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in PASSENGER_COLUMNS]
)

FEED_SCHEMA = T.StructType(
    [T.StructField("eventId", T.StringType())]
    + list(FLIGHT_SCHEMA.fields)
    + [T.StructField("receivedAt", T.TimestampType())]
)

# Report headers of the answer files, in column order.
PAIR_HEADERS = ("Passenger 1 ID", "Passenger 2 ID", "Number of Flights Together")


def _as_date(col: F.Column, dtype: T.DataType) -> F.Column:
    if isinstance(dtype, T.DateType):
        return col
    if isinstance(dtype, T.TimestampType):
        return F.to_date(col)
    return col.try_cast("date")


def as_flights(df: DataFrame) -> DataFrame:
    """Bind a DataFrame to the boarding layout by column name.

    Text columns are cast to string; ``date`` becomes a date, and a value
    that is not a date becomes null instead of failing the job.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col(f"`{c}`").cast("string").alias(c) for c in FLIGHT_COLUMNS[:-1]]
    cols.append(_as_date(F.col("date"), types["date"]).alias("date"))
    return df.select(*cols)


def as_passengers(df: DataFrame) -> DataFrame:
    """Bind a DataFrame to the passenger layout by column name."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in PASSENGER_COLUMNS])


def as_feed(df: DataFrame) -> DataFrame:
    """Bind a DataFrame to the feed layout by column name."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col("eventId").cast("string").alias("eventId")]
    cols += [F.col(f"`{c}`").cast("string").alias(c) for c in FLIGHT_COLUMNS[:-1]]
    cols.append(_as_date(F.col("date"), types["date"]).alias("date"))
    cols.append(F.col("receivedAt").cast("timestamp").alias("receivedAt"))
    return df.select(*cols)
