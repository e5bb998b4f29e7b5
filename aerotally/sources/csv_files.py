"""Reading CSV files from storage as a table of numbered lines.

Spark's CSV reader binds columns by position once a schema is fixed, so files
whose headers order the columns differently would be scrambled.  Here the
files are read as text instead, one row per line, and numbered within their
file; ``csv_lines`` then binds every file by its own header.

Line numbers are computed without funnelling a file into one task: each
input split counts its lines, a running sum over the splits of a file gives
each split's first line number, and every line adds its position inside the
split.  Only "\\n" ends a line, so a carriage return stays on its line, as
the loaders expect; the text reader drops a byte-order mark at the start of
a file, which the loaders would drop anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.session import join_checked
from aerotally.sources.csv_lines import load_flight_lines, load_passenger_lines


def _qualified(spark: SparkSession, path: str) -> str:
    """``path`` without scheme and host, with special characters encoded as Spark does."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(jpath).toUri().getRawPath().rstrip("/")


def read_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` as ``fileName`` (path below ``root``),
    ``lineNo`` (from 1) and ``line``.  A file that Spark reports outside
    ``root`` raises an error."""
    prefix = _qualified(spark, root) + "/"
    raw = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .text(root)
        .select(
            F.regexp_extract("_metadata.file_path", "^[^:/]+:(?://[^/]*)?(/.*)$", 1).alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("pos"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "path", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )
    numbered = join_checked(raw, splits, ["path", "block"])
    below = F.substring("path", len(prefix) + 1, 1 << 20)
    return numbered.select(
        F.when(F.col("path").startswith(prefix), F.url_decode(F.replace(below, F.lit("+"), F.lit("%2B"))))
        .otherwise(F.raise_error(F.concat(F.lit("file outside the folder: "), "path")))
        .alias("fileName"),
        (F.col("offset") + F.col("pos") - F.col("first") + 1).alias("lineNo"),
        "line",
    )


def read_flight_csv_files(spark: SparkSession, root: str):
    """Typed boardings from the ``flightData/`` CSV files under ``root``,
    and the lines whose field count differs from their header."""
    return load_flight_lines(read_text_lines(spark, root))


def read_passenger_csv_files(spark: SparkSession, root: str):
    """Passenger rows from the ``passengers/`` CSV files under ``root``,
    and the rejected lines."""
    return load_passenger_lines(read_text_lines(spark, root))
