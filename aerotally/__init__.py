"""Passenger flight analytics on Spark DataFrames.

Every analysis is a lazy function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans it and the same code runs on a
laptop or on a cluster.  Subpackages:

* ``sources``   - reading boardings and passengers (Parquet tables, CSV files in
  storage, CSV text as line tables) into typed DataFrames, with rejected lines
  as side outputs.
* ``functions`` - column expressions: CSV field splitting, strict dates, the
  longest-run rule on arrays.
* ``operators`` - the analyses: traffic counts, itineraries and runs, co-travel
  pairs, data-quality checks, travel groups.
* ``plans``     - whole jobs: answer-file reports, incremental loads and
  merges, batch requests, and one ``(spark, tables_dir)`` job per question.
* ``streaming`` - Structured Streaming over the boarding feed.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
