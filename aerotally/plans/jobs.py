"""One job per question: ``job(spark, tables_dir) -> DataFrame``.

Each job reads the stored tables of ``tables_dir`` (``flight_data``,
``passengers``, ``boarding_feed``, ``csv_lines``, ``range_requests`` as
Parquet), applies one analysis with its standard parameters, and returns the
lazy result.  Jobs that write files (answer files, loaded tables, stored
state) put them under the session's shared folder (``spark.checkpoint.dir``)
and return what they wrote.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators import cotravel, exposure, graph, itinerary, journeys, quality, residence, retention, routes, traffic
from aerotally.plans import incremental, reports, requests, unified
from aerotally.session import ensure_checkpoint_dir, fresh_path
from aerotally.sources import csv_lines
from aerotally.streaming import feed, groups
from aerotally.sources.tables import (
    read_csv_lines,
    read_feed,
    read_flights,
    read_passengers,
    read_range_requests,
    table_path,
)

BETWEEN_START = _dt.date(2023, 1, 1)
BETWEEN_END = _dt.date(2023, 12, 31)
QUARTER_START = _dt.date(2023, 1, 1)
QUARTER_END = _dt.date(2023, 3, 31)
SUMMER_START = _dt.date(2024, 6, 1)
SUMMER_END = _dt.date(2024, 8, 31)


def _work(spark: SparkSession, name: str) -> str:
    """A folder for this run of job ``name`` under the shared folder."""
    return fresh_path(os.path.join(ensure_checkpoint_dir(spark), "jobs"), name)


# ----------------------------------------------------------------- traffic

def flights_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Boardings per month of year, years merged."""
    return traffic.flights_per_month(read_flights(spark, root))


def distinct_flights_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flight IDs per month of year."""
    return traffic.distinct_flights_per_month(read_flights(spark, root))


def distinct_flyers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Distinct passenger IDs per month of year."""
    return traffic.distinct_flyers_per_month(read_flights(spark, root))


def approx_flyers_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct passengers per month of year."""
    return traffic.approx_flyers_per_month(read_flights(spark, root))


def flights_per_year_month(spark: SparkSession, root: str) -> DataFrame:
    """Boardings and distinct flights per calendar month."""
    return traffic.flights_per_year_month(read_flights(spark, root))


def flights_between(spark: SparkSession, root: str) -> DataFrame:
    """Boardings of the first quarter of 2023."""
    return traffic.flights_between(read_flights(spark, root), QUARTER_START, QUARTER_END)


def frequent_flyers_per_route(spark: SparkSession, root: str) -> DataFrame:
    """The 100 named passengers with the most boardings on each route."""
    return traffic.frequent_flyers_per_route(read_flights(spark, root), read_passengers(spark, root))


def frequent_flyers(spark: SparkSession, root: str) -> DataFrame:
    """The 100 named passengers with the most boardings."""
    return traffic.frequent_flyers(read_flights(spark, root), read_passengers(spark, root))


def frequent_flyers_between(spark: SparkSession, root: str) -> DataFrame:
    """The 100 named passengers with most boardings in summer 2024."""
    return traffic.frequent_flyers_between(
        read_flights(spark, root), read_passengers(spark, root), SUMMER_START, SUMMER_END
    )


def top_flyers_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The ten passengers with most boardings in each year."""
    return traffic.top_flyers_per_year(read_flights(spark, root))


def route_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Boardings, flights and passengers per recorded route."""
    return traffic.route_traffic(read_flights(spark, root))


def approx_flights_per_passenger_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quantiles of boardings per passenger."""
    return traffic.flights_per_passenger_quantiles(read_flights(spark, root))


# --------------------------------------------------------------- itinerary

def normalized_longest_run_outside(spark: SparkSession, root: str) -> DataFrame:
    """Longest stretch outside the UK, however the UK was spelled."""
    return itinerary.normalized_longest_run_outside(read_flights(spark, root))


def longest_run_outside(spark: SparkSession, root: str) -> DataFrame:
    """Longest stretch of arrivals outside the UK per passenger."""
    return itinerary.longest_run_outside(read_flights(spark, root))


def longest_run_array(spark: SparkSession, root: str) -> DataFrame:
    """The array rule on each passenger's destination list, nulls kept."""
    return itinerary.longest_run_array(read_flights(spark, root))


def longest_run_top(spark: SparkSession, root: str) -> DataFrame:
    """The 100 named passengers with the longest stretch outside the UK."""
    return itinerary.longest_run_top(read_flights(spark, root), read_passengers(spark, root))


def distinct_countries_outside(spark: SparkSession, root: str) -> DataFrame:
    """Most distinct countries in one stretch between UK visits."""
    return itinerary.distinct_countries_outside(read_flights(spark, root))


def itinerary_so_far(spark: SparkSession, root: str) -> DataFrame:
    """Each boarding with the passenger's destinations up to its day."""
    return itinerary.itinerary_so_far(read_flights(spark, root))


def passenger_itineraries(spark: SparkSession, root: str) -> DataFrame:
    """Each passenger's legs and ordered destinations."""
    return itinerary.passenger_itineraries(read_flights(spark, root))


# ---------------------------------------------------------------- co-travel

def flown_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs sharing a flight ID more than three times (row pairs)."""
    return cotravel.flown_together(read_flights(spark, root))


def flown_together_between(spark: SparkSession, root: str) -> DataFrame:
    """Pairs with at least 3 distinct shared flights in 2023."""
    return cotravel.flown_together_between(read_flights(spark, root), 3, BETWEEN_START, BETWEEN_END)


def companions_between(spark: SparkSession, root: str) -> DataFrame:
    """Per passenger, the companions of at least 3 distinct flights in 2023."""
    return cotravel.companions_between(read_flights(spark, root), 3, BETWEEN_START, BETWEEN_END)


def flown_together_between_rows(spark: SparkSession, root: str) -> DataFrame:
    """Pairs with at least 3 shared row pairs in 2023."""
    return cotravel.flown_together_between_rows(
        read_flights(spark, root), 3, BETWEEN_START, BETWEEN_END
    )


def pair_shared_span(spark: SparkSession, root: str) -> DataFrame:
    """Pairs with at least 4 distinct shared flights, first and last date."""
    return cotravel.pair_shared_span(read_flights(spark, root), 4)


def flight_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Passengers on board per flight and date."""
    return cotravel.flight_manifests(read_flights(spark, root))


def flight_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of rows on the same flight and date."""
    return cotravel.flight_pairs(read_flights(spark, root))


def top_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The 100 pairs who shared a flight ID most often."""
    return cotravel.top_pairs(read_flights(spark, root))


def approx_top_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter pairs with estimated counts."""
    return cotravel.approx_top_pairs(read_flights(spark, root))


def approx_distinct_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct co-travel pairs."""
    return cotravel.approx_distinct_pairs(read_flights(spark, root))


def companion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per passenger, frequent companions and their row pairs."""
    return cotravel.companion_counts(read_flights(spark, root))


def named_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Frequent pairs with both passengers' names."""
    return cotravel.named_pairs(read_flights(spark, root), read_passengers(spark, root))


def manifest_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per flight ID: boardings, passengers, dates and pair rows."""
    return cotravel.manifest_sizes(read_flights(spark, root))


def recycled_flight_ids(spark: SparkSession, root: str) -> DataFrame:
    """Flight IDs used on more than one date."""
    return cotravel.recycled_flight_ids(read_flights(spark, root))


def table_diff(spark: SparkSession, root: str) -> DataFrame:
    """Where distinct-flight and row-pair counts of 2023 pairs disagree."""
    return cotravel.between_count_diff(read_flights(spark, root), BETWEEN_START, BETWEEN_END, 1)


def travel_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of passengers linked by repeated co-travel."""
    return graph.travel_groups(read_flights(spark, root))


# ------------------------------------------------------------------ quality

def duplicate_boardings(spark: SparkSession, root: str) -> DataFrame:
    """Passenger and flight combinations recorded more than once."""
    return quality.duplicate_boardings(read_flights(spark, root))


def flyers_without_passenger(spark: SparkSession, root: str) -> DataFrame:
    """Flying passenger IDs without a passenger row."""
    return quality.flyers_without_passenger(read_flights(spark, root), read_passengers(spark, root))


def idle_passengers(spark: SparkSession, root: str) -> DataFrame:
    """Passenger rows of people who never fly."""
    return quality.idle_passengers(read_passengers(spark, root), read_flights(spark, root))


def passenger_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Passenger IDs with more than one row."""
    return quality.passenger_duplicates(read_passengers(spark, root))


def country_code_audit(spark: SparkSession, root: str) -> DataFrame:
    """Country values that are not two capital letters."""
    return quality.country_code_audit(read_flights(spark, root))


def quarantine_bad_boardings(spark: SparkSession, root: str) -> DataFrame:
    """Boardings with a reason when a needed field is missing; the usable
    rows and the quarantine are written as two tables."""
    checked = quality.quarantine_reason(read_flights(spark, root))
    work = _work(spark, "quarantine")
    clean, held = os.path.join(work, "clean"), os.path.join(work, "quarantine")
    quality.write_quarantine(checked, clean, held)
    return spark.read.parquet(clean).withColumn("reason", F.lit(None).cast("string")).unionByName(
        spark.read.parquet(held)
    )


# ---------------------------------------------------------------- CSV loads

def load_flight_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed boardings from the flight CSV files; the table and the rejected
    lines are written, and the table is returned."""
    typed, rejects = csv_lines.load_flight_lines(read_csv_lines(spark, root))
    work = _work(spark, "flight-csv")
    typed.write.parquet(os.path.join(work, "boardings"))
    rejects.write.parquet(os.path.join(work, "rejected"))
    return spark.read.parquet(os.path.join(work, "boardings"))


def load_passenger_csv(spark: SparkSession, root: str) -> DataFrame:
    """Passenger rows from the passenger CSV files, written with rejects."""
    typed, rejects = csv_lines.load_passenger_lines(read_csv_lines(spark, root))
    work = _work(spark, "passenger-csv")
    typed.write.parquet(os.path.join(work, "passengers"))
    rejects.write.parquet(os.path.join(work, "rejected"))
    return spark.read.parquet(os.path.join(work, "passengers"))


# ------------------------------------------------------------------ reports

def _csv_flights(spark: SparkSession, root: str) -> DataFrame:
    typed, _ = csv_lines.load_flight_lines(read_csv_lines(spark, root))
    return csv_lines.boardings(typed)


def _csv_passengers(spark: SparkSession, root: str) -> DataFrame:
    typed, _ = csv_lines.load_passenger_lines(read_csv_lines(spark, root))
    return csv_lines.passenger_rows(typed)


def monthly_flights_report(spark: SparkSession, root: str) -> DataFrame:
    """Answer file Q1 from the flight CSV files."""
    work = _work(spark, "q1")
    return reports.monthly_flights_report(_csv_flights(spark, root), work, os.path.join(work, "_stage"))


def frequent_flyers_report(spark: SparkSession, root: str) -> DataFrame:
    """Answer file Q2 from both CSV sources."""
    work = _work(spark, "q2")
    return reports.frequent_flyers_report(
        _csv_flights(spark, root), _csv_passengers(spark, root), work, os.path.join(work, "_stage")
    )


def longest_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Answer file Q3 from the flight CSV files."""
    work = _work(spark, "q3")
    return reports.longest_run_report(_csv_flights(spark, root), work, os.path.join(work, "_stage"))


def flown_together_report(spark: SparkSession, root: str) -> DataFrame:
    """Answer file Q4 from the flight CSV files."""
    work = _work(spark, "q4")
    return reports.flown_together_report(_csv_flights(spark, root), work, os.path.join(work, "_stage"))


def flown_together_between_report(spark: SparkSession, root: str) -> DataFrame:
    """Answer file Q5 (N = 3, 2023) from the flight CSV files."""
    work = _work(spark, "q5")
    return reports.flown_together_between_report(
        _csv_flights(spark, root), work, os.path.join(work, "_stage")
    )


def flown_together_between_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Answer file Q55 (N = 3, 2023, row pairs) from the flight CSV files."""
    work = _work(spark, "q55")
    return reports.flown_together_between_rows_report(
        _csv_flights(spark, root), work, os.path.join(work, "_stage")
    )


def all_answers_run(spark: SparkSession, root: str) -> DataFrame:
    """All six answer files in one run; rows written per report."""
    work = _work(spark, "answers")
    return reports.all_answers(read_csv_lines(spark, root), os.path.join(work, "output"), work)


def write_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """The frequent-flyers answer file, returned as its numbered lines."""
    work = _work(spark, "report-csv")
    result = traffic.frequent_flyers(read_flights(spark, root), read_passengers(spark, root))
    staged = os.path.join(work, "_stage")
    result.write.parquet(staged)
    path = os.path.join(work, "Q2AnswerFile")
    reports.write_csv_file(
        spark.read.parquet(staged),
        path,
        reports.REPORT_HEADERS["Q2AnswerFile"],
        reports.REPORT_ORDER["Q2AnswerFile"],
    )
    return reports.report_lines(spark, path)


# --------------------------------------------------- passengers over time

def exposure_trace(spark: SparkSession, root: str) -> DataFrame:
    """Who may have been exposed from the flights that left the US in June 2024 on, until the end of July."""
    return exposure.exposure_trace(read_flights(spark, root), "US", "2024-06-01", "2024-06-30", "2024-07-31")


def days_outside_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Days spent outside the UK per passenger and calendar year, as residence rules ask."""
    return residence.days_outside_per_year(read_flights(spark, root), "UK")


def flyer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the passengers who first flew in a month, how many fly in each later one."""
    return retention.flyer_retention(read_flights(spark, root))


def impossible_travel(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a passenger ID took legs that one person can't all have taken."""
    return journeys.impossible_travel(read_flights(spark, root))


def unified_boardings(spark: SparkSession, root: str) -> DataFrame:
    """One clean boardings table from the stored table, the feed and the CSV
    files; unusable rows are written beside it."""
    files, _ = csv_lines.load_flight_lines(read_csv_lines(spark, root))
    return unified.unify_boardings(read_flights(spark, root), read_feed(spark, root), files, _work(spark, "unified"))


# ------------------------------------------------------------------ routes

def route_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of passengers who each flew a route three times or more without the other."""
    return routes.route_pairs(read_flights(spark, root), 3)


def route_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Boardings expected per route and month of 2024, learned from the years before, and those that came."""
    return routes.demand_forecast(read_flights(spark, root), 2024)


# -------------------------------------------------------- batch requests

def range_requests_batch(spark: SparkSession, root: str) -> DataFrame:
    """Pairs for every stored date-range request; rejected requests are
    written beside the result."""
    result, rejected = requests.answer_requests(read_flights(spark, root), read_range_requests(spark, root))
    work = _work(spark, "requests")
    rejected.write.parquet(os.path.join(work, "rejected"))
    result.write.parquet(os.path.join(work, "pairs"))
    return spark.read.parquet(os.path.join(work, "pairs"))


# ------------------------------------------------------------ incremental

def passenger_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Passenger table merged with the passenger CSV files, written and
    returned."""
    merged = incremental.upsert_passengers(read_passengers(spark, root), read_csv_lines(spark, root))
    path = os.path.join(_work(spark, "passenger-upsert"), "passengers")
    merged.write.parquet(path)
    return spark.read.parquet(path)


# --------------------------------------------------------------- streaming

def _feed_source(root: str) -> str:
    return feed.single_file_source(table_path(root, "boarding_feed"))


def stream_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The feed appended once per event to a boardings table."""
    work = _work(spark, "feed-ingest")
    table = os.path.join(work, "boardings")
    feed.run_to_end(
        feed.read_feed_stream(spark, _feed_source(root)),
        os.path.join(work, "checkpoint"),
        sink=feed.FeedIngest(table),
    )
    return feed.ingested(spark, table)


def stream_late_boardings(spark: SparkSession, root: str) -> DataFrame:
    """Feed events received more than three days after their flight day."""
    work = _work(spark, "feed-late")
    table, late = os.path.join(work, "boardings"), os.path.join(work, "late")
    feed.run_to_end(
        feed.read_feed_stream(spark, _feed_source(root)),
        os.path.join(work, "checkpoint"),
        sink=feed.FeedIngest(table, late_path=late),
    )
    return feed.late_events(spark, late, table)


def stream_longest_run_outside(spark: SparkSession, root: str) -> DataFrame:
    """Longest run outside the UK per passenger, kept current from the feed."""
    work = _work(spark, "feed-runs")
    runs = os.path.join(work, "runs")
    feed.run_to_end(
        feed.read_feed_stream(spark, _feed_source(root)),
        os.path.join(work, "checkpoint"),
        sink=feed.FeedIngest(os.path.join(work, "boardings"), runs_path=runs),
    )
    return feed.current_runs(spark, runs)


def stream_flights_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Boardings per month of year, kept current from the feed."""
    work = _work(spark, "feed-months")
    months = os.path.join(work, "months")
    feed.run_to_end(
        feed.read_feed_stream(spark, _feed_source(root)),
        os.path.join(work, "checkpoint"),
        sink=feed.FeedIngest(os.path.join(work, "boardings"), consumers=[feed.MonthlyCounts(months)]),
    )
    return feed.monthly_counts(spark, months)


def stream_frequent_flyers(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent named flyers, kept current from the feed."""
    work = _work(spark, "feed-top")
    counts = os.path.join(work, "counts")
    feed.run_to_end(
        feed.read_feed_stream(spark, _feed_source(root)),
        os.path.join(work, "checkpoint"),
        sink=feed.FeedIngest(os.path.join(work, "boardings"), consumers=[feed.FlyerCounts(counts)]),
    )
    return feed.current_top_flyers(spark, counts, read_passengers(spark, root))


def stream_flown_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs sharing a flight ID more than three times, from the feed."""
    work = _work(spark, "feed-pairs")
    store = os.path.join(work, "pairs")
    feed.run_to_end(
        feed.read_feed_stream(spark, _feed_source(root)),
        os.path.join(work, "checkpoint"),
        sink=feed.FeedIngest(os.path.join(work, "boardings"), consumers=[feed.PairStore(store)]),
    )
    return feed.stream_pairs(spark, store)


def stream_travel_groups(spark: SparkSession, root: str) -> DataFrame:
    """Travel groups by shared flights of the feed's events, kept current as they arrive."""
    work = _work(spark, "feed-groups")
    store = os.path.join(work, "groups")
    feed.run_to_end(
        feed.read_feed_stream(spark, _feed_source(root)),
        os.path.join(work, "checkpoint"),
        sink=feed.FeedIngest(os.path.join(work, "boardings"), consumers=[groups.GroupStore(store)]),
    )
    return groups.current_groups(spark, store)
