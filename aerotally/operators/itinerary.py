"""Itineraries: each passenger's legs in order, and stretches abroad.

A passenger's legs are ordered by date, flight ID, destination and origin,
all ascending with nulls first.  The data has no time of day, so the flight
ID and the countries only make same-day order repeatable.

A passenger's legs come together in one task, which sorts them once and numbers
the stretches with a running count of home arrivals.  There are as many tasks as
the number of legs needs.

A passenger with very many rows, such as a placeholder that holds a tenth of all
boardings, is too much for one task.  The legs of such passengers are cut into
slices, ranges of the leg order that are dealt out over the tasks, and their
stretches are computed in two levels.  Level one works inside a slice of a day: a
running count of home arrivals splits it into pieces, and it is summarised as the
stretch it continues (``prefix``), the stretch it opens (``suffix``), the best
stretch inside, and whether it contains a home arrival.  Level two orders the
slices of a passenger and numbers the stretches that cross their borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerotally.functions.countries import country_as_read
from aerotally.functions.runs import HOME_COUNTRY, run_summary
from aerotally.session import ensure_checkpoint_dir, join_checked, row_tasks

# Rows of one passenger beyond which they are cut into slices.
MOST_LEGS = 1_000_000

_LEG_ORDER = ("date", "flightId", "to", "from")


def usual_and_busy(rows: DataFrame, most_legs: int = MOST_LEGS) -> tuple[DataFrame, DataFrame | None]:
    """The rows of passengers with up to ``most_legs`` of them, each passenger's in
    one task; and those of the others, if any, with ``slice``, which follows the
    leg order within a passenger."""
    tasks = row_tasks(rows)
    busy = rows.groupBy(F.col("passengerId").alias("_busy")).agg(F.count(F.lit(1)).alias("n"))
    busy = busy.where(F.col("n") > most_legs).select("_busy").persist()
    try:
        if busy.isEmpty():
            return rows.repartition(tasks, "passengerId"), None
        same = F.col("passengerId").eqNullSafe(F.col("_busy"))
        dealt = join_checked(rows, busy, same, "left_semi").repartitionByRange(tasks, "passengerId", *_LEG_ORDER)
        sliced = dealt.withColumn("slice", F.spark_partition_id()).repartition(tasks, "passengerId", "date", "slice")
        return join_checked(rows, busy, same, "left_anti").repartition(tasks, "passengerId"), sliced
    finally:
        busy.unpersist()


def in_slices(rows: DataFrame, most_legs: int = MOST_LEGS) -> DataFrame:
    """``rows`` with ``slice``, which is 0 for all passengers of up to ``most_legs`` rows."""
    usual, busy = usual_and_busy(rows, most_legs)
    usual = usual.withColumn("slice", F.lit(0))
    return usual if busy is None else usual.unionByName(busy)


def _in_leg_order() -> WindowSpec:
    order = [F.asc_nulls_first(c) for c in _LEG_ORDER]
    return Window.partitionBy("passengerId").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _days(rows: DataFrame) -> list[str]:
    """What a day is told apart by, slices included where there are any."""
    return ["passengerId", "date"] + ["slice"] * ("slice" in rows.columns)


def _earlier_days(rows: DataFrame):
    order = [F.asc_nulls_first(c) for c in _days(rows)[1:]]
    return Window.partitionBy("passengerId").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def _leg_struct() -> Column:
    return F.struct(*[F.col(f"`{c}`").alias(c) for c in _LEG_ORDER])


def _ordered_tos(legs: Column) -> Column:
    """``to`` values of an array of leg structs, sorted in leg order, nulls dropped."""
    return F.transform(
        F.filter(F.array_sort(legs), lambda x: x["to"].isNotNull()), lambda x: x["to"]
    )


def combine_days(day: DataFrame) -> DataFrame:
    """Longest stretch per passenger from per-day summaries.

    ``day`` has one row per (passengerId, date), or slice of it, with ``home``
    (the day holds a home arrival), ``prefix``, ``suffix`` and ``best``.
    """
    numbered = day.withColumn(
        "island", F.coalesce(F.sum(F.col("home").cast("int")).over(_earlier_days(day)), F.lit(0))
    )
    pieces = numbered.select(
        "passengerId",
        "best",
        F.explode(
            F.array_compact(
                F.array(
                    F.struct(F.col("island").alias("island"), F.col("prefix").alias("len")),
                    F.when(
                        F.col("home"),
                        F.struct((F.col("island") + 1).alias("island"), F.col("suffix").alias("len")),
                    ),
                )
            )
        ).alias("piece"),
    )
    # The day's inner best rides along with its pieces, so one aggregate
    # serves both the stretches across days and those inside a day.
    spans = pieces.groupBy("passengerId", F.col("piece.island").alias("island")).agg(
        F.greatest(F.sum("piece.len"), F.max("best")).alias("run")
    )
    return spans.groupBy("passengerId").agg(
        F.coalesce(F.max("run"), F.lit(0)).cast("int").alias("longestRun")
    )


def longest_run_outside(
    flights: DataFrame, country: str = HOME_COUNTRY, most_legs: int = MOST_LEGS
) -> DataFrame:
    """Per passenger, the longest stretch of consecutive arrivals outside ``country``.

    Every arrival whose destination is not exactly ``country`` (case and
    spaces count) adds one, repeats included; an arrival in ``country`` ends
    the stretch; a null destination neither counts nor ends it.  Every
    passenger gets a row (null IDs form one passenger), 0 when there is no
    stretch.  Rows are ordered by ``longestRun`` descending, then ID.
    """
    usual, busy = usual_and_busy(flights.select("passengerId", *[F.col(f"`{c}`") for c in _LEG_ORDER]), most_legs)
    is_home = F.coalesce(F.col("to") == F.lit(country), F.lit(False))
    legs = usual.select(
        "passengerId",
        F.sum(is_home.cast("int")).over(_in_leg_order()).alias("island"),
        (F.col("to").isNotNull() & ~is_home).cast("int").alias("outside"),
    )
    spans = legs.groupBy("passengerId", "island").agg(F.sum("outside").alias("run"))
    runs = spans.groupBy("passengerId").agg(F.max("run").cast("int").alias("longestRun"))
    if busy is not None:
        runs = runs.unionByName(combine_days(day_summaries(busy, country)))
    return runs.orderBy(F.desc("longestRun"), F.asc_nulls_first("passengerId"))


def normalized_longest_run_outside(flights: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """``longest_run_outside`` with spelling variants of a country read as one,
    so that "uk", "UK " and "United Kingdom" all end a stretch."""
    return longest_run_outside(flights.withColumn("to", country_as_read("to")), country)


def day_summaries(flights: DataFrame, country: str = HOME_COUNTRY) -> DataFrame:
    """Per (passenger, day), or slice of it: whether the day holds an arrival in ``country``,
    the arrivals outside before the first one (``prefix``) and after the
    last one (``suffix``), and the best stretch inside the day."""
    # Rows go to the window as they are: repeated legs sit next to each
    # other in the order and carry the same destination, so they need no
    # merging first.
    is_home = F.coalesce(F.col("to") == F.lit(country), F.lit(False))
    day = _days(flights)
    legs = flights.select(*day, "flightId", "to").withColumn(
        "isHome", is_home
    ).withColumn("w", F.when(F.col("to").isNotNull() & ~F.col("isHome"), F.lit(1)).otherwise(F.lit(0)))
    in_day = (
        Window.partitionBy(*day)
        .orderBy(F.asc_nulls_first("flightId"), F.asc_nulls_first("to"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    legs = legs.withColumn("c", F.sum(F.col("isHome").cast("int")).over(in_day))
    pieces = legs.groupBy(*day, "c").agg(F.sum("w").alias("s"))
    return pieces.groupBy(*day).agg(
        (F.max("c") > 0).alias("home"),
        F.coalesce(F.sum(F.when(F.col("c") == 0, F.col("s"))), F.lit(0)).alias("prefix"),
        F.max_by("s", "c").alias("suffix"),
        F.max("s").alias("best"),
    )


def longest_run_array(flights: DataFrame, country: str = HOME_COUNTRY, most_legs: int = MOST_LEGS) -> DataFrame:
    """The longest-run rule applied to each passenger's destination list.

    The list is the ``to`` value of every row in leg order, nulls kept (a
    null counts as an arrival outside).  Each day's piece of the list, or slice
    of it, is built and scored with the array rule, and the scores are combined,
    which equals applying the rule to the whole list at once.
    """
    usual, busy = usual_and_busy(flights, most_legs)
    runs = combine_days(_array_summaries(usual, country))
    return runs if busy is None else runs.unionByName(combine_days(_array_summaries(busy, country)))


def _array_summaries(legs: DataFrame, country: str) -> DataFrame:
    day = _days(legs)
    per_day = legs.groupBy(*day).agg(F.array_sort(F.collect_list(_leg_struct())).alias("legs"))
    summary = per_day.select(*day, run_summary(F.transform("legs", lambda x: x["to"]), country).alias("r"))
    return summary.select(*day, *[F.col(f"r.{c}").alias(c) for c in ("home", "prefix", "suffix", "best")])


def distinct_countries_outside(
    flights: DataFrame, country: str = HOME_COUNTRY, most_legs: int = MOST_LEGS
) -> DataFrame:
    """Per passenger, the most distinct places seen in one stretch between
    visits to ``country``.

    The places are the first leg's origin followed by every leg's
    destination; null places are skipped and a place exactly equal to
    ``country`` separates stretches.  Every passenger gets a row, 0 when no
    stretch holds a place.
    """
    usual, busy = usual_and_busy(flights.select("passengerId", *[F.col(f"`{c}`") for c in _LEG_ORDER]), most_legs)
    so_far = _in_leg_order()
    legs = usual.select(
        "passengerId", "from", "to",
        F.sum(F.coalesce(F.col("to") == F.lit(country), F.lit(False)).cast("int")).over(so_far).alias("island"),
        (F.row_number().over(so_far) == 1).alias("first"),
    )
    # The first origin belongs to the stretch before any visit; at home it only ends one.
    places = F.array_compact(F.array(
        F.when(F.col("to") != country, F.struct("island", F.col("to").alias("place"))),
        F.when(F.col("first") & (F.col("from") != country), F.struct(F.lit(0).cast("long").alias("island"), F.col("from").alias("place"))),
    ))
    stretches = _most_places(legs.select("passengerId", F.inline_outer(places)))
    return stretches if busy is None else stretches.unionByName(_most_places(_places_in_slices(busy, country)))


def _most_places(places: DataFrame) -> DataFrame:
    """Per passenger, the most distinct values of ``place`` within one ``island``."""
    stretches = places.groupBy("passengerId", "island").agg(F.count_distinct("place").alias("n"))
    return stretches.groupBy("passengerId").agg(F.max("n").cast("int").alias("Countries"))


def _places_in_slices(legs: DataFrame, country: str) -> DataFrame:
    """Places of passengers whose days are cut up, with the stretch they belong to; null at home."""
    # The legs are read twice, and borders of slices are drawn anew each time they are dealt.
    ensure_checkpoint_dir(legs.sparkSession)
    legs = legs.checkpoint()
    order = [F.col(f"`{c}`") for c in (*_LEG_ORDER, "slice")]
    first = legs.groupBy("passengerId").agg(F.min(F.struct(*order)).alias("l"))
    origin = first.select("passengerId", "l.*", F.lit(0).alias("sub"), F.col("l.from").alias("place"))
    arrivals = legs.where(F.col("to").isNotNull()).select(
        "passengerId", *order, F.lit(1).alias("sub"), F.col("to").alias("place")
    )
    places = origin.unionByName(arrivals)
    day = _days(places)
    is_home = F.coalesce(F.col("place") == F.lit(country), F.lit(False))
    in_day = (
        Window.partitionBy(*day)
        .orderBy(*[F.asc_nulls_first(c) for c in ("flightId", "to", "from", "sub")])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    places = places.withColumn("isHome", is_home).withColumn("c", F.sum(F.col("isHome").cast("int")).over(in_day))
    per_day = places.groupBy(*day).agg(F.max("c").alias("homes"))
    offsets = per_day.select(
        F.col("passengerId").alias("pid"),
        F.col("date").alias("day"),
        F.col("slice").alias("part"),
        F.coalesce(F.sum("homes").over(_earlier_days(per_day)), F.lit(0)).alias("offset"),
    )
    return places.join(offsets, F.expr("passengerId <=> pid AND date <=> day AND slice = part")).select(
        "passengerId", (F.col("offset") + F.col("c")).alias("island"), F.when(~F.col("isHome"), F.col("place")).alias("place")
    )


def itinerary_so_far(flights: DataFrame) -> DataFrame:
    """Every boarding with the passenger's destinations up to and including its day.

    Null dates count as earliest; a null-date row sees only null-date rows.
    Each (passenger, day) list is sorted once; a running window over the
    passenger's days -- one row per day -- concatenates them, and each
    boarding takes its day's list.  The output still grows with the square
    of a passenger's row count, as the question asks for a list per boarding.
    """
    days = flights.groupBy("passengerId", "date").agg(
        _ordered_tos(F.collect_list(_leg_struct())).alias("dayTos")
    )
    upto_day = (
        Window.partitionBy("passengerId")
        .orderBy(F.asc_nulls_first("date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    so_far = days.select(
        F.col("passengerId").alias("pid"),
        F.col("date").alias("day"),
        F.flatten(F.collect_list("dayTos").over(upto_day)).alias("countries"),
    )
    return flights.join(
        so_far,
        F.col("passengerId").eqNullSafe(F.col("pid")) & F.col("date").eqNullSafe(F.col("day")),
    ).select("passengerId", "flightId", F.col("from"), F.col("to"), "date", "countries")


def passenger_itineraries(flights: DataFrame) -> DataFrame:
    """Per passenger: number of legs and the ordered list of destinations.

    Legs are sorted within each (passenger, day) first; the passenger's list
    is then the day lists in date order, so the final sort has one element
    per day rather than one per leg.
    """
    days = flights.groupBy("passengerId", "date").agg(
        F.count(F.lit(1)).alias("n"),
        _ordered_tos(F.collect_list(_leg_struct())).alias("dayTos"),
    )
    return days.groupBy("passengerId").agg(
        F.sum("n").alias("legs"),
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("date").alias("d"), F.col("dayTos").alias("t")))),
                lambda x: x["t"],
            )
        ).alias("countries"),
    )


def longest_run_top(
    flights: DataFrame, passengers: DataFrame, k: int = 100, country: str = HOME_COUNTRY
) -> DataFrame:
    """The ``k`` named passengers with the longest stretch outside ``country``."""
    names = passengers.where(F.col("passengerId").isNotNull())
    runs = longest_run_outside(flights, country).where(F.col("passengerId").isNotNull())
    return (
        runs.join(names, "passengerId")
        .select("passengerId", "longestRun", "firstName", "lastName")
        .orderBy(
            F.desc("longestRun"),
            F.asc_nulls_first("passengerId"),
            F.asc_nulls_first("firstName"),
            F.asc_nulls_first("lastName"),
        )
        .limit(k)
    )


_ORDER_SQL = 'ORDER BY "date" NULLS FIRST, flightId NULLS FIRST, "to" NULLS FIRST, "from" NULLS FIRST'

LONGEST_RUN_OUTSIDE_SQL = f"""
WITH l AS (
  SELECT passengerId, "to",
         sum(CASE WHEN "to" = '{{country}}' THEN 1 ELSE 0 END) OVER (
           PARTITION BY passengerId {_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS isl
  FROM flight_data
), s AS (
  SELECT passengerId, isl,
         count(*) FILTER (WHERE "to" IS NOT NULL AND "to" <> '{{country}}') AS n
  FROM l GROUP BY 1, 2
)
SELECT passengerId, CAST(max(n) AS INTEGER) AS longestRun FROM s GROUP BY 1
ORDER BY longestRun DESC, passengerId NULLS FIRST
"""

LONGEST_RUN_ARRAY_SQL = f"""
WITH l AS (
  SELECT passengerId, "to",
         sum(CASE WHEN "to" = '{{country}}' THEN 1 ELSE 0 END) OVER (
           PARTITION BY passengerId {_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS isl
  FROM flight_data
), s AS (
  SELECT passengerId, isl,
         count(*) FILTER (WHERE "to" IS DISTINCT FROM '{{country}}') AS n
  FROM l GROUP BY 1, 2
)
SELECT passengerId, CAST(max(n) AS INTEGER) AS longestRun FROM s GROUP BY 1
"""

LONGEST_RUN_TOP_SQL = f"""
WITH l AS (
  SELECT passengerId, "to",
         sum(CASE WHEN "to" = '{{country}}' THEN 1 ELSE 0 END) OVER (
           PARTITION BY passengerId {_ORDER_SQL} ROWS UNBOUNDED PRECEDING) AS isl
  FROM flight_data
), s AS (
  SELECT passengerId, isl,
         count(*) FILTER (WHERE "to" IS NOT NULL AND "to" <> '{{country}}') AS n
  FROM l GROUP BY 1, 2
), runs AS (
  SELECT passengerId, CAST(max(n) AS INTEGER) AS longestRun FROM s GROUP BY 1
)
SELECT r.passengerId, r.longestRun, p.firstName, p.lastName
FROM runs r JOIN passengers p ON r.passengerId = p.passengerId
ORDER BY longestRun DESC, r.passengerId NULLS FIRST, firstName NULLS FIRST, lastName NULLS FIRST
LIMIT {{k}}
"""

DISTINCT_COUNTRIES_OUTSIDE_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY passengerId {_ORDER_SQL}) AS rn FROM flight_data
), places AS (
  SELECT passengerId, "date", flightId, "to", "from", 1 AS sub, "to" AS place FROM flight_data
  UNION ALL
  SELECT passengerId, "date", flightId, "to", "from", 0 AS sub, "from" AS place
  FROM ranked WHERE rn = 1
), l AS (
  SELECT passengerId, place, sub,
         sum(CASE WHEN place = '{{country}}' THEN 1 ELSE 0 END) OVER (
           PARTITION BY passengerId
           ORDER BY "date" NULLS FIRST, flightId NULLS FIRST, "to" NULLS FIRST,
                    "from" NULLS FIRST, sub ROWS UNBOUNDED PRECEDING) AS isl
  FROM places WHERE place IS NOT NULL OR sub = 0
), s AS (
  SELECT passengerId, isl,
         count(DISTINCT place) FILTER (WHERE place <> '{{country}}') AS n
  FROM l GROUP BY 1, 2
)
SELECT passengerId, CAST(max(n) AS INTEGER) AS "Countries" FROM s GROUP BY 1
"""

ITINERARY_SO_FAR_SQL = """
WITH f AS (SELECT *, row_number() OVER () AS rid FROM flight_data)
SELECT any_value(a.passengerId) AS passengerId, any_value(a.flightId) AS flightId,
       any_value(a."from") AS "from", any_value(a."to") AS "to", any_value(a."date") AS "date",
       coalesce(list(b."to" ORDER BY b."date" NULLS FIRST, b.flightId NULLS FIRST,
                     b."to" NULLS FIRST, b."from" NULLS FIRST)
                FILTER (WHERE b."to" IS NOT NULL), []) AS countries
FROM f a JOIN f b ON a.passengerId IS NOT DISTINCT FROM b.passengerId
  AND (b."date" <= a."date" OR b."date" IS NULL)
GROUP BY a.rid
"""

PASSENGER_ITINERARIES_SQL = f"""
SELECT passengerId, count(*) AS legs,
       coalesce(list("to" {_ORDER_SQL}) FILTER (WHERE "to" IS NOT NULL), []) AS countries
FROM flight_data GROUP BY 1
"""
