"""Co-travel: passengers who share flights, and how often.

Three counts are kept apart on purpose:

* **row pairs by flight ID** (``pair_counts``, ``flown_together``): every pair
  of rows, one of each passenger, with the same flight ID; dates ignored.  A
  passenger listed m times and another n times on a flight add m x n.
* **distinct flights by flight and date** (``flown_together_between``,
  ``pair_shared_span``): two passengers are together on a flight when both
  have a row with the same flight ID *and* date; each flight ID counts once.
* **row pairs per flight and date** (``flight_pairs``): the pair rows
  themselves, one per pair of rows.

The first two are totalled without a row for each pair (``pair_totals``).

How pair rows are made.  Rows are first reduced to a weighted manifest, one row
per (flight, passenger) with its multiplicity, so repeated rows and the
placeholder passenger listed many times on one flight cost one row.  The
manifest is then self-joined on the flight key with ``a < b`` as text.  A
flight with k passengers yields k(k-1)/2 pairs; when k exceeds
``block_size`` the flight's passengers are hashed into blocks and every pair
of blocks becomes its own join key, so one oversized or reused flight ID is
spread over many tasks instead of building all of its pairs in one.  Each
unordered pair is still produced exactly once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.operators.pair_totals import (
    numbered_passengers,
    pair_tasks,
    row_pair_totals,
    shared_flight_totals,
    with_passenger_ids,
)
from aerotally.operators.traffic import DateLike, _date, flights_between
from aerotally.session import DEFAULT_BROADCAST_ROWS

# Passengers per flight beyond which a flight's pairs are built block by block.
DEFAULT_BLOCK_SIZE = 2048

PAIR_COLUMNS = ("passenger1Id", "passenger2Id", "numberOfFlightsTogether")


def _not_null(cols) -> F.Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def _multiplicity(weight: str | None) -> F.Column:
    return (F.sum(weight) if weight else F.count(F.lit(1))).alias("m")


def weighted_manifest(flights: DataFrame, keys=("flightId",), weight: str | None = None) -> DataFrame:
    """One row per (flight key, passenger) with ``m``, its number of rows, or
    the sum of their ``weight`` column when one is named.

    Rows with a null key part or null passenger make no pairs and are left out.
    """
    keys = list(keys)
    return (
        flights.where(_not_null(keys + ["passengerId"]))
        .groupBy(*keys, "passengerId")
        .agg(_multiplicity(weight))
    )


def flight_sizes(flights: DataFrame, keys=("flightId",)) -> DataFrame:
    """Rows per flight key (``k``), counting rows that can pair.

    Rows bound a flight's distinct passengers from above and cost one
    map-side-combined count; a flight measured by this bound only gets more
    blocks than it needs, which changes no result.
    """
    keys = list(keys)
    return (
        flights.where(_not_null(keys + ["passengerId"]))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("k"))
    )


def pair_rows(
    flights: DataFrame,
    keys=("flightId",),
    block_size: int = DEFAULT_BLOCK_SIZE,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    sizes: DataFrame | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Canonical passenger pairs per flight key.

    Returns ``keys..., passenger1Id, passenger2Id, w`` with ``passenger1Id <
    passenger2Id`` as text and ``w = m1 * m2``, one row per (flight key,
    pair).  Oversized flights are split into blocks (see the module notes);
    finding them costs one count per flight key.  ``sizes`` may give that
    count on coarser or earlier data -- any columns among ``keys`` and a
    ``k`` no smaller than the rows of each group -- so a caller that
    filtered or expanded its rows need not compute them twice.  ``weight``
    names a column that counts each row more than once, or takes it back.
    """
    keys = list(keys)
    manifest = weighted_manifest(flights, keys, weight)
    if sizes is None:
        sizes = flight_sizes(flights, keys)
    size_keys = [c for c in sizes.columns if c in keys]
    hot = sizes.where(F.col("k") > block_size).select(
        *size_keys, F.ceil(F.col("k") / F.lit(block_size)).cast("int").alias("nb")
    )
    n_hot = hot.count()

    # The join multiplies rows, so the exchange feeding it has as many
    # partitions as the pairs need: sized by its small input, adaptive
    # coalescing would put every pair of a stage into one task.
    parts = pair_tasks(sizes)
    if n_hot == 0:
        # Every flight is small: partition the raw rows by the flight key
        # once; the weights and both sides of the self-join then share it.
        local = (
            flights.where(_not_null(keys + ["passengerId"]))
            .select(*keys, "passengerId", *([weight] if weight else []))
            .repartition(parts, *keys)
            .groupBy(*keys, "passengerId")
            .agg(_multiplicity(weight))
        )
        left = local.select(*keys, F.col("passengerId").alias("passenger1Id"), F.col("m").alias("m1"))
        right = local.select(*keys, F.col("passengerId").alias("passenger2Id"), F.col("m").alias("m2"))
        return (
            left.join(right, keys)
            .where(F.col("passenger1Id") < F.col("passenger2Id"))
            .select(*keys, "passenger1Id", "passenger2Id", (F.col("m1") * F.col("m2")).alias("w"))
        )

    hot_side = F.broadcast(hot) if n_hot <= max_broadcast_rows else hot
    blocked = (
        manifest.join(hot_side, size_keys, "left")
        .withColumn("nb", F.coalesce(F.col("nb"), F.lit(1)))
        .withColumn("blk", F.pmod(F.xxhash64("passengerId"), F.col("nb")).cast("int"))
    )
    # Block pair (i, j) with i <= j: the left side sends a row of block i to
    # every j >= i, the right side a row of block j to every i <= j.
    left = blocked.select(
        *keys,
        F.col("passengerId").alias("pa"),
        F.col("m").alias("m1"),
        F.col("blk").alias("i"),
        F.explode(F.sequence(F.col("blk"), F.col("nb") - 1)).alias("j"),
    )
    right = blocked.select(
        *keys,
        F.col("passengerId").alias("pb"),
        F.col("m").alias("m2"),
        F.col("blk").alias("j"),
        F.explode(F.sequence(F.lit(0), F.col("blk"))).alias("i"),
    )
    on = keys + ["i", "j"]
    return (
        left.repartition(parts, *on)
        .join(right.repartition(parts, *on), on)
        .where((F.col("i") < F.col("j")) | (F.col("pa") < F.col("pb")))
        .select(
            *keys,
            F.least("pa", "pb").alias("passenger1Id"),
            F.greatest("pa", "pb").alias("passenger2Id"),
            (F.col("m1") * F.col("m2")).alias("w"),
        )
    )


def _row_pairs(flights: DataFrame, numbers: DataFrame, min_flights: int, block_size: int, most: int | None = None) -> DataFrame:
    return row_pair_totals(flights, numbers, min_flights, block_size, flight_sizes(flights), most)


def pair_counts(flights: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Row pairs per passenger pair on the same flight ID, dates ignored."""
    return flown_together(flights, 1, block_size)


def flown_together(
    flights: DataFrame, min_flights: int = 4, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Pairs whose row-pair count on shared flight IDs is at least
    ``min_flights`` (the default keeps "more than three")."""
    numbers = numbered_passengers(flights)
    return with_passenger_ids(_row_pairs(flights, numbers, min_flights, block_size), numbers).select(*PAIR_COLUMNS)


def flown_together_between_rows(
    flights: DataFrame,
    min_flights: int,
    start: DateLike,
    end: DateLike,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """``flown_together`` over the boardings of an inclusive date range, keeping
    pairs with at least ``min_flights`` row pairs."""
    return flown_together(flights_between(flights, start, end), min_flights, block_size)


def _check_min(min_flights: int) -> None:
    if min_flights is None or int(min_flights) < 1:
        raise ValueError("min_flights must be at least 1")


def with_enough_flights(flights: DataFrame, min_flights: int) -> DataFrame:
    """Rows of passengers with at least ``min_flights`` distinct flight IDs
    (dated, passenger and flight known).

    Two passengers share at most as many flight IDs as either of them has,
    so for a threshold on distinct shared flights this cut is exact: it
    drops only passengers who can be in no kept pair, before any pair is
    built.
    """
    usable = flights.where(_not_null(["passengerId", "flightId", "date"]))
    if min_flights <= 1:
        return usable
    enough = (
        usable.groupBy("passengerId")
        .agg(F.count_distinct("flightId").alias("k"))
        .where(F.col("k") >= min_flights)
        .select("passengerId")
    )
    return usable.join(enough, "passengerId", "left_semi")


def _shared_flights(flights: DataFrame, numbers: DataFrame, min_flights: int, block_size: int) -> DataFrame:
    keys = ["flightId", "date"]
    usable = with_enough_flights(flights, min_flights).select("passengerId", *keys)
    return shared_flight_totals(usable, numbers, min_flights, block_size, flight_sizes(flights, keys))


def shared_flights(flights: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Per pair: distinct flight IDs shared on the same date, with the first
    and last date of a shared (flight, date)."""
    return pair_shared_span(flights, 1, block_size)


def flown_together_between(
    flights: DataFrame,
    min_flights: int,
    start: DateLike,
    end: DateLike,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Pairs with at least ``min_flights`` distinct shared flights in an
    inclusive date range, labelled with the range (``From``, ``To``)."""
    start, end = _date(start), _date(end)
    return pair_shared_span(flights_between(flights, start, end), min_flights, block_size).select(
        *PAIR_COLUMNS, F.lit(start).alias("From"), F.lit(end).alias("To")
    )


def pair_shared_span(
    flights: DataFrame, min_flights: int = 4, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Pairs with at least ``min_flights`` distinct shared flights over all
    time, with the first and last date they flew together."""
    _check_min(min_flights)
    numbers = numbered_passengers(flights)
    return with_passenger_ids(_shared_flights(flights, numbers, min_flights, block_size), numbers).select(
        *PAIR_COLUMNS, "firstShared", "lastShared"
    )


def companions_between(
    flights: DataFrame, min_flights: int, start: DateLike, end: DateLike, block_size: int = DEFAULT_BLOCK_SIZE
) -> DataFrame:
    """Each passenger's companions of at least ``min_flights`` distinct shared
    flights in a date range: every pair of ``flown_together_between``, seen
    from both sides."""
    first, second = F.col("passenger1Id"), F.col("passenger2Id")
    sides = F.array(
        F.struct(first.alias("passengerId"), second.alias("companionId")),
        F.struct(second.alias("passengerId"), first.alias("companionId")),
    )
    return flown_together_between(flights, min_flights, start, end, block_size).select(
        F.inline(sides), "numberOfFlightsTogether"
    )


def flight_manifests(flights: DataFrame) -> DataFrame:
    """Per (flight ID, date), null parts included, the passenger IDs on board
    sorted as text, repeats kept."""
    return flights.groupBy("flightId", "date").agg(
        F.sort_array(F.collect_list("passengerId")).alias("passengerIds")
    )


def flight_pairs(flights: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """One row per pair of rows with the same flight ID and date and two
    passengers ``a < b``; m and n rows make m x n copies."""
    return pair_rows(flights, ["flightId", "date"], block_size).select(
        "passenger1Id",
        "passenger2Id",
        "flightId",
        "date",
        F.explode(F.array_repeat(F.lit(1), F.col("w").cast("int"))).alias("_copy"),
    ).drop("_copy")


def top_pairs(flights: DataFrame, k: int = 100, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The ``k`` pairs with the most row pairs on shared flight IDs."""
    numbers = numbered_passengers(flights)
    pairs = with_passenger_ids(_row_pairs(flights, numbers, 1, block_size, most=k), numbers)
    return pairs.select(*PAIR_COLUMNS).orderBy(
        F.desc("numberOfFlightsTogether"), F.asc("passenger1Id"), F.asc("passenger2Id")
    ).limit(k)


def approx_top_pairs(flights: DataFrame, k: int = 100, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Heavy-hitter pairs with their estimated counts.

    The estimate is the exact count: pairs are totalled where their passenger's
    companions come together, so a sketch would save nothing, and the
    estimate's error bound is zero.
    """
    return top_pairs(flights, k, block_size).select(
        "passenger1Id",
        "passenger2Id",
        F.col("numberOfFlightsTogether").alias("estimatedFlightsTogether"),
    )


def approx_distinct_pairs(flights: DataFrame, rsd: float = 0.01, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Estimated number of distinct pairs who ever shared a flight ID.

    Pair rows feed one HyperLogLog++ sketch per task, merged at the end, so
    no pair is ever shuffled.
    """
    return pair_rows(flights, ["flightId"], block_size).agg(
        F.approx_count_distinct(F.xxhash64("passenger1Id", "passenger2Id"), rsd)
        .cast("double")
        .alias("pairs")
    )


def companion_counts(flights: DataFrame, min_flights: int = 4) -> DataFrame:
    """Per passenger, the number of companions kept by ``flown_together`` and
    the sum of those pairs' counts."""
    pairs = flown_together(flights, min_flights)
    sides = pairs.select(
        F.explode(F.array("passenger1Id", "passenger2Id")).alias("passengerId"),
        "numberOfFlightsTogether",
    )
    return sides.groupBy("passengerId").agg(
        F.count(F.lit(1)).alias("companions"),
        F.sum("numberOfFlightsTogether").cast("bigint").alias("rowPairs"),
    )


def named_pairs(flights: DataFrame, passengers: DataFrame, min_flights: int = 4) -> DataFrame:
    """``flown_together`` pairs with every passenger row of each side attached;
    a side without a passenger row keeps the pair with null names."""
    names = passengers.where(F.col("passengerId").isNotNull())
    first = names.select(
        F.col("passengerId").alias("passenger1Id"),
        F.col("firstName").alias("firstName1"),
        F.col("lastName").alias("lastName1"),
    )
    second = names.select(
        F.col("passengerId").alias("passenger2Id"),
        F.col("firstName").alias("firstName2"),
        F.col("lastName").alias("lastName2"),
    )
    return (
        flown_together(flights, min_flights)
        .join(first, "passenger1Id", "left")
        .join(second, "passenger2Id", "left")
        .select(
            "passenger1Id", "firstName1", "lastName1",
            "passenger2Id", "firstName2", "lastName2",
            "numberOfFlightsTogether",
        )
    )


def manifest_sizes(flights: DataFrame) -> DataFrame:
    """Per flight ID: boardings, distinct passengers, distinct dates, and the
    number of its rows in ``flight_pairs``.

    The pair rows are counted, not built: on one date with n passenger rows
    of which passenger p has m_p, there are (n^2 - sum m_p^2) / 2 of them.
    """
    base = flights.where(F.col("flightId").isNotNull())
    per_passenger = base.groupBy("flightId", "date", "passengerId").agg(
        F.count(F.lit(1)).alias("m")
    )
    known = F.col("passengerId").isNotNull()
    per_date = per_passenger.groupBy("flightId", "date").agg(
        F.sum("m").alias("rows"),
        F.sum(F.when(known, F.col("m"))).alias("n"),
        F.sum(F.when(known, F.col("m") * F.col("m"))).alias("s"),
    )
    pair_expr = F.when(
        F.col("date").isNotNull(),
        ((F.col("n") * F.col("n") - F.col("s")) / 2).cast("bigint"),
    )
    totals = per_date.groupBy("flightId").agg(
        F.sum("rows").cast("bigint").alias("boardings"),
        F.count("date").alias("dates"),
        F.coalesce(F.sum(pair_expr), F.lit(0)).cast("bigint").alias("pairRows"),
    )
    passengers = per_passenger.groupBy("flightId").agg(
        F.count_distinct("passengerId").alias("passengers")
    )
    return totals.join(passengers, "flightId").select(
        "flightId", "boardings", "passengers", "dates", "pairRows"
    )


def recycled_flight_ids(flights: DataFrame) -> DataFrame:
    """Flight IDs seen on more than one date: the number of dates, the first
    and last, and all boardings of the ID."""
    return (
        flights.where(F.col("flightId").isNotNull())
        .groupBy("flightId")
        .agg(
            F.count_distinct("date").alias("dates"),
            F.min("date").alias("firstDate"),
            F.max("date").alias("lastDate"),
            F.count(F.lit(1)).alias("boardings"),
        )
        .where(F.col("dates") > 1)
    )


def table_diff(left: DataFrame, right: DataFrame, bags: bool = False, tasks: int | None = None) -> DataFrame:
    """Rows of either table missing from the other; ``side`` says which table
    holds them.

    As sets (the default) a row is listed once when only one table has it.
    With ``bags=True`` repeats count: a row held m times on the left and n
    times on the right is listed m - n times as left-only (or n - m times as
    right-only).  Both tables are tagged and unioned, then grouped on all
    their columns (nulls equal): one shuffle, and each input is computed once.
    ``tasks`` spreads large tables over more tasks than the session's setting.
    """
    cols = left.columns
    tagged = left.select(*cols, F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(*cols, F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    if tasks:
        tagged = tagged.repartition(tasks, *cols)
    agg = F.sum if bags else F.max
    seen = tagged.groupBy(*cols).agg(agg("_l").alias("_l"), agg("_r").alias("_r"))
    diff = seen.where(F.col("_l") != F.col("_r"))
    side = F.when(F.col("_l") > F.col("_r"), F.lit("left_only")).otherwise(F.lit("right_only"))
    if bags:
        copies = F.explode(F.array_repeat(F.lit(1), F.abs(F.col("_l") - F.col("_r")).cast("int")))
        return diff.select(side.alias("side"), *cols, copies.alias("_copy")).drop("_copy")
    return diff.select(side.alias("side"), *cols)


def between_count_diff(flights: DataFrame, start: DateLike, end: DateLike, min_flights: int = 1) -> DataFrame:
    """Pairs whose distinct-flight count and row-pair count disagree in a date
    range, as a two-sided set difference of ``flown_together_between`` and
    ``flown_together_between_rows``.

    Both are compared by passenger number; only pairs that differ get their IDs.
    """
    _check_min(min_flights)
    in_range = flights_between(flights, start, end)
    numbers = numbered_passengers(in_range)
    columns = ["passenger", "companion", "numberOfFlightsTogether"]
    left = _shared_flights(in_range, numbers, min_flights, DEFAULT_BLOCK_SIZE).select(*columns)
    right = _row_pairs(in_range, numbers, min_flights, DEFAULT_BLOCK_SIZE).select(*columns)
    differing = table_diff(left, right, tasks=pair_tasks(flight_sizes(in_range)))
    return with_passenger_ids(differing, numbers).select("side", *PAIR_COLUMNS)


FLOWN_TOGETHER_SQL = """
SELECT a.passengerId AS passenger1Id, b.passengerId AS passenger2Id,
       count(*) AS numberOfFlightsTogether
FROM flight_data a JOIN flight_data b
  ON a.flightId = b.flightId AND a.passengerId < b.passengerId
GROUP BY 1, 2 HAVING count(*) >= {min_flights}
"""

FLOWN_TOGETHER_BETWEEN_ROWS_SQL = """
WITH f AS (SELECT * FROM flight_data WHERE "date" BETWEEN DATE '{start}' AND DATE '{end}')
SELECT a.passengerId AS passenger1Id, b.passengerId AS passenger2Id,
       count(*) AS numberOfFlightsTogether
FROM f a JOIN f b ON a.flightId = b.flightId AND a.passengerId < b.passengerId
GROUP BY 1, 2 HAVING count(*) >= {min_flights}
"""

FLOWN_TOGETHER_BETWEEN_SQL = """
WITH f AS (SELECT DISTINCT passengerId, flightId, "date" FROM flight_data
           WHERE "date" BETWEEN DATE '{start}' AND DATE '{end}')
SELECT a.passengerId AS passenger1Id, b.passengerId AS passenger2Id,
       count(DISTINCT a.flightId) AS numberOfFlightsTogether,
       DATE '{start}' AS "From", DATE '{end}' AS "To"
FROM f a JOIN f b ON a.flightId = b.flightId AND a."date" = b."date"
  AND a.passengerId < b.passengerId
GROUP BY 1, 2 HAVING count(DISTINCT a.flightId) >= {min_flights}
"""

COMPANIONS_BETWEEN_SQL = f"""
WITH pairs AS ({FLOWN_TOGETHER_BETWEEN_SQL})
SELECT passenger1Id AS passengerId, passenger2Id AS companionId, numberOfFlightsTogether FROM pairs
UNION ALL
SELECT passenger2Id, passenger1Id, numberOfFlightsTogether FROM pairs
"""

PAIR_SHARED_SPAN_SQL = """
WITH f AS (SELECT DISTINCT passengerId, flightId, "date" FROM flight_data
           WHERE "date" IS NOT NULL)
SELECT a.passengerId AS passenger1Id, b.passengerId AS passenger2Id,
       count(DISTINCT a.flightId) AS numberOfFlightsTogether,
       min(a."date") AS firstShared, max(a."date") AS lastShared
FROM f a JOIN f b ON a.flightId = b.flightId AND a."date" = b."date"
  AND a.passengerId < b.passengerId
GROUP BY 1, 2 HAVING count(DISTINCT a.flightId) >= {min_flights}
"""

TOP_PAIRS_SQL = """
SELECT a.passengerId AS passenger1Id, b.passengerId AS passenger2Id,
       count(*) AS numberOfFlightsTogether
FROM flight_data a JOIN flight_data b
  ON a.flightId = b.flightId AND a.passengerId < b.passengerId
GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT {k}
"""

FLIGHT_PAIRS_SQL = """
SELECT a.passengerId AS passenger1Id, b.passengerId AS passenger2Id, a.flightId, a."date"
FROM flight_data a JOIN flight_data b
  ON a.flightId = b.flightId AND a."date" = b."date" AND a.passengerId < b.passengerId
"""

FLIGHT_MANIFESTS_SQL = """
SELECT flightId, "date",
       coalesce(list_sort(list(passengerId) FILTER (WHERE passengerId IS NOT NULL)), [])
         AS passengerIds
FROM flight_data GROUP BY flightId, "date"
"""

COMPANION_COUNTS_SQL = """
WITH pairs AS (
  SELECT a.passengerId AS p1, b.passengerId AS p2, count(*) AS n
  FROM flight_data a JOIN flight_data b
    ON a.flightId = b.flightId AND a.passengerId < b.passengerId
  GROUP BY 1, 2 HAVING count(*) > 3
), sides AS (SELECT p1 AS passengerId, n FROM pairs UNION ALL SELECT p2, n FROM pairs)
SELECT passengerId, count(*) AS companions, CAST(sum(n) AS BIGINT) AS rowPairs
FROM sides GROUP BY 1
"""

NAMED_PAIRS_SQL = """
WITH pairs AS (
  SELECT a.passengerId AS p1, b.passengerId AS p2, count(*) AS n
  FROM flight_data a JOIN flight_data b
    ON a.flightId = b.flightId AND a.passengerId < b.passengerId
  GROUP BY 1, 2 HAVING count(*) > 3
)
SELECT p1 AS passenger1Id, x.firstName AS firstName1, x.lastName AS lastName1,
       p2 AS passenger2Id, y.firstName AS firstName2, y.lastName AS lastName2,
       n AS numberOfFlightsTogether
FROM pairs LEFT JOIN passengers x ON x.passengerId = p1
           LEFT JOIN passengers y ON y.passengerId = p2
"""

MANIFEST_SIZES_SQL = """
WITH pairs AS (
  SELECT a.flightId, count(*) AS pairRows FROM flight_data a JOIN flight_data b
    ON a.flightId = b.flightId AND a."date" = b."date" AND a.passengerId < b.passengerId
  GROUP BY 1
)
SELECT f.flightId, count(*) AS boardings, count(DISTINCT passengerId) AS passengers,
       count(DISTINCT "date") AS dates, coalesce(max(p.pairRows), 0) AS pairRows
FROM flight_data f LEFT JOIN pairs p ON f.flightId = p.flightId
WHERE f.flightId IS NOT NULL GROUP BY f.flightId
"""

RECYCLED_FLIGHT_IDS_SQL = """
SELECT flightId, count(DISTINCT "date") AS dates, min("date") AS firstDate,
       max("date") AS lastDate, count(*) AS boardings
FROM flight_data WHERE flightId IS NOT NULL GROUP BY 1 HAVING count(DISTINCT "date") > 1
"""

TABLE_DIFF_SQL = """
WITH f AS (SELECT * FROM flight_data WHERE "date" BETWEEN DATE '{start}' AND DATE '{end}'),
d AS (SELECT DISTINCT passengerId, flightId, "date" FROM f),
l AS (
  SELECT a.passengerId AS passenger1Id, b.passengerId AS passenger2Id,
         count(DISTINCT a.flightId) AS numberOfFlightsTogether
  FROM d a JOIN d b ON a.flightId = b.flightId AND a."date" = b."date"
    AND a.passengerId < b.passengerId GROUP BY 1, 2
), r AS (
  SELECT a.passengerId AS passenger1Id, b.passengerId AS passenger2Id,
         count(*) AS numberOfFlightsTogether
  FROM f a JOIN f b ON a.flightId = b.flightId AND a.passengerId < b.passengerId
  GROUP BY 1, 2
)
SELECT 'left_only' AS side, * FROM (SELECT * FROM l EXCEPT SELECT * FROM r)
UNION ALL
SELECT 'right_only' AS side, * FROM (SELECT * FROM r EXCEPT SELECT * FROM l)
"""
