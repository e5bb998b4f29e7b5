"""Totals per passenger pair, without a row for every pair of every flight.

A flight with k passengers has k(k-1)/2 pairs.  Written out as rows and grouped
by pair they outgrow the boardings many times over.  Here passengers are numbered
and each boarding carries one list: the numbers of those on board who come after
its passenger.  The lists are grouped by passenger, where a companion's number
comes up once per shared flight, and only pairs that are asked for get their IDs.

Numbers follow the passengers' boardings, fewest first.  So a placeholder ID that
is on every other flight is listed among the companions of ordinary passengers
and never has to hold a list of all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.session import DEFAULT_BROADCAST_ROWS, ensure_checkpoint_dir, shuffle_partitions

# Pairs that one task goes through, counted once per flight they share.
PAIRS_PER_TASK = 16_000_000
# Companions looked at in one step of a task.
STEP = 4_000_000

TOTALS = "passenger long, companion long, numberOfFlightsTogether long, firstShared date, lastShared date"


def pair_tasks(sizes: DataFrame) -> int:
    """Tasks for the pairs of flights with ``k`` rows each: the session's shuffle
    partition count, or more where that many would get too much."""
    pairs = sizes.agg(F.sum(F.col("k").cast("double") * F.col("k") / 2)).first()[0] or 0
    return max(shuffle_partitions(sizes.sparkSession), math.ceil(pairs / PAIRS_PER_TASK))


def numbered_passengers(flights: DataFrame) -> DataFrame:
    """``passengerId, number``: passengers numbered from 0, those with the fewest rows first."""
    ensure_checkpoint_dir(flights.sparkSession)
    placed = (
        flights.where("passengerId IS NOT NULL").groupBy("passengerId").agg(F.count(F.lit(1)).alias("n"))
        .sort("n", "passengerId")
        .select("passengerId", F.monotonically_increasing_id().alias("place"))
        .checkpoint()
    )
    # The upper bits of a place are its partition, the lower 33 count within it.
    part = F.shiftright("place", 33).cast("int")
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0] + [size for _, size in sizes]).tolist()
    starts = flights.sparkSession.createDataFrame(
        [(row[0], start) for row, start in zip(sizes, before)], "part int, start long"
    )
    kind = "int" if before[-1] < 2**31 else "long"
    number = (F.col("start") + F.col("place").bitwiseAND(2**33 - 1)).cast(kind)
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").select("passengerId", number.alias("number"))


def _companions(flights: DataFrame, numbers: DataFrame, keys: list[str], block_size: int, sizes: DataFrame) -> DataFrame:
    """Per boarding, the later numbers on the same flight: ``keys..., passenger, w,
    companions``, with ``w`` the row pairs that each companion stands for.

    Companions with different numbers of rows on a flight, or in different blocks
    of an oversized one, come in lists of their own.
    """
    tasks = pair_tasks(sizes)
    known = flights.where(" AND ".join(f"{c} IS NOT NULL" for c in [*keys, "passengerId"]))
    on_board = known.select(*keys, "passengerId").join(numbers, "passengerId").select(*keys, "number")
    hot = sizes.where(F.col("k") > block_size).select(*keys, F.ceil(F.col("k") / block_size).cast("int").alias("blocks"))
    n_hot = hot.count()
    manifest = on_board.repartition(tasks, *keys).groupBy(*keys, "number").agg(F.count(F.lit(1)).alias("m"))
    if n_hot:
        manifest = manifest.join(F.broadcast(hot) if n_hot <= DEFAULT_BROADCAST_ROWS else hot, keys, "left")
        blocks = F.coalesce("blocks", F.lit(1))
        travellers = manifest.select(*keys, "number", "m", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
        others = manifest.select(*keys, "number", "m", F.pmod(F.xxhash64("number"), blocks).cast("int").alias("block"))
        keys = [*keys, "block"]
        travellers, others = travellers.repartition(tasks, *keys), others.repartition(tasks, *keys)
    else:
        travellers = others = manifest
    lists = others.groupBy(*keys, F.col("m").alias("each")).agg(F.collect_list("number").alias("on_board"))
    return (
        travellers.join(lists, keys)
        .select(
            *keys, F.col("number").cast("long").alias("passenger"), (F.col("m") * F.col("each")).alias("w"),
            F.expr("filter(on_board, other -> other > number)").alias("companions"),
        )
        .where(F.size("companions") > 0)
        .repartition(tasks, "passenger")
        .sortWithinPartitions("passenger")
    )


def _whole_passengers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in steps that keep each passenger's together."""
    held, waiting = [], 0
    for batch in batches:
        held.append(batch)
        waiting += pc.sum(pc.list_value_length(batch.column("companions"))).as_py() or 0
        if waiting < STEP:
            continue
        rows, waiting = pa.Table.from_batches(held), 0
        passengers = rows["passenger"].to_numpy()
        last = int(np.searchsorted(passengers, passengers[-1]))
        if last:
            yield rows.slice(0, last)
        held = rows.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _listed(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passengers of ``rows``; a key for every listed pair, its passenger's
    place among them and the companion's number; and the row it is listed in."""
    passengers, place = np.unique(rows["passenger"].to_numpy(), return_inverse=True)
    row = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["companions"]).to_numpy())
    return passengers, place[row] << 40 | pc.list_flatten(rows["companions"]).to_numpy().astype(np.int64), row


def _as_totals(passengers: np.ndarray, pairs: np.ndarray, n: np.ndarray, first=None, last=None) -> pa.RecordBatch:
    days = [pa.nulls(len(n), pa.date32()) if d is None else pa.array(d, pa.int32()).cast(pa.date32()) for d in (first, last)]
    columns = [pa.array(passengers[pairs >> 40]), pa.array(pairs & (1 << 40) - 1), pa.array(n.astype(np.int64)), *days]
    return pa.RecordBatch.from_arrays(columns, ["passenger", "companion", "numberOfFlightsTogether", "firstShared", "lastShared"])


def row_pair_totals(
    flights: DataFrame, numbers: DataFrame, min_flights: int, block_size: int, sizes: DataFrame, most: int | None = None
) -> DataFrame:
    """Pairs with at least ``min_flights`` row pairs on the same flight ID.

    With ``most``, pairs that can't be among the ``most`` frequent ones may be left out.
    """

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_passengers(batches):
            passengers, listed, row = _listed(rows)
            pairs, n = np.unique(listed, return_counts=True)
            more = (rows["w"].to_numpy() - 1)[row]
            again = np.flatnonzero(more)
            np.add.at(n, np.searchsorted(pairs, listed[again]), more[again])
            least = min_flights
            if most and len(n) > most:
                least = max(least, np.partition(n, -most)[-most])
            yield _as_totals(passengers, pairs[n >= least], n[n >= least])

    lists = _companions(flights, numbers, ["flightId"], block_size, sizes)
    return lists.select("passenger", "w", "companions").mapInArrow(totals, TOTALS)


def _shared_flights(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The passengers of ``rows``, the pairs listed there with their number of
    distinct flight IDs, and for every listed pair its place among them and its row."""
    passengers, listed, row = _listed(rows)
    pairs, place, n = np.unique(listed, return_inverse=True, return_counts=True)
    # A flight ID that a passenger has in several rows may list a companion again.
    flight = rows["flightId"].combine_chunks().dictionary_encode()
    flight = (flight.combine_chunks() if isinstance(flight, pa.ChunkedArray) else flight).indices.to_numpy().astype(np.int64)
    _, same, times = np.unique(
        np.searchsorted(passengers, rows["passenger"].to_numpy()) * len(rows) + flight, return_inverse=True, return_counts=True
    )
    again = np.flatnonzero((times[same] > 1)[row])
    at, on = place[again], same[row[again]]
    order = np.lexsort((on, at))
    at, on = at[order], on[order]
    np.subtract.at(n, at[1:][(at[1:] == at[:-1]) & (on[1:] == on[:-1])], 1)
    return passengers, pairs, n, place, row


def shared_flight_totals(flights: DataFrame, numbers: DataFrame, min_flights: int, block_size: int, sizes: DataFrame) -> DataFrame:
    """Pairs with at least ``min_flights`` distinct flight IDs that both have on
    the same date, with the first and last such date."""

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_passengers(batches):
            passengers, pairs, n, place, row = _shared_flights(rows)
            enough = n >= min_flights
            kept = np.flatnonzero(enough[place])
            day = rows["date"].cast(pa.int32()).to_numpy()[row[kept]]
            first, last = np.full(len(pairs), 2**31 - 1, np.int32), np.full(len(pairs), -(2**31), np.int32)
            np.minimum.at(first, place[kept], day)
            np.maximum.at(last, place[kept], day)
            yield _as_totals(passengers, pairs[enough], n[enough], first[enough], last[enough])

    lists = _companions(flights.distinct(), numbers, ["flightId", "date"], block_size, sizes)
    return lists.select("passenger", "flightId", "date", "companions").mapInArrow(totals, TOTALS)


def shared_flight_totals_in_ranges(flights: DataFrame, numbers: DataFrame, ranges: pa.Table, block_size: int, sizes: DataFrame) -> DataFrame:
    """For each of the ``ranges``, the pairs with enough distinct flight IDs that
    both have on the same date within it.

    ``ranges`` has the columns ``range`` (any number), ``least``, ``first`` and
    ``last`` (days since 1970) and goes to every task.  Companions are listed once
    for all ranges.
    """
    asked = list(zip(*(ranges[c].to_pylist() for c in ("range", "least", "first", "last"))))

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_passengers(batches):
            rows = rows.combine_chunks()
            passenger, day = rows["passenger"].to_numpy(), rows["date"].cast(pa.int32()).to_numpy()
            by_day = np.argsort(day, kind="stable")
            day = day[by_day]
            for number, least, first, last in asked:
                at = np.sort(by_day[np.searchsorted(day, first) : np.searchsorted(day, last, "right")])
                # A passenger shares at most as many flights as they have rows.
                _, same, times = np.unique(passenger[at], return_inverse=True, return_counts=True)
                at = at[times[same] >= least]
                if not len(at):
                    continue
                passengers, pairs, n, *_ = _shared_flights(rows.take(pa.array(at)))
                found = _as_totals(passengers, pairs[n >= least], n[n >= least]).select(["passenger", "companion", "numberOfFlightsTogether"])
                yield found.append_column("range", pa.array(np.full(found.num_rows, number, np.int64)))

    lists = _companions(flights.distinct(), numbers, ["flightId", "date"], block_size, sizes)
    return lists.select("passenger", "flightId", "date", "companions").mapInArrow(
        totals, "passenger long, companion long, numberOfFlightsTogether long, range long"
    )


def with_passenger_ids(totals: DataFrame, numbers: DataFrame) -> DataFrame:
    """``totals`` with ``passenger1Id < passenger2Id`` as text for its two numbers."""
    ids = [numbers.select(F.col("number").cast("long").alias(c), F.col("passengerId").alias(f"{c}Id")) for c in ("passenger", "companion")]
    return (
        totals.join(ids[0], "passenger").join(ids[1], "companion")
        .withColumn("passenger1Id", F.least("passengerId", "companionId"))
        .withColumn("passenger2Id", F.greatest("passengerId", "companionId"))
        .drop("passenger", "companion", "passengerId", "companionId")
    )
