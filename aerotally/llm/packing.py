"""Packing tokenized documents into training sequences of a fixed length.

Only the number of pieces of each length matters for a good packing, and there
are at most as many lengths as a sequence has tokens.  The plan is made from
that histogram alone:

1. Large lengths are sorted and cut into groups of equal cardinality; within a
   group every length is rounded up to the largest.
2. With so few sizes, configurations (which sizes share a sequence) are chosen
   by a knapsack over the sizes left, each used as often as it can be.
3. The actual lengths take the places of the rounded ones.
4. Small pieces go where they fit best, a new sequence only where none fits.

Documents then find their places by their number among those of equal length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.families import stored
from aerotally.llm.vocabulary import SPLIT_PATTERN, ChunkEncoder, share_ranks

BATCH_ROWS = 256
# Pieces that one task numbers at once.
NUMBERED_ROWS = 100_000


def _best_fill(space: int, sizes: list[int], left: dict[int, int]) -> list[int]:
    """The sizes, larger ones first, that fill ``space`` best."""
    came = np.full(space + 1, -1, dtype=np.int64)  # last size used to reach a fill
    came[0] = 0
    for size in sizes:
        if size > space or not left[size]:
            continue
        reached = np.flatnonzero(came >= 0)
        for _ in range(min(left[size], space // size)):
            reached = reached[reached + size <= space] + size
            reached = reached[came[reached] < 0]
            if not len(reached):
                break
            came[reached] = size
        if came[space] >= 0:
            break
    at = int(np.flatnonzero(came >= 0)[-1])
    chosen = []
    while at:
        chosen.append(int(came[at]))
        at -= chosen[-1]
    return chosen


def _substitute(used: list[int], times: int, behind: dict[int, list[list[int]]]) -> list[tuple[tuple[int, ...], int]]:
    """The actual lengths for ``times`` sequences of the rounded sizes ``used``."""
    chosen: list[tuple[tuple[int, ...], int]] = [((), times)]
    for size in used:
        waiting, longer = behind[size], []
        for lengths, count in chosen:
            while count:
                taken = min(count, waiting[-1][1])
                longer.append(((*lengths, waiting[-1][0]), taken))
                count -= taken
                waiting[-1][1] -= taken
                if not waiting[-1][1]:
                    waiting.pop()
        chosen = longer
    return chosen


def plan_sequences(
    counts: dict[int, int], capacity: int, groups: int = 192, small: int | None = None
) -> list[tuple[tuple[int, ...], int]]:
    """How to pack ``counts[length]`` pieces of each length.

    Returns ``(lengths, times)``: so many sequences hold pieces of just these
    lengths.  ``small`` is the largest length left for the last step, an
    eighth of the capacity by default.
    """
    small = capacity // 8 if small is None else small
    planned = [((capacity,), counts[capacity])] if counts.get(capacity) else []
    large = sorted((n for n in counts if small < n < capacity and counts[n]), reverse=True)
    share = -(-sum(counts[n] for n in large) // groups) or 1
    behind: dict[int, list[list[int]]] = defaultdict(list)  # actual lengths of each rounded size
    size, room = 0, 0
    for length in large:
        count = counts[length]
        while count:
            if not room:
                size, room = length, share
            taken = min(count, room)
            behind[size].append([length, taken])
            count, room = count - taken, room - taken

    left = {size: sum(count for _, count in parts) for size, parts in behind.items()}
    sizes = sorted(left, reverse=True)
    for size in sizes:
        while left[size]:
            left[size] -= 1
            used = [size, *_best_fill(capacity - size, sizes, left)]
            left[size] += 1
            times = min(left[s] // used.count(s) for s in set(used))
            for s in used:
                left[s] -= times
            planned += _substitute(used, times, behind)
    return _fit_small(planned, {n: c for n, c in counts.items() if n <= small and c}, capacity)


def _fit_small(
    planned: list[tuple[tuple[int, ...], int]], counts: dict[int, int], capacity: int
) -> list[tuple[tuple[int, ...], int]]:
    """Put each small piece, longest first, where it leaves the least room."""
    by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for lengths, times in planned:
        by_gap[capacity - sum(lengths)].append((lengths, times))
    for length in sorted(counts, reverse=True):
        count = counts[length]
        while count:
            gap = next((g for g in range(length, capacity) if by_gap.get(g)), capacity)
            lengths, times = by_gap[gap].pop() if gap < capacity else ((), -(-count // (capacity // length)))
            placed = min(times, count)
            if placed < times:
                by_gap[gap].append((lengths, times - placed))
            by_gap[gap - length].append(((*lengths, length), placed))
            count -= placed
    return [item for gap in sorted(by_gap) for item in by_gap[gap]]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """The plan as places for the pieces numbered from ``first`` of each length:
    ``(length, first, end, first sequence, offset)``."""
    slots, sequence = [], 0
    used: dict[int, int] = defaultdict(int)
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            slots.append((length, used[length], used[length] + times, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return slots


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every row a place in a sequence of at most ``capacity`` tokens.

    ``pieces`` has ``doc_id, piece`` and ``length``, from 1 to ``capacity``.
    Adds ``sequence_id`` (from 0) and ``offset``, the tokens before the piece in
    its sequence; the pieces of a sequence leave no gaps.  Repeated rows and
    null ids are packed like any other; an empty table gives an empty result.
    """
    spark = pieces.sparkSession
    buckets = pieces.count() // NUMBERED_ROWS + 1
    spread = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    sizes = spread.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("_rows").alias("n")).collect()}
    slots = spark.createDataFrame(
        _slots(plan_sequences(counts, capacity)), "length long, _first long, _end long, _sequence long, offset long"
    )
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows")
    within = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    numbered = (
        spread.withColumn("_row", F.row_number().over(within) - 1)
        .join(starts, ["length", "_bucket"])
        .withColumn("_number", F.col("_row") + F.col("_start"))
    )
    # The plan has a few thousand rows at most: its size follows the capacity, not the data.
    placed = numbered.join(F.broadcast(slots), "length").where("_number >= _first AND _number < _end")
    return placed.select(
        *pieces.columns, (F.col("_sequence") + F.col("_number") - F.col("_first")).alias("sequence_id"), "offset"
    )


def tokenized_pieces(docs: DataFrame, rank_file: str, capacity: int, end_token: int) -> DataFrame:
    """Every document's token ids, ended by ``end_token``, in pieces of at most
    ``capacity``.

    Only longer documents are cut; their first piece is the shorter one.
    Returns ``doc_id, piece, start, length, ids`` with ids as unsigned
    little-endian 32-bit integers.  A null text is an empty one.
    """
    shared = share_ranks(docs.sparkSession, rank_file)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={})
        encoder = ChunkEncoder(lambda text: np.array(encoding.encode_ordinary(text), dtype="<u4").tobytes())
        end = np.array([end_token], dtype="<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(first, BATCH_ROWS)
                rows, numbers, starts, ids = [], [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    packed = encoder.text(text or "") + end
                    total = len(packed) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for number, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        rows.append(row)
                        numbers.append(number)
                        starts.append(start)
                        ids.append(packed[4 * start : 4 * stop])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())],
                    ["doc_id", "piece", "start", "length", "ids"],
                )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        tokenize, f"doc_id {id_type}, piece int, start long, length long, ids binary"
    )


def pack_documents(docs: DataFrame, rank_file: str, capacity: int = 1024, end_token: int = 2) -> DataFrame:
    """Tokenize and pack whole documents: ``doc_id, piece, start, length,
    ids_crc32, sequence_id, offset``, where the checksum is that of the piece's ids."""
    pieces = tokenized_pieces(docs, rank_file, capacity, end_token)
    return pack_pieces(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "token-pieces"), capacity)
