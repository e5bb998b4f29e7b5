"""Strings that stand in more than one place, found by distributed prefix doubling.

Every place in every text is ranked by the string that begins there.  Ranks are
names: equal strings have equal ranks, and the rank of a longer string is the
pair of the ranks of its two halves.  Spark sorts the places by rank, neighbours
with equal ranks stand for the same string, and a place whose rank is unique
takes no part in the next, longer round.  Two rounds reach the full length:

1. Half the length.  Of all halves within one string of full length, the one
   with the lowest name speaks for it, so consecutive places share a speaker.
   Only such runs of places are sorted: a run whose speaker is unique is done,
   and so is one that stands elsewhere as a whole.
2. Full length.  The places of the runs still open are sorted by one rank
   made of their ranks at offset 0 and at half the length.

Sorting deals rows out by rank and place together, so however often a string
stands in the texts, no task holds all its places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.families import stored
from aerotally.session import shuffle_partitions

# Places ranked at once; their arrays fit the processor's cache.
SLAB = 1 << 16
RUNS_AT_ONCE = 256

_WORD = 8
_BASE = 0x2545F4914F6CDD1D


@lru_cache(maxsize=4)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    both = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(count, base, np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    return values


class Names:
    """64-bit names of the substrings of ``data``, of 8 bytes or more.

    A name is a rolling sum over the mixed 8-byte words of its string.
    """

    def __init__(self, data: np.ndarray) -> None:
        words = np.empty(len(data) - _WORD + 1, np.uint64)
        for shift in range(_WORD):
            part = data[shift : shift + (len(data) - shift) // _WORD * _WORD]
            words[shift::_WORD] = part.view("<u8")
        powers, self._inverse = _powers(1 << len(data).bit_length())
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(_mixed(words) * powers[: len(words)], out=self._sums[1:])

    def of(self, starts: np.ndarray, lengths: int | np.ndarray) -> np.ndarray:
        return (self._sums[starts + lengths - _WORD + 1] - self._sums[starts]) * self._inverse[starts]

    def everywhere(self, length: int) -> np.ndarray:
        """The names at every place where ``length`` bytes are left."""
        reach = length - _WORD + 1
        return (self._sums[reach:] - self._sums[:-reach]) * self._inverse[: len(self._sums) - reach]


def _lowest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and where each begins and ends."""
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    return data, ends - ends[0]


def _runs(data: np.ndarray, borders: np.ndarray, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of places that share a speaker, for the texts between ``borders``.

    ``speaker`` and ``whole`` name the speaking half and all that the run's
    strings cover; ``text``, ``start`` and ``places`` say where it is.
    """
    half = length // 2
    for left in range(0, len(data) - length + 1, SLAB):
        names = Names(data[left : left + SLAB + length - 1])
        halves = names.everywhere(half)
        order = (_mixed(halves) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(halves), dtype=np.uint64)
        speaks = (_lowest_within(order, length - half + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        place = np.arange(left, left + len(speaks))
        text = np.searchsorted(borders, place, "right") - 1
        fits = np.flatnonzero(borders[text + 1] - place >= length)
        if not len(fits):
            continue
        opens = np.ones(len(fits), bool)
        opens[1:] = (speaks[fits[1:]] != speaks[fits[:-1]]) | (text[fits[1:]] != text[fits[:-1]])
        first = np.flatnonzero(opens)
        places = np.diff(np.append(first, len(fits)))
        first = fits[first]
        yield {
            "speaker": halves[speaks[first]],
            "whole": names.of(first, places + length - 1),
            "text": text[first],
            "start": place[first] - borders[text[first]],
            "places": places,
        }


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Sorted batches with what their first two columns share from row to row.

    Entry ``i`` of the first two arrays says whether row ``i`` equals the one
    before it, in the first column and in both; the last entry is about the row
    after the batch.  The third array marks the first and the last row of all.
    """

    def compared(before: pa.RecordBatch | None, batch: pa.RecordBatch, after: pa.RecordBatch | None):
        near = [x for x in (before and before.slice(before.num_rows - 1), batch, after and after.slice(0, 1)) if x]
        columns = [np.concatenate([x.column(i).to_numpy() for x in near]) for i in (0, 1)]
        first, second = (np.concatenate(([False] * (not before), c[1:] == c[:-1], [False] * (not after))) for c in columns)
        edge = np.zeros(batch.num_rows, bool)
        edge[0] |= not before
        edge[-1] |= not after
        return batch, first.astype(bool), (first * second).astype(bool), edge

    before = held = None
    for batch in batches:
        if batch.num_rows:
            if held:
                yield compared(before, held, batch)
            before, held = held, batch
    if held:
        yield compared(before, held, None)


def _sorted_by_ranks(rows: DataFrame) -> DataFrame:
    """Rows dealt out and sorted by both ranks and by place."""
    keys = rows.columns[:5]
    return rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *keys).sortWithinPartitions(*keys)


def _speaking_runs(texts: DataFrame, length: int, doc_id: str) -> DataFrame:
    """The runs of all texts, with start and number of places in one number:
    ``start * length + places``, as a run has fewer places than ``length``."""

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = _bytes_of(batch.column("text"))
            for run in _runs(data, borders, length):
                text = pa.array(run["text"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(run["speaker"].view(np.int64)),
                        pa.array(run["whole"].view(np.int64)),
                        batch.column("doc_id").take(text),
                        batch.column("version").take(text),
                        pa.array(run["start"] * length + run["places"]),
                    ],
                    ["speaker", "whole", "doc_id", "version", "start_and_places"],
                )

    return texts.mapInArrow(ranked, f"speaker long, whole long, {doc_id}, version int, start_and_places long")


def _after_half(runs: DataFrame, length: int, place: str) -> DataFrame:
    """Runs that repeat as a whole (``settled``), and those that go on to the next round.

    A run whose speaker is unique is left out.  One of each group of equal runs
    goes on with the open ones, to be compared with them; it is ``known`` to repeat.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, speaker, whole, edge in _ties(batches):
            repeats = whole[1:] | whole[:-1]
            # Next to another run of the same speaker, or perhaps in the next task.
            beside = (speaker[1:] & ~whole[1:]) | (speaker[:-1] & ~whole[:-1]) | edge
            for settled, rows in ((True, repeats), (False, beside)):
                kept = batch.filter(pa.array(rows))
                start, places = np.divmod(kept.column("start_and_places").to_numpy(), length)
                yield pa.RecordBatch.from_arrays(
                    [
                        kept.column("doc_id"),
                        kept.column("version"),
                        pa.array(start.astype(np.int32)),
                        pa.array(places.astype(np.int32)),
                        pa.array(np.full(kept.num_rows, settled)),
                        pa.array(repeats[rows]),
                    ],
                    ["doc_id", "version", "start", "places", "settled", "known"],
                )

    return _sorted_by_ranks(runs).mapInArrow(judged, f"{place}, places int, settled boolean, known boolean")


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for ``count`` numbers, one range after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1]) + np.repeat(starts - ends + counts, counts)


def _joint_rank(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """96 bits that stand for the names of both halves: 64, and 32 in the upper part of a number."""
    return _mixed(first + _mixed(second)), _mixed(second ^ _mixed(~first)) & np.uint64(0xFFFFFFFF00000000)


def _single_places(texts: DataFrame, length: int, doc_id: str) -> DataFrame:
    """The joint rank of every place in the ``runs`` of the texts.

    Its second part travels in one number with the place's start, as these rows
    are the most that Spark moves.
    """
    half = length // 2

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, borders = _bytes_of(batch.column("text"))
            text = pc.list_parent_indices(batch.column("runs")).to_numpy()
            start, places = (batch.column("runs").flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
            known = batch.column("runs").flatten().field(2).to_numpy(zero_copy_only=False)
            for k in range(0, len(text), RUNS_AT_ONCE):
                some = slice(k, k + RUNS_AT_ONCE)
                count, covered = places[some], places[some] + length - 1
                names = Names(data[_ranges(borders[text[some]] + start[some], covered)])
                at = _ranges(np.cumsum(covered) - covered, count)
                of = pa.array(np.repeat(text[some], count))
                rank, more = _joint_rank(names.of(at, half), names.of(at + length - half, half))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rank.view(np.int64)),
                        pa.array((more | _ranges(start[some], count).astype(np.uint64)).view(np.int64)),
                        batch.column("doc_id").take(of),
                        batch.column("version").take(of),
                        pa.array(np.repeat(known[some], count)),
                    ],
                    ["rank", "more_and_start", "doc_id", "version", "known"],
                )

    return texts.mapInArrow(ranked, f"rank long, more_and_start long, {doc_id}, version int, known boolean")


def _with_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_single_places`` with the second part of the rank and the start apart."""
    for batch in batches:
        both = batch.column("more_and_start").to_numpy()
        more, start = pa.array((both >> 32).astype(np.int32)), pa.array((both & 0xFFFFFFFF).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("rank"), more, batch.column("doc_id"), batch.column("version"), start, batch.column("known")],
            ["rank", "more", "doc_id", "version", "start", "known"],
        )


def _after_full(places: DataFrame, place: str) -> DataFrame:
    """Places whose string stands elsewhere too, without those ``known`` to repeat."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, both, edge in _ties(_with_starts(batches)):
            repeats = both[1:] | both[:-1]
            found = repeats & ~batch.column("known").to_numpy(zero_copy_only=False)
            ranks = [pc.if_else(pa.array(edge), batch.column(i), None) for i in (0, 1)]
            columns = [*ranks, *batch.columns[2:5], pa.array(found), pa.array(edge)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:5], "repeats", "edge"]).filter(pa.array(found | edge))

    schema = f"rank long, more int, {place}, repeats boolean, edge boolean"
    found = stored(_sorted_by_ranks(places).mapInArrow(judged, schema), "repeated-places")
    # The equal of a task's first or last row may be in the next task: two rows a task at most.
    ranks = ["rank", "more"]
    across = found.where("edge").groupBy(*ranks).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    late = found.where("edge AND NOT repeats").join(F.broadcast(across), ranks, "left_semi")
    return found.where("repeats").unionByName(late).drop(*ranks, "repeats", "edge")


def _united(starts: np.ndarray, lengths: np.ndarray) -> list[tuple[int, int]]:
    """Spans that overlap or touch made one, in order."""
    if not len(starts):
        return []
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate((starts + lengths)[order])
    opens = np.flatnonzero(np.append(True, starts[1:] > ends[:-1]))
    return list(zip(starts[opens].tolist(), ends[np.append(opens[1:] - 1, len(ends) - 1)].tolist()))


def _cut(length: int):
    """What is left of a text, and the spans that go, from its repeating runs."""

    def kept(texts: pa.Array, runs: pa.Array) -> pa.Array:
        runs = pc.coalesce(runs, pa.scalar([], runs.type))
        ends = np.cumsum(np.append(0, pc.list_value_length(runs).to_numpy()))
        starts, places = (runs.flatten().field(i).to_numpy().astype(np.int64) for i in (0, 1))
        left, removed = [], []
        for text, a, b in zip(texts.cast(pa.binary()), ends, ends[1:]):
            data, spans = text.as_py() or b"", _united(starts[a:b], places[a:b] + length - 1)
            stays = zip([0, *(end for _, end in spans)], [*(start for start, _ in spans), len(data)])
            left.append(b"".join([data[i:j] for i, j in stays]))
            removed.append(spans)
        ends = np.cumsum([0, *map(len, removed)])
        flat = np.array([x for spans in removed for x in spans], np.int64).reshape(-1, 2)
        spans = pa.StructArray.from_arrays([pa.array(flat[:, 0]), pa.array(flat[:, 1])], ["start", "end"])
        spans = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), spans)
        return pa.StructArray.from_arrays([pa.array(left, pa.binary()), spans], ["kept", "removed"])

    return F.arrow_udf(kept, "kept binary, removed array<struct<start: long, end: long>>")


def without_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with every byte marked that lies in a repeated string of ``length`` bytes.

    Texts are compared as UTF-8 bytes and matches never cross texts, but the
    other place may be in the same text and may overlap.  All texts are judged
    as they came, so every copy of a string goes.  Adds ``kept`` (the remaining
    bytes) and ``removed`` (the spans taken out, in bytes, in order); columns of
    these names are replaced.  A null text counts as empty.  Rows that repeat a
    text are copies of each other, whether or not their ``doc_id`` repeats too.
    ``length`` is 16 or more.
    """
    if length < 2 * _WORD:
        raise ValueError(f"length must be at least {2 * _WORD}")
    doc_id = f"doc_id {dict(docs.dtypes)['doc_id']}"
    place = f"{doc_id}, version int, start int"
    version = F.hash("text").alias("version")
    texts = docs.select("doc_id", version, "text").where(F.octet_length("text") >= length)

    runs = stored(_after_half(_speaking_runs(texts, length, doc_id), length, place), "repeated-runs")
    still_open = _by_text(runs.where("NOT settled"), "start", "places", "known")
    # Texts go as one column, so none of theirs can clash with those found.
    rows = docs.select("doc_id", version, F.struct(*docs.columns).alias("row"))
    texts = _with_runs(texts, still_open, "inner")
    single = _after_full(_single_places(texts, length, doc_id), place).withColumn("places", F.lit(1))

    found = _by_text(runs.where("settled").drop("settled", "known").unionByName(single), "start", "places")
    cut = _with_runs(rows, found, "left").withColumn("cut", _cut(length)("row.text", "runs"))
    others = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("kept", "removed")]
    return cut.select(*others, "cut.kept", "cut.removed")


def _by_text(runs: DataFrame, *columns: str) -> DataFrame:
    """One row for each text that has any of the ``runs``."""
    return runs.groupBy("doc_id", "version").agg(F.collect_set(F.struct(*columns)).alias("runs"))


def _with_runs(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``rows`` with the ``runs`` of their text."""
    found = found.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "runs")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    return rows.join(found, same, how).drop("_id", "_version")
