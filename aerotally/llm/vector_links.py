"""Near-duplicate vectors by sorted projection passes.

Each pass hashes a vector to the signs of 64 random projections and sorts all
vectors by these bits: similar vectors agree in their first bits and come to
lie close together.  Neighbours within a short window become candidates if
their bits, with those of two more passes, nearly agree.  A pass moves ids and
bits only, never vectors.  A larger table takes more passes, as more unlike
vectors then come between two similar ones.

Candidates of all passes join vectors into families.  Inside a family every
two vectors are compared exactly, block by block, so a dense cluster larger
than any window still gets all of its links, and no link is taken on trust.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.families import Links, runs, stored, tiles
from aerotally.operators.graph import connected_components

WINDOW = 16
# Share of the pairs right at the threshold that become candidates, and the fewest passes.
RECALL = 0.99
LEAST_PASSES = 16
# Bits of 192 in which a candidate pair may differ.  At a cosine of 0.95 they
# differ in 19 on average and in more than 38 about once in 100,000 times; at a
# cosine of 0.5, in 64 on average.
DIFFERING_BITS = 38
BLOCK_ROWS = 1000


def passes_needed(rows: int, cosine: float) -> int:
    """Passes after which a pair with this cosine has met with probability ``RECALL``.

    Among evenly spread vectors two meet in a pass if they agree in as many
    first bits as leave a window of rows.
    """
    agree = 1 - math.acos(min(cosine, 1.0)) / math.pi
    meet = agree ** math.log2(max(2.0, rows / WINDOW))
    return LEAST_PASSES if meet == 1 else max(LEAST_PASSES, math.ceil(math.log(1 - RECALL) / math.log(1 - meet)))


def _rows(column: pa.Array) -> Iterator[np.ndarray | None]:
    """Each vector in double precision; None where nothing can link with it."""
    for value in column:
        if value.is_valid:
            vector = value.values.cast(pa.float64()).to_numpy(zero_copy_only=False)
            if len(vector) and np.isfinite(vector).all() and vector.any():
                yield vector / np.abs(vector).max()
                continue
        yield None


def _hashed(vectors: DataFrame, passes: int) -> DataFrame:
    """Adds ``bits``, one word of signs per pass (none for vectors without links)."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            words = []
            for vector in _rows(batch.column("embedding")):
                if vector is None:
                    words.append([])
                    continue
                if len(vector) not in planes:
                    planes[len(vector)] = np.random.default_rng(len(vector)).standard_normal((64 * passes, len(vector)))
                signs = np.packbits(planes[len(vector)] @ vector > 0)
                words.append(signs.view(">i8").astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(words, pa.list_(pa.int64()))], [*batch.schema.names, "bits"]
            )

    return vectors.mapInArrow(project, f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, bits array<long>")


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs ``a, b`` among rows sorted by pass, dimension and bits.

    The first and last rows of the task come too, with their ``run``, as their
    neighbours may be in other tasks.
    """
    names = ("vec_id", "run", "word", "second", "third")

    def edge(rows: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(rows[:, k]) for k in range(len(names))]
        return pa.RecordBatch.from_arrays([columns[0], pa.nulls(len(rows), pa.int64()), *columns[1:]], ["a", "b", *names[1:]])

    held, seen = np.empty((0, len(names)), dtype=np.int64), 0
    for batch in batches:
        new = np.column_stack([batch.column(k).to_numpy(zero_copy_only=False) for k in names]).astype(np.int64)
        if seen < WINDOW:
            yield edge(new[: WINDOW - seen])
        seen += len(new)
        rows = np.concatenate([held, new])
        pairs = []
        for lag in range(1, min(WINDOW, len(rows) - 1) + 1):
            late, early = rows[lag:], rows[:-lag]
            differing = np.bitwise_count((late[:, 2:] ^ early[:, 2:]).view(np.uint64)).sum(1, dtype=np.int64)
            near = differing <= DIFFERING_BITS
            near &= (late[:, 1] == early[:, 1]) & (np.arange(lag, len(rows)) >= len(held))
            pairs.append(np.column_stack([late[near, 0], early[near, 0]]))
        held = rows[-WINDOW:]
        if pairs:
            found = np.concatenate(pairs)
            none = [pa.nulls(len(found), pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1]), *none], ["a", "b", *names[1:]])
    if seen > WINDOW:
        yield edge(held[-min(WINDOW, seen - WINDOW) :])


def _candidates(words: DataFrame) -> DataFrame:
    """Pairs within a window of each other in the order of their run and bits."""
    order, found = ("run", "word", "vec_id"), "a long, b long, run long, word long, second long, third long"
    within = stored(
        words.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, found), "vector-candidates"
    )
    edges = within.where("run IS NOT NULL").drop("b").withColumnRenamed("a", "vec_id")
    across = edges.repartition("run").sortWithinPartitions(*order).mapInArrow(_neighbours, found)
    return within.unionByName(across).where("run IS NULL").select("a", "b")


def _compare(cosine: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            ids = tile["id"].to_numpy()
            unit = np.array([v for chunk in tile["embedding"].chunks for v in _rows(chunk)])
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            copies, block, home = (tile[k].to_numpy() for k in ("copies", "block", "home"))
            linked = unit @ unit.T >= cosine
            np.fill_diagonal(linked, False)
            links = Links(len(ids))
            for i, row in enumerate(linked):
                for j in np.flatnonzero(row[:i]).tolist():
                    if links.parent[i] == links.parent[j]:
                        continue
                    links.join(i, j)
            # Pairs within a block meet in several tiles and count in one.
            counted = linked & ((block[:, None] != block[None, :]) | home[:, None])
            roots = ids[[links.root(i) for i in range(len(ids))]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(roots), pa.array((counted @ copies).astype(np.int64))], ["id", "root", "links"]
            )

    return compare


def near_vectors(vectors: DataFrame, cosine: float = 0.95, passes: int | None = None) -> DataFrame:
    """Links between vectors of at least the given cosine.

    ``vectors`` has ``vec_id`` (integer) and ``embedding``, an array of
    numbers; other columns are ignored.  Returns a row per input row:
    ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether that is its own).

    Vectors that are null, empty or zero, or hold null or non-finite numbers,
    and rows without an id link with nothing.  Vectors of different lengths do
    not link.  Equal vectors are compared once and count as links of each other.
    The number of rows decides on the number of ``passes`` if none is given.
    """
    passes = passes or passes_needed(vectors.count(), cosine)
    hashed = stored(_hashed(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), passes), "vector-bits")
    usable = hashed.where("size(bits) > 0 AND vec_id IS NOT NULL")
    distinct = stored(
        usable.groupBy("embedding").agg(
            F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("bits").alias("bits")
        ),
        "vectors",
    )
    words = distinct.select(
        F.col("id").alias("vec_id"), F.size("embedding").alias("dimension"), "bits", F.posexplode("bits").alias("pass", "word")
    ).select(
        "vec_id", "word", *(F.get("bits", (F.col("pass") + k) % passes).alias(n) for k, n in ((1, "second"), (2, "third"))),
        (F.col("dimension").cast("long") * passes + F.col("pass")).alias("run"),
    )
    members = (
        connected_components(_candidates(words))
        .select(F.col("node").alias("id"), F.col("component").alias("family"))
        .join(distinct.drop("bits"), "id")
        .withColumn("weight", F.lit(1))
    )
    compared = stored(
        tiles(members, BLOCK_ROWS)
        .select("tile", "id", "embedding", "copies", "block", "home")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(_compare(cosine), "id long, root long, links long"),
        "vector-links",
    )
    groups = connected_components(compared.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counts = compared.groupBy("id").agg(F.sum("links").alias("links"))
    found = (
        distinct.join(counts, "id", "left")
        .join(groups, F.col("id") == F.col("node"), "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    alone = hashed.where("size(bits) = 0 OR vec_id IS NULL").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return (
        usable.join(found, "embedding")
        .select("vec_id", "n_links", "component_id")
        .unionByName(alone)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
