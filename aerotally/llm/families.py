"""Exact similarity work inside groups of any size.

Cheap candidate links join rows into loose families that contain every true
link.  A family is cut into blocks of bounded weight by a hash of the row's
id, and every two blocks meet in one tile, so each pair of rows is compared in
some tile while no task holds more than two blocks, however large the family.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.session import fresh_path, join_checked, shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so later steps
    neither repeat its work nor depend on the executors that did it."""
    spark: SparkSession = df.sparkSession
    path = fresh_path(shared_dir(spark), name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Place the rows ``(id, family, weight, ...)`` of every family in tiles.

    Families of one row have no pairs and drop out.  The others are stored
    first: where their count allows it they go to every task, and the rows stay
    where they are.

    Adds ``tile`` and ``block``; a row comes once for each tile it belongs to,
    and ``home`` is true in the one where pairs within its block count.
    """
    blocks = (
        members.groupBy("family")
        .agg(F.ceil(F.sum("weight") / F.lit(block_weight)).cast("int").alias("blocks"), F.count(F.lit(1)).alias("size"))
        .where("size > 1")
        .drop("size")
    )
    placed = join_checked(members, stored(blocks, "families"), "family").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    )
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: b != F.col("block"))
    partners = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(others)
    return (
        placed.withColumn("partner", F.explode(partners))
        .withColumn("tile", F.xxhash64("family", F.least("block", "partner"), F.greatest("block", "partner")))
        .withColumn("home", F.col("partner") == F.pmod(F.col("block") + 1, F.col("blocks")))
        .drop("partner", "blocks")
    )


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The groups of equal ``key`` in batches sorted by it, one table each."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1].column(key)[0].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(cuts, cuts[1:]):
            held.append(batch.slice(start, end - start))
            if end < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


class Links:
    """Union-find over positions ``0..n-1``."""

    def __init__(self, n: int) -> None:
        self.parent = list(range(n))

    def root(self, i: int) -> int:
        parent = self.parent
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(self, i: int, j: int) -> None:
        i, j = self.root(i), self.root(j)
        if i != j:
            self.parent[max(i, j)] = min(i, j)
