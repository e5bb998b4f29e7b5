"""Text quality by gradient-boosted trees over document statistics.

Statistics are counted from the bytes and word hashes of a text.  Trees are
grown from histograms of the statistics and stored as arrays, all of one depth,
so that scoring walks every text down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from aerotally.llm.shingles import WordHasher, shingle_hashes, text_bytes

# Labelled texts used for training at most; those with the lowest hash of their id.
TRAINING_ROWS = 20_000
DEPTH, TREES, BINS, RATE = 4, 80, 64, 0.15
LEAST_WEIGHT = 2.0

_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_CLASSES = {
    "lower": _LETTERS, "upper": _LETTERS.upper(), "digits": "0123456789", "stops": ".,;:?'\"-()", "marks": "!",
    "signs": "#$%&*+/<=>@[\\]^_`{|}~", "spaces": " \t", "line ends": "\n\r",
}
_BYTE_CLASS = np.full(256, len(_CLASSES))
for _number, _characters in enumerate(_CLASSES.values()):
    _BYTE_CLASS[list(_characters.encode())] = _number


def statistics(raw: np.ndarray, hasher: WordHasher) -> np.ndarray:
    """The numbers that describe one text; an empty one has zeros."""
    words = hasher(raw)
    classes = np.bincount(_BYTE_CLASS, np.bincount(raw, minlength=256), len(_CLASSES) + 1)
    n_words, n_bytes = max(len(words), 1), max(len(raw), 1)
    kinds, repeats = np.unique(words, return_counts=True)
    triples = shingle_hashes(words, 3)
    return np.array([
        np.log1p(len(raw)), np.log1p(len(words)), (len(raw) - classes[6] - classes[7]) / n_words,
        len(kinds) / n_words, repeats.max(initial=0) / n_words, len(np.unique(triples)) / max(len(triples), 1),
        classes[7] / n_words, (classes[4] + classes[5]) / n_words, *classes / n_bytes,
    ])


@dataclass(frozen=True)
class Trees:
    """``feature`` and ``threshold`` hold the inner nodes of every tree level by
    level, ``value`` its leaves."""

    start: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        every = np.arange(len(rows))
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(rows), dtype=np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def grow_trees(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Fit trees to 0/1 labels; with no rows every score is one half."""
    inner = 2**DEPTH - 1
    if not len(rows):
        return Trees(0.0, *(np.zeros((0, n)) for n in (inner, inner, inner + 1)))
    width = rows.shape[1]
    edges = np.quantile(rows, np.arange(1, BINS) / BINS, axis=0)
    binned = np.stack([np.searchsorted(edges[:, k], rows[:, k]) for k in range(width)], axis=1)
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    total, grown = np.full(len(rows), start), []
    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        node = np.zeros(len(rows), dtype=np.int64)
        for depth in range(DEPTH):
            first, count = 2**depth - 1, 2**depth
            best = np.full(count, 1e-6)
            for k in range(width):
                cell = (node - first) * BINS + binned[:, k]
                g, h = (np.bincount(cell, x, count * BINS).reshape(count, BINS).cumsum(1) for x in (slope, weight))
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                gain = np.where((h >= LEAST_WEIGHT) & (all_h - h >= LEAST_WEIGHT), gain, 0)[:, :-1]
                at = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(count), at] > best)
                best[better] = gain[better, at[better]]
                feature[first + better], threshold[first + better] = k, edges[at[better], k]
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        leaf = node - inner
        value = RATE * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + 1)
        total += value[leaf]
        grown.append((feature, threshold, value))
    return Trees(start, *(np.array(part) for part in zip(*grown)))


def train_quality(docs: DataFrame, labels: DataFrame) -> Trees:
    """Train on the texts of ``docs`` whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``."""
    chosen = (
        labels.where("quality IN (0, 1) AND doc_id IS NOT NULL")
        .select("doc_id", F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            numbers = [statistics(raw, hasher) for raw in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.list_(pa.float64())), batch.column("quality")], ["x", "y"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    rows = texts.mapInArrow(measure, "x array<double>, y int").limit(2 * TRAINING_ROWS).collect()
    return grow_trees(np.array([r.x for r in rows]), np.array([r.y for r in rows]))


def with_quality(docs: DataFrame, model: Trees, column: str = "score") -> DataFrame:
    """Adds the chance that ``text`` is of good quality, between 0 and 1.

    Null texts score as empty ones; every row and column is kept.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            numbers = [statistics(raw, hasher) for raw in text_bytes(batch.column("text"))]
            scores = model.score(np.array(numbers)) if numbers else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, column])

    docs = docs.drop(column)
    return docs.mapInArrow(score, StructType([*docs.schema, StructField(column, DoubleType())]))
