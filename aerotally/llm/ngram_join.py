"""Similarity join of texts on their word n-gram sets with a prefix tree.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join finds every link without comparing all texts:

1. Texts with equal sets are joined by a digest, and one stands for all.
2. The hash order is cut into more ranges than a linked pair can have
   differences, so at least one range holds the same shingles in both texts.
   Among texts that agree in a range, those whose min-hash bits nearly agree
   form loose families; a shared passage alone doesn't join two texts.
3. Inside a family the sets, rarest shingle first, are stored in a prefix
   tree.  Each set walks the tree once: sets with a common beginning share its
   overlap, and a subtree is left as soon as the remaining lengths cannot
   bring any set below it to the threshold.

Long sets use ``MAX_RANGES`` ranges and only the first shingles of each; a
link at the threshold is then missed with a probability below 1e-13, less than
the 64-bit hashes themselves may err.  The same bound holds for the bits.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.families import Links, runs, stored, tiles
from aerotally.llm.shingles import WordHasher, mix, shingle_set, text_bytes
from aerotally.operators.graph import connected_components

MAX_RANGES = 48
# Shingles of one block of a family; a task holds two blocks.
BLOCK_SHINGLES = 300_000
# Texts of one block that agree in a range; their sketches take 2 MB.
BLOCK_TEXTS = 32_768

# One odd factor per min-hash; each gives one bit of a text's sketch.
_FACTORS = np.random.Generator(np.random.PCG64(512)).integers(0, 2**32, 512, dtype=np.uint32) | np.uint32(1)


class RangeKeys:
    """Keys of which any two sets with the given similarity share one."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.depth = max(1, round(math.log(0.5) / math.log(percent / 100))) if percent < 100 else 1
        self.sizes = [1]
        self.bounds: dict[int, np.ndarray] = {}

    def _size_class(self, n: int) -> int:
        # Sizes of a linked pair lie in one class or in two neighbouring ones.
        while self.sizes[-1] <= n:
            self._add_class()
        return int(np.searchsorted(self.sizes, n, side="right")) - 1

    def _add_class(self) -> None:
        self.sizes.append(max(self.sizes[-1] + 1, -(-self.sizes[-1] * 100 // self.percent)))

    def _ranges(self, size_class: int) -> int:
        while len(self.sizes) < size_class + 2:
            self._add_class()
        largest = self.sizes[size_class + 1] - 1
        return largest * (100 - self.percent) // self.percent + 1

    def _cut(self, shingles: np.ndarray, size_class: int, level: int) -> list[np.ndarray]:
        ranges = self._ranges(size_class)
        if ranges == 1:
            return []  # only equal sets can link
        whole, ranges = ranges <= MAX_RANGES, min(ranges, MAX_RANGES)
        if ranges not in self.bounds:
            self.bounds[ranges] = np.array([i * 2**64 // ranges for i in range(ranges)], dtype=np.uint64)
        starts = np.searchsorted(shingles, self.bounds[ranges])
        ends = np.append(starts[1:], len(shingles))
        sums = np.zeros(len(shingles) + 1, dtype=np.uint64)
        np.cumsum(mix(shingles), out=sums[1:])
        stops = ends if whole else np.minimum(ends, starts + self.depth)
        code = np.arange(ranges, dtype=np.uint64) + np.uint64((size_class * 8 + level) * MAX_RANGES)
        keys = mix(sums[stops] - sums[starts] + mix(code))
        filled = ends > starts
        if filled.all() or level == 7:
            return [keys]
        # The agreeing range may be an empty one: cut the set another way too.
        again = np.sort(mix(shingles + np.uint64(level + 1)))
        return [keys[filled], *self._cut(again, size_class, level + 1)]

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        if not len(shingles) or self.percent == 100:
            return np.empty(0, dtype=np.uint64)
        own = self._size_class(len(shingles))
        parts = self._cut(shingles, own, 0) + self._cut(shingles, own + 1, 0)
        return np.concatenate(parts) if parts else np.empty(0, dtype=np.uint64)


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit of each of 512 min-hashes of a set.

    Two sets of similarity J differ in a bit with probability (1 - J) / 2.
    """
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(short), 256):
        np.minimum(least, (short[start : start + 256, None] * _FACTORS).min(0), out=least)
    return np.packbits((least >> np.uint32(4)) & np.uint32(1))


def most_differing_bits(percent: int) -> int:
    """Sketch bits in which linked sets differ at most, but for one in 1e13."""
    n, p = len(_FACTORS), (100 - percent) / 200
    bits = math.ceil(n * p)
    while bits < n // 2:
        q = bits / n
        if p == 0 or n * (q * math.log(q / p) + (1 - q) * math.log((1 - q) / (1 - p))) > 13 * math.log(10):
            break
        bits += 1
    return bits


def near_sketches(bits: np.ndarray, differing: int, spare: int = 40) -> Links:
    """Groups that hold every two rows differing in at most ``differing`` bits.

    A row is compared with all others and joined to those within ``differing +
    spare`` bits.  Rows within ``spare`` bits of it need no turn of their own:
    whatever is near them has been joined already.  A large group of near
    copies so takes a few comparisons per row.
    """
    links, waiting = Links(len(bits)), np.ones(len(bits), dtype=bool)
    for i in range(len(bits)):
        if waiting[i]:
            apart = np.bitwise_count(bits ^ bits[i]).sum(1, dtype=np.int64)
            waiting[apart <= spare] = False
            for j in np.flatnonzero(apart <= differing + spare).tolist():
                links.join(i, j)
    return links


class PrefixTree:
    """Sets of ranks stored by their beginnings, a fixed number of ranks a node."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.size = np.array([len(s) for s in sets])
        self.width = max(16, int(self.size.max()) // 32 + 1)
        self.levels = []
        n_ranks = 1 + max((int(s[-1]) for s in sets if len(s)), default=0)
        self.pad = n_ranks  # stands for "no shingle" and lies in no set
        self.marks = np.zeros(n_ranks + 1, dtype=np.int32)
        node = np.zeros(len(sets), dtype=np.int64)
        alive = np.arange(len(sets))
        start = 0
        while len(alive):
            rows = np.full((len(alive), self.width + 1), self.pad, dtype=np.int64)
            rows[:, 0] = node[alive]
            for k, i in enumerate(alive):
                part = sets[i][start : start + self.width]
                rows[k, 1 : 1 + len(part)] = part
            flat = np.ascontiguousarray(rows).view(np.dtype((np.void, rows.itemsize * rows.shape[1]))).ravel()
            _, first, which = np.unique(flat, return_index=True, return_inverse=True)
            longest = np.zeros(len(first), dtype=np.int64)
            shortest = np.full(len(first), np.iinfo(np.int64).max)
            np.maximum.at(longest, which, self.size[alive])
            np.minimum.at(shortest, which, self.size[alive])
            start += self.width
            ended = self.size[alive] <= start
            filled = (rows[first, 1:] != self.pad).sum(1)
            last = rows[first, filled]
            self.levels.append(
                (rows[first, 0], rows[first, 1:], longest, shortest, last, start, alive[ended], which[ended])
            )
            node[alive] = which
            alive = alive[~ended]

    def linked(self, ranks: np.ndarray, percent: int) -> np.ndarray:
        """Positions of the stored sets similar to ``ranks``."""
        self.marks[ranks] = 1
        found, size = [], len(ranks)
        above = np.zeros(1, dtype=np.int64)  # overlap down to each node; -1 where the subtree is left
        for parent, parts, longest, shortest, last, depth, ends, at in self.levels:
            overlap = np.full(len(parent), -1, dtype=np.int64)
            open_ = np.flatnonzero(above[parent] >= 0)
            if not len(open_):
                break
            overlap[open_] = above[parent[open_]] + self.marks[parts[open_]].sum(1)
            rest = np.minimum(
                np.maximum(longest[open_] - depth, 0), size - np.searchsorted(ranks, last[open_], side="right")
            )
            hopeless = (100 + percent) * (overlap[open_] + rest) < percent * (size + shortest[open_])
            overlap[open_[hopeless]] = -1
            shared = overlap[at]
            found.append(ends[(shared >= 0) & ((100 + percent) * shared >= percent * (size + self.size[ends]))])
            above = overlap
        self.marks[ranks] = 0
        return np.concatenate(found) if found else np.empty(0, dtype=np.int64)


def tree_links(sets: list[np.ndarray], percent: int) -> Links:
    """Union of all positions whose sets have the similarity ``percent``."""
    links = Links(len(sets))
    every = np.concatenate(sets)
    _, which, counts = np.unique(every, return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), dtype=np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    ends = np.cumsum([len(s) for s in sets])
    ranked = [np.sort(part) for part in np.split(rank[which], ends[:-1])]
    tree = PrefixTree(ranked)
    for i, ranks in enumerate(ranked):
        for j in tree.linked(ranks, percent).tolist():
            if j < i:
                links.join(i, j)
    return links


def _signatures(docs: DataFrame, words: int, percent: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, keys_of = WordHasher(), RangeKeys(percent)
        for batch in batches:
            sizes, digests, sketches, keys = [], [], [], []
            for raw in text_bytes(batch.column("text")):
                shingles = shingle_set(hasher(raw), words)
                sizes.append(len(shingles))
                digests.append(set_digest(shingles))
                sketches.append(sketch(shingles).tobytes())
                keys.append(keys_of(shingles).view(np.int64))
            offsets = np.cumsum([0, *map(len, keys)]).astype(np.int32)
            flat = np.concatenate(keys) if keys else np.empty(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("version"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(sketches, pa.binary()), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))],
                names=["doc_id", "version", "n_shingles", "digest", "sketch", "keys"],
            )

    return docs.select("doc_id", "text", F.xxhash64("text").alias("version")).mapInArrow(
        sign, "doc_id long, version long, n_shingles long, digest binary, sketch binary, keys array<long>"
    )


def _loose_links(placed: DataFrame, percent: int) -> DataFrame:
    differing = most_differing_bits(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            ids = tile["id"].to_numpy()
            bits = np.frombuffer(b"".join(tile["sketch"].to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
            links = near_sketches(bits, differing)
            roots = np.array([links.root(i) for i in range(len(ids))])
            joined = np.flatnonzero(roots != np.arange(len(ids)))
            if len(joined):
                yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[roots[joined]])], names=["a", "b"])

    return placed.mapInArrow(compare, "a long, b long")


def _tile_links(placed: DataFrame, words: int, percent: int) -> DataFrame:
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for tile in runs(batches, "tile"):
            sets, ids = [], []
            texts = (raw for chunk in tile["text"].chunks for raw in text_bytes(chunk))
            for doc, digest, text in zip(tile["id"].to_pylist(), tile["digest"].to_pylist(), texts):
                shingles = shingle_set(hasher(text), words)
                if set_digest(shingles) == digest:  # else another text under a repeated id
                    sets.append(shingles)
                    ids.append(doc)
            if len(sets) < 2:
                continue
            links = tree_links(sets, percent)
            pairs = [(ids[i], ids[r]) for i in range(len(ids)) if (r := links.root(i)) != i]
            if pairs:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"]
                )

    return placed.mapInArrow(join, "a long, b long")


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of texts linked by n-gram similarity.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Two texts link when ``100 * intersection >= percent * union`` holds for
    their sets of ``words``-word shingles.  Returns ``doc_id, n_shingles,
    component_id`` for every row: the size of the set and the smallest id that
    can be reached over links.

    A null or wordless text has an empty set and links with nothing.  Rows
    without an id take part in nothing and come back with their own null id as
    component.  Rows that repeat an id count as texts of their own.
    """
    return _groups(docs, words, percent).select("doc_id", "n_shingles", "component_id")


def one_of_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with exactly one row of each group of ``similar_texts``.

    It is the one of the lowest ``doc_id``; where rows repeat that id, the text
    decides.  Rows without an id or without words are in no group and stay.
    """
    texts = (
        _groups(docs, words, percent).where("node IS NOT NULL")
        .groupBy("doc_id", "version").agg(F.first("node_group").alias("node_group"), F.count(F.lit(1)).alias("copies"))
    )
    row = F.struct("doc_id", "version")
    lowest = texts.groupBy("node_group").agg(F.min(row).alias("lowest"), F.sum("copies").alias("rows")).where("rows > 1")
    # Of rows with the same id and text one may have to stay.
    surplus = stored(
        texts.join(lowest, "node_group").withColumn("stays", row == F.col("lowest")).where("NOT stays OR copies > 1")
        .select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), F.col("stays").alias("_stays")),
        "surplus-texts",
    )
    marked = docs.join(surplus, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_version")), "left")
    once = marked.where("_stays").dropDuplicates(["doc_id", "text"])
    return marked.where("_stays IS NULL").unionByName(once).select(*docs.columns)


def _groups(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``similar_texts`` with each text's hash as ``version``, the ``node`` that
    stands for its set and ``node_group``, the lowest node linked with it."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(_signatures(docs, words, percent), "ngram-sets")
    usable = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    leaders = stored(
        usable.groupBy("digest").agg(F.min("doc_id").alias("leader"), F.first("n_shingles").alias("n_shingles"))
        .withColumn("node", F.xxhash64("digest")),  # not the id, which other texts may have too
        "ngram-leaders",
    )

    # One text of every distinct set goes on.
    first = usable.join(leaders, (usable.digest == leaders.digest) & (usable.doc_id == leaders.leader), "left_semi")
    first = first.withColumn("id", F.xxhash64("digest"))
    cells = first.select("id", F.explode("keys").alias("family"), F.lit(1).alias("weight"))
    agreeing = (
        tiles(cells, BLOCK_TEXTS)
        .select("tile", "id")
        .join(first.select("id", "sketch"), "id")
        .repartition("tile")
        .sortWithinPartitions("tile", "id")  # each group's root is then its smallest id, mostly the same in all tiles
    )
    families = connected_components(_loose_links(agreeing, percent))

    members = (
        families.select(F.col("node").alias("id"), F.col("component").alias("family"))
        .join(leaders.withColumnRenamed("node", "id"), "id")
        .withColumn("weight", F.col("n_shingles") + 64)
    )
    placed = (
        tiles(members, BLOCK_SHINGLES)
        .join(docs.withColumnRenamed("doc_id", "leader"), "leader")
        .select("tile", "id", "digest", "text")
        .repartition("tile")
        .sortWithinPartitions("tile")
    )
    groups = stored(connected_components(_tile_links(placed, words, percent)), "ngram-groups")

    lowest = leaders.join(groups, "node").groupBy("component").agg(F.min("leader").alias("lowest"))
    named = leaders.join(groups.join(lowest, "component"), "node", "left").select(
        "digest", "node", F.coalesce("component", "node").alias("node_group"), F.coalesce("lowest", "leader").alias("component_id")
    )
    alone = signed.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "version", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return (
        usable.join(named, "digest").select("doc_id", "version", "n_shingles", "component_id", "node", "node_group")
        .unionByName(alone, allowMissingColumns=True)
    )
