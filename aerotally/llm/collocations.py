"""Phrases whose words stand together more often than apart, from weighted acyclic automata.

A shard of texts becomes a count transducer: reading a phrase word by word leads
to a node whose weight is the number of times the phrase stands in the shard.
Phrases that begin alike share their first nodes.  Shards are cut into ranges of
first words, and each range's transducers travel packed and are united, their
weights summed, in one task.  A phrase's parts are then looked up among the phrases themselves.

Words and word pairs are counted first.  A longer phrase is only as frequent as
its rarest pair, so the second, deeper transducers go through frequent pairs only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.families import stored
from aerotally.session import shuffle_partitions

# Bytes of text in one shard, unless a single text is longer.
SHARD_BYTES = 4 << 20
# Frequent pairs are sent to all tasks up to this number; beyond it, all pairs are followed.
MOST_PAIRS = 2_000_000

_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

TRANSDUCER = "range int, words binary, nodes binary"


def _words(texts: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """All words of some texts: the label of each, the number of its piece, and
    the labels' names, which are language, tab and word."""
    texts = texts.cast(pa.large_binary())
    borders = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[borders[0] : borders[-1]]
    borders = borders - borders[0]
    kind, opens = _KIND[data], np.zeros(len(data) + 1, bool)
    opens[borders] = True
    opens = opens[:-1]
    letter = kind == 0
    first = np.flatnonzero(letter & (opens | np.append(True, ~letter[:-1])[: len(data)]))
    piece = np.cumsum((kind == _BREAK) | opens)[first]
    ends = np.append(np.append(0, np.cumsum(letter))[first], np.count_nonzero(letter))
    letters = _LOWER[data[letter]]
    words = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    words, langs = words.dictionary_encode(), langs.cast(pa.large_binary()).dictionary_encode()
    lang = langs.indices.to_numpy()[np.searchsorted(borders, first, "right") - 1].astype(np.int64)
    size = max(1, len(words.dictionary))
    keys, labels = np.unique(lang * size + words.indices.to_numpy(), return_inverse=True)
    parts = langs.dictionary.take(pa.array(keys // size)), words.dictionary.take(pa.array(keys % size))
    names = pc.binary_join_element_wise(*parts, pa.scalar(b"\t", pa.large_binary()))
    return labels, piece, names


def _frequent(labels: np.ndarray, names: pa.Array, pairs: tuple[pa.Array, np.ndarray]) -> np.ndarray:
    """Whether each word and the next one are among the frequent ``pairs``."""
    known, keys = pairs
    place = pc.fill_null(pc.index_in(names, known), -1).to_numpy().astype(np.int64)[labels]
    return np.isin(place[:-1] * len(known) + place[1:], keys) & (place[:-1] >= 0) & (place[1:] >= 0)


def _transducer(labels: np.ndarray, joined: np.ndarray, size: int, depth: int) -> list[tuple[np.ndarray, ...]]:
    """Parent, label and weight of every node, level by level in the order of labels.

    ``joined`` says whether a phrase may go on from a word to the next.
    """
    at, node, levels = np.arange(len(labels)), np.zeros(len(labels), np.int64), []
    for level in range(depth):
        if level:
            goes_on = np.append(joined, False)[at + level - 1]
            at, node = at[goes_on], node[goes_on]
        keys, node, weights = np.unique(node * size + labels[at + level], return_inverse=True, return_counts=True)
        levels.append((keys // size, keys % size, weights))
    return levels


def _by_range(levels: list[tuple[np.ndarray, ...]], names: pa.Array, of: np.ndarray, ranges: int) -> Iterator[dict]:
    """The transducer cut between first words; ``of`` has the range of every label, in order."""
    cuts = [np.searchsorted(of[levels[0][1]], np.arange(ranges + 1))]
    for parents, _, _ in levels[1:]:
        cuts.append(np.searchsorted(parents, cuts[-1]))
    children = [np.bincount(b[0], minlength=len(a[0])) for a, b in zip(levels, levels[1:])]
    children.append(np.zeros(len(levels[-1][0]), np.int64))
    for k in np.flatnonzero(np.diff(cuts[0])):
        part = [slice(cut[k], cut[k + 1]) for cut in cuts]
        used, labels = np.unique(np.concatenate([level[1][s] for level, s in zip(levels, part)]), return_inverse=True)
        words = names.take(pa.array(used))
        numbers = [
            [len(part), len(words), *(s.stop - s.start for s in part)],
            pc.binary_length(words).to_numpy(),
            np.diff(labels, prepend=0),
            *(c[s] for c, s in zip(children, part)),
            *(level[2][s] for level, s in zip(levels, part)),
        ]
        yield {"range": int(k), "words": _packed(words.buffers()[2] or b""), "nodes": _packed(_byte_planes(np.concatenate(numbers)))}


def _packed(data: pa.Buffer | bytes | np.ndarray) -> bytes:
    data = pa.py_buffer(data)
    return data.size.to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def _unpacked(data: bytes) -> pa.Buffer:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd")


def _byte_planes(numbers: np.ndarray) -> np.ndarray:
    """The lowest bytes of all numbers, then the next ones: most numbers are small, so the higher bytes pack to almost nothing."""
    return np.ascontiguousarray(numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T)


def _opened(part: dict) -> tuple[pa.Array, list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """Words, and by level the labels, children and weights, of a row made by ``_by_range``."""
    planes = np.frombuffer(_unpacked(part["nodes"]), np.uint8).reshape(4, -1)
    numbers = np.ascontiguousarray(planes.T).view("<i4").ravel()
    depth, n_words = numbers[:2].tolist()
    sizes, numbers = numbers[2 : 2 + depth], numbers[2 + depth :]
    ends = np.cumsum(np.append(0, numbers[:n_words]), dtype=np.int64)
    words = pa.Array.from_buffers(pa.large_string(), n_words, [None, pa.py_buffer(ends), _unpacked(part["words"])])
    labels, children, weights = numbers[n_words:].reshape(3, -1)
    cuts = np.cumsum(sizes)[:-1]
    return words, *(np.split(x, cuts) for x in (np.cumsum(labels, dtype=np.int32), children, weights))


def _united(parts: pa.Table, least: int) -> Iterator[tuple[str, str, int, int]]:
    """Language, phrase, number of words and weight of the phrases of some
    transducers that are frequent together; and each language's number of words,
    as the weight of an empty phrase."""
    words, *levels = zip(*map(_opened, parts.to_pylist()))
    names = pa.concat_arrays(words).dictionary_encode()
    label_of = names.indices.to_numpy().astype(np.int64)
    first_name = np.cumsum([0, *map(len, words)])
    size, names = len(names.dictionary), names.dictionary.to_pylist()
    columns = dict(zip(("labels", "children", "weights"), levels))
    merged, paths = None, None
    for level in range(len(columns["labels"][0])):
        each = {c: [row[level] for row in rows] for c, rows in columns.items()}
        labels = np.concatenate([label_of[a + x] for a, x in zip(first_name, each["labels"])])
        weights = np.concatenate(each["weights"]).astype(np.int64)
        parents = np.zeros(len(labels), np.int64) if merged is None else np.repeat(merged, children)
        keys, merged = np.unique(parents * size + labels, return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, merged, weights)
        children = np.concatenate(each["children"])
        words = keys % size
        paths = words[:, None] if paths is None else np.column_stack([paths[keys // size], words])
        if not level:
            in_lang: dict[str, int] = {}
            for word, weight in zip(words.tolist(), total.tolist()):
                lang = names[word].rpartition("\t")[0]
                in_lang[lang] = in_lang.get(lang, 0) + weight
            yield from ((lang, "", 0, weight) for lang, weight in in_lang.items())
        for path, weight in zip(paths[total >= least].tolist(), total[total >= least].tolist()):
            yield names[path[0]].rpartition("\t")[0], " ".join(names[i].rpartition("\t")[2] for i in path), level + 1, weight


def _phrases(texts: DataFrame, least: int, depth: int, pairs: tuple[pa.Array, np.ndarray] | None = None) -> DataFrame:
    """Phrases of up to ``depth`` words that stand ``least`` times or more, with their count."""
    ranges = shuffle_partitions(texts.sparkSession)
    shared = texts.sparkSession.sparkContext.broadcast(pairs)

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            filled = np.cumsum(pc.binary_length(batch.column("text")).to_numpy()) // SHARD_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                shard = batch.slice(start, end - start)
                labels, piece, names = _words(shard.column("text"), shard.column("lang"))
                if not len(labels):
                    continue
                joined = piece[1:] == piece[:-1]
                if shared.value:
                    joined &= _frequent(labels, names, shared.value)
                of = np.array([zlib.crc32(name) % ranges for name in names.to_pylist()])
                order = np.argsort(of, kind="stable")
                place = np.empty(len(order), np.int64)
                place[order] = np.arange(len(order))
                levels = _transducer(place[labels], joined, len(order), depth)
                parts = list(_by_range(levels, names.take(pa.array(order)), of[order], ranges))
                yield pa.RecordBatch.from_pylist(parts, pa.schema([("range", pa.int32()), ("words", pa.binary()), ("nodes", pa.binary())]))

    columns = ["lang", "phrase", "words", "n"]

    def summed(parts: pa.Table) -> pa.Table:
        rows = list(_united(parts, least))
        kinds = [pa.string(), pa.string(), pa.int32(), pa.int64()]
        return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)], columns)

    shards = texts.mapInArrow(built, TRANSDUCER)
    return shards.groupBy("range").applyInArrow(summed, "lang string, phrase string, words int, n long")


def _frequent_pairs(phrases: DataFrame) -> tuple[pa.Array, np.ndarray] | None:
    pairs = phrases.where("words = 2")
    if pairs.count() > MOST_PAIRS:
        return None
    word = lambda k: F.concat("lang", F.lit("\t"), F.substring_index("phrase", " ", k))
    found = pairs.select(word(1).alias("a"), word(-1).alias("b")).toArrow()
    both = pa.chunked_array([*found["a"].chunks, *found["b"].chunks], pa.string()).combine_chunks().dictionary_encode()
    places = both.indices.to_numpy().astype(np.int64)
    known = both.dictionary.cast(pa.large_binary())
    return known, np.sort(places[: len(found)] * len(known) + places[len(found) :])


SCORE = """CAST(1000 * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0))
    DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0))) AS BIGINT)"""


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, k: int = 2000) -> DataFrame:
    """The ``k`` best phrases of every language, with their counts and score.

    Words lie between spaces and tabs, in pieces between ``.,;:!?`` and line
    ends; A-Z count as a-z.  A phrase has 2 to ``longest`` words of one piece and
    stands ``least`` times or more, overlaps included (``a``).  Cut in two parts
    that stand ``l`` and ``r`` times among ``n`` words, it scores
    ``1000 a n / (l r)``, rounded down; of its cuts the lowest counts, the first
    of equal ones.  A phrase that never stands outside one longer phrase is left
    out.  Ties go to the more frequent phrase, then to the first by its bytes.
    A null language is ``und``, a null text is empty, and repeated rows count again.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    short = stored(_phrases(texts, least, 2), "word-pairs")
    long = _phrases(texts, least, longest, _frequent_pairs(short)).where("words > 2")
    phrases = stored(short.where("words > 0").unionByName(long), "phrases")
    totals = short.where("words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    found = phrases.where("words > 1").withColumnRenamed("n", "a")

    def part(name: str, count: str) -> DataFrame:
        return phrases.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))

    cuts = found.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", "a", "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("first"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("rest"),
    )
    scored = (
        cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
        .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(SCORE).alias("score"), "cut", "l", "r")).alias("best"))
    )
    # Between a phrase and a longer one of equal count, those one word longer have it too.
    within = found.where("words > 2").select(
        "lang", "a", F.explode(F.expr("array(substring_index(phrase, ' ', words - 1), substring_index(phrase, ' ', 1 - words))")).alias("phrase")
    ).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        scored.join(within, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
        .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
        .withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= k)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )
