"""Removal of passages that repeat across documents, by chunks of whole lines.

Every line begins one chunk and ends another: the shortest run of lines there
that has ``LEAST_WORDS`` words.  So a chunk's borders follow from its own words
alone, and a passage has the same chunks wherever it stands.  Where a chunk
stands somewhere earlier as well, its lines repeat.  The chunks that lie within
a repeated passage cover it from its first line to its last, however short its
lines are, and lines that never stood together elsewhere form no such chunk.

Chunks are compared by half of the SHA-256 digest of their bytes, which stands
for the bytes themselves, so that finding repeats moves no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.families import stored

# Words that a removed passage has at least, and so the most lines of a chunk.
LEAST_WORDS = 20
_ENOUGH_WORDS = rf"^\s*+(?:\S++\s++){{{LEAST_WORDS - 1}}}\S"


def _lines(text: Column) -> Column:
    """The lines of a text; joined by line feeds they are the text again."""
    return F.split(text, "\n", -1)


def _filled(text: Column) -> Column:
    """Place, text and words, counted up to ``LEAST_WORDS``, of the lines that aren't blank."""
    words = lambda line: F.when(line.rlike(_ENOUGH_WORDS), LEAST_WORDS).otherwise(F.regexp_count(line, F.lit(r"\S++")))
    numbered = F.transform(
        _lines(text), lambda line, place: F.struct(place.alias("place"), line.alias("line"), words(line).alias("words"))
    )
    return F.filter(numbered, lambda x: x["words"] > 0)


def _chunks(filled: Column) -> Column:
    """First and last place, the place of the next line, and digest of every chunk."""
    found = 1000  # Added to the answer of `further` once it is known.

    def further(lines: Column, at: Column, step: int) -> Column:
        """How many more lines a chunk needs from ``at`` on; null where the text ends before."""

        def add(words: Column, k: Column) -> Column:
            total = words + F.coalesce(F.get(lines, at + k * step)["words"], F.lit(0))
            return F.when(words >= found, words).when(total >= LEAST_WORDS, k + found).otherwise(total)

        def within(most: int) -> Column:
            # The one-element array names the answer, so that it is found once.
            reached = F.array(F.aggregate(F.array(*map(F.lit, range(most))), F.lit(0), add))
            return F.transform(reached, lambda n: F.when(n >= found, n - found))[0]

        # Few lines are enough nearly always, and looking further costs more.
        return F.when(lines[at]["words"] >= LEAST_WORDS, 0).otherwise(F.coalesce(within(3), within(LEAST_WORDS)))

    def chunk(lines: Column, first: Column, more: Column) -> Column:
        several = F.array_join(F.transform(F.slice(lines, first + 1, more + 1), lambda x: x["line"]), "\n")
        text = F.when(more == 0, lines[first]["line"]).otherwise(several)
        return F.struct(
            lines[first]["place"].alias("start"),
            lines[first + more]["place"].alias("end"),
            F.coalesce(F.get(lines, first + more + 1)["place"], F.lit(0)).alias("next"),
            F.unhex(F.substring(F.sha2(text, 256), 1, 32)).alias("digest"),
        )

    def of(lines: Column) -> Column:
        # First line and number of further lines as one integer, to find equal chunks by hashing.
        wide = F.lit(LEAST_WORDS).cast("long")
        begun = F.transform(lines, lambda _, i: i * wide + further(lines, i, 1))
        ended = F.transform(lines, lambda _, i: i * wide - (wide - 1) * further(lines, i, -1))
        known = F.filter(F.array_distinct(F.concat(begun, ended)), lambda c: c.isNotNull())
        return F.transform(known, lambda c: chunk(lines, F.floor(c / wide).cast("int"), (c % wide).cast("int")))

    # The one-element array names the lines, so that they are found once.
    return F.transform(F.array(filled), of)[0]


def _passages(repeats: DataFrame) -> DataFrame:
    """The repeated chunks of each text, in order, joined where no other line is between them."""
    before = Window.partitionBy("doc_id", "version").orderBy("start", "end")
    reached = F.max(F.greatest("end", "next")).over(before.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeats.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
        .withColumn("passage", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "version", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id", "version")
        .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("passages"))
    )


def _without(lines: Column, passages: Column) -> Column:
    """The lines outside the passages."""
    return F.flatten(F.zip_with(
        F.concat(F.array(F.lit(0)), F.transform(passages, lambda p: p["end"] + 1)),
        F.concat(F.transform(passages, lambda p: p["start"]), F.array(F.size(lines))),
        lambda start, end: F.slice(lines, start + 1, end - start),
    ))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all else is kept.

    A passage is a run of whole lines with ``LEAST_WORDS`` words or more.  Blank
    lines within it or between two passages go with them.  It stays in the document of the lowest
    ``doc_id``, at its first place there; the first of equal lines is never
    removed.  Rows with a null id or text stay as they are, and rows that repeat
    both id and text count as one document.  A text may become empty.  Further
    columns may have any names.
    """
    placed = (
        docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("version"), F.inline(_chunks(_filled(F.col("text")))))
        .select(F.struct("doc_id", "version", "start", "end", "next").alias("at"), "digest")
    )
    repeated = stored(
        placed.groupBy("digest").agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .where("first < last").drop("last"),
        "repeated-chunks",
    )
    removed = _passages(placed.join(repeated, "digest").where("at > first").select("at.*"))
    # A document goes as one column, so none of its names can clash with those found.
    whole = docs.select(F.struct("*").alias("doc"))
    match = (F.col("doc.doc_id") == F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("version"))
    shorter = F.when(F.col("passages").isNull(), F.col("doc.text")).otherwise(
        F.array_join(_without(F.col("lines"), F.col("passages")), "\n")
    )
    return (
        whole.join(removed, match, "left")
        .withColumn("lines", F.when(F.col("passages").isNotNull(), _lines(F.col("doc.text"))))
        .select(F.col("doc").withField("text", shorter).alias("doc")).select("doc.*")
    )
