"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and its result is written before
the next one reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm import line_dedup, ngram_join, packing, personal_data, quality
from aerotally.llm.families import stored
from aerotally.llm.vocabulary import vocabulary_file

# Documents less likely than this to be good are left out.
LEAST_QUALITY = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    scored = quality.with_quality(docs, quality.train_quality(docs, labels), "_score")
    return scored.where(F.col("_score") >= LEAST_QUALITY).drop("_score")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has already.

    One left without any words has nothing more to give and goes.
    """
    cut = line_dedup.remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return cut.where(F.col("text").rlike(r"\S"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return ngram_join.one_of_similar(docs, words=5, percent=80)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    clean = personal_data.redact(docs, personal_data.train_span_model(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024."""
    return packing.pack_documents(docs, vocabulary_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", cut_repeated_passages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("personal data", hide_personal_data),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
