"""Jobs over the text tables: each reads whole tables and returns its full result.

Every job takes ``(spark, tables_dir)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm import bpe, collocations, licenses, line_dedup, ngram_join, packing, personal_data, quality, repeated_strings, url_filter, vector_links
from aerotally.llm.vocabulary import vocabulary_file

# Which web addresses a crawl may use; the longest fitting rule holds.
URL_RULES = (
    url_filter.Rule("com", "/", "allow"),
    url_filter.Rule("example.com", "/en/", "block"),
    url_filter.Rule("www.example.com", "/en/", "allow"),
    url_filter.Rule("net", "/es/", "block"),
    url_filter.Rule("net", "/fr/", "block"),
)


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sharing nine tenths of their three-word shingles, as groups."""
    return ngram_join.similar_texts(_read(spark, tables_dir, "documents"), words=3, percent=90)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack_documents(_read(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_50k.tiktoken"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and digests of every document's token ids and of the text decoded from them."""
    decoded = bpe.round_trip(_read(spark, tables_dir, "documents"), vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors linked at a cosine of 0.95 or more, with their groups."""
    return vector_links.near_vectors(_read(spark, tables_dir, "embeddings"), cosine=0.95)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and the places as text."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.train_span_model(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("_strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.withColumn("_strict", F.filter("spans", lambda s: s["strict"])).select(
        "doc_id",
        *map(count, personal_data.KINDS),
        F.sha2(joined("_strict"), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from training."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.train_quality(docs, _read(spark, tables_dir, "labels").where(~held_out))
    return quality.with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, judged by their address alone."""
    pages = _read(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, url_filter.train_url_model()).drop("url")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that another one has already."""
    return line_dedup.remove_repeated_lines(_read(spark, tables_dir, "documents"))


def texts_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that stand in several places."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeated_strings.without_repeated_strings(docs, length=200)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(_read(spark, tables_dir, "documents"), least=100, longest=5, k=2000)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, with their places."""
    return licenses.find_licenses(_read(spark, tables_dir, "documents"))
