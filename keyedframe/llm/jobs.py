"""The jobs of this package over a folder of tables: each takes ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedframe.llm import (
    bpe,
    decontaminate,
    divergence,
    language,
    line_dedup,
    near_duplicates,
    personal_data,
    quality,
    token_store,
    url_filter,
    vector_search,
    warc,
)

#: Hosts and paths that the page filter decides by rule.
PAGE_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_fold(column: str, fold: int, folds: int) -> Column:
    """Whether the CRC-32 of an id as text falls into one of several folds; false for null."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = table(spark, root, "documents").withColumn("held_out", in_fold("doc_id", 2, 4))
    model = language.learn_languages(docs.where("doc_id is not null and not held_out"))
    return language.predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs = table(spark, root, "documents")
    model = quality.learn_quality(docs, table(spark, root, "labels").where(~in_fold("doc_id", 0, 5)))
    scored = quality.score_quality(docs.select("doc_id", in_fold("doc_id", 0, 5).alias("held_out"), "text", "n_chars"), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.find_near_duplicates(table(spark, root, "documents"))


def search_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest_neighbours(table(spark, root, "embeddings"), "vec_id % 20 = 0", 20)


def filter_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which web pages to keep, by rules and by the links between hosts."""
    return url_filter.judge_pages(table(spark, root, "pages"), PAGE_RULES)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as WARC archives and report what a reader finds in them."""
    pages, _ = warc.read_archives(warc.write_archives(table(spark, root, "pages")))
    return pages.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def remove_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that many sites repeat."""
    return line_dedup.remove_boilerplate(table(spark, root, "documents"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return decontaminate.find_test_items(table(spark, root, "documents"), table(spark, root, "benchmark"))


def write_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as compressed token files and report what they hold."""
    return token_store.read_tokens(token_store.write_tokens(table(spark, root, "documents"), vocabulary()))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text."""
    encoded = bpe.encode_texts(table(spark, root, "documents"), vocabulary())
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """The personal data in every document: counts and a digest of what stands in plain text, and all spans."""
    found = personal_data.find_personal_data(table(spark, root, "documents").select("doc_id", "text"))
    plain = F.filter("personal_data", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    digest = F.sha2(personal_data.written(plain).cast("binary"), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, personal_data.written(F.col("personal_data")).alias("spans"))


def audit_document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the wording of each source of documents differs from the others and from its language."""
    return divergence.audit_sources(table(spark, root, "documents"))
