"""Turns the documents table into token ids for training, stage by stage.

Every stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
stored and read again as the documents of the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedframe.llm import bpe, decontaminate, jobs, language, line_dedup, near_duplicates
from keyedframe.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language; where lang is null, fill it in."""
    found = language.predict_languages(docs, language.learn_languages(docs))
    known = found.where(F.col("lang_pred") != language.UNDETERMINED)
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove the lines that many sources repeat."""
    return line_dedup.remove_boilerplate(docs).select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, as ids may be null or repeated; stored, so that the numbers last."""
    return stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, a null id counting as the largest."""
    rows = numbered(docs)
    found = near_duplicates.find_near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    groups = found.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


def drop_test_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    rows = numbered(docs)
    found = decontaminate.find_test_items(
        rows.select(F.col("_row").alias("doc_id"), "text"), jobs.table(spark, root, "benchmark")
    )
    bad = found.where("contaminated").select(F.col("doc_id").alias("_row"))
    return rows.join(bad, "_row", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The token ids of every document that is left."""
    return bpe.encode_texts(docs, jobs.vocabulary()).select("doc_id", "ids", "n_tokens")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_boilerplate_lines),
    ("near copies", keep_one_of_each_group),
    ("test passages", drop_test_passages),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = jobs.table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
