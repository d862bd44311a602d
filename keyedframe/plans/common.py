"""Shared pieces of the media-metrics jobs: table access and feed rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedframe.functions.timecols import MICROS_PER_SECOND, micros
from keyedframe.sources.catalog import Catalog
from keyedframe.table import KeyedTable

# Columns of video_comments that the change feed may write.
WRITABLE = ("comments", "likes", "top_terms", "attrs")
# Columns of video_comments that only the exports carry.
BASE_ONLY = ("total_views", "ratings")
COMMENT_COLUMNS = ("video_id", "ts", "comments", "likes", "total_views", "top_terms", "ratings", "attrs")


def catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(spark, root)


def table(spark: SparkSession, root: str, name: str) -> KeyedTable:
    return catalog(spark, root).table(name)


def frame(spark: SparkSession, root: str, name: str) -> DataFrame:
    return catalog(spark, root).read(name)


def comments(spark: SparkSession, root: str) -> KeyedTable:
    """video_comments keyed (video_id; ts)."""
    return table(spark, root, "video_comments")


# ------------------------------------------------------------------ the feed
def write_time() -> Column:
    """Record write time in microseconds: the client's, else the arrival time."""
    return F.coalesce(F.col("write_ts"), micros("written_at"))


def expiry() -> Column:
    """When a record's cells expire; null when it has no TTL (null or 0)."""
    return F.when(
        F.col("ttl_s") > 0,
        F.timestamp_micros(micros("written_at") + F.col("ttl_s").cast("long") * F.lit(MICROS_PER_SECOND)),
    )


def supplies(column: str) -> Column:
    """The record lists ``column`` in set_cols."""
    return F.coalesce(F.array_contains(F.col("set_cols"), column), F.lit(False))


def rejection_reason() -> Column:
    """Why a feed record cannot be applied; null for a good record.

    The first reason that applies, in order: null_ts, bad_op, no_columns,
    unknown_column.
    """
    is_upsert = F.col("op") == "upsert"
    allowed = F.array(*[F.lit(c) for c in WRITABLE])
    unknown = F.exists(F.col("set_cols"), lambda c: ~F.array_contains(allowed, c))
    return (
        F.when(F.col("ts").isNull(), "null_ts")
        .when(~F.col("op").isin("upsert", "delete") | F.col("op").isNull(), "bad_op")
        .when(is_upsert & (F.col("set_cols").isNull() | (F.size(F.col("set_cols")) == 0)), "no_columns")
        .when(is_upsert & unknown, "unknown_column")
    )


def feed(spark: SparkSession, root: str) -> DataFrame:
    return frame(spark, root, "comment_writes")


def good_records(records: DataFrame) -> DataFrame:
    """Records that can be applied (re-delivered copies are harmless to merges)."""
    return records.where(rejection_reason().isNull())


def plain_upserts(records: DataFrame) -> DataFrame:
    """Upserts with a key, whatever their column list says."""
    return records.where((F.col("op") == "upsert") & F.col("ts").isNotNull())


def partial_upserts(records: DataFrame) -> DataFrame:
    """Upserts with a key whose set_cols names only writable columns."""
    return records.where((F.col("op") == "upsert") & rejection_reason().isNull())
