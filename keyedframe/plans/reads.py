"""Scans of keyed tables: projections, bound filters, row shapes, slices, limits.

Exported tables may hold exact repeated rows; every job here answers over
the *distinct stored rows* (one row per primary key), as the store itself
holds one row per key.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedframe.functions.tokens import TOKEN_SPACE, in_slice, partition_token, token_slice
from keyedframe.operators.ranges import scan_ranges
from keyedframe.plans.common import COMMENT_COLUMNS, catalog, comments, frame, table
from keyedframe.session import new_output_path
from keyedframe.table import KeyedTable

SLICES = 16


def with_key_roles(t: KeyedTable) -> DataFrame:
    """The rows with each column's key role recorded in the schema metadata."""
    roles = t.key_roles()
    return t.df.select(*[F.col(c).alias(c, metadata={"key_role": roles.get(c, "regular")}) for c in t.df.columns])


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """All rows of a keyed table by name; unknown names raise ``KeyError``."""
    return with_key_roles(catalog(spark, root).table(name))


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every row of ``videos`` with its stored values, types and key roles."""
    return scan_table(spark, root, "videos")


def scan_token_range(spark: SparkSession, root: str, k: int = 3, n_slices: int = SLICES) -> DataFrame:
    """Distinct comment rows whose partition token lies in slice ``k``."""
    t = comments(spark, root)
    rows = t.frame.select("video_id", "ts", "comments").withColumn("token", partition_token("video_id"))
    return rows.where(in_slice("token", n_slices, k)).dropDuplicates(["video_id", "ts"])


def scan_as_tuples(spark: SparkSession, root: str) -> DataFrame:
    """Selected columns (video_id, ts, comments) as positional records."""
    return comments(spark, root).distinct_rows().as_tuples("video_id", "ts", "comments")


def scan_as_dicts(spark: SparkSession, root: str) -> DataFrame:
    """Selected columns as records addressed by name, maps kept whole."""
    return comments(spark, root).distinct_rows().as_dicts("video_id", "ts", "comments", "attrs")


def scan_as_dataframe(spark: SparkSession, root: str) -> DataFrame:
    """The Spark frame behind the key-indexed pandas view of video_comments.

    Selecting (comments, video_id, likes, ts) indexes by (video_id, ts), in
    key order, followed by comments and likes;
    ``KeyedTable.as_dataframe`` gives the pandas-on-Spark frame itself.
    """
    frame, _ = comments(spark, root).distinct_rows().frame_and_index("comments", "video_id", "likes", "ts")
    return frame


def scan_cached(spark: SparkSession, root: str) -> DataFrame:
    """video_views materialised once; count and first rows come from the copy."""
    t = table(spark, root, "video_views").cache()
    t.count()  # materialises the copy
    t.df.take(5)  # answered from the cache
    return t.df


def select_columns(spark: SparkSession, root: str) -> DataFrame:
    """The ordered projection (ts, video_id, likes) of the distinct rows."""
    return comments(spark, root).distinct_rows().select("ts", "video_id", "likes").df


def select_expressions(spark: SparkSession, root: str) -> DataFrame:
    """Selector text with functions and aliases: a 64-bit engagement sum."""
    return comments(spark, root).distinct_rows().select_expr(
        "video_id", "ts", "CAST(comments AS BIGINT) + likes AS engagement"
    )


def where_bound(
    spark: SparkSession,
    root: str,
    lo: datetime = datetime(2026, 2, 1, tzinfo=timezone.utc),
    hi: datetime = datetime(2026, 2, 8, tzinfo=timezone.utc),
    min_comments: int = 100,
) -> DataFrame:
    """A clustering range and a threshold bound as parameters (pushed to the scan)."""
    t = comments(spark, root).where("ts >= ? AND ts < ? AND comments >= ?", lo, hi, min_comments)
    return t.distinct_rows().select("video_id", "ts", "likes").df


def where_collection(spark: SparkSession, root: str) -> DataFrame:
    """Map, set and list membership filters."""
    t = comments(spark, root)
    t = t.where(F.try_element_at(F.col("attrs"), F.lit("client")) == F.lit("web"))
    t = t.where(F.array_contains(F.col("ratings"), F.lit(5.0)))
    rows = t.frame.select("video_id", "ts", "top_terms").dropDuplicates(["video_id", "ts"])
    must = F.coalesce(F.array_contains(F.col("top_terms"), F.lit("ar")), F.lit(False))
    return rows.select("video_id", "ts", must.alias("must_terms"))


def count_rows(spark: SparkSession, root: str, min_comments: int = 100) -> DataFrame:
    """Distinct stored rows, all and those with comments >= ``min_comments``.

    Keys are collapsed by a partial + final aggregation on the primary key,
    then counted globally; every step combines map-side.
    """
    per_key = comments(spark, root).frame.groupBy("video_id", "ts").agg(F.max("comments").alias("comments"))
    return per_key.agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(F.col("comments") >= min_comments).cast("long").alias("n_busy"),
    )


def take_first_rows(t: KeyedTable, n: int, columns: list[str]) -> DataFrame:
    """The first ``n`` distinct rows in primary-key order.

    Copies of a row are collapsed per key first, map-side before the shuffle;
    each task then keeps its own first ``n`` rows, so no task sorts the table.
    """
    if n < 0:
        raise ValueError("n must not be negative")
    rows = t.frame.select(*dict.fromkeys([*t.primary_key, *columns]))
    distinct = KeyedTable(rows, t.partition_key, t.clustering, unique=t.unique).distinct_rows().frame
    return distinct.orderBy(*t.key_order()).limit(n).select(*columns)


def take_first(spark: SparkSession, root: str, n: int = 25) -> DataFrame:
    """The first ``n`` distinct comment rows ordered by (video_id, ts)."""
    return take_first_rows(comments(spark, root), n, ["video_id", "ts", "comments"])


def limit_per_range(spark: SparkSession, root: str, n: int = 100, n_slices: int = SLICES) -> DataFrame:
    """At most ``n`` distinct rows from each token slice, first by (token, key).

    Copies of a row are collapsed first (a distinct on the key columns,
    combined map-side before its shuffle); ``row_number`` is then planned as
    a per-task group limit, so each task ships at most ``n`` rows per slice
    to the final ranking, however many copies a row has.
    """
    keys = comments(spark, root).frame.select("video_id", "ts").distinct()
    rows = keys.withColumn("token", partition_token("video_id")).withColumn("slice", token_slice("token", n_slices))
    w = Window.partitionBy("slice").orderBy("token", "video_id", "ts")
    ranked = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return ranked.select("slice", "video_id", "ts")


def clustering_order(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store rows grouped by video and sorted by time, with their positions.

    The ordered pass range-partitions the distinct rows on (video_id, ts) and
    keeps each task's rows sorted, so writing its output stores every
    video's rows together and in time order, with a very wide video spread
    over consecutive files.
    """
    from keyedframe.operators.sequences import positions_in_order

    t = comments(spark, root).distinct_rows()
    ranked = positions_in_order(t.frame.select("video_id", "ts"), ["video_id"], ["ts"])
    target = target or new_output_path(spark, "video_comments_clustered")
    ranked.select("video_id", "ts", "pos", "pos_desc").sortWithinPartitions("video_id", "ts").write.parquet(target)
    return spark.read.parquet(target)


def partition_token_of_videos(spark: SparkSession, root: str) -> DataFrame:
    """Each video's partition token."""
    return table(spark, root, "videos").frame.select("video_id", partition_token("video_id").alias("token"))


def sample_whole_partitions(spark: SparkSession, root: str, fraction_slices: int = 16) -> DataFrame:
    """A repeatable sample keeping whole partitions with token < 2**60 / 16."""
    bound = TOKEN_SPACE // fraction_slices
    rows = comments(spark, root).frame.select("video_id", "ts", "comments")
    rows = rows.withColumn("token", partition_token("video_id")).where(F.col("token") < F.lit(bound))
    return rows.dropDuplicates(["video_id", "ts"])


def load_keyed_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load the comment export into a keyed table and return the written rows."""
    from keyedframe.operators.loading import load_keyed

    t = comments(spark, root)
    target = target or new_output_path(spark, "video_comments_keyed")
    load_keyed(t, target)
    return spark.read.schema(t.frame.schema).parquet(target).select(*COMMENT_COLUMNS)


def token_range_scan_resume(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Read video_comments by the token ranges that a node reports for it, resumably."""
    target = target or new_output_path(spark, "range_scan")
    reported = frame(spark, root, "range_estimates").where("keyspace_name = 'media' and table_name = 'video_comments'")
    # One node reports a few hundred ranges for a table.
    ranges = [tuple(r) for r in reported.select("range_start", "range_end").collect()]
    stored = comments(spark, root)
    rows = KeyedTable(stored.frame.select("video_id", "ts", "comments"), stored.partition_key, stored.clustering)
    return scan_ranges(rows, ranges, target)
