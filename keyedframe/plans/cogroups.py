"""Co-scans of videos, comment series and view series, grouped by video.

All inputs are tagged, unioned and grouped once by the video (or by the
whole primary key), so three tables cost one shuffle.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyedframe.operators.cogroup import Slot, coscan, differences
from keyedframe.operators.loading import store_in_buckets, write_keyed
from keyedframe.plans.common import comments, frame, table
from keyedframe.session import new_output_path, write_marker


def coscan_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Comments and views aligned on (video_id, ts), one row per key anywhere."""
    return coscan(
        [
            Slot("c", comments(spark, root), ["comments", "likes"]),
            Slot("v", table(spark, root, "video_views"), ["views", "device"]),
        ]
    )


def coscan_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Each video's row and the ordered list of its comment rows."""
    return coscan(
        [
            Slot("video", table(spark, root, "videos"), ["title", "channel_id"], keys=["video_id"]),
            Slot("comments", comments(spark, root), ["ts", "comments"], keys=["video_id"]),
        ]
    )


def coscan_multiway(spark: SparkSession, root: str) -> DataFrame:
    """Video row, comment series and view series in one pass."""
    return coscan(
        [
            Slot("video", table(spark, root, "videos"), ["title"], keys=["video_id"]),
            Slot("comments", comments(spark, root), ["ts", "comments"], keys=["video_id"]),
            Slot("views", table(spark, root, "video_views"), ["ts", "views"], keys=["video_id"]),
        ]
    )


def coscan_filtered(
    spark: SparkSession, root: str, min_comments: int = 1000, min_views: int = 10_000
) -> DataFrame:
    """Busy comment rows and large view rows per video, each filtered first."""
    busy = comments(spark, root).where(F.col("comments") >= min_comments)
    big = table(spark, root, "video_views").where(F.col("views") >= min_views)
    return coscan(
        [
            Slot("busy", busy, ["ts", "comments"], keys=["video_id"]),
            Slot("big", big, ["ts", "views"], keys=["video_id"]),
        ]
    )


def orphan_partition_report(spark: SparkSession, root: str) -> DataFrame:
    """Videos missing from at least one of the three tables but present in another.

    Rows are first collapsed per (video, table, ts), which also removes
    exact repeats, and then counted per video; both steps aggregate
    map-side.
    """
    videos = frame(spark, root, "videos").select("video_id", F.lit(0).alias("src"), F.lit(None).cast("timestamp").alias("ts"))
    comm = frame(spark, root, "video_comments").select("video_id", F.lit(1).alias("src"), "ts")
    views = frame(spark, root, "video_views").select("video_id", F.lit(2).alias("src"), "ts")
    keys = videos.unionByName(comm).unionByName(views).distinct()
    per_video = keys.groupBy("video_id").agg(
        F.max(F.col("src") == 0).alias("in_videos"),
        F.max(F.col("src") == 1).alias("in_comments"),
        F.max(F.col("src") == 2).alias("in_views"),
        F.count_if(F.col("src") == 1).cast("long").alias("comment_rows"),
        F.count_if(F.col("src") == 2).cast("long").alias("view_rows"),
    )
    everywhere = F.col("in_videos") & F.col("in_comments") & F.col("in_views")
    return per_video.where(~everywhere)


def comment_activity_report(spark: SparkSession, root: str, min_comments: int = 1000) -> DataFrame:
    """Per video in videos or comments: busy snapshot count and the latest busy one."""
    rows = frame(spark, root, "video_comments").groupBy("video_id", "ts").agg(F.max("comments").alias("comments"))
    rows = rows.select("video_id", "ts", "comments", F.lit(False).alias("is_video"))
    videos = frame(spark, root, "videos").select(
        "video_id", F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("int").alias("comments"),
        F.lit(True).alias("is_video"),
    )
    busy = F.col("comments") >= min_comments
    latest = F.max_by(F.struct("ts", "comments"), F.when(busy, F.col("ts")))
    per_video = rows.unionByName(videos).groupBy("video_id").agg(
        F.max("is_video").alias("in_videos"),
        F.count_if(busy).cast("long").alias("busy_rows"),
        latest.alias("last"),
    )
    return per_video.select(
        "video_id",
        "in_videos",
        "busy_rows",
        F.col("last.ts").alias("last_busy_ts"),
        F.col("last.comments").alias("last_busy_comments"),
    )


def coscan_three_way_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Comments, views and the standby export aligned on (video_id, ts), one row per key anywhere."""
    return coscan(
        [
            Slot("c", comments(spark, root), ["comments", "likes"]),
            Slot("v", table(spark, root, "video_views"), ["views", "device"]),
            Slot("s", table(spark, root, "standby_comments"), ["comments", "likes"]),
        ]
    )


def reconcile_standby(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write and return the keys on which the standby export and video_comments disagree.

    How many keys agree, are missing, extra and changed lies beside them in ``_counts``.
    """
    target = target or new_output_path(spark, "standby_differences")
    compared = differences(
        comments(spark, root), table(spark, root, "standby_comments"), ["comments", "likes", "total_views"], ("main", "standby")
    )
    counts = Observation("keys")
    kinds = ["same", "missing", "extra", "changed"]
    write_keyed(
        compared,
        ["video_id", "ts"],
        target,
        metrics=(counts, [F.count_if(F.col("status") == kind).alias(kind) for kind in kinds]),
        keep="status <> 'same'",
    )
    write_marker(spark, f"{target}/_counts", " ".join(f"{kind}={counts.get[kind] or 0}" for kind in kinds))
    return spark.read.schema(compared.schema).parquet(target)


def colocate_video_tables(spark: SparkSession, root: str, buckets: int = 32) -> DataFrame:
    """Store videos, comments and views in buckets by video; return what lies in which bucket."""
    run, found = uuid.uuid4().hex[:12], []
    for name in ("videos", "video_comments", "video_views"):
        stored = store_in_buckets(table(spark, root, name), f"{name}_{run}", new_output_path(spark, name), buckets)
        # The name of a bucket's file ends in its number.
        bucket = F.regexp_extract("_metadata.file_name", r"_([0-9]{5})[.]", 1).cast("int").alias("bucket")
        rows = stored.frame.select("video_id", bucket).groupBy("video_id", "bucket").agg(F.count(F.lit(1)).alias("rows"))
        found.append(rows.select(F.lit(name).alias("table_name"), "video_id", "bucket", "rows"))
    return reduce(DataFrame.unionByName, found)
