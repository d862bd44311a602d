"""Comments and views of videos taken together: engagement, rankings and a stored daily rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedframe.functions.timecols import instant, utc_day
from keyedframe.operators.asof import latest_known
from keyedframe.operators.joins import splittable
from keyedframe.operators.loading import write_keyed
from keyedframe.operators.sequences import ranks_in_order
from keyedframe.plans.common import comments, feed, frame, good_records
from keyedframe.plans.feed import AS_OF, applied_table
from keyedframe.session import new_output_path

DAY = ["video_id", "day"]


def engagement_series(spark: SparkSession, root: str) -> DataFrame:
    """Each comment snapshot with the latest views known by then and the comments per view."""
    snapshots = comments(spark, root).distinct_rows().frame.select("video_id", "ts", "comments")
    views = frame(spark, root, "video_views").where("views is not null")
    known = latest_known(snapshots, views, ["video_id"], "ts", ["views"])
    seen = F.col("known.views")
    ratio = F.when((F.col("comments") >= 0) & (seen > 0), F.col("comments") / seen)
    return known.select(
        "video_id", "ts", "comments", F.col("known.ts").alias("views_ts"), seen.alias("views"), ratio.alias("comments_per_view")
    )


def channel_month_ranking(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the table of channels ranked by views within their country and month; return it.

    A video counts with its latest known views of the month.  Videos without a known
    channel form one row a month, which has no rank.
    """
    target = target or new_output_path(spark, "channel_month_ranking")
    month = F.trunc(utc_day("ts"), "month").alias("month")
    views = frame(spark, root, "video_views").where("views is not null")
    latest = views.groupBy("video_id", month).agg(F.max_by("views", "ts").alias("views"))
    channels = frame(spark, root, "channels").select("channel_id", "country")
    channel_of = frame(spark, root, "videos").select("video_id", "channel_id").join(channels, "channel_id")
    totals = (
        latest.join(channel_of, "video_id", "left")
        .groupBy("month", "channel_id")
        .agg(
            F.first("country").alias("country"),
            F.count(F.lit(1)).alias("videos"),
            F.sum(F.col("views").cast("decimal(28,0)")).cast("decimal(38,0)").alias("views"),
        )
    )
    ranked = ranks_in_order(totals.where("channel_id is not null"), ["month", "country"], "views", ["channel_id"])
    unranked = totals.where("channel_id is null").withColumn("rank", F.lit(None).cast("int"))
    columns = ["month", "channel_id", "country", "videos", "views", "rank"]
    table = ranked.unionByName(unranked).select(*columns)
    write_keyed(table, ["month", "channel_id"], target)
    return spark.read.schema(table.schema).parquet(target)


def daily_rollup(rows: DataFrame) -> DataFrame:
    """Per video and UTC day: rows, the last snapshot and its comments, and the most comments."""
    return rows.groupBy("video_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max("ts").alias("last_ts"),
        F.max_by("comments", "ts").alias("last_comments"),
        F.max("comments").alias("max_comments"),
    )


def refreshed_rollup(stored: DataFrame, rows: DataFrame, records: DataFrame) -> DataFrame:
    """Bring a rollup of ``rows`` up to date with change records; only the days that they touch are computed.

    ``stored`` may be the rollup before the records or one that has them already.
    """
    records = good_records(records)
    days = splittable(records.select("video_id", utc_day("ts").alias("day")).distinct(), DAY)
    touched = rows.withColumn("day", utc_day("ts")).join(days, DAY, "left_semi").drop("day")
    renewed = daily_rollup(applied_table(records, touched, instant(AS_OF))).withColumn("touched", F.lit(True))
    kept = stored.join(days, DAY, "left_anti").withColumn("touched", F.lit(False))
    return kept.unionByName(renewed)


def refresh_daily_rollup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the daily rollup of video_comments, then write a new one that follows the change feed."""
    target = target or new_output_path(spark, "daily_rollup")
    rows = comments(spark, root).distinct_rows().frame
    write_keyed(daily_rollup(rows), DAY, f"{target}/before")
    table = refreshed_rollup(spark.read.parquet(f"{target}/before"), comments(spark, root).frame, feed(spark, root))
    write_keyed(table, DAY, f"{target}/refreshed")
    return spark.read.schema(table.schema).parquet(f"{target}/refreshed")
