"""Size estimates and key-distribution profiles.

Two sources of size information are used: the per-range size estimates a
node reports for each table (``range_estimates``), extrapolated to the whole
token ring; and the data itself, profiled by partition token so that skew
and the spread of keys over the token space are visible before choosing a
layout or a split plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedframe.functions.tokens import TOKEN_SPACE, partition_token, token_slice
from keyedframe.plans.common import comments, frame

RING = 2**64  # width of the signed 64-bit token ring
MB = 2**20
SLICES = 16


def _dec(value: int) -> F.Column:
    return F.lit(str(value)).cast("decimal(38,0)")


def table_size_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Per table: covered fraction of the ring, extrapolated size and partitions.

    A table reporting a single range covers the whole ring.  Otherwise ranges
    that wrap (start > end) are skipped and the covered fraction is the sum
    of the other ranges' widths over 2**64.  Extrapolation is exact integer
    arithmetic on decimals: ``floor(bytes * 2**64 / (2**20 * width))``.
    """
    r = frame(spark, root, "range_estimates")
    start = F.col("range_start").cast("long").cast("decimal(38,0)")
    end = F.col("range_end").cast("long").cast("decimal(38,0)")
    used = start <= end
    size = F.col("mean_partition_size").cast("decimal(38,0)") * F.col("partitions_count").cast("decimal(38,0)")
    per_table = r.groupBy("keyspace_name", "table_name").agg(
        F.count(F.lit(1)).alias("ranges"),
        F.sum(F.when(used, end - start)).alias("width"),
        F.sum(F.when(used, size)).alias("bytes_used"),
        F.sum(F.when(used, F.col("partitions_count").cast("decimal(38,0)"))).alias("parts_used"),
        F.sum(size).alias("bytes_all"),
        F.sum(F.col("partitions_count").cast("decimal(38,0)")).alias("parts_all"),
    )
    single = F.col("ranges") == 1
    width = F.coalesce(F.col("width"), _dec(0))
    covered = width > _dec(0)
    size_mb = (
        F.when(single, F.expr(f"bytes_all div {MB}"))
        .when(covered, F.expr(f"(bytes_used * CAST('{RING // MB}' AS DECIMAL(38,0))) div width"))
        .otherwise(F.lit(0))
    )
    partitions = (
        F.when(single, F.col("parts_all").cast("long"))
        .when(covered, F.expr(f"(parts_used * CAST('{RING}' AS DECIMAL(38,0))) div width"))
        .otherwise(F.lit(0))
    )
    fraction = F.when(single, F.lit(1.0)).otherwise(width.cast("double") / F.lit(float(RING)))
    return per_table.select(
        "keyspace_name",
        "table_name",
        fraction.alias("fraction"),
        F.coalesce(size_mb.cast("long"), F.lit(0).cast("long")).alias("size_mb"),
        F.coalesce(partitions.cast("long"), F.lit(0).cast("long")).alias("partitions"),
    )


def combined_size_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Per keyspace: summed size and partitions, densities derived from the sums."""
    tables = table_size_estimate(spark, root)
    summed = tables.groupBy("keyspace_name").agg(
        F.count(F.lit(1)).alias("tables"),
        F.sum("size_mb").cast("long").alias("size_mb"),
        F.sum("partitions").cast("long").alias("partitions"),
    )
    return summed.select(
        "keyspace_name",
        "tables",
        "size_mb",
        "partitions",
        (F.col("size_mb") / F.lit(float(RING))).alias("mb_per_token"),
        (F.col("partitions") / F.lit(float(RING))).alias("partitions_per_token"),
    )


def _widths_with_slice(spark: SparkSession, root: str, n_slices: int) -> DataFrame:
    keys = comments(spark, root).frame.select("video_id", "ts").distinct()
    widths = keys.groupBy("video_id").agg(F.count(F.lit(1)).alias("rows"))
    return widths.withColumn("slice", token_slice(partition_token("video_id"), n_slices))


def token_range_profile(spark: SparkSession, root: str, n_slices: int = SLICES) -> DataFrame:
    """Partitions, rows and the widest partition per token slice (empty slices kept)."""
    per_slice = _widths_with_slice(spark, root, n_slices).groupBy("slice").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.sum("rows").alias("rows"),
        F.max("rows").alias("max_partition_rows"),
    )
    slices = spark.range(n_slices).select(F.col("id").cast("int").alias("slice"))
    profile = slices.join(F.broadcast(per_slice), on="slice", how="left")
    return profile.select(
        "slice",
        F.coalesce("partitions", F.lit(0)).cast("long").alias("partitions"),
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("max_partition_rows", F.lit(0)).cast("long").alias("max_partition_rows"),
    )


def sampled_size_estimate(spark: SparkSession, root: str, fraction_slices: int = SLICES) -> DataFrame:
    """Rows and partitions estimated from one token slice of the table.

    Only partitions with ``token < 2**60 / fraction_slices`` are read, and the
    counts are scaled up.  Whole partitions are sampled, so the estimate of
    rows per partition is unbiased for the sampled keys.
    """
    bound = TOKEN_SPACE // fraction_slices
    rows = comments(spark, root).frame.select("video_id", "ts")
    sample = rows.where(partition_token("video_id") < F.lit(bound)).distinct()
    per_video = sample.groupBy("video_id").agg(F.count(F.lit(1)).alias("rows"))
    totals = per_video.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("sampled_rows"),
        F.count(F.lit(1)).cast("long").alias("sampled_partitions"),
    )
    return totals.select(
        "sampled_rows",
        "sampled_partitions",
        (F.col("sampled_rows") * fraction_slices).alias("est_rows"),
        (F.col("sampled_partitions") * fraction_slices).alias("est_partitions"),
        F.when(F.col("sampled_partitions") > 0, F.col("sampled_rows") / F.col("sampled_partitions")).alias(
            "mean_rows_per_partition"
        ),
    )


def approx_distinct_by_table(frames: dict[str, DataFrame], column: str, precision: int = 14) -> dict[str, float]:
    """Approximate distinct counts of ``column`` in several tables, in one job.

    A theta sketch per task and table keeps the smallest ``2**precision``
    hashes: counts below that are exact, larger ones have a relative error of
    about 1 %.
    """
    tagged = None
    for name, frame_ in frames.items():
        part = frame_.select(F.lit(name).alias("_table"), F.col(column).alias("_v")).where(F.col("_v").isNotNull())
        tagged = part if tagged is None else tagged.unionByName(part)
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(_v, {precision}))")
    found = {r._table: float(r.n) for r in tagged.groupBy("_table").agg(sketch.alias("n")).collect()}
    return {name: found.get(name, 0.0) for name in frames}


def approx_partition_count(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct partitions of each keyed time-series table."""
    names = ("video_comments", "video_views")
    counts = approx_distinct_by_table({n: frame(spark, root, n) for n in names}, "video_id")
    return spark.createDataFrame([(n, counts[n]) for n in names], "table_name string, approx_partitions double")
