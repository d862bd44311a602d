"""Client health from metric snapshots: counter rollups and latency summaries.

Each snapshot is one worker's session counters for one collection round.
Rollups sum counters per cluster and round; latency summaries merge the
per-worker request timers into one summary without access to the raw
latencies: counts add, means are count-weighted, and the standard deviation
is the pooled sample deviation, which equals the deviation of the combined
raw samples and does not depend on merge order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedframe.functions.timecols import floor_to_seconds, utc_day
from keyedframe.plans.common import frame
from keyedframe.session import new_output_path

COUNTERS = (
    "connection_errors",
    "write_timeouts",
    "read_timeouts",
    "unavailables",
    "other_errors",
    "retries",
    "ignores",
)
GAUGES = ("known_hosts", "connected_to", "open_connections")
PERCENTILES = ("p75", "p95", "p98", "p99", "p999")
ROUND_SECONDS = 300


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    return frame(spark, root, "metric_snapshots").withColumn(
        "round_start", floor_to_seconds("collected_at", ROUND_SECONDS)
    )


def all_errors() -> Column:
    """The sum of the seven counters of one snapshot, a null counting 0."""
    total = F.lit(0).cast("long")
    for c in COUNTERS:
        total = total + F.coalesce(F.col(c), F.lit(0).cast("long"))
    return total


def rollup(rows: DataFrame, group: list[str]) -> DataFrame:
    """Counter and gauge sums per group; ``errors`` totals all seven counters."""
    aggs = [F.count(F.lit(1)).alias("workers")]
    aggs += [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS]
    aggs.append(F.sum(all_errors()).cast("long").alias("errors"))
    aggs += [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in GAUGES]
    return rows.groupBy(*group).agg(*aggs)


def metrics_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per (cluster, 5-minute round): summed counters, errors and gauges."""
    return rollup(snapshots(spark, root), ["cluster", "round_start"])


def merge_timers(rows: DataFrame, group: list[str], timer: str = "request_timer") -> DataFrame:
    """Merge latency summaries per group.

    Rows with a null timer or a zero count contribute nothing.  The merged
    mean is computed per group with a window over the same partitioning the
    aggregation uses, so the exact two-pass deviation costs no extra shuffle.
    """
    t = F.col(timer)
    valid = t.isNotNull() & (t["count"] > 0)
    n = F.when(valid, t["count"])
    by_group = Window.partitionBy(*group)
    merged_mean = F.sum(n * t["mean"]).over(by_group) / F.sum(n).over(by_group)
    with_mean = rows.withColumn("_m", merged_mean)
    spread = F.when(valid, (t["count"] - 1) * t["stddev"] * t["stddev"] + t["count"] * (t["mean"] - F.col("_m")) ** 2)
    total = F.coalesce(F.sum(n), F.lit(0)).cast("long")
    aggs = [
        total.alias("n"),
        (F.sum(n * t["mean"]) / F.sum(n)).alias("mean"),
        F.when(total > 1, F.sqrt(F.sum(spread) / (total - 1))).alias("stddev"),
        F.min(F.when(valid, t["min"])).alias("min"),
        F.max(F.when(valid, t["max"])).alias("max"),
    ]
    aggs += [F.max(F.when(valid, t[p])).alias(p) for p in PERCENTILES]
    return with_mean.groupBy(*group).agg(*aggs)


def latency_summary_merge(spark: SparkSession, root: str) -> DataFrame:
    """Per (cluster, round): one merged request-latency summary."""
    return merge_timers(snapshots(spark, root), ["cluster", "round_start"])


def health(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-cluster requests, errors, weighted mean latency and worst p99."""
    rows = frame(spark, root, "metric_snapshots").withColumn("day", utc_day("collected_at"))
    t = F.col("request_timer")
    valid = t.isNotNull() & (t["count"] > 0)
    requests = F.coalesce(F.sum(t["count"]), F.lit(0)).cast("long")
    return rows.groupBy("cluster", "day").agg(
        F.count(F.lit(1)).alias("snapshots"),
        requests.alias("requests"),
        F.sum(all_errors()).cast("long").alias("errors"),
        F.try_divide(F.sum(F.when(valid, t["count"] * t["mean"])), F.sum(F.when(valid, t["count"]))).alias("mean_ms"),
        F.max(F.when(valid, t["p99"])).alias("worst_p99_ms"),
    )


def cluster_health_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the daily health report table and return it."""
    target = target or new_output_path(spark, "cluster_health")
    health(spark, root).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
