"""Copies, re-keyed writes, resumable backfills and write batching.

Writers here follow three rules: a job reads its source once even when it
writes several targets; every output goes to a location the job owns, never
over its input; and progress that must survive a stop (backfill slices) is
recorded in durable marker files under the shared folder.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyedframe.functions.timecols import utc_day
from keyedframe.functions.tokens import partition_token, shard_of, token_slice
from keyedframe.operators.batching import next_fit_batches
from keyedframe.operators.loading import load_keyed, write_keyed
from keyedframe.plans.common import COMMENT_COLUMNS, comments, feed, frame
from keyedframe.session import new_output_path, path_exists, read_marker, write_marker
from keyedframe.sources.catalog import session_table
from keyedframe.sources.delimited import read_delimited
from keyedframe.sources.schemas import TABLES
from keyedframe.table import KeyedTable

BATCH_CAP = 51_200  # bytes per batch
BATCH_START = 20  # fixed bytes of an empty batch
RECORD_BASE = 64  # fixed bytes of one write record
SHARDS = 8


# ------------------------------------------------------------------ batching
def _bytes_of_strings(values: Column) -> Column:
    """UTF-8 bytes of all strings in an array column (null array or element: 0)."""
    return F.aggregate(
        F.coalesce(values, F.array().cast("array<string>")),
        F.lit(0).cast("long"),
        lambda acc, x: acc + F.coalesce(F.octet_length(x), F.lit(0)).cast("long"),
    )


def record_size() -> Column:
    """Payload size of one feed record: fixed part plus its list and map text."""
    return (
        F.lit(RECORD_BASE).cast("long")
        + _bytes_of_strings(F.col("top_terms"))
        + _bytes_of_strings(F.map_keys(F.col("attrs")))
        + _bytes_of_strings(F.map_values(F.col("attrs")))
    )


def _sized_records(spark: SparkSession, root: str) -> DataFrame:
    records = feed(spark, root).where(F.col("ts").isNotNull())
    return records.select("feed_offset", "video_id", record_size().alias("size"))


def batch_by_partition_key(spark: SparkSession, root: str) -> DataFrame:
    """Per video, the feed's records packed next-fit into 51,200-byte batches."""
    batched = next_fit_batches(_sized_records(spark, root), "video_id", "feed_offset", "size", BATCH_CAP, BATCH_START)
    return batched.select("feed_offset", "video_id", "size", "batch_no")


def batch_by_shard(spark: SparkSession, root: str, shards: int = SHARDS) -> DataFrame:
    """Per destination shard (token mod 8), records packed next-fit into batches."""
    records = _sized_records(spark, root).withColumn("shard", shard_of(partition_token("video_id"), shards))
    batched = next_fit_batches(records, "shard", "feed_offset", "size", BATCH_CAP, BATCH_START)
    return batched.select("feed_offset", "shard", "batch_no")


# --------------------------------------------------------------------- copies
def _current(spark: SparkSession, target: str) -> str | None:
    return read_marker(spark, f"{target}/_current")


def upsert_copy(source: DataFrame, key: list[str], target: str) -> tuple[DataFrame, int]:
    """Copy ``source`` into the keyed table at ``target``; returns (rows, records sent).

    The target is a folder of versions with a ``_current`` pointer, written
    last, so readers never see a half-written version.  When the target
    already holds rows, the copy is an upsert by key (the copied row wins);
    the count is of every record sent, not of distinct keys.
    """
    spark = source.sparkSession
    existing = _current(spark, target)
    if existing is None:
        merged = source.withColumn("_sent", F.lit(1))
    else:
        old = spark.read.schema(source.schema).parquet(f"{target}/{existing}")
        tagged = source.withColumn("_new", F.lit(1)).unionByName(old.withColumn("_new", F.lit(0)))
        value = F.struct(*[F.col(c) for c in source.columns])
        merged = tagged.groupBy(*key).agg(
            F.max_by(value, F.col("_new")).alias("_row"), F.sum("_new").alias("_sent")
        ).select("_row.*", "_sent")
    version = f"v-{uuid.uuid4().hex[:12]}"
    sent = Observation("records_sent")
    write_keyed(merged, key, f"{target}/{version}", metrics=(sent, [F.sum("_sent").alias("rows")]), internal=["_sent"])
    write_marker(spark, f"{target}/_current", version)
    rows = spark.read.schema(source.schema).parquet(f"{target}/{version}")
    return rows, int(sent.get["rows"] or 0)


def copy_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy videos into a new keyed table and return the target's rows.

    The number of records written is reported in ``_records_sent`` beside them.
    """
    target = target or new_output_path(spark, "videos_copy")
    rows, sent = upsert_copy(frame(spark, root, "videos"), ["video_id"], target)
    write_marker(spark, f"{target}/_records_sent", str(sent))
    return rows


def load_delimited(spark: SparkSession, export: str, name: str, namespace: str = "default", **options: str) -> KeyedTable:
    """Load delimited files of a declared table into a new keyed table of the session's catalog.

    ``options`` go to the reader.  The table is called ``name`` with a suffix of its
    own, so that every load makes a new one.
    """
    spec = TABLES[name]
    loaded = f"{name}_{uuid.uuid4().hex[:12]}"
    rows = KeyedTable(read_delimited(spark, export, spec.schema, **options), spec.partition_key, spec.clustering)
    path = new_output_path(spark, loaded)
    load_keyed(rows, path)
    spark.catalog.createTable(f"{namespace}.{loaded}", path=path, source="parquet", schema=spec.schema)
    return session_table(spark, namespace, loaded, spec.partition_key, spec.clustering)


def write_targets(source: DataFrame, targets: list[tuple[str, DataFrame, list[str]]]) -> dict[str, Exception]:
    """Write several keyed targets from one read of ``source``.

    ``source`` is persisted (memory, spilling to disk) so each target reads
    the stored copy; writes are independent, so a failed target does not stop
    the others.  Returns the failures by target path.
    """
    failures: dict[str, Exception] = {}
    source.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for path, rows, key in targets:
            try:
                write_keyed(rows, key, path)
            except Exception as err:  # each target is independent
                failures[path] = err
    finally:
        source.unpersist()
    return failures


def save_multi_table(spark: SparkSession, root: str) -> DataFrame:
    """video_views written keyed (video_id; ts) and keyed (device; ts, video_id)."""
    views = frame(spark, root, "video_views")
    by_video = new_output_path(spark, "views_by_video")
    by_device = new_output_path(spark, "views_by_device")
    second = views.where(F.col("device").isNotNull()).select("device", "ts", "video_id", "views")
    failures = write_targets(
        views, [(by_video, views, ["video_id", "ts"]), (by_device, second, ["device", "ts", "video_id"])]
    )
    if failures:
        raise RuntimeError(f"targets failed: {failures}")
    return spark.read.parquet(by_device)


def reshard_by_channel_day(spark: SparkSession, root: str) -> DataFrame:
    """Comment rows keyed (video_id; ts) and keyed (channel_id, day; video_id, ts)."""
    rows = comments(spark, root).distinct_rows().frame
    channel_of = frame(spark, root, "videos").select("video_id", "channel_id").where(F.col("channel_id").isNotNull())
    by_channel = rows.join(channel_of, on="video_id", how="inner").select(
        "channel_id", utc_day("ts").alias("day"), "video_id", "ts", "comments"
    )
    by_video = new_output_path(spark, "comments_by_video")
    by_channel_path = new_output_path(spark, "comments_by_channel_day")
    failures = write_targets(
        rows,
        [
            (by_video, rows, ["video_id", "ts"]),
            (by_channel_path, by_channel, ["channel_id", "day", "video_id", "ts"]),
        ],
    )
    if failures:
        raise RuntimeError(f"targets failed: {failures}")
    return spark.read.parquet(by_channel_path)


# ------------------------------------------------------------------ backfill
def backfill_by_token(
    source: KeyedTable,
    target: str,
    n_slices: int = 16,
    slices_per_job: int = 8,
    stop_after_jobs: int | None = None,
) -> DataFrame | None:
    """Copy ``source`` to ``target`` slice by slice of the partition-token space.

    Each job copies a group of slices in one scan and then records every
    finished slice in a durable marker naming the folder that holds it.  A
    restarted copy skips slices with a marker, so nothing finished is
    redone; an interrupted job leaves an unmarked folder that is never read.
    ``slices_per_job`` trades restart granularity against scans of the
    source.  Returns the copied rows when every slice is done, else None.
    """
    spark = source.frame.sparkSession
    key = list(source.primary_key)
    todo = [k for k in range(n_slices) if not path_exists(spark, f"{target}/_done/slice={k}")]
    tagged = source.frame.withColumn("_slice", token_slice(partition_token(*source.partition_key), n_slices))
    jobs = 0
    for i in range(0, len(todo), slices_per_job):
        if stop_after_jobs is not None and jobs >= stop_after_jobs:
            return None
        wave = todo[i : i + slices_per_job]
        attempt = f"{target}/attempts/{uuid.uuid4().hex[:12]}"
        # Ranges of slice and key: a file holds neighbouring keys of one slice, or of few.
        rows = KeyedTable(tagged.where(F.col("_slice").isin(wave)), source.partition_key, source.clustering,
                          unique=source.unique).distinct_rows().frame
        order = [F.col(c).asc() for c in ["_slice", *key]]
        rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("_slice").parquet(attempt)
        for k in wave:
            folder = f"{attempt}/_slice={k}"  # a slice without rows has none, and an empty marker
            write_marker(spark, f"{target}/_done/slice={k}", folder if path_exists(spark, folder) else "")
        jobs += 1
    paths = []
    for k in range(n_slices):
        done = read_marker(spark, f"{target}/_done/slice={k}")
        if done and not path_exists(spark, done):
            raise FileNotFoundError(f"slice {k} was copied to {done}, which is gone; remove its marker to copy it again")
        if done:
            paths.append(done)
    schema = source.frame.schema
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def resumable_token_backfill(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Copy video_comments to a new keyed table in 16 resumable token slices."""
    target = target or new_output_path(spark, "video_comments_backfill")
    copied = backfill_by_token(comments(spark, root), target)
    return copied.select(*COMMENT_COLUMNS)
