"""The streaming jobs and their batch-callable entry points.

``run_*`` functions start a stream with explicit output and checkpoint
locations; restarting with the same locations resumes after the last
committed micro-batch.  The ``(spark, root)`` functions run a stream over
everything available (``availableNow``) into fresh locations and return the
final result table.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedframe.functions.timecols import floor_to_seconds, instant
from keyedframe.operators.versions import VersionedTable, change_states, merge_states
from keyedframe.plans.common import COMMENT_COLUMNS, comments, frame, rejection_reason
from keyedframe.plans.feed import AS_OF, KEY, feed_changes, write_snapshot
from keyedframe.plans.health import ROUND_SECONDS, rollup
from keyedframe.session import list_children, new_output_path, read_marker, write_marker
from keyedframe.sources.schemas import TABLES
from keyedframe.streaming.sources import stream_table
from keyedframe.table import KeyedTable


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------- probe enrichment
def enrich_probes(requests: DataFrame, videos: DataFrame) -> DataFrame:
    """Stream-static left join: each request with its video's title and category."""
    v = videos.select("video_id", "title", "category", F.lit(True).alias("_found"))
    joined = requests.select("request_id", "video_id").join(v, on="video_id", how="left")
    return joined.select(
        "request_id", "video_id", "title", "category", F.coalesce(F.col("_found"), F.lit(False)).alias("found")
    )


def run_probe_enrichment(
    spark: SparkSession, root: str, output: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the enrichment stream; the file sink commits each batch exactly once."""
    requests = stream_table(spark, root, "probe_requests", max_files_per_trigger)
    enriched = enrich_probes(requests, frame(spark, root, "videos"))
    writer = enriched.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(output)


def stream_probe_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Enrich every request of the stream; the committed output table."""
    out = new_output_path(spark, "enriched_stream")
    _finish(run_probe_enrichment(spark, root, f"{out}/data", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/data")


# ------------------------------------------------------------ metric rollup
def _write_batch(path: str):
    """A foreachBatch writer: each batch lands in its own new folder, tagged."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch={batch_id}-{uuid.uuid4().hex[:8]}"
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.parquet(folder)

    return write


def run_metrics_rollup(
    spark: SparkSession, root: str, output: str, checkpoint: str, available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the rollup stream; per-round sums live in the stream's state store.

    No watermark is set: every snapshot counts however late it arrives, so
    the state holds one small row per (cluster, round).
    """
    snaps = stream_table(spark, root, "metric_snapshots", max_files_per_trigger)
    rolled = rollup(snaps.withColumn("round_start", floor_to_seconds("collected_at", ROUND_SECONDS)), ["cluster", "round_start"])
    writer = rolled.writeStream.outputMode("update").foreachBatch(_write_batch(output))
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_by_batch(spark: SparkSession, output: str, key: list[str]) -> DataFrame:
    """The newest emitted row of each key across all written batches."""
    if not list_children(spark, output):
        raise ValueError(f"no batches under {output}")
    rows = spark.read.parquet(output)
    # "batch" is the folder name read back as a partition column.
    values = [c for c in rows.columns if c not in key and c not in ("_batch", "batch")]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("_batch")).alias("_r"))
    return latest.select(*key, *[F.col("_r")[c].alias(c) for c in values])


def stream_metrics_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The maintained per-(cluster, round) rollup after consuming the stream."""
    out = new_output_path(spark, "metrics_stream")
    _finish(run_metrics_rollup(spark, root, f"{out}/data", f"{out}/_checkpoint"))
    return latest_by_batch(spark, f"{out}/data", ["cluster", "round_start"])


# ------------------------------------------------------- change-feed apply
def run_feed_stream(
    spark: SparkSession, root: str, state_out: str, quarantine_out: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start the two streams of the feed: malformed records and per-key cell state.

    Each micro-batch of good records is merged into one state per key, which holds
    the winning write of each cell, the latest delete and the row's expiry, and
    the states are written to ``state_out``.  They merge by maxima, so the stream
    itself keeps none, and a replayed batch, a restart or any split into batches
    yields the same table, whatever instant it is read at.
    """
    records = stream_table(spark, root, "comment_writes", max_files_per_trigger)
    reason = rejection_reason()
    bad = records.withColumn("reason", reason).where(F.col("reason").isNotNull())
    q_bad = (
        bad.select("feed_offset", "video_id", "reason").writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine").outputMode("append")
    )
    write = _write_batch(state_out)

    def write_summary(batch: DataFrame, batch_id: int) -> None:
        write(merge_states(change_states(feed_changes(batch)), KEY), batch_id)

    good = records.where(reason.isNull())
    q_state = good.writeStream.foreachBatch(write_summary).option("checkpointLocation", f"{checkpoint}/state")
    if available_now:
        q_bad, q_state = q_bad.trigger(availableNow=True), q_state.trigger(availableNow=True)
    return [q_bad.start(quarantine_out), q_state.start()]


def _batch_id(name: str) -> int | None:
    if not name.startswith("batch="):
        return None
    return int(name[len("batch="):].split("-", 1)[0])


def read_state(spark: SparkSession, state_out: str) -> DataFrame | None:
    """The state summaries written so far: the latest compacted folder and newer batches."""
    marker = read_marker(spark, f"{state_out}/_compacted")
    upto, parts = -1, []
    if marker:
        folder, upto_text = marker.split()
        upto = int(upto_text)
        parts.append(spark.read.parquet(f"{state_out}/compacted/{folder}").drop("_batch", "batch"))
    batches = [
        f"{state_out}/{name}"
        for name in list_children(spark, state_out)
        if _batch_id(name) is not None and _batch_id(name) > upto
    ]
    if batches:
        parts.append(spark.read.option("basePath", state_out).parquet(*batches).drop("_batch", "batch"))
    if not parts:
        return None
    summaries = parts[0]
    for part in parts[1:]:
        summaries = summaries.unionByName(part)
    return summaries


def compact_state(spark: SparkSession, state_out: str) -> str | None:
    """Merge the state written so far into one folder and point readers at it.

    The merged summaries go to a new folder; a marker written afterwards
    names it and the last batch it covers, so readers skip older batches and
    older compacted folders.  Nothing is deleted.  Safe to run while the
    stream is stopped; batches written later are read on top of it.
    """
    names = list_children(spark, state_out)
    ids = [bid for bid in (_batch_id(n) for n in names) if bid is not None]
    summaries = read_state(spark, state_out)
    if summaries is None or not ids:
        return None
    folder = f"upto-{max(ids)}-{uuid.uuid4().hex[:8]}"
    merge_states(summaries, KEY).write.parquet(f"{state_out}/compacted/{folder}")
    write_marker(spark, f"{state_out}/_compacted", f"{folder} {max(ids)}")
    return folder


def table_from_state(spark: SparkSession, base: DataFrame, state_out: str, as_of: str = AS_OF) -> DataFrame:
    """The live table: the base merged with the stored states."""
    table = VersionedTable.of(KeyedTable(base, KEY[:1], KEY[1:]))
    states = read_state(spark, state_out)
    if states is not None:
        table = replace(table, states=table.states.unionByName(states, allowMissingColumns=True))
    return table.at(instant(as_of)).select(*COMMENT_COLUMNS)


def apply_change_feed_stream(spark: SparkSession, root: str) -> DataFrame:
    """Consume the feed as a stream and return the final live table."""
    out = new_output_path(spark, "feed_stream")
    for q in run_feed_stream(spark, root, f"{out}/state", f"{out}/quarantine", f"{out}/_checkpoint"):
        _finish(q)
    table = table_from_state(spark, comments(spark, root).frame, f"{out}/state")
    return write_snapshot(spark, table, "snapshot", f"{out}/snapshot")
