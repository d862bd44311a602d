"""Registry of the jobs over the media-metrics tables.

Each job is a function ``(spark, root) -> DataFrame`` where ``root`` is the
folder holding the tables (one ``<name>.parquet`` each).  ``JOBS`` names
every job; ``reference_sql(name)`` returns, where one exists, a DuckDB query
over the same tables that states the job's expected result, used by the
test-suite as an independent check.
"""

from __future__ import annotations

from pathlib import Path

from keyedframe.plans import cogroups, copies, engagement, estimates, feed, health, reads
from keyedframe.streaming import jobs as streams

_SQL_FOLDERS = [Path(__file__).resolve().parent / "plans", Path(__file__).resolve().parent / "streaming"]

JOBS = {
    "table_scan": reads.table_scan,
    "scan_token_range": reads.scan_token_range,
    "scan_as_tuples": reads.scan_as_tuples,
    "scan_as_dicts": reads.scan_as_dicts,
    "scan_as_dataframe": reads.scan_as_dataframe,
    "scan_cached": reads.scan_cached,
    "select_columns": reads.select_columns,
    "select_expressions": reads.select_expressions,
    "where_bound": reads.where_bound,
    "where_collection": reads.where_collection,
    "token_range_scan_resume": reads.token_range_scan_resume,
    "count_rows": reads.count_rows,
    "take_first": reads.take_first,
    "limit_per_range": reads.limit_per_range,
    "clustering_order": reads.clustering_order,
    "partition_token": reads.partition_token_of_videos,
    "sample_whole_partitions": reads.sample_whole_partitions,
    "load_keyed_table": reads.load_keyed_table,
    "coscan_primary_key": cogroups.coscan_primary_key,
    "coscan_prefix": cogroups.coscan_prefix,
    "coscan_multiway": cogroups.coscan_multiway,
    "coscan_filtered": cogroups.coscan_filtered,
    "coscan_three_way_primary_key": cogroups.coscan_three_way_primary_key,
    "reconcile_standby": cogroups.reconcile_standby,
    "colocate_video_tables": cogroups.colocate_video_tables,
    "orphan_partition_report": cogroups.orphan_partition_report,
    "comment_activity_report": cogroups.comment_activity_report,
    "engagement_series": engagement.engagement_series,
    "channel_month_ranking": engagement.channel_month_ranking,
    "refresh_daily_rollup": engagement.refresh_daily_rollup,
    "apply_change_feed": feed.apply_change_feed,
    "snapshot_as_of": feed.snapshot_as_of,
    "quarantine_bad_writes": feed.quarantine_bad_writes,
    "compact_change_feed": feed.compact_change_feed,
    "superseded_writes": feed.superseded_writes,
    "writetime_ttl": feed.writetime_ttl,
    "snapshot_diff": feed.snapshot_diff,
    "save_upsert": feed.save_upsert,
    "save_count": feed.save_count,
    "save_positional": feed.save_positional,
    "save_partial_columns": feed.save_partial_columns,
    "save_ttl": feed.save_ttl,
    "save_timestamp": feed.save_timestamp,
    "save_ttl_per_column": feed.save_ttl_per_column,
    "delete_cells": feed.cells_deleted,
    "restore_from_standby": feed.restore_from_standby,
    "execute_update": feed.execute_update,
    "execute_delete": feed.execute_delete,
    "execute_conditional": feed.execute_conditional,
    "write_lateness_report": feed.write_lateness_report,
    "table_size_estimate": estimates.table_size_estimate,
    "combined_size_estimate": estimates.combined_size_estimate,
    "token_range_profile": estimates.token_range_profile,
    "sampled_size_estimate": estimates.sampled_size_estimate,
    "approx_partition_count": estimates.approx_partition_count,
    "metrics_rollup": health.metrics_rollup,
    "latency_summary_merge": health.latency_summary_merge,
    "cluster_health_report": health.cluster_health_report,
    "batch_by_partition_key": copies.batch_by_partition_key,
    "batch_by_shard": copies.batch_by_shard,
    "copy_table": copies.copy_table,
    "save_multi_table": copies.save_multi_table,
    "reshard_by_channel_day": copies.reshard_by_channel_day,
    "resumable_token_backfill": copies.resumable_token_backfill,
    "stream_probe_enrichment": streams.stream_probe_enrichment,
    "stream_metrics_rollup": streams.stream_metrics_rollup,
    "apply_change_feed_stream": streams.apply_change_feed_stream,
}


def _sql_path(name: str) -> Path | None:
    for folder in _SQL_FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path
    return None


def reference_sql(name: str) -> str | None:
    """DuckDB SQL stating the expected result of job ``name``, if there is one."""
    path = _sql_path(name)
    return path.read_text() if path else None


def reference_sql_names() -> list[str]:
    return sorted({p.stem for folder in _SQL_FOLDERS for p in folder.glob("*.sql")})
