"""Declared schemas and primary keys of the media-metrics tables.

Keyed tables have fixed schemas: files are read with the declared schema,
never an inferred one, so a file with a drifted column type fails loudly
instead of silently changing the table.  Each entry gives the DDL schema, the
partition key and the clustering columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    schema_ddl: str
    partition_key: tuple[str, ...]
    clustering: tuple[str, ...] = ()
    unique: bool = False  # the export never repeats a primary key

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.schema_ddl)

    @property
    def primary_key(self) -> tuple[str, ...]:
        return self.partition_key + self.clustering


# ``unique`` marks exports that hold one row per primary key; the others may
# repeat rows (copies) and are deduplicated by key where it matters.
TABLES: dict[str, TableSpec] = {
    "channels": TableSpec(
        "channel_id BIGINT, handle STRING, country STRING, created_at TIMESTAMP, tier STRING",
        ("channel_id",),
        unique=True,
    ),
    "videos": TableSpec(
        "video_id STRING, channel_id BIGINT, title STRING, published_at TIMESTAMP, "
        "category STRING, duration_s INT, is_live BOOLEAN, tags ARRAY<STRING>",
        ("video_id",),
        unique=True,
    ),
    "video_comments": TableSpec(
        "video_id STRING, ts TIMESTAMP, comments INT, likes INT, total_views DECIMAL(38,0), "
        "top_terms ARRAY<STRING>, ratings ARRAY<DOUBLE>, attrs MAP<STRING,STRING>",
        ("video_id",),
        ("ts",),
    ),
    "video_views": TableSpec(
        "video_id STRING, ts TIMESTAMP, views BIGINT, watch_seconds DOUBLE, device STRING",
        ("video_id",),
        ("ts",),
        unique=True,
    ),
    "comment_writes": TableSpec(
        "feed_offset BIGINT, video_id STRING, ts TIMESTAMP, op STRING, set_cols ARRAY<STRING>, "
        "comments INT, likes INT, top_terms ARRAY<STRING>, attrs MAP<STRING,STRING>, "
        "write_ts BIGINT, ttl_s INT, written_at TIMESTAMP, writer STRING",
        ("feed_offset",),
    ),
    "standby_comments": TableSpec(
        "video_id STRING, ts TIMESTAMP, comments INT, likes INT, total_views DECIMAL(38,0)",
        ("video_id",),
        ("ts",),
    ),
    "cell_changes": TableSpec(
        "change_id BIGINT, video_id STRING, ts TIMESTAMP, op STRING, cols ARRAY<STRING>, "
        "comments INT, likes INT, top_terms ARRAY<STRING>, "
        "comments_ttl INT, likes_ttl INT, top_terms_ttl INT, written_at TIMESTAMP",
        ("change_id",),
    ),
    "probe_requests": TableSpec(
        "request_id BIGINT, video_id STRING, ts TIMESTAMP, requested_at TIMESTAMP, client STRING",
        ("request_id",),
        unique=True,
    ),
    "metric_snapshots": TableSpec(
        "snapshot_id BIGINT, cluster STRING, worker STRING, collected_at TIMESTAMP, "
        "connection_errors BIGINT, write_timeouts BIGINT, read_timeouts BIGINT, "
        "unavailables BIGINT, other_errors BIGINT, retries BIGINT, ignores BIGINT, "
        "known_hosts INT, connected_to INT, open_connections INT, "
        "request_timer STRUCT<count: BIGINT, mean: DOUBLE, stddev: DOUBLE, min: DOUBLE, "
        "max: DOUBLE, median: DOUBLE, p75: DOUBLE, p95: DOUBLE, p98: DOUBLE, p99: DOUBLE, "
        "p999: DOUBLE>",
        ("snapshot_id",),
        unique=True,
    ),
    "range_estimates": TableSpec(
        "keyspace_name STRING, table_name STRING, range_start STRING, range_end STRING, "
        "partitions_count BIGINT, mean_partition_size BIGINT",
        ("keyspace_name", "table_name"),
        ("range_start", "range_end"),
        unique=True,
    ),
}
