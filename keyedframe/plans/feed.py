"""Jobs over the comment_writes change feed and the video_comments table.

The feed is the stream of writes sent to the store: partial upserts naming
the columns they supply, whole-row deletes, optional client write times and
times to live, late arrivals and re-delivered copies.  These jobs rebuild
the table the store would hold (per-cell last-write-wins, deletes, expiry),
compact the feed, find writes that changed nothing, diff snapshots and run
the simpler save and update modes, all as one keyed aggregation each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from keyedframe.functions.timecols import MICROS_PER_SECOND, instant, micros
from keyedframe.operators.loading import write_keyed
from keyedframe.operators.versions import VersionedTable, change_states, merge_states, row_expiry, surviving, upserted
from keyedframe.operators.writes import (
    apply_updates,
    change_set,
    delete_named_cells,
    delete_rows,
    from_positional,
    insert_if_absent,
    keep_partitions,
    merge_cells,
    superseded,
    upsert_by_order,
)
from keyedframe.plans.common import (
    BASE_ONLY,
    COMMENT_COLUMNS,
    WRITABLE,
    comments,
    expiry,
    feed,
    frame,
    good_records,
    partial_upserts,
    plain_upserts,
    rejection_reason,
    supplies,
    table as keyed,
    write_time,
)
from keyedframe.session import new_output_path, write_marker
from keyedframe.table import KeyedTable

KEY = ("video_id", "ts")
AS_OF = "2026-04-01T00:00:00Z"
SNAPSHOT_AT = "2026-02-15T00:00:00Z"
# When the standby export was taken and restored, and for how many seconds its values live.
STANDBY_AT, RESTORED_AT, RESTORED_FOR = "2026-02-15T00:00:00Z", "2026-03-01T00:00:00Z", 90 * 86_400


def _base(spark: SparkSession, root: str) -> DataFrame:
    return comments(spark, root).frame


def feed_changes(records: DataFrame):
    """The feed as a change set: write time, deletes, expiry, supplied columns."""
    return change_set(
        records,
        KEY,
        WRITABLE,
        version=write_time(),
        supplied={c: supplies(c) for c in WRITABLE},
        delete=F.col("op") == "delete",
        expires=expiry(),
    )


def applied_table(records: DataFrame, base: DataFrame, as_of: Column, with_versions: bool = False) -> DataFrame:
    """The live table after applying good feed records to ``base`` at ``as_of``."""
    merged = merge_cells(
        base, feed_changes(good_records(records)), base_only=BASE_ONLY, as_of=as_of, with_versions=with_versions
    )
    extra = [c for c in merged.columns if "__" in c]
    return merged.select(*COMMENT_COLUMNS, *extra)


def write_snapshot(spark: SparkSession, table: DataFrame, name: str, target: str | None = None) -> DataFrame:
    """Write a snapshot to a new location, in files of separate key ranges, and read it back."""
    target = target or new_output_path(spark, name)
    write_keyed(table, list(KEY), target)
    return spark.read.schema(table.schema).parquet(target)


def write_quarantine(spark: SparkSession, records: DataFrame, target: str | None = None) -> DataFrame:
    """Write malformed records, with their reason, to their own table."""
    target = target or new_output_path(spark, "quarantined_writes")
    bad = quarantined(records)
    bad.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def quarantined(records: DataFrame) -> DataFrame:
    """One row per distinct malformed record with the first reason that applies."""
    bad = records.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
    return bad.select("feed_offset", "video_id", "reason").dropDuplicates(["feed_offset"])


def apply_change_feed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply the whole feed at 2026-04-01 and return the new snapshot.

    Malformed records are set aside in their own table; the snapshot is
    written to a new location, never over the input.
    """
    records = feed(spark, root)
    write_quarantine(spark, records)
    table = applied_table(records, _base(spark, root), instant(AS_OF))
    return write_snapshot(spark, table, "video_comments_applied", target)


def snapshot_as_of(spark: SparkSession, root: str, at: str = SNAPSHOT_AT, target: str | None = None) -> DataFrame:
    """The table as it stood at ``at``: only records that had arrived by then."""
    records = feed(spark, root).where(F.col("written_at") <= instant(at))
    table = applied_table(records, _base(spark, root), instant(at))
    return write_snapshot(spark, table, "video_comments_as_of", target)


def quarantine_bad_writes(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Malformed feed records with their reason, stored apart from the good ones."""
    return write_quarantine(spark, feed(spark, root), target)


def compact_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """One net change per key: latest delete, the row's expiry, and the winning comments and likes.

    Merging these changes into the table gives the same rows as the whole feed.
    """
    states = merge_states(change_states(feed_changes(good_records(feed(spark, root)))), KEY)
    cells = []
    for c in ("comments", "likes"):
        win = surviving(c)
        cells += [win["value"].alias(c), win["v"].alias(f"{c}_w"), win["exp"].alias(f"{c}_expires")]
    return states.select(
        *KEY, F.col("_deleted").alias("deleted_w"), upserted().alias("upserted"), row_expiry().alias("row_expires"), *cells
    )


def superseded_writes(spark: SparkSession, root: str) -> DataFrame:
    """Upserts every cell of which lost to a newer write, with their lateness."""
    changes = change_set(
        partial_upserts(feed(spark, root)),
        KEY,
        WRITABLE,
        version=write_time(),
        supplied={c: supplies(c) for c in WRITABLE},
        carry=["feed_offset", "written_at"],
    )
    lost = superseded(changes).where(F.col("_superseded"))
    lateness = (micros("written_at") - F.col("_version")) / F.lit(float(MICROS_PER_SECOND))
    return lost.select("feed_offset", *KEY, lateness.alias("lateness_s")).dropDuplicates(["feed_offset"])


def write_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest client: records sent, records that arrived late, and writes that changed nothing.

    A record is late when its client write time is older than its arrival.
    Late records lose to newer cells already applied, so the superseded
    count shows how much of a client's traffic was wasted.  Re-delivered
    copies count once.
    """
    records = feed(spark, root).dropDuplicates(["feed_offset"])
    lateness_us = micros("written_at") - F.col("write_ts")
    per_writer = records.groupBy("writer").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lateness_us > 0).cast("long").alias("late_records"),
        F.max(F.when(lateness_us > 0, lateness_us)).alias("_max_late_us"),
    )
    lost = superseded_writes(spark, root).select("feed_offset")
    lost_by_writer = records.join(lost, on="feed_offset", how="left_semi").groupBy("writer").agg(
        F.count(F.lit(1)).alias("superseded")
    )
    report = per_writer.join(lost_by_writer, on="writer", how="left")
    return report.select(
        "writer",
        "records",
        "late_records",
        (F.col("_max_late_us") / F.lit(float(MICROS_PER_SECOND))).alias("max_lateness_s"),
        F.coalesce(F.col("superseded"), F.lit(0)).cast("long").alias("superseded"),
    )


def writetime_ttl(spark: SparkSession, root: str) -> DataFrame:
    """Write time and remaining TTL of each live comments cell after the feed."""
    as_of = instant(AS_OF)
    table = applied_table(feed(spark, root), _base(spark, root), as_of, with_versions=True)
    live = F.col("comments").isNotNull() & F.col("comments__version").isNotNull()
    left_us = micros("comments__expires") - micros(as_of)
    ttl = F.floor(left_us / F.lit(MICROS_PER_SECOND)).cast("int")
    return table.select(
        *KEY,
        "comments",
        F.when(live, F.col("comments__version")).alias("comments_written"),
        F.when(live & F.col("comments__expires").isNotNull(), ttl).alias("comments_ttl"),
    )


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keys the feed added, removed or changed, from the one merge aggregation.

    The merge already groups each key's base row with its changes, so it
    returns the old row next to the new one and the diff costs no join.
    Lists compare with order; maps compare as key-sorted entries.
    """
    records = good_records(feed(spark, root))
    merged = merge_cells(
        _base(spark, root), feed_changes(records), base_only=BASE_ONLY, as_of=instant(AS_OF), with_previous=True
    )
    values = [c for c in COMMENT_COLUMNS if c not in KEY]
    dtypes = dict(merged.dtypes)

    def canonical(get) -> F.Column:
        parts = []
        for c in values:
            v = get(c)
            parts.append((F.sort_array(F.map_entries(v)) if dtypes[c].startswith("map") else v).alias(c))
        return F.struct(*parts)

    old = F.col("_previous")
    new = canonical(F.col)
    status = (
        F.when(old.isNull() & F.col("_present"), "added")
        .when(old.isNotNull() & ~F.col("_present"), "removed")
        .when(old.isNotNull() & F.col("_present") & ~canonical(lambda c: old[c]).eqNullSafe(new), "changed")
    )
    return merged.select(*KEY, status.alias("status")).where(F.col("status").isNotNull())


def restore_from_standby(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Restore comments and likes from the standby export after the feed was applied.

    One save on 2026-03-01 sends every standby row with the write time 2026-02-15 and
    a lifetime of 90 days, so newer writes and deletes survive.  The restored table
    keeps the write time of every cell, which makes a second restore change nothing.
    The number of saved records lies beside it in ``_records_saved``.
    """
    target = target or new_output_path(spark, "video_comments_restored")
    table = VersionedTable.of(comments(spark, root)).apply(feed_changes(good_records(feed(spark, root))))
    return restore(spark, root, table.store(f"{target}/before")[0], f"{target}/restored")


def restore(spark: SparkSession, root: str, table: VersionedTable, target: str) -> DataFrame:
    """Save the standby export into ``table`` and return the live cells with their write time and lifetime."""
    standby = keyed(spark, root, "standby_comments").distinct_rows().frame
    records = standby.select(F.struct("video_id", "ts", "comments", "likes").alias("r")).select("r.*")
    restored, saved = table.save(
        records,
        target,
        columns=["video_id", "ts", "comments", "likes"],
        at=instant(RESTORED_AT),
        written=instant(STANDBY_AT),
        ttl=RESTORED_FOR,
    )
    write_marker(spark, f"{target}/_records_saved", str(saved))
    left = F.floor((micros("comments__expires") - micros(instant(AS_OF))) / F.lit(MICROS_PER_SECOND)).cast("int")
    return restored.at(instant(AS_OF), ["comments"]).select(
        *KEY, "comments", "likes", F.col("comments__written").alias("comments_written"), left.alias("comments_ttl")
    )


# --------------------------------------------------------------- save modes
def save_upsert(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Upsert every upsert record by name; the highest feed offset wins per key."""
    changes = plain_upserts(feed(spark, root)).select(*KEY, *WRITABLE, "feed_offset")
    table = upsert_by_order(_base(spark, root), changes, KEY, WRITABLE, F.col("feed_offset"), base_only=BASE_ONLY)
    return write_snapshot(spark, table.select(*COMMENT_COLUMNS), "video_comments_upserted", target)


def save_count(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Run the upsert save and report records sent and distinct keys written.

    Both numbers are observed metrics of the save job itself.  The merge counts
    the records of each key, so a task that runs again does not count twice.
    """
    changes = plain_upserts(feed(spark, root)).select(*KEY, *WRITABLE, "feed_offset")
    table = upsert_by_order(
        _base(spark, root), changes, KEY, WRITABLE, F.col("feed_offset"), base_only=BASE_ONLY, count_column="_changes"
    )
    saved = Observation("saved")
    write_keyed(
        table.select(*COMMENT_COLUMNS, "_changes"),
        list(KEY),
        target or new_output_path(spark, "video_comments_saved"),
        metrics=(saved, [F.sum("_changes").alias("records"), F.count_if(F.col("_changes") > 0).alias("distinct_keys")]),
        internal=["_changes"],
    )
    row = [(int(saved.get["records"] or 0), int(saved.get["distinct_keys"] or 0))]
    return spark.createDataFrame(row, "records_written bigint, distinct_keys bigint")


def save_positional(spark: SparkSession, root: str) -> DataFrame:
    """Save (video_id, ts, comments) tuples mapped to columns by position."""
    records = plain_upserts(feed(spark, root)).where(supplies("comments"))
    tuples = records.select(F.col("video_id").alias("_1"), F.col("ts").alias("_2"), F.col("comments").alias("_3"), "feed_offset")
    named = from_positional(tuples, ["video_id", "ts", "comments"], keep=["feed_offset"])
    base = _base(spark, root).select("video_id", "ts", "comments", "likes")
    table = upsert_by_order(base, named, KEY, ["comments"], F.col("feed_offset"), base_only=["likes"])
    return table.select("video_id", "ts", "comments", "likes")


def save_partial_columns(spark: SparkSession, root: str) -> DataFrame:
    """Partial upserts: listed columns written (null clears), others kept."""
    changes = partial_upserts(feed(spark, root))
    supplied = {c: supplies(c) for c in WRITABLE}
    table = upsert_by_order(
        _base(spark, root), changes, KEY, WRITABLE, F.col("feed_offset"), supplied=supplied, base_only=BASE_ONLY
    )
    return table.select(*COMMENT_COLUMNS)


def save_ttl(spark: SparkSession, root: str) -> DataFrame:
    """Partial upserts with a time to live, read at 2026-04-01."""
    changes = change_set(
        partial_upserts(feed(spark, root)),
        KEY,
        WRITABLE,
        version=F.col("feed_offset"),
        supplied={c: supplies(c) for c in WRITABLE},
        expires=expiry(),
    )
    table = merge_cells(_base(spark, root), changes, as_of=instant(AS_OF), presence="latest")
    return table.select("video_id", "ts", *WRITABLE)


def save_ttl_per_column(spark: SparkSession, root: str) -> DataFrame:
    """Partial upserts in which every column has its own time to live, read at 2026-04-01."""
    columns = ["comments", "likes", "top_terms"]
    records = frame(spark, root, "cell_changes").where((F.col("op") == "upsert") & names_only(columns))
    until = {
        c: F.when(
            F.col(f"{c}_ttl") > 0,
            F.timestamp_micros(micros("written_at") + F.col(f"{c}_ttl").cast("long") * F.lit(MICROS_PER_SECOND)),
        )
        for c in columns
    }
    named = {c: F.array_contains("cols", c) for c in columns}
    changes = change_set(records, KEY, columns, version=F.col("change_id"), supplied=named, expires=until)
    stored = comments(spark, root)
    table = VersionedTable.of(KeyedTable(stored.frame.select(*KEY, *columns), stored.partition_key, stored.clustering))
    return table.apply(changes, rows=False).at(instant(AS_OF))


def names_only(columns: list[str]) -> Column:
    """A record of cell changes has a whole key and names some of ``columns`` and no other."""
    cols, known = F.col("cols"), F.array(*[F.lit(c) for c in columns])
    return F.col("ts").isNotNull() & (F.size(cols) > 0) & F.forall(cols, lambda c: F.coalesce(F.array_contains(known, c), F.lit(False)))


def cells_deleted(spark: SparkSession, root: str) -> DataFrame:
    """video_comments without the cells that the cell changes delete; all rows stay."""
    columns = [c for c in COMMENT_COLUMNS if c not in KEY]
    deletes = frame(spark, root, "cell_changes").where((F.col("op") == "delete") & names_only(columns))
    return delete_named_cells(comments(spark, root).distinct_rows().frame, deletes, KEY, columns).select(*COMMENT_COLUMNS)


def save_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Partial upserts with write times: the highest write time wins per cell."""
    changes = change_set(
        partial_upserts(feed(spark, root)),
        KEY,
        WRITABLE,
        version=write_time(),
        supplied={c: supplies(c) for c in WRITABLE},
    )
    table = merge_cells(_base(spark, root), changes)
    return table.select("video_id", "ts", *WRITABLE)


def execute_update(spark: SparkSession, root: str) -> DataFrame:
    """Counter increments, list appends and map puts in feed order.

    Re-delivered records are dropped first (an increment must count once);
    repeated base rows need no such step, as only one copy's values are read.
    """
    updates = plain_upserts(feed(spark, root)).dropDuplicates(["feed_offset"])
    base = _base(spark, root)
    return apply_updates(
        base, updates, KEY, F.col("feed_offset"), add=["comments"], append=["top_terms"], put=["attrs"]
    ).select("video_id", "ts", "comments", "top_terms", "attrs")


def execute_delete(spark: SparkSession, root: str) -> DataFrame:
    """Row deletes named by the feed, and whole partitions of unknown videos."""
    deletes = feed(spark, root).where((F.col("op") == "delete") & F.col("ts").isNotNull())
    rows = _base(spark, root).select("video_id", "ts", "comments").dropDuplicates(list(KEY))
    kept = delete_rows(rows, deletes, KEY)
    return keep_partitions(kept, frame(spark, root, "videos"), ["video_id"])


def execute_conditional(spark: SparkSession, root: str) -> DataFrame:
    """Insert-if-not-exists in feed order; the applied inserts."""
    candidates = plain_upserts(feed(spark, root)).select(
        *KEY,
        "feed_offset",
        F.when(supplies("comments"), F.col("comments")).alias("comments"),
        F.when(supplies("likes"), F.col("likes")).alias("likes"),
    )
    applied = insert_if_absent(_base(spark, root), candidates, KEY, F.col("feed_offset"))
    return applied.select("video_id", "ts", "feed_offset", "comments", "likes")
