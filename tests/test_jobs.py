"""Job properties that a single SQL statement cannot state.

Approximate answers are checked against exact ones, restartable jobs are
stopped and resumed, streams are fed in several pieces, and every job runs
over the odd-rows tables (nulls, repeats, repeated keys).
"""

import os
import shutil
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from keyedframe.jobs import JOBS
from keyedframe.operators.loading import KeyConflictError, load_keyed
from keyedframe.plans import copies, estimates, reads
from keyedframe.plans.common import comments
from keyedframe.streaming import jobs as streams
from keyedframe.table import KeyedTable
from tests.oracle import diff, duck


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="keyedframe-test-")


def test_approximate_partition_counts(spark, sf001):
    got = {r.table_name: r.approx_partitions for r in estimates.approx_partition_count(spark, sf001).collect()}
    for name in ("video_comments", "video_views"):
        exact = spark.read.parquet(f"{sf001}/{name}.parquet").select("video_id").distinct().count()
        if exact < 1000:
            assert got[name] == exact
        else:
            assert abs(got[name] - exact) <= 0.05 * exact


def test_unknown_table_suggests_close_names(spark, sf001):
    with pytest.raises(KeyError) as err:
        reads.scan_table(spark, sf001, "videosx")
    assert "videos" in str(err.value)
    schema = reads.table_scan(spark, sf001).schema
    assert schema["video_id"].metadata["key_role"] == "partition_key"


def test_load_rejects_conflicts_and_reloads_to_the_same_rows(spark, sf001, scratch):
    t = comments(spark, sf001)
    first = os.path.join(scratch, "first")
    stats = load_keyed(t, first)
    assert stats["rows_written"] == t.frame.select("video_id", "ts").distinct().count()
    loaded = spark.read.parquet(first)
    again = os.path.join(scratch, "again")
    load_keyed(KeyedTable(loaded, ["video_id"], ["ts"]), again)
    a = {(r.video_id, r.ts, r.comments) for r in spark.read.parquet(again).collect()}
    b = {(r.video_id, r.ts, r.comments) for r in loaded.collect()}
    assert a == b
    # Made-up conflicting rows: one key with two different comment counts.
    bad = spark.createDataFrame([("v", 1, 5), ("v", 1, 6), ("w", 2, 1)], "video_id string, ts int, comments int")
    with pytest.raises(KeyConflictError):
        load_keyed(KeyedTable(bad, ["video_id"], ["ts"]), os.path.join(scratch, "bad"))


def test_copy_twice_upserts_and_counts(spark, sf001, scratch):
    videos = spark.read.parquet(f"{sf001}/videos.parquet")
    target = os.path.join(scratch, "copy")
    rows1, sent1 = copies.upsert_copy(videos, ["video_id"], target)
    rows2, sent2 = copies.upsert_copy(videos, ["video_id"], target)
    n = videos.count()
    assert sent1 == sent2 == n
    assert rows2.count() == n and rows2.select("video_id").distinct().count() == n


def test_backfill_resumes_without_redoing_slices(spark, sf001, scratch):
    t = comments(spark, sf001)
    target = os.path.join(scratch, "backfill")
    assert copies.backfill_by_token(t, target, slices_per_job=3, stop_after_jobs=2) is None
    done = sorted(n for n in os.listdir(os.path.join(target, "_done")) if not n.startswith("."))
    assert len(done) == 6
    attempts_before = set(os.listdir(os.path.join(target, "attempts")))
    result = copies.backfill_by_token(t, target, slices_per_job=5)
    attempts_after = set(os.listdir(os.path.join(target, "attempts")))
    assert len(attempts_after - attempts_before) == 2  # ten remaining slices, five per job
    expected = t.frame.select("video_id", "ts").distinct().count()
    assert result.count() == expected
    assert result.select("video_id", "ts").distinct().count() == expected


def _split_feed(src: str, dst: str, parts: int) -> None:
    """Copy a table into ``dst`` as several files in feed order, for streaming."""
    table = pq.read_table(src)
    if "feed_offset" in table.column_names:
        table = table.sort_by("feed_offset")
    step = max(1, table.num_rows // parts + 1)
    os.makedirs(dst, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"part-{i:03d}.parquet"))


def test_feed_stream_restart_and_split(spark, sf001, scratch):
    root = os.path.join(scratch, "root")
    os.makedirs(root)
    for name in ("video_comments", "videos"):
        shutil.copy(f"{sf001}/{name}.parquet", root)
    feed_dir = os.path.join(root, "comment_writes")
    _split_feed(f"{sf001}/comment_writes.parquet", os.path.join(scratch, "all_parts"), 4)
    parts = sorted(os.listdir(os.path.join(scratch, "all_parts")))
    os.makedirs(feed_dir)
    out = os.path.join(scratch, "out")
    # First run sees two files, one per micro-batch; the restart sees the rest.
    for p in parts[:2]:
        shutil.copy(os.path.join(scratch, "all_parts", p), feed_dir)
    for q in streams.run_feed_stream(spark, root, f"{out}/state", f"{out}/bad", f"{out}/ck", max_files_per_trigger=1):
        streams._finish(q)
    # Compact what the first run wrote, then restart: later batches are read on top.
    assert streams.compact_state(spark, f"{out}/state") is not None
    for p in parts[2:]:
        shutil.copy(os.path.join(scratch, "all_parts", p), feed_dir)
    for q in streams.run_feed_stream(spark, root, f"{out}/state", f"{out}/bad", f"{out}/ck", max_files_per_trigger=1):
        streams._finish(q)
    table = streams.table_from_state(spark, spark.read.parquet(f"{root}/video_comments.parquet"), f"{out}/state")
    con = duck(sf001)
    from keyedframe.jobs import reference_sql

    assert diff(table, con, reference_sql("apply_change_feed")) is None


def test_probe_stream_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    root = os.path.join(scratch, "root")
    os.makedirs(root)
    shutil.copy(f"{sf001}/videos.parquet", root)
    _split_feed(f"{sf001}/probe_requests.parquet", os.path.join(scratch, "parts"), 3)
    parts = sorted(os.listdir(os.path.join(scratch, "parts")))
    req_dir = os.path.join(root, "probe_requests")
    os.makedirs(req_dir)
    out = os.path.join(scratch, "out")
    shutil.copy(os.path.join(scratch, "parts", parts[0]), req_dir)
    streams._finish(streams.run_probe_enrichment(spark, root, f"{out}/data", f"{out}/ck"))
    for p in parts[1:]:
        shutil.copy(os.path.join(scratch, "parts", p), req_dir)
    streams._finish(streams.run_probe_enrichment(spark, root, f"{out}/data", f"{out}/ck", max_files_per_trigger=1))
    result = spark.read.parquet(f"{out}/data")
    total = spark.read.parquet(f"{sf001}/probe_requests.parquet").count()
    assert result.count() == total
    assert result.select("request_id").distinct().count() == total


def test_metric_stream_matches_batch_rollup(spark, sf001, scratch):
    root = os.path.join(scratch, "root")
    _split_feed(f"{sf001}/metric_snapshots.parquet", os.path.join(root, "metric_snapshots"), 5)
    out = os.path.join(scratch, "out")
    streams._finish(streams.run_metrics_rollup(spark, root, f"{out}/data", f"{out}/ck", max_files_per_trigger=2))
    streamed = streams.latest_by_batch(spark, f"{out}/data", ["cluster", "round_start"])
    from keyedframe.plans import health

    batch = health.metrics_rollup(spark, sf001).select("cluster", "round_start", "workers", "errors", "open_connections")
    cols = ["cluster", "round_start", "workers", "errors", "open_connections"]
    assert sorted(map(tuple, streamed.select(*cols).collect())) == sorted(map(tuple, batch.collect()))


def test_save_count_counts_records_not_keys(spark, sf001):
    row = JOBS["save_count"](spark, sf001).first()
    feed = spark.read.parquet(f"{sf001}/comment_writes.parquet").where("op = 'upsert' AND ts IS NOT NULL")
    assert row.records_written == feed.count()
    assert row.distinct_keys == feed.select("video_id", "ts").distinct().count()


def test_cached_scan_answers_from_the_copy(spark, sf001):
    df = reads.scan_cached(spark, sf001)
    assert df.storageLevel.useMemory or df.storageLevel.useDisk
    assert df.count() == spark.read.parquet(f"{sf001}/video_views.parquet").count()
    df.unpersist()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_every_job_runs_on_odd_rows(spark, name):
    root = str(Path(os.environ["TEST_DATA_DIR"]) / "odd")
    out = JOBS[name](spark, root)
    out.write.format("noop").mode("overwrite").save()
    assert all(not c.startswith("_") for c in out.columns)


def test_take_first_of_empty_and_zero(spark):
    empty = KeyedTable(spark.createDataFrame([], "video_id string, ts timestamp, comments int"), ["video_id"], ["ts"])
    assert reads.take_first_rows(empty, 25, ["video_id", "ts", "comments"]).count() == 0
    assert reads.take_first_rows(empty, 0, ["video_id", "ts", "comments"]).count() == 0


def test_take_first_when_copies_crowd_the_first_keys(spark):
    # Made-up rows: the smallest key is repeated many times, the others once.
    rows = [("a", 1, 0)] * 500 + [("b", i, i) for i in range(40)]
    t = KeyedTable(spark.createDataFrame(rows, "video_id string, ts int, comments int"), ["video_id"], ["ts"])
    out = [(r.video_id, r.ts) for r in reads.take_first_rows(t, 5, ["video_id", "ts", "comments"]).collect()]
    assert out == [("a", 1), ("b", 0), ("b", 1), ("b", 2), ("b", 3)]


def test_feed_result_does_not_depend_on_partition_count(spark, sf001):
    from keyedframe.functions.timecols import instant
    from keyedframe.plans import feed

    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            table = feed.applied_table(feed.feed(spark, sf001), comments(spark, sf001).frame, instant(feed.AS_OF))
            results.append({(r.video_id, r.ts): (r.comments, r.likes, r.top_terms) for r in table.collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_load_rejects_rows_with_a_null_key(spark, scratch):
    # Made-up rows: one has no clustering value, one key is repeated exactly.
    rows = [("v", 1, 5), ("v", None, 6), ("w", 2, 1), ("w", 2, 1)]
    frame = spark.createDataFrame(rows, "video_id string, ts int, comments int")
    target = os.path.join(scratch, "nulls")
    stats = load_keyed(KeyedTable(frame, ["video_id"], ["ts"]), target)
    assert stats == {"rows_read": 4, "null_key_rows": 1, "rows_written": 2, "conflicting_keys": 0}
    assert sorted((r.video_id, r.ts) for r in spark.read.parquet(target).collect()) == [("v", 1), ("w", 2)]
