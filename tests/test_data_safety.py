"""Rows, columns and counts that must not get lost or depend on the order of records."""

import itertools

import pytest
from pyspark.sql import functions as F

from keyedframe.functions.timecols import instant
from keyedframe.operators.loading import write_keyed
from keyedframe.operators.sequences import ordered_pass
from keyedframe.operators.versions import change_states, merge_states
from keyedframe.operators.writes import change_set, merge_cells
from keyedframe.plans import copies, estimates, feed
from keyedframe.plans.common import comments
from keyedframe.session import new_output_path, read_marker, write_marker
from keyedframe.streaming import jobs as streams


def test_a_feed_stored_as_a_folder_streams_to_the_same_table(spark, sf0001):
    root = new_output_path(spark, "tables")
    for name in ("video_comments", "comment_writes"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    streamed = streams.apply_change_feed_stream(spark, root).select("video_id", "ts", "comments", "likes")
    applied = feed.apply_change_feed(spark, root).select("video_id", "ts", "comments", "likes")
    assert streamed.exceptAll(applied).count() == 0
    assert applied.exceptAll(streamed).count() == 0


def test_a_backfill_fails_if_a_finished_slice_is_gone(spark, sf0001):
    target = new_output_path(spark, "backfill")
    copies.backfill_by_token(comments(spark, sf0001), target, n_slices=4)
    write_marker(spark, f"{target}/_done/slice=2", f"{target}/attempts/gone/_slice=2")
    with pytest.raises(FileNotFoundError, match="slice 2"):
        copies.backfill_by_token(comments(spark, sf0001), target, n_slices=4)


def test_columns_that_start_with_an_underscore_survive(spark):
    rows = spark.createDataFrame([("a", 1, "north"), ("a", 2, "south")], "id string, ts int, _region string")
    target = new_output_path(spark, "keyed")
    write_keyed(rows, ["id", "ts"], target)
    assert {r._region for r in spark.read.parquet(target).collect()} == {"north", "south"}
    copied, sent = copies.upsert_copy(rows, ["id", "ts"], new_output_path(spark, "copied"))
    assert sent == 2 and {r._region for r in copied.collect()} == {"north", "south"}
    passed = ordered_pass(rows, ["id"], ["ts"], ["_region"])
    assert {(r._region, r.prev__region) for r in passed.collect()} == {("north", None), ("south", "north")}


def test_equal_writes_with_different_expiry_have_one_result(spark):
    rows = [("k", 7, 1, "2026-01-05 00:00:00"), ("k", 7, 1, None), ("k", 7, 1, "2026-01-02 00:00:00")]
    results = set()
    for order in itertools.permutations(rows):
        frame = spark.createDataFrame(list(order), "id string, v int, w long, until string").coalesce(1)
        changes = change_set(frame, ["id"], ["v"], version=F.col("w"), expires=F.col("until").cast("timestamp"))
        merged = merge_cells(None, changes, as_of=instant("2026-01-10 00:00:00"), with_versions=True)
        net = merge_states(change_states(changes), ["id"]).first()["v"]
        results.add((tuple(merged.first()), net["value"], net["exp"]))
    assert results == {(("k", 7, 1, None), 7, None)}


def test_ordered_pass_is_exact_for_large_numbers_and_a_hot_key(spark):
    big = 2**53 + 1
    rows = [("hot", i, None if i % 7 == 0 else big + i) for i in range(500)] + [(f"k{i}", 0, i) for i in range(20)]
    out = ordered_pass(spark.createDataFrame(rows, "id string, ts int, n_seen long"), ["id"], ["ts"], ["n_seen"], 6)
    found = {(r.id, r.ts): (r.pos, r.n, r.pos_desc, r.prev_n_seen) for r in out.collect()}
    values = {(k, t): v for k, t, v in rows}
    assert len(found) == len(rows)
    assert all(found["hot", i] == (i + 1, 500, 500 - i, values.get(("hot", i - 1))) for i in range(500))
    assert all(found[f"k{i}", 0] == (1, 1, 1, None) for i in range(20))


def test_approximate_counts_are_exact_for_few_values(spark):
    frames = {"few": spark.range(999).withColumnRenamed("id", "v"), "none": spark.range(0).withColumnRenamed("id", "v")}
    assert estimates.approx_distinct_by_table(frames, "v") == {"few": 999.0, "none": 0.0}


def test_a_copy_reports_its_records(spark, sf0001):
    target = new_output_path(spark, "videos")
    rows = copies.copy_table(spark, sf0001, target)
    assert int(read_marker(spark, f"{target}/_records_sent")) == rows.count()
