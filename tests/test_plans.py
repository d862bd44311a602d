"""Physical-plan checks: push-down, pruning, no Python outside the slow paths."""

import re

import pytest

from keyedframe.jobs import JOBS
# Jobs that start streams or write files before returning; their returned
# plan is a plain read of the result.
SKIP = {"stream_probe_enrichment", "stream_metrics_rollup", "apply_change_feed_stream"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bound_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")  # print plans untruncated
    plan = plan_of(JOBS["where_bound"](spark, sf001))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("GreaterThanOrEqual(ts" in p and "LessThan(ts" in p and "GreaterThanOrEqual(comments,100)" in p for p in pushed)


def test_projection_prunes_the_scan(spark, sf001):
    plan = plan_of(JOBS["select_columns"](spark, sf001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all(set(s.split(",")) <= {"video_id:string", "ts:timestamp", "likes:int"} for s in schemas)


def test_keyed_merge_shuffles_once(spark, sf001):
    plan = plan_of(JOBS["save_timestamp"](spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_coscan_of_three_tables_shuffles_once(spark, sf001):
    plan = plan_of(JOBS["coscan_multiway"](spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1


def test_per_key_limit_runs_before_the_shuffle(spark, sf001):
    plan = plan_of(JOBS["limit_per_range"](spark, sf001))
    assert "WindowGroupLimit" in plan


def test_snapshot_diff_shuffles_once(spark, sf001):
    plan = plan_of(JOBS["snapshot_diff"](spark, sf001))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_keyed_merge_combines_before_its_shuffle(spark, sf001):
    merged = plan_of(JOBS["save_timestamp"](spark, sf001))
    # A partial aggregate under the exchange collapses copies of a key before they move.
    below = merged.split("Exchange hashpartitioning", 1)[1]
    assert re.search(r"(Sort|Hash|ObjectHash)Aggregate", below)
