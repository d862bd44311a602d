"""As-of joins, ranks, token ranges, table differences, delimited files and buckets, on made-up rows."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from keyedframe.operators.asof import latest_known
from keyedframe.operators.cogroup import Slot, coscan, differences
from keyedframe.operators.loading import store_in_buckets
from keyedframe.operators.ranges import scan_ranges
from keyedframe.operators.sequences import ranks_in_order
from keyedframe.operators.spans import span_by
from keyedframe.plans import cogroups, engagement
from keyedframe.plans.common import comments, feed
from keyedframe.plans.copies import load_delimited
from keyedframe.session import list_children, new_output_path, read_marker
from keyedframe.sources.catalog import session_table
from keyedframe.sources.delimited import read_delimited, write_delimited
from keyedframe.table import KeyedTable


def test_latest_known_of_a_key_that_many_tasks_share(spark):
    rng = random.Random(1)
    left = [("hot", t, 1) for t in range(0, 4000, 3)] + [(k, rng.randrange(99), 2) for k in "abc" for _ in range(9)]
    left += [(None, 5, 3), ("a", None, 4), ("hot", 3, 1)]
    right = [("hot", t, None if t % 2 else t) for t in (5, 6, 700, 701)] + [("b", 50, 7), (None, 1, 1), ("a", None, 1)]
    frames = spark.createDataFrame(left, "id string, t int, known_by int"), spark.createDataFrame(right, "id string, t int, v int")
    found = latest_known(*frames, ["id"], "t", ["v"], num_partitions=7).collect()

    def expected(key, t):
        earlier = [r[1:] for r in right if key is not None and t is not None and r[0] == key and r[1] is not None and r[1] <= t]
        return max(earlier, default=None, key=lambda r: r[0])

    assert len(found) == len(left)
    assert all((r.known and tuple(r.known)) == expected(r.id, r.t) for r in found)


def test_ranks_share_ties(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["x", "x", "x", None]), i, rng.randrange(5)) for i in range(300)]
    found = ranks_in_order(spark.createDataFrame(rows, "g string, id int, v int"), ["g"], "v", ["id"], 5).collect()
    assert len(found) == 300
    assert all(r.rank == 1 + sum(g == r.g and v > r.v for g, _, v in rows) for r in found)


def test_a_stopped_range_scan_goes_on(spark):
    rows = [(f"v{i}", j) for i in range(200) for j in range(2)]
    table = KeyedTable(spark.createDataFrame(rows + rows[:9], "id string, n int"), ["id"], ["n"])
    token = {i: int.from_bytes(hashlib.md5(i.encode()).digest()[:8], "big", signed=True) for i, _ in rows}
    some = sorted(token.values())
    least, most = -(1 << 63), (1 << 63) - 1
    bounds = [(some[3], some[90]), (some[50], some[120]), (some[150], some[20]), (7, 7), (most, least), (some[5], some[6])]
    ranges = [(str(a), str(b)) for a, b in bounds]

    def holds(a, b, t):
        return a == b or (a < t <= b if a < b else t > a or t <= b)

    target = new_output_path(spark, "ranges")
    assert scan_ranges(table, ranges, target, ranges_per_job=2, stop_after_jobs=1) is None
    first = list_children(spark, target)
    found = scan_ranges(table, ranges, target, ranges_per_job=2)
    assert set(first) < set(list_children(spark, target))
    expected = sorted((i, n, token[i], str(a), str(b)) for i, n in rows for a, b in bounds if holds(a, b, token[i]))
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert scan_ranges(table, ranges, target).count() == len(expected)
    assert scan_ranges(table, [], new_output_path(spark, "ranges")).count() == 0


def test_swapped_tables_swap_missing_and_extra(spark):
    def table(rows):
        return KeyedTable(spark.createDataFrame(rows, "id int, v int, w int"), ["id"])

    one = table([(1, 1, None), (2, None, None), (3, 5, 6), (4, 0, 1), (4, 0, 1)])
    other = table([(1, 1, None), (3, 7, 6), (4, None, 2), (5, None, None)])
    found = {r.id: (r.status, r.differing) for r in differences(one, other, ["v", "w"], ("a", "b")).collect()}
    expected = {1: ("same", None), 2: ("missing", None), 3: ("changed", ["v"]), 4: ("changed", ["v", "w"]), 5: ("extra", None)}
    assert found == expected
    swapped = {r.id: r.status for r in differences(other, one, ["v", "w"], ("a", "b")).collect()}
    other_name = {"missing": "extra", "extra": "missing"}
    assert swapped == {k: other_name.get(status, status) for k, (status, _) in expected.items()}


def test_reconciliation_counts_every_key(spark, sf0001):
    target = new_output_path(spark, "differences")
    found = cogroups.reconcile_standby(spark, sf0001, target).count()
    counts = {k: int(v) for k, v in (part.split("=") for part in read_marker(spark, f"{target}/_counts").split())}
    keys = comments(spark, sf0001).frame.select("video_id", "ts")
    standby = spark.read.parquet(f"{sf0001}/standby_comments.parquet").select("video_id", "ts")
    assert sum(counts.values()) == keys.union(standby).distinct().count()
    assert counts["missing"] + counts["extra"] + counts["changed"] == found


@pytest.mark.parametrize("files", [1, 5])
def test_delimited_files_keep_every_value(spark, files):
    rng = random.Random(4)
    odd = ["\\N", "\\", "\\\\n", "\\n", "\\E", "a|b", '"', '""', "\n", "\r\n", "\r", "\t", " ", "  x ", "", "00123", "null", "é中", "\0", "#a", "\\p"]
    texts = [None, *odd, *["".join(rng.choices(odd, k=4)) for _ in range(300)]]
    rows = [(t, i, None if i % 3 else [t, "", None], None if i % 5 else {"k|": t}, i % 2 == 0) for i, t in enumerate(texts)]
    schema = "s string, n long, l array<string>, m map<string,string>, b boolean"
    frame = spark.createDataFrame(rows, schema).withColumn("ts", F.timestamp_micros(F.col("n") * 1_234_567_890_123 - 10**15))
    path = new_output_path(spark, "delimited")
    write_delimited(frame.repartition(files), path)
    back = read_delimited(spark, path, frame.schema)
    key = lambda r: r.n
    assert sorted(back.collect(), key=key) == sorted(frame.collect(), key=key)


def test_a_loaded_export_is_a_table_of_the_catalog(spark, sf0001):
    videos = spark.read.parquet(f"{sf0001}/videos.parquet")
    export = new_output_path(spark, "export")
    write_delimited(videos.repartition(3), export)
    loaded = load_delimited(spark, export, "videos")
    assert loaded.frame.exceptAll(videos).count() == 0 and loaded.count() == videos.count()
    with pytest.raises(KeyError, match="did you mean"):
        session_table(spark, "default", "videoss", ["video_id"])


def test_bucketed_tables_are_grouped_and_aligned_without_a_shuffle(spark, sf0001):
    stored = {}
    for name in ("videos", "video_comments", "video_views"):
        source = KeyedTable(spark.read.parquet(f"{sf0001}/{name}.parquet"), ["video_id"], [] if name == "videos" else ["ts"])
        path = new_output_path(spark, name)
        stored[name] = store_in_buckets(source, path.rsplit("/", 1)[1].replace("-", "_"), path, 8)
        assert stored[name].count() == source.distinct_rows().count()
    # The second setting lets a join by (video_id, ts) use buckets by video_id.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    slots = [Slot("video", stored["videos"], ["title"], keys=["video_id"]), Slot("views", stored["video_views"], ["ts"], keys=["video_id"])]
    try:
        comments_of, views_of = stored["video_comments"].frame, stored["video_views"].frame
        plans = [
            span_by(stored["video_comments"], fields=["ts", "comments"]),
            comments_of.join(views_of, ["video_id", "ts"]),
            comments_of.groupBy("video_id").count().join(stored["videos"].frame, "video_id"),
            coscan(slots),
        ]
        for plan in plans:
            assert "Exchange" not in plan._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_buckets_hold_whole_videos(spark, sf0001):
    found = cogroups.colocate_video_tables(spark, sf0001).collect()
    bucket = {}
    assert all(bucket.setdefault(r.video_id, r.bucket) == r.bucket for r in found)
    assert len({(r.table_name, r.video_id) for r in found}) == len(found) and set(bucket.values()) <= set(range(32))
    rows = sum(r.rows for r in found if r.table_name == "video_comments")
    assert rows == comments(spark, sf0001).distinct_rows().count()


def test_refreshing_a_rollup_twice_changes_nothing(spark, sf0001):
    rows, records = comments(spark, sf0001).frame, feed(spark, sf0001)
    once = engagement.refresh_daily_rollup(spark, sf0001)
    twice = engagement.refreshed_rollup(once.drop("touched"), rows, records)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.select(twice.columns).collect()))
