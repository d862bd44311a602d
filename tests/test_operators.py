"""Operator cases on small tables built here, including odd rows.

Each case states its expected result directly or checks the operator
against a brute-force computation in plain Python.
"""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from keyedframe.functions.tokens import in_slice, partition_token, slice_bounds, token_slice
from keyedframe.operators.batching import next_fit_batches, unbatched
from keyedframe.operators.cogroup import Slot, coscan
from keyedframe.operators.joins import lookup_row, lookup_rows
from keyedframe.operators.sequences import ordered_pass
from keyedframe.operators.spans import span_apply, span_by
from keyedframe.operators.writes import apply_updates, change_set, insert_if_absent, merge_cells, update_if
from keyedframe.table import KeyedTable

UTC = dt.timezone.utc


def ts(seconds):
    return dt.datetime(2026, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def test_table(spark):
    # Ten partitions of ten rows: (key, cluster, varint_val) = (str(i % 10), i, i) for i < 100.
    rows = [(str(i % 10), i, decimal.Decimal(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "key string, cluster int, varint_val decimal(38,0)")
    return KeyedTable(df, ["key"], ["cluster"], name="test_table")


# ------------------------------------------------------------------ reads
def test_count_spans_filters_and_take(test_table):
    assert test_table.count() == 100
    spans = span_by(test_table, fields=["cluster", "varint_val"]).collect()
    assert len(spans) == 10
    for row in spans:
        clusters = [r.cluster for r in row.rows]
        assert clusters == sorted(clusters) and len(clusters) == 10
    assert test_table.where("cluster >= ?", 50).count() == 50
    assert test_table.where("cluster >= 50").where(F.col("cluster") < 60).count() == 10
    assert len(test_table.take_first(3).collect()) == 3
    assert test_table.take_first(0).count() == 0


def test_projection_is_applied_after_filters(test_table):
    t = test_table.select("key").where(F.col("cluster") < 5)
    assert t.df.columns == ["key"]
    assert t.df.count() == 5


def test_row_shapes(test_table):
    tuples = test_table.as_tuples("cluster", "key").first().rec
    assert tuples.asDict().keys() == {"_1", "_2"}
    dicts = test_table.as_dicts("key", "cluster").first().rec.asDict()
    assert set(dicts) == {"key", "cluster"}


def test_frame_index_follows_key_order(test_table):
    frame, index = test_table.frame_and_index("varint_val", "cluster", "key")
    assert index == ("key", "cluster")
    assert frame.columns == ["key", "cluster", "varint_val"]
    _, none = test_table.frame_and_index("varint_val")
    assert none == ()


def test_span_key_validation(test_table):
    with pytest.raises(ValueError):
        span_by(test_table, "cluster")
    with pytest.raises(ValueError):
        span_by(test_table, "key", "cluster")
    single = KeyedTable(test_table.frame, ["key", "cluster"])
    with pytest.raises(ValueError):
        span_by(single)


def test_span_descending_composite_key_with_map(spark):
    rows = [("a", 1, i, {"k": str(i)}) for i in range(5)] + [("a", 2, 9, None), ("a", 1, 3, {"k": "3"})]
    df = spark.createDataFrame(rows, "p1 string, p2 int, c int, m map<string,string>")
    t = KeyedTable(df, ["p1", "p2"], [("c", False)])
    out = {(r.p1, r.p2): [x.c for x in r.rows] for r in span_by(t, fields=["c", "m"]).collect()}
    assert out == {("a", 1): [4, 3, 2, 1, 0], ("a", 2): [9]}


def test_span_apply_sees_sorted_frames(spark):
    rows = [("v", 3), ("v", 1), ("v", 2), ("w", 5)]
    t = KeyedTable(spark.createDataFrame(rows, "k string, c int"), ["k"], ["c"])

    def first_and_last(pdf):
        return pdf.iloc[[0, -1]][["k", "c"]].assign(pos=[0, 1])

    out = span_apply(t, first_and_last, "k string, c int, pos int").collect()
    assert sorted((r.k, r.c, r.pos) for r in out) == [("v", 1, 0), ("v", 3, 1), ("w", 5, 0), ("w", 5, 1)]


# ----------------------------------------------------------------- tokens
def test_token_slices_cover_and_keep_partitions_whole(spark):
    ids = [f"id{i}" for i in range(500)] + ["", " id1", "ID1"]
    df = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "id string, n int")
    tok = df.select("id", partition_token("id").alias("t"))
    total = 0
    for k in range(16):
        total += tok.where(in_slice("t", 16, k)).count()
    assert total == len(ids)
    sliced = tok.select("id", token_slice("t", 16).alias("s"), token_slice("t", 7).alias("s7"), "t").collect()
    bounds16, bounds7 = slice_bounds(16), slice_bounds(7)
    for r in sliced:
        assert bounds16[r.s][0] <= r.t < bounds16[r.s][1]
        assert bounds7[r.s7][0] <= r.t < bounds7[r.s7][1]
    by_id = {r.id: r.t for r in sliced}
    assert len({by_id[" id1"], by_id["id1"], by_id["ID1"]}) == 3


def test_token_column_and_cache_flag(test_table):
    tagged = test_table.with_token("tok")
    assert "tok" in tagged.frame.columns and tagged.frame.where("tok IS NULL").count() == 0
    cached = test_table.cache()
    assert cached.is_cached and cached.count() == 100
    assert not cached.unpersist().is_cached


def test_composite_token_separates_parts(spark):
    df = spark.createDataFrame([("ab", "c"), ("a", "bc")], "x string, y string")
    toks = [r.t for r in df.select(partition_token("x", "y").alias("t")).collect()]
    assert toks[0] != toks[1]


# ------------------------------------------------------------------ joins
@pytest.fixture(scope="module")
def right(spark):
    rows = [("a", 1, 10), ("a", 2, None), ("b", 1, 30), ("a", 1, 10)]  # the last row repeats the first
    return KeyedTable(spark.createDataFrame(rows, "k string, c int, v int"), ["k"], ["c"])


def test_row_lookup_misses_nulls_and_duplicates(spark, right):
    probes = spark.createDataFrame(
        [(1, "a", 1), (2, "a", 2), (3, "z", 1), (4, None, 1), (5, "a", 1)], "id int, k string, c int"
    )
    left = {r.id: r.row for r in lookup_row(probes, right, ["k", "c"], ["v"], how="left").collect()}
    assert left[1].v == 10 and left[5].v == 10
    assert left[2] is not None and left[2].v is None  # matched row with null fields
    assert left[3] is None and left[4] is None
    inner = sorted(r.id for r in lookup_row(probes, right, ["k", "c"], ["v"]).collect())
    assert inner == [1, 2, 5]


def test_lookup_key_from_python_function(spark, right):
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("string")
    def first_letter(code: pd.Series) -> pd.Series:
        return code.str.strip().str[0]

    # Made-up probe codes whose first letter, after trimming, is the key.
    probes = spark.createDataFrame([(1, " a9"), (2, "zz"), (3, None)], "id int, code string")
    out = lookup_row(probes, right, [first_letter("code"), F.lit(1)], ["v"], how="left").collect()
    got = {r.id: (r.row.v if r.row else None) for r in out}
    assert got == {1: 10, 2: None, 3: None}


def test_list_lookup_orders_and_limits(spark, right):
    probes = spark.createDataFrame([(1, "a"), (2, "z"), (3, "a"), (4, None)], "id int, k string")
    left = {r.id: [x.c for x in r.rows] for r in lookup_rows(probes, right, ["k"], ["c", "v"], how="left").collect()}
    assert left == {1: [1, 2], 2: [], 3: [1, 2], 4: []}
    first = {r.id: [x.c for x in r.rows] for r in lookup_rows(probes, right, ["k"], ["c"], limit=1).collect()}
    assert first == {1: [1], 3: [1]}
    with pytest.raises(ValueError):
        lookup_rows(probes, right, ["k", "k"], ["c"])


# ---------------------------------------------------------------- cogroup
def test_coscan_keys_in_any_input(spark):
    a = KeyedTable(spark.createDataFrame([("1", "a1")], "pk string, val string"), ["pk"])
    b = KeyedTable(
        spark.createDataFrame([("1", "11", "b1"), ("2", "2", "b2"), ("1", "10", "b0")], "key string, cluster string, val string"),
        ["key"],
        ["cluster"],
    )
    out = {
        r.pk: (r.a, [x.cluster for x in r.b])
        for r in coscan([Slot("a", a, ["val"], keys=["pk"]), Slot("b", b, ["cluster", "val"], keys=["key"])]).collect()
    }
    assert out["1"][0].val == "a1" and out["1"][1] == ["10", "11"]  # text clustering sorts '10' before '11'
    assert out["2"] == (None, ["2"])
    with pytest.raises(ValueError):
        coscan([Slot("a", a, ["val"], keys=["pk"]), Slot("a", b, ["val"], keys=["key"])])


def test_coscan_of_empty_inputs_keeps_schema(spark):
    empty = KeyedTable(spark.createDataFrame([], "k string, v int"), ["k"])
    out = coscan([Slot("x", empty, ["v"]), Slot("y", empty, ["v"])])
    assert out.count() == 0 and out.columns == ["k", "x", "y"]


# ----------------------------------------------------------------- writes
def _merge(spark, base_rows, changes, as_of=None, presence="any"):
    base = spark.createDataFrame(base_rows, "k string, a string, b string")
    ch = spark.createDataFrame(changes, "k string, a string, b string, w long, d boolean, exp timestamp, sa boolean, sb boolean")
    cs = change_set(
        ch, ["k"], ["a", "b"], version=F.col("w"), delete=F.col("d"), expires=F.col("exp"),
        supplied={"a": F.col("sa"), "b": F.col("sb")},
    )
    at = F.lit(as_of).cast("timestamp") if as_of else None
    return {r.k: (r.a, r.b) for r in merge_cells(base, cs, as_of=at, presence=presence).collect()}


def test_later_write_time_wins_whatever_the_order(spark):
    out = _merge(spark, [], [("x", "a", None, 20, False, None, True, False), ("x", "b", None, 10, False, None, True, False)])
    assert out == {"x": ("a", None)}


def test_omitted_column_keeps_value_and_null_clears(spark):
    out = _merge(spark, [("x", "old_a", "old_b")], [("x", None, "new_b", 5, False, None, True, True)])
    assert out == {"x": (None, "new_b")}
    out = _merge(spark, [("x", "old_a", "old_b")], [("x", None, "new_b", 5, False, None, False, True)])
    assert out == {"x": ("old_a", "new_b")}


def test_tie_prefers_null_then_greater_value(spark):
    rows = [("x", "m", None, 7, False, None, True, False), ("x", "z", None, 7, False, None, True, False)]
    assert _merge(spark, [], rows) == {"x": ("z", None)}
    rows.append(("x", None, None, 7, False, None, True, False))
    assert _merge(spark, [], rows) == {"x": (None, None)}


def test_ttl_expiry_and_no_resurrection(spark):
    written = ts(0)
    exp = ts(60)
    rows = [("x", "v", None, 1, False, exp, True, False)]
    assert _merge(spark, [], rows, as_of=ts(59)) == {"x": ("v", None)}
    assert _merge(spark, [], rows, as_of=ts(60)) == {}
    # An expired overwrite does not bring the base value back.
    assert _merge(spark, [("x", "base", "b")], rows, as_of=ts(60)) == {"x": (None, "b")}
    assert written < exp


def test_delete_hides_older_writes_only(spark):
    rows = [
        ("x", "old", None, 5, False, None, True, False),
        ("x", None, None, 6, True, None, False, False),
        ("x", None, "new", 7, False, None, False, True),
    ]
    assert _merge(spark, [("x", "base", "base")], rows) == {"x": (None, "new")}
    assert _merge(spark, [("y", "base", "base")], [("y", None, None, 1, True, None, False, False)]) == {}


def test_merge_is_idempotent_and_order_free(spark):
    random.seed(3)
    rows = [
        ("k%d" % random.randint(0, 5), random.choice(["p", "q", None]), random.choice(["r", None]),
         random.randint(0, 4), random.random() < 0.1, None, random.random() < 0.7, random.random() < 0.5)
        for _ in range(60)
    ]
    once = _merge(spark, [("k1", "b", "b")], rows)
    twice = _merge(spark, [("k1", "b", "b")], rows + list(reversed(rows)))
    assert once == twice


def test_updates_add_append_put(spark):
    base = spark.createDataFrame([("x", 1, ["a"], {"k": "1"})], "k string, n int, l array<string>, m map<string,string>")
    upd = spark.createDataFrame(
        [("x", 2, ["b"], {"k": "2", "j": "0"}, 2), ("x", None, ["a"], None, 1), ("y", None, None, None, 3)],
        "k string, n int, l array<string>, m map<string,string>, o long",
    )
    out = {r.k: r for r in apply_updates(base, upd, ["k"], F.col("o"), add=["n"], append=["l"], put=["m"]).collect()}
    assert out["x"].n == 3 and out["x"].l == ["a", "a", "b"] and out["x"].m == {"k": "2", "j": "0"}
    assert out["y"].n is None and out["y"].l is None and out["y"].m is None


def test_insert_if_absent_keeps_first_new(spark):
    base = spark.createDataFrame([("x",)], "k string")
    cand = spark.createDataFrame([("x", 1), ("y", 3), ("y", 2)], "k string, o long")
    out = [(r.k, r.o) for r in insert_if_absent(base, cand, ["k"], F.col("o")).collect()]
    assert out == [("y", 2)]


# ------------------------------------------------------- ordered passes
def test_ordered_pass_matches_brute_force_with_a_hot_key(spark):
    random.seed(11)
    rows = []
    for i in range(4000):
        key = "hot" if random.random() < 0.4 else f"k{random.randint(0, 60)}"
        rows.append((key, i, random.choice([None, random.randint(-1, 50)])))
    df = spark.createDataFrame(rows, "key string, t long, v int")
    for parts in (1, 5, 13):
        got = {(r.key, r.t): r for r in ordered_pass(df, ["key"], ["t"], ["v", "t"], num_partitions=parts).collect()}
        by_key = {}
        for k, t, v in rows:
            by_key.setdefault(k, []).append((t, v))
        for k, items in by_key.items():
            items.sort()
            n = len(items)
            for i, (t, v) in enumerate(items):
                r = got[(k, t)]
                assert (r.pos, r.pos_desc, r.n) == (i + 1, n - i, n)
                assert r.prev_v == (items[i - 1][1] if i else None)
                assert r.prev_t == (items[i - 1][0] if i else None)


def test_batches_match_brute_force(spark):
    random.seed(5)
    rows = [(random.choice([0, 0, 0, 1, 2]), i, random.choice([40, 64, 200, 1000, 5000])) for i in range(2000)]
    rows += rows[:50]  # re-delivered copies
    df = spark.createDataFrame(rows, "g int, o long, s long")
    got = {(r.g, r.o): r.batch_no for r in next_fit_batches(df, "g", "o", "s", 4096, 20, num_partitions=9).collect()}
    expected = {}
    state = {}
    for g, o, s in sorted(set(rows), key=lambda x: (x[0], x[1])):
        b, f = state.get(g, (-1, None))
        if f is None or f + s > 4096:
            b, f = b + 1, 20 + s
        else:
            f += s
        state[g] = (b, f)
        expected[(g, o)] = b
    assert got == expected


def test_batch_example(spark):
    df = spark.createDataFrame([(1, i, s) for i, s in enumerate([40, 40, 40, 200, 10])], "g int, o long, s long")
    out = [r.batch_no for r in next_fit_batches(df, "g", "o", "s", 100, 20).orderBy("o").collect()]
    assert out == [0, 0, 1, 2, 3]


def test_unbatched_mode_gives_each_record_its_own_batch(spark):
    rows = [(g, o) for g in (0, 1) for o in (5, 3, 9)] + [(0, 3)]  # one re-delivered copy
    df = spark.createDataFrame(rows, "g int, o long")
    out = sorted((r.g, r.o, r.batch_no) for r in unbatched(df, "g", "o").collect())
    assert out == [(0, 3, 0), (0, 5, 1), (0, 9, 2), (1, 3, 0), (1, 5, 1), (1, 9, 2)]


def test_pandas_view_is_indexed_by_the_selected_key(test_table):
    frame = test_table.as_dataframe("varint_val", "cluster", "key")
    assert list(frame.index.names) == ["key", "cluster"]
    assert list(frame.columns) == ["varint_val"]
    assert len(frame) == 100
    plain = test_table.as_dataframe("varint_val")
    assert list(plain.columns) == ["varint_val"]


def test_clustered_layout_keeps_each_partition_sorted(test_table):
    laid = test_table.clustered(4)
    parts = laid.rdd.glom().map(lambda rows: [(r.key, r.cluster) for r in rows]).collect()
    assert sum(len(p) for p in parts) == 100
    for p in parts:
        assert p == sorted(p)
    keys = [p[0][0] for p in parts if p]
    assert keys == sorted(keys)


def test_catalog_namespaces_and_suggestions(spark):
    import os

    from keyedframe.sources import Catalog

    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cat = Catalog(spark, {"media": root, "copy": root})
    assert "videos" in cat.table_names("media")
    assert cat.table("copy.videos").primary_key == ("video_id",)
    with pytest.raises(KeyError) as err:
        cat.table("medai.videos")
    assert "media" in str(err.value)
    with pytest.raises(KeyError) as err:
        cat.table("media.video_comment")
    assert "video_comments" in str(err.value)


def test_positions_follow_descending_clustering(spark):
    rows = [("a", i) for i in (3, 1, 2)] + [("b", 7), ("a", 2)]  # ("a", 2) is repeated
    t = KeyedTable(spark.createDataFrame(rows, "k string, c int"), ["k"], [("c", False)])
    out = sorted((r.k, r.c, r.pos, r.pos_desc) for r in t.positions().collect())
    assert out == [("a", 1, 3, 1), ("a", 2, 2, 2), ("a", 3, 1, 3), ("b", 7, 1, 1)]


def test_conditional_update_judges_the_stored_row(spark):
    base = spark.createDataFrame([("x", 5, "a"), ("y", 1, "b")], "k string, n int, t string")
    changes = spark.createDataFrame(
        [("x", 9, 1), ("x", 3, 2), ("y", 7, 1), ("z", 4, 1)], "k string, n int, o long"
    )
    # Compare-and-set: only raise a count, judged against the stored value.
    table, applied = update_if(base, changes, ["k"], ["n"], F.col("o"), lambda old, new: new("n") > old("n"))
    assert sorted((r.k, r.n, r.t) for r in table.collect()) == [("x", 9, "a"), ("y", 7, "b")]
    assert sorted((r.k, r.n) for r in applied.collect()) == [("x", 9), ("y", 7)]


def test_empty_tables_keep_their_schema(spark):
    empty = KeyedTable(spark.createDataFrame([], "k string, c int, v string"), ["k"], ["c"])
    assert empty.count() == 0
    spans = span_by(empty, fields=["c", "v"])
    assert spans.count() == 0 and spans.columns == ["k", "rows"]
    probes = spark.createDataFrame([(1, "a")], "id int, k string")
    left = lookup_rows(probes, empty, ["k"], ["c", "v"], how="left").collect()
    assert [(r.id, r.rows) for r in left] == [(1, [])]
    cs = change_set(spark.createDataFrame([], "k string, c int, v string, w long"), ["k", "c"], ["v"], version=F.col("w"))
    merged = merge_cells(empty.frame, cs)
    assert merged.count() == 0 and merged.columns == ["k", "c", "v"]
    ranked = ordered_pass(empty.frame, ["k"], ["c"], ["v"], num_partitions=3)
    assert ranked.count() == 0 and {"pos", "pos_desc", "prev_v"} <= set(ranked.columns)
