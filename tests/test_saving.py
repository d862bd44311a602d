"""Saving rows, deleting cells, adding to sets and reading other formats, on rows made up for the tests."""

from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyedframe.operators.batching import _chained, _pack, _summary, next_fit_batches
from keyedframe.operators.writes import apply_updates, delete_cells
from keyedframe.session import new_output_path
from keyedframe.sources import Catalog
from keyedframe.table import KeyedTable


@pytest.fixture
def table(spark):
    rows = [("a", 1, 10, "x"), ("a", 2, 20, "y"), ("b", 1, 30, "z")]
    return KeyedTable(spark.createDataFrame(rows, "id string, ts int, n long, note string"), "id", ["ts"])


def cells(frame):
    return {(r.id, r.ts): (r.n, r.note) for r in frame.collect()}


def test_save_by_name_and_by_position(spark, table):
    rows = spark.createDataFrame([("a", 1, 11), ("a", 1, 11), ("c", 5, None)], "id string, ts int, n int")
    wanted = {("a", 1): (11, "x"), ("a", 2): (20, "y"), ("b", 1): (30, "z"), ("c", 5): (None, None)}
    for given, options in ((rows, {}), (rows.toDF("_1", "_2", "_3"), {"columns": ["id", "ts", "n"]})):
        saved, records = table.save(given, new_output_path(spark, "saved"), **options)
        assert records == 3 and cells(saved.df) == wanted


def test_save_with_write_times_and_time_to_live(spark, table):
    rows = [
        ("a", 1, 1, "2026-01-02", 10**9),
        ("a", 1, 2, "2026-01-01", 10**9),  # older than the write before
        ("b", 1, 3, "2026-01-01", 60),  # has expired: the cell is empty, the stored row stays
        ("d", 1, 4, "2026-01-01", 60),  # has expired: a new row is absent, but counted
    ]
    given = spark.createDataFrame(rows, "id string, ts int, n long, at string, seconds long")
    saved, records = table.save(
        given,
        new_output_path(spark, "saved"),
        written=F.col("at").cast("timestamp"),
        ttl=F.col("seconds"),
        as_of=F.lit("2026-02-01").cast("timestamp"),
    )
    assert records == 4
    assert cells(saved.df) == {("a", 1): (1, "x"), ("a", 2): (20, "y"), ("b", 1): (None, "z")}


def test_save_refuses_null_keys_and_unknown_columns(spark, table):
    with pytest.raises(Exception, match="null in its key"):
        table.save(spark.createDataFrame([(None, 1, 1)], "id string, ts int, n long"), new_output_path(spark, "saved"))
    with pytest.raises(ValueError, match="only the columns"):
        table.save(spark.createDataFrame([("a", 1, 1)], "id string, ts int, m long"), new_output_path(spark, "saved"))


def test_delete_cells_keeps_rows(spark, table):
    keys = spark.createDataFrame([("a", 1), ("a", 1), ("q", 1), (None, 2)], "id string, ts int")
    found = cells(delete_cells(table.df, keys, ["id", "ts"], ["n"]))
    assert found == {("a", 1): (None, "x"), ("a", 2): (20, "y"), ("b", 1): (30, "z")}
    with pytest.raises(ValueError):
        delete_cells(table.df, keys, ["id", "ts"], ["ts"])


def test_updates_of_sets_and_maps(spark):
    kinds = "id string, tags array<string>, attrs map<string,int>"
    base = spark.createDataFrame([("a", ["x"], {"k": 1, "m": 1}), ("b", None, None)], kinds)
    updates = [("a", ["y", "x"], {"k": 2}, 1), ("a", ["w"], {"k": 3, "l": 4}, 2), ("c", [], {}, 3)]
    out = apply_updates(
        base, spark.createDataFrame(updates, f"{kinds}, o int"), ["id"], F.col("o"), put=["attrs"], union=["tags"]
    )
    found = {r.id: (r.tags, r.attrs) for r in out.collect()}
    assert found == {"a": (["w", "x", "y"], {"k": 3, "l": 4, "m": 1}), "b": (None, None), "c": (None, None)}


def test_catalog_reads_each_format_with_options(spark):
    root = new_output_path(spark, "formats")
    rows = spark.createDataFrame([("a", 1)], "id string, n int")
    rows.write.option("header", True).option("sep", ";").csv(f"{root}/one.csv")
    rows.write.json(f"{root}/two.json")
    tables = Catalog(spark, root, options={"header": "true", "sep": ";"})
    assert tables.read("one").first().asDict() == {"id": "a", "n": "1"}
    assert tables.read("two").first().asDict() == {"id": "a", "n": 1}


@pytest.mark.parametrize("parts", [1, 2, 5])
def test_segment_summaries_equal_packing_from_any_fill(parts):
    rng = np.random.default_rng(8)
    for _ in range(60):
        sizes, cap, start = rng.integers(0, 130, rng.integers(parts, 40)), 100, 20
        pieces = reduce(_chained, [_summary(part, cap, start) for part in np.array_split(sizes, parts)])
        for fill in range(start, 160, 7):
            _, batch, left = _pack(sizes, cap, start, 0, fill)
            add, new, out = next(p[2:] for p in pieces if p[0] < fill <= p[1])
            assert (batch, left) == ((0, fill + add) if add >= 0 else (new, out))


def test_batches_are_packed_from_a_stream_of_small_arrow_batches(spark):
    rng = np.random.default_rng(3)
    rows = [(["a", "a", "a", "b", None][int(g)], i, int(s)) for i, (g, s) in enumerate(rng.integers(0, [5, 120], (900, 2)))]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        table = spark.createDataFrame(rows, "g string, o long, s long")
        found = {r["o"]: r["batch_no"] for r in next_fit_batches(table, "g", "o", "s", 200, num_partitions=6).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    for group in ("a", "b", None):
        own = [(o, s) for g, o, s in rows if g == group]
        expected, _, _ = _pack(np.array([s for _, s in own]), 200, 20, -1, 1 << 62)
        assert [found[o] for o, _ in own] == expected.tolist()
