"""Tables with cell versions: saves in any order, repeated restores, expiry of rows and cells."""

import datetime as dt
import itertools

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from keyedframe.functions.timecols import instant
from keyedframe.operators import versions
from keyedframe.operators.versions import VersionedTable, change_states, merge_crowded, merge_states, row_expiry, upserted
from keyedframe.operators.writes import change_set
from keyedframe.plans import feed
from keyedframe.plans.common import comments, good_records
from keyedframe.session import new_output_path, read_marker
from keyedframe.table import KeyedTable

AS_OF = "2026-04-01 00:00:00"


def table(spark, rows=(("k", 1, 5),)):
    return VersionedTable.of(KeyedTable(spark.createDataFrame(list(rows), "id string, v int, w int"), ["id"]))


def live(versioned, at=AS_OF):
    return sorted(tuple(r) for r in versioned.at(instant(at)).collect())


def test_saves_in_any_order_give_the_same_table(spark):
    saves = [(("k", 2), "2026-02-02", None), (("k", 3), "2026-01-01", None), (("m", 4), "2026-01-03", 86_400)]
    results = set()
    for order in itertools.permutations(saves):
        held = table(spark)
        for row, written, ttl in order:
            rows = spark.createDataFrame([row], "a string, b int")
            held, saved = held.save(
                rows, new_output_path(spark, "saved"), columns=["id", "v"], at=instant(written), ttl=ttl
            )
            assert saved == 1
        results.add((tuple(live(held)), tuple(live(held, "2026-01-03 12:00:00"))))
    assert results == {((("k", 2, 5),), (("k", 2, 5), ("m", 4, None)))}


def test_an_older_upsert_may_outlive_a_newer_one(spark):
    rows = [("k", 1, 10, "2026-05-01"), ("k", 2, 20, "2026-03-01"), ("k", None, 5, None), ("gone", 1, 1, "2027-01-01")]
    frame = spark.createDataFrame(rows, "id string, v int, w long, until string")
    delete = F.col("v").isNull()
    changes = change_set(frame, ["id"], ["v"], version=F.col("w"), delete=delete, expires=F.col("until").cast("timestamp"))
    later = spark.createDataFrame([("gone", 3), ("never", 3)], "id string, w long")
    deletes = change_set(later.withColumn("v", F.lit(None).cast("int")), ["id"], ["v"], version=F.col("w"), delete=F.lit(True))
    held = table(spark, []).apply(changes).apply(deletes)
    assert live(held) == [("k", None, None)]
    assert live(held, "2026-06-01 00:00:00") == []
    states = merge_states(change_states(changes), ["id"]).where("id = 'k'").select(upserted(), row_expiry()).first()
    assert tuple(states) == (True, dt.datetime(2026, 5, 1))


def test_one_column_never_expires_another(spark):
    frame = spark.createDataFrame([("k", 7, 8), ("new", 7, None)], "id string, v int, w int")
    until = {"v": F.lit("2026-03-01").cast("timestamp")}
    changes = change_set(frame, ["id"], ["v", "w"], version=F.lit(1), expires=until)
    held = table(spark).apply(changes, rows=False)
    assert live(held) == [("k", None, 8)]
    assert live(held, "2026-02-01 00:00:00") == [("k", 7, 8), ("new", 7, None)]


def test_a_second_restore_changes_nothing(spark, sf0001):
    held = VersionedTable.of(comments(spark, sf0001)).apply(feed.feed_changes(good_records(feed.feed(spark, sf0001))))
    targets = [new_output_path(spark, "restored") for _ in range(2)]
    once = feed.restore(spark, sf0001, held.store(new_output_path(spark, "before"))[0], targets[0])
    again = VersionedTable.open(spark, targets[0], ["video_id"], [("ts", True)])
    twice = feed.restore(spark, sf0001, again, targets[1])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    records = comments(spark, sf0001).frame.sparkSession.read.parquet(f"{sf0001}/standby_comments.parquet")
    expected = records.select("video_id", "ts").distinct().count()
    assert [int(read_marker(spark, f"{t}/_records_saved")) for t in targets] == [expected] * 2


def test_storing_a_table_moves_its_rows_once(spark, monkeypatch):
    written, write = [], DataFrameWriter.parquet

    def note(self, path, *args, **options):
        written.append(self._df._jdf.queryExecution().executedPlan().toString())
        return write(self, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", note)
    rows = spark.createDataFrame([("k", 6, 3), ("new", 7, 3), ("gone", 7, 2), ("gone", None, 4)], "id string, v int, at long")
    changes = change_set(rows, ["id"], ["v"], version=F.col("at"), delete=F.col("v").isNull())
    held, applied = table(spark, [("k", 1, 5), ("k", 1, 5), ("old", 2, None)]).apply(changes).store(new_output_path(spark, "once"))
    assert applied == 4
    assert live(held) == [("k", 6, 5), ("new", 7, None), ("old", 2, None)]
    exchanges = [line for line in written[0].split("Initial Plan")[0].splitlines() if "Exchange " in line]
    assert len(exchanges) == 1 and "rangepartitioning" in exchanges[0]


def test_a_crowded_key_is_merged_before_its_states_move(spark, monkeypatch):
    monkeypatch.setattr(versions, "CROWDED", 100)
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, "k").otherwise(F.col("id").cast("string")).alias("id"), F.col("id").cast("int").alias("v")
    )
    changes = change_set(rows, ["id"], ["v"], version=F.col("v"))
    held = table(spark).apply(changes)
    assert merge_crowded(held.states, ["id"]).where("id = 'k'").count() == 1
    stored, applied = held.store(new_output_path(spark, "crowded"))
    assert applied == 3000
    assert live(stored) == live(held)
