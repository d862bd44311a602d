"""Joins each row with what another series last knew at that time.

Both series are put in one order of key and time and cut into ranges of similar
size, so a key that holds a large share of the rows is worked on by many tasks.
Within a range the last known row is carried forward by a window; what was known at
the end of a range is carried into the later ranges of the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedframe.operators.sequences import _num_partitions
from keyedframe.session import new_output_path


def latest_known(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    order: str,
    columns: Sequence[str],
    name: str = "known",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add to each left row the latest right row of its key that is not later than it.

    ``order`` is the time column of both sides; equal times count as known.  The
    match is a record of ``order`` and ``columns``, null if there is none.  ``right``
    holds one row per key and time; left rows may repeat and all stay.  A null key or
    time matches nothing.
    """
    spark, key = left.sparkSession, list(key)
    own = [c for c in left.columns if c not in [*key, order]]
    known = right.where(F.col(order).isNotNull()).select(
        *key, order, F.lit(False).alias("_left"), F.struct(order, *columns).alias("_known")
    )
    rows = left.select(*key, order, F.lit(True).alias("_left"), F.struct(F.lit(1).alias("_"), *own).alias("_own"))
    both = known.unionByName(rows, allowMissingColumns=True)
    cut = both.repartitionByRange(_num_partitions(left, num_partitions), *key, order, "_left")
    # Range borders come from a sample: stored once, every reader sees the same cut.
    path = new_output_path(spark, "ranges")
    cut.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    stored = spark.read.parquet(path)

    in_range = Window.partitionBy("_range", *key).orderBy(order, "_left")
    here = F.last("_known", ignorenulls=True).over(in_range.rowsBetween(Window.unboundedPreceding, 0))
    local = stored.withColumn("_here", here).where("_left")
    # One row for each key and range, of which only keys that go on in another range are joined.
    ends = stored.groupBy("_range", *key).agg(F.max("_known").alias("_end"))
    earlier = Window.partitionBy(*key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        F.col("_range").alias("_in"),
        *[F.col(c).alias(f"_key_{c}") for c in key],
        F.last("_end", ignorenulls=True).over(earlier).alias("_carried"),
    ).where("_carried is not null")
    same = F.col("_range") == F.col("_in")
    for c in key:
        same = same & (F.col(c) == F.col(f"_key_{c}"))
    found = F.coalesce("_here", "_carried")
    whole = F.col(order).isNotNull()
    for c in key:
        whole = whole & F.col(c).isNotNull()
    back = {c: F.col("_own")[c].alias(c) for c in own}
    return local.join(carried, same, "left").select(
        *[back.get(c, F.col(c)) for c in left.columns], F.when(whole, found).alias(name)
    )
