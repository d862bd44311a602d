"""Ordered passes over each partition's rows that stay balanced under skew.

Positions within a partition (``pos``, ``pos_desc``) and values of the
previous row (for deltas and gaps) are the classic window functions
``row_number`` and ``lag`` over ``partitionBy(key).orderBy(clustering)``.
That plan sends every row of one key to one task, so a key holding a third
of the table makes one task do a third of the work.

Here the rows are first cut into ranges of the whole primary key, which Spark
makes similar in size, and the cut is stored.  The window functions run per
range and key, so a wide partition is worked on by several tasks.  Keys that
lie in several ranges then get the sizes and last rows of their earlier ranges
added; there is at most one such key at each border.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedframe.session import new_output_path


def _num_partitions(frame: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_pass(
    frame: DataFrame,
    key: Sequence[str],
    order: Sequence[str | tuple[str, bool]],
    previous: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``pos``, ``pos_desc``, ``n`` and ``prev_<c>`` for ``c`` in ``previous``.

    Rows are ordered by ``order`` within each ``key`` group: column names
    (ascending) or ``(name, ascending)`` pairs.  The primary key ``key +
    order`` must be unique in ``frame``.  ``pos`` is the 1-based position,
    ``pos_desc`` the position from the end, ``n`` the group size and
    ``prev_<c>`` the value of ``c`` in the preceding row of the group (null
    for the first).
    """
    spark = frame.sparkSession
    key, previous = list(key), list(previous)
    directions = [(o, True) if isinstance(o, str) else (o[0], bool(o[1])) for o in order]
    in_order = [F.col(c).asc() if ascending else F.col(c).desc() for c, ascending in directions]
    cut = frame.repartitionByRange(_num_partitions(frame, num_partitions), *[F.col(c).asc() for c in key], *in_order)
    cut = cut.withColumn("_range", F.spark_partition_id())
    # Range borders come from a sample: stored once, every reader sees the same cut.
    path = new_output_path(spark, "ranges")
    cut.write.parquet(path)

    part = Window.partitionBy("_range", *key)
    row = F.struct(F.lit(True).alias("_"), *previous)
    local = spark.read.schema(cut.schema).parquet(path).withColumns(
        {
            "_place": F.row_number().over(part.orderBy(*in_order)),
            "_size": F.count(F.lit(1)).over(part),
            "_last": F.lag(row).over(part.orderBy(*in_order)),
        }
    )
    of_key = Window.partitionBy(*key)
    earlier = of_key.orderBy("_range")
    ends = local.where("_place = _size").select("_range", *key, "_size", row.alias("_end"))
    crossing = ends.select(
        F.col("_range").alias("_in"),
        *[F.col(c).alias(f"_key_{c}") for c in key],
        F.sum("_size").over(earlier.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.sum("_size").over(of_key).alias("_all"),
        F.lag("_end").over(earlier).alias("_carried"),
        "_size",
    ).where("_all > _size").drop("_size")
    same = F.col("_range") == F.col("_in")
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_key_{c}"))
    joined = local.join(crossing, same, "left")
    pos = F.col("_place") + F.coalesce("_before", F.lit(0))
    size = F.coalesce("_all", "_size")
    before = F.coalesce("_last", "_carried")
    return joined.select(
        *frame.columns,
        pos.cast("int").alias("pos"),
        size.cast("long").alias("n"),
        (size - pos + 1).cast("int").alias("pos_desc"),
        *[before[c].alias(f"prev_{c}") for c in previous],
    )


def positions_in_order(
    frame: DataFrame, key: Sequence[str], order: Sequence[str | tuple[str, bool]], num_partitions: int | None = None
) -> DataFrame:
    """``pos`` and ``pos_desc`` of each row within its key group (unique rows)."""
    return ordered_pass(frame, key, order, (), num_partitions).drop("n")


def previous_in_order(
    frame: DataFrame, key: Sequence[str], order: Sequence[str], columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """``prev_<c>``: each column's value in the preceding row of the group."""
    return ordered_pass(frame, key, order, columns, num_partitions).drop("pos", "pos_desc", "n")


def ranks_in_order(
    frame: DataFrame, group: Sequence[str], value: str, key: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows of the group with a greater ``value``.

    Equal values share a rank.  ``group + key`` must be unique.  Positions come from
    the balanced ordered pass, so no task holds a whole group.
    """
    passed = ordered_pass(frame, group, [(value, False), *key], (), num_partitions).drop("n", "pos_desc")
    first = passed.groupBy(*[F.col(c).alias(f"_of_{c}") for c in [*group, value]]).agg(F.min("pos").alias("rank"))
    same = F.lit(True)
    for c in [*group, value]:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return passed.join(first, same).select(*frame.columns, "rank")
