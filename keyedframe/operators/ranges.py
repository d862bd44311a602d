"""Reads a keyed table by explicit token ranges, resumably.

A range ``(lo, hi]`` holds the partitions whose ring token is above ``lo`` and not
above ``hi``; it wraps around the end of the ring if ``lo > hi`` and is the whole ring
if both are equal.  Ranges may overlap.  Tokens and ranges meet in an equi-join on
equal slices of the ring, so no row is compared with every range.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedframe.session import path_exists, read_marker, write_marker
from keyedframe.table import KeyedTable

LEAST, MOST = -(1 << 63), (1 << 63) - 1
#: Bits of a token below its slice: the ring has 4,096 slices.
SLICE_BITS = 52

Range = tuple[str, str]


def ring_token(key: str | Column) -> Column:
    """The signed 64-bit token of a text key: the first half of its MD5 digest."""
    return F.conv(F.substring(F.md5(F.col(key) if isinstance(key, str) else key), 1, 16), 16, -10).cast("long")


def pieces(ranges: Sequence[Range]) -> Iterator[tuple[str, str, int, int]]:
    """Each range with the first and last tokens of its parts that do not wrap."""
    for start, end in ranges:
        lo, hi = int(start), int(end)
        parts = [(LEAST, MOST)] if lo == hi else [(lo + 1, hi)] if lo < hi else [(lo + 1, MOST), (LEAST, hi)]
        for first, last in parts:
            if first <= last:
                yield start, end, first, last


def rows_in_ranges(table: KeyedTable, ranges: Sequence[Range]) -> DataFrame:
    """Each row with every range that holds its token: adds token, range_start and range_end as given."""
    spark = table.frame.sparkSession
    held = spark.createDataFrame(list(pieces(ranges)), "range_start string, range_end string, _first long, _last long")
    slices = F.sequence(F.shiftright("_first", SLICE_BITS), F.shiftright("_last", SLICE_BITS))
    rows = table.frame.withColumn("token", ring_token(table.partition_key[0]))
    met = rows.withColumn("_slice", F.shiftright("token", SLICE_BITS)).join(
        held.withColumn("_slice", F.explode(slices)), "_slice"
    )
    return met.where(F.col("token").between(F.col("_first"), F.col("_last"))).drop("_slice", "_first", "_last")


def scan_ranges(
    table: KeyedTable, ranges: Sequence[Range], target: str, ranges_per_job: int = 64, stop_after_jobs: int | None = None
) -> DataFrame | None:
    """Copy the rows of every range to ``target`` and return them, or None if stopped before the end.

    ``ranges`` are bounds as decimal text.  Each job reads the table once for some
    ranges and then records them as finished, so a restart with the same target goes
    on at the first unfinished one; what an interrupted job left is never read.  The
    table has one text partition key.
    """
    spark = table.frame.sparkSession
    if len(table.partition_key) != 1:
        raise ValueError("ring tokens need a partition key of one column")
    ranges = sorted(set(ranges), key=lambda r: (int(r[0]), int(r[1]), r))
    marker = {r: f"{target}/_done/{hashlib.md5(' '.join(r).encode()).hexdigest()}" for r in ranges}
    todo = [r for r in ranges if not path_exists(spark, marker[r])]
    rows = table.distinct_rows()
    for job, at in enumerate(range(0, len(todo), ranges_per_job)):
        if job == stop_after_jobs:
            return None
        own, folder = todo[at : at + ranges_per_job], f"{target}/rows-{uuid.uuid4().hex[:12]}"
        rows_in_ranges(rows, own).write.parquet(folder)
        for r in own:
            write_marker(spark, marker[r], folder)
    folders: dict[str, list[Range]] = {}
    for r in ranges:
        folders.setdefault(read_marker(spark, marker[r]), []).append(r)
    found = rows_in_ranges(rows, []).limit(0)
    for folder, own in folders.items():
        # A folder may hold ranges that another job finished, if the first one stopped while recording.
        finished = F.concat_ws(" ", "range_start", "range_end").isin([" ".join(r) for r in own])
        found = found.unionByName(spark.read.schema(found.schema).parquet(folder).where(finished))
    return found
