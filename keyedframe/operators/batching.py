"""Size-capped write batches, packed next-fit in order within each group.

Bulk sinks take writes in batches with a payload cap.  Within a group (a
partition key, or a destination shard) records are taken in order and
packed **next-fit**: a batch starts at a fixed overhead; a record joins the
open batch if the batch stays within the cap, otherwise it opens a new batch
(a record larger than the cap goes alone).  ``batch_no`` counts batches from
0 within the group.

Next-fit is sequential, and a group can be very large (a hot partition, or
one of a handful of shards), so it is not run one group per task.  Instead:

1. rows are range-partitioned on ``(group, order)``, which cuts a large
   group into ordered segments of similar size on different tasks;
2. each task computes a *transfer summary* of the groups at its edges: for any
   fill level of the batch left open by the previous segment, how many batches
   the segment opens and what fill it leaves open.  Packing restarts
   identically after the segment's first break, so the summary has one piece
   per possible first-break position (at most cap / smallest record + 2);
3. a small fold per cut group chains its segments' summaries in order to
   find the state in which each task begins;
4. each task packs its rows in order from that state.

The tasks read their rows as a stream and keep one state or summary, never the
rows themselves.  Summaries and states are bounded by the number of tasks times
the piece count, never by the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyedframe.session import ensure_importable, shared_dir

Piece = tuple[int, int, int, int, int]

# A fill level meaning "no open batch": the next record always starts one.
NO_BATCH = 1 << 62


def _pack(sizes: np.ndarray, cap: int, start: int, batch: int, fill: int) -> tuple[np.ndarray, int, int]:
    """Next-fit from state (batch, fill); returns batch numbers and the end state."""
    out = np.empty(len(sizes), dtype=np.int64)
    total = np.append(0, np.cumsum(sizes, dtype=np.int64))
    at = 0
    while at < len(sizes):  # once per batch: jump to the first record that no longer fits
        stop = int(np.searchsorted(total, total[at] + cap - fill, side="right")) - 1
        if stop <= at:  # the next record opens a batch, and is alone in it if it is too large
            batch, fill, stop = batch + 1, start, at + 1
            stop = max(stop, int(np.searchsorted(total, total[at] + cap - start, side="right")) - 1)
        out[at:stop] = batch
        fill += int(total[stop] - total[at])
        at = stop
    return out, batch, fill


def _summary(sizes: np.ndarray, cap: int, start: int) -> list[Piece]:
    """Transfer pieces ``(lo, hi, linear_add, new_batches, out_fill)`` of one segment.

    For an incoming fill ``lo < f <= hi``: when ``linear_add >= 0`` no record
    breaks and the segment leaves fill ``f + linear_add`` open, opening no
    batch; otherwise it opens ``new_batches`` batches and leaves ``out_fill``.
    """
    m = len(sizes)
    prefix = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    # nxt[i]: where the batch started at record i ends (next batch start).
    limit = prefix[:m] + (cap - start)
    q = np.searchsorted(prefix, limit, side="right")
    nxt = np.clip(q - 1, np.arange(m) + 1, m)
    ends: dict[int, tuple[int, int]] = {}

    def end_state(i: int) -> tuple[int, int]:
        """Batches opened from record i on, and the last one's fill; chains of batches soon meet."""
        path = []
        while i < m and i not in ends:
            path.append(i)
            i = int(nxt[i])
        count, fill = ends[i] if i < m else (0, start + int(prefix[m] - prefix[path[-1]]))
        for k, batch_start in enumerate(reversed(path), 1):
            ends[batch_start] = count + k, fill
        return ends[path[0]] if path else (count, fill)

    pieces = []
    # No break inside the segment: f + total <= cap.
    pieces.append((-(1 << 62), cap - int(prefix[m]), int(prefix[m]), 0, 0))
    for i in range(m):
        lo = cap - int(prefix[i + 1])
        hi = cap - int(prefix[i]) if i > 0 else NO_BATCH
        if hi <= lo:
            continue
        pieces.append((lo, hi, -1, *end_state(i)))
        if cap - int(prefix[i]) < start and i > 0:
            break
    return pieces


def _chained(first: list[Piece], second: list[Piece]) -> list[Piece]:
    """The summary of two segments in a row.

    Neighbouring pieces that end alike become one; after many records nearly all do.
    """
    pieces = []
    for lo, hi, add, new, fill in first:
        if add < 0:
            add2, new2, fill2 = next(p[2:] for p in second if p[0] < fill <= p[1])
            pieces.append((lo, hi, -1, new + new2, fill + add2 if add2 >= 0 else fill2))
            continue
        for lo2, hi2, add2, new2, fill2 in second:
            low, high = max(lo, lo2 - add), min(hi, hi2 - add)
            if low < high:
                pieces.append((low, high, add + add2 if add2 >= 0 else -1, new2, fill2))
    merged: list[Piece] = []
    for piece in sorted(pieces):
        if merged and piece[2] < 0 and merged[-1][1:] == (piece[0], *piece[2:]):
            merged[-1] = (merged[-1][0], *piece[1:])
        else:
            merged.append(piece)
    return merged


def _group_runs(keys: pd.Series) -> list[tuple[int, int]]:
    """Where each group of ordered rows begins and ends; nulls are one group."""
    codes = pd.factorize(keys)[0]
    borders = np.flatnonzero(np.diff(codes)) + 1
    return list(zip([0, *borders.tolist()], [*borders.tolist(), len(keys)], strict=True))


def _same(a: object, b: object) -> bool:
    return a == b or bool(pd.isna(a) and pd.isna(b))


def next_fit_batches(
    frame: DataFrame,
    group: str,
    order: str,
    size: str,
    cap: int,
    start: int = 20,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``batch_no`` to each row: next-fit batches by ``size`` within ``group``.

    Rows are packed in ``order``; those with a null group are a group too.  Rows
    repeating a ``(group, order)`` pair are copies of one record (re-delivered
    writes) and are packed once, so the output has one row per pair.
    """
    spark = frame.sparkSession
    ensure_importable(spark)
    shared_dir(spark)
    n_parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = [F.col(group).asc(), F.col(order).asc()]
    # Copies of a record are collapsed before the range exchange (combined
    # map-side), so a record delivered very many times cannot crowd a task.
    distinct = frame.dropDuplicates([group, order])
    cut = distinct.repartitionByRange(n_parts, *in_order).sortWithinPartitions(*in_order)
    # Range borders come from a sample; the checkpoint fixes them for both passes.
    ranged = cut.withColumn("_pid", F.spark_partition_id()).checkpoint()
    group_field = T.StructField(group, ranged.schema[group].dataType)

    # 2. Transfer summaries of the groups at each task's edges.
    longs = [T.StructField(c, T.LongType()) for c in ("lo", "hi", "add", "new", "fill")]
    leading = T.StructField("leading", T.BooleanType())
    summary_schema = T.StructType([T.StructField("_pid", T.IntegerType()), group_field, leading, *longs])

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edges: list[tuple[object, list[Piece]]] = []  # the first group and the latest one
        task = None
        for rows in batches:
            if rows.empty:
                continue
            task, sizes, runs = int(rows["_pid"].iat[0]), rows[size].to_numpy(dtype=np.int64), _group_runs(rows[group])
            for a, b in sorted({runs[0], runs[-1]}):
                key, pieces = rows[group].iat[a], _summary(sizes[a:b], cap, start)
                if edges and _same(edges[-1][0], key):
                    edges[-1] = key, _chained(edges[-1][1], pieces)
                else:
                    edges = [*edges[:1], (key, pieces)]
        out = [(task, key, i == 0, *piece) for i, (key, pieces) in enumerate(edges) for piece in pieces]
        yield pd.DataFrame(out, columns=summary_schema.names)

    summaries = ranged.select("_pid", group, size).mapInPandas(summarise, summary_schema)

    # 3. Chain the segments of each cut group in task order.
    def chain(pdf: pd.DataFrame) -> pd.DataFrame:
        batch, fill = -1, NO_BATCH
        out = []
        for pid, pieces in pdf.groupby("_pid", sort=True):
            if pieces["leading"].iat[0]:
                out.append((pid, batch, fill))
            piece = pieces[(pieces["lo"] < fill) & (fill <= pieces["hi"])].iloc[0]
            if piece["add"] >= 0:
                fill += int(piece["add"])
            else:
                batch, fill = batch + int(piece["new"]), int(piece["fill"])
        return pd.DataFrame(out, columns=["_pid", "_batch", "_fill"])

    states = summaries.groupBy(group).applyInPandas(chain, "_pid int, _batch long, _fill long")

    # 4. Pack every task's rows from its incoming state; there is one state per task.
    begun = ranged.join(F.broadcast(states), "_pid").sortWithinPartitions(*in_order)
    out_schema = T.StructType([*distinct.schema.fields, T.StructField("batch_no", T.IntegerType())])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        latest: tuple | None = None
        batch, fill = -1, NO_BATCH
        for rows in batches:
            if rows.empty:
                continue
            sizes, numbers = rows[size].to_numpy(dtype=np.int64), np.empty(len(rows), dtype=np.int32)
            for a, b in _group_runs(rows[group]):
                key = rows[group].iat[a]
                if latest is None:
                    batch, fill = int(rows["_batch"].iat[0]), int(rows["_fill"].iat[0])
                elif not _same(latest[0], key):
                    batch, fill = -1, NO_BATCH
                numbers[a:b], batch, fill = _pack(sizes[a:b], cap, start, batch, fill)
                latest = (key,)
            yield rows.assign(batch_no=numbers)[out_schema.names]

    return begun.mapInPandas(assign, out_schema)


def unbatched(frame: DataFrame, group: str, order: str) -> DataFrame:
    """The unbatched mode: every record is its own batch, numbered in order.

    ``batch_no`` is the record's 0-based position within its group, from
    the skew-balanced ordered pass; repeated ``(group, order)`` pairs count
    once.
    """
    from keyedframe.operators.sequences import positions_in_order

    distinct = frame.dropDuplicates([group, order])
    ranked = positions_in_order(distinct, [group], [order])
    return ranked.withColumn("batch_no", (F.col("pos") - 1).cast("int")).drop("pos", "pos_desc")
