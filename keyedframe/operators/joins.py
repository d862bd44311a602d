"""Lookup joins against a keyed table.

Each left row is looked up by a prefix of the right table's primary key:

* on the **whole primary key** the match is one row, nested as a record
  (``null`` on a miss for a left join);
* on a **shorter prefix** that covers the partition key the match is the
  ordered list of rows under that prefix (``[]`` on a miss for a left join).

Left rows never multiply: matches are nested, and duplicate left rows each
get their own output.  Null probe keys match nothing.  The right side is
nested (and de-duplicated) *before* the join, so the join itself is a plain
equi-join on unique right keys: Catalyst chooses broadcast, shuffled hash or
sort-merge by the measured size of each side, and adaptive execution splits
skewed probe keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedframe.operators.nesting import empty_if_null, ordered_list
from keyedframe.table import KeyedTable

_HOW = {"inner": "inner", "left": "left"}


def _probe_columns(left: DataFrame, on: Sequence[str | Column], names: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Add the probe key columns under internal names; expressions allowed."""
    tmp = [f"__probe_{i}" for i in range(len(names))]
    out = left
    for t, expr in zip(tmp, on):
        out = out.withColumn(t, F.col(expr) if isinstance(expr, str) else expr)
    return out, tmp


def splittable(right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The right side of a join on ``keys`` in a form that lets Spark split hot keys.

    Adaptive execution splits a hot key only if both sides are shuffled for the
    join itself.  An aggregate by the join key is not, as it is partitioned that
    way already; a text key that is computed anew has no known partitioning.
    """
    text = next((k for k, dtype in right.dtypes if k in keys and dtype == "string"), None)
    return right if text is None else right.withColumn(text, F.concat(F.col(text), F.lit("")))


def _join(left: DataFrame, right: DataFrame, probe: list[str], keys: Sequence[str], how: str) -> DataFrame:
    if how not in _HOW:
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    right = splittable(right, keys)
    renamed = [F.col(k).alias(p) for k, p in zip(keys, probe)]
    right = right.select(*renamed, *[c for c in right.columns if c not in keys])
    # An equi-join on the probe columns: a null probe key matches nothing.
    return left.join(right, on=probe, how=_HOW[how]).drop(*probe)


def lookup_row(
    left: DataFrame,
    right: KeyedTable,
    on: Sequence[str | Column],
    fields: Sequence[str],
    *,
    how: str = "inner",
    name: str = "row",
) -> DataFrame:
    """Attach the right row whose whole primary key equals ``on``.

    ``on`` lists one probe expression (column name or ``Column``) per primary
    key column.  The match is ``struct(fields)``; a miss drops the left row
    (``how='inner'``) or gives a null record (``how='left'``), while a matched
    row whose fields are all null is a non-null record.
    """
    keys = list(right.primary_key)
    if len(on) != len(keys):
        raise ValueError(f"a row lookup needs the whole primary key {keys}, got {len(on)} probe columns")
    rows = right.frame.select(*keys, *fields)
    if not right.unique:
        rows = rows.dropDuplicates(keys)
    nested = rows.select(*keys, F.struct(*[F.col(f) for f in fields]).alias(name))
    probed, probe = _probe_columns(left, on, keys)
    return _join(probed, nested, probe, keys, how)


def lookup_rows(
    left: DataFrame,
    right: KeyedTable,
    on: Sequence[str | Column],
    fields: Sequence[str],
    *,
    how: str = "inner",
    name: str = "rows",
    limit: int | None = None,
) -> DataFrame:
    """Attach the ordered list of right rows under a primary-key prefix.

    ``on`` has one probe expression per prefix column; the prefix must cover
    the partition key and be shorter than the primary key.  Records are
    ``struct(fields)`` in clustering order.  ``limit`` keeps the first *n*
    rows of each list; it is planned as a per-task top-*n* before the shuffle,
    so a wide partition sends at most *n* rows per task.
    """
    keys = list(right.check_prefix([right.primary_key[i] for i in range(len(on))], proper=True))
    rest = [(c, a) for c, a in right.clustering if c not in keys]
    distinct = right.distinct_rows().frame if _has_map(right.frame, fields) else right.frame
    frame = distinct.select(*dict.fromkeys([*keys, *[c for c, _ in rest], *fields]))
    if limit is not None:
        if limit < 0:
            raise ValueError("limit must not be negative")
        # Copies are collapsed first (combined map-side before the shuffle),
        # so the per-task limit of row_number ships at most ``limit`` rows
        # per key however many copies a row has.
        if not right.unique:
            frame = KeyedTable(frame, right.partition_key, right.clustering).distinct_rows().frame
        order = [F.col(c).asc() if a else F.col(c).desc() for c, a in rest]
        w = Window.partitionBy(*keys).orderBy(*order)
        frame = frame.withColumn("__n", F.row_number().over(w)).where(F.col("__n") <= limit)
    orderable = not _has_map(frame, fields)
    nested = frame.groupBy(*keys).agg(ordered_list(fields, rest, orderable=orderable).alias(name))
    probed, probe = _probe_columns(left, on, keys)
    joined = _join(probed, nested, probe, keys, how)
    if how == "left":
        element = nested.schema[name].dataType.elementType.simpleString()
        joined = joined.withColumn(name, empty_if_null(F.col(name), element))
    return joined


def _has_map(frame: DataFrame, fields: Sequence[str]) -> bool:
    types = dict(frame.dtypes)
    return any(types[f].startswith("map") for f in fields)
