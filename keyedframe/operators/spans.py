"""Spans: the ordered rows of each key prefix, as a list or through a function.

A span groups a keyed table by a proper prefix of its primary key that
covers the partition key; by default the primary key minus its last column.
Spans are formed globally by a shuffle on the prefix, so a span is never
split however the input is stored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame

from keyedframe.operators.nesting import ordered_list
from keyedframe.table import KeyedTable
from keyedframe.session import ensure_importable


def default_span_key(table: KeyedTable) -> tuple[str, ...]:
    """The primary key minus its last column; an error for one-column keys."""
    pk = table.primary_key
    if len(pk) < 2:
        raise ValueError(f"the primary key {list(pk)} has one column; there is no default span key")
    return table.check_prefix(pk[:-1], proper=True)


def span_by(
    table: KeyedTable,
    *prefix: str,
    fields: Sequence[str] | None = None,
    rows_name: str = "rows",
    distinct_rows: bool = True,
) -> DataFrame:
    """One row per distinct prefix value with its rows in clustering order.

    ``fields`` are the record fields (default: the remaining key columns
    followed by the other columns).  Rows repeated in the table appear once:
    the collection is a set of records, deduplicated map-side before the
    shuffle.  Records holding maps are deduplicated by primary key first.
    """
    key = table.check_prefix(prefix, proper=True) if prefix else default_span_key(table)
    rest_key = [c for c in table.primary_key if c not in key]
    if fields is None:
        fields = rest_key + [c for c in table.frame.columns if c not in table.primary_key]
    fields = list(fields)
    order = [(c, a) for c, a in table.clustering if c in rest_key]
    missing = [c for c, _ in order if c not in fields]
    if missing:
        raise ValueError(f"span records must carry the clustering columns {missing}")
    frame = table.frame
    dtypes = dict(frame.dtypes)
    orderable = not any(dtypes[f].startswith("map") for f in fields)
    if distinct_rows and not orderable:
        frame = table.distinct_rows().frame
    agg = ordered_list(fields, order, distinct=distinct_rows, orderable=orderable)
    return frame.groupBy(*key).agg(agg.alias(rows_name))


def span_apply(
    table: KeyedTable,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    *prefix: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``func`` over each span as a pandas frame sorted by clustering.

    The frame passed to ``func`` holds the span's distinct rows, sorted by
    the clustering columns, with the prefix columns as ordinary columns.
    This is the slow path (Arrow batches through Python) for summaries that
    built-in aggregates cannot express.
    """
    ensure_importable(table.frame.sparkSession)
    key = list(table.check_prefix(prefix, proper=True) if prefix else default_span_key(table))
    sort_cols = [c for c in table.clustering_columns if c not in key]
    ascending = [a for c, a in table.clustering if c not in key]
    frame = table.distinct_rows().frame
    if columns is not None:
        frame = frame.select(*dict.fromkeys([*key, *sort_cols, *columns]))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(sort_cols, ascending=ascending, kind="mergesort").reset_index(drop=True)
        return func(pdf)

    return frame.groupBy(*key).applyInPandas(run, schema)
