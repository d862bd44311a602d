"""Loading an export into a keyed table: key checks, repeats collapsed, laid out by key.

Exports of a keyed store can overlap, so the same row may appear more than
once; rows equal in the primary key must be equal in every column.  Loading
collapses such repeats, rejects rows with a null key column and fails when
one key carries two different rows.  The checks run inside the same job that
writes the table (as observed metrics), so the data is read once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keyedframe.operators.writes import change_set, from_positional, merge_cells, orderable
from keyedframe.table import KeyedTable


class KeyConflictError(ValueError):
    """Two rows share a primary key but differ in another column."""


def _canonical(frame: DataFrame, columns: list[str]) -> Column:
    dtypes = dict(frame.dtypes)
    return F.struct(*[orderable(F.col(c), dtypes[c]).alias(c) for c in columns])


def collapse_repeats(table: KeyedTable) -> tuple[DataFrame, Column]:
    """One row per key, its number of input rows, and whether those rows disagreed.

    Min and max of the canonical row per key are equal exactly when all rows
    of the key are equal (maps compare as key-sorted entries).
    """
    key = list(table.primary_key)
    values = [c for c in table.frame.columns if c not in key]
    canon = _canonical(table.frame, values)
    grouped = table.frame.groupBy(*key).agg(
        *[F.first(F.col(c)).alias(c) for c in values],
        F.count(F.lit(1)).alias("_rows"),
        F.min(canon).alias("_lo"),
        F.max(canon).alias("_hi"),
    )
    conflict = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    return grouped.select(*key, *values, "_rows", conflict.alias("_conflict")), F.col("_conflict")


def write_keyed(
    frame: DataFrame,
    primary_key: list[str],
    target: str,
    num_partitions: int | None = None,
    metrics: tuple[Observation, list[Column]] | None = None,
    internal: Sequence[str] = (),
    keep: str | None = None,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write rows laid out by primary key: range-partitioned, sorted within files.

    Range partitioning on the whole key keeps each partition's rows together
    and ordered while spreading a very wide partition over several files.
    ``metrics`` are observed on the rows as they are written; they sit above
    the range exchange, whose bound sampling would otherwise count rows twice.
    The ``internal`` columns serve the metrics alone and are not written; rows
    that don't meet the condition ``keep`` are observed but not written.
    ``combine`` may group the rows by the primary key once they are laid out, which
    takes no further shuffle; metrics and conditions are those of its result.
    """
    order = [F.col(c).asc() for c in primary_key]
    laid_out = frame.repartitionByRange(num_partitions, *order) if num_partitions else frame.repartitionByRange(*order)
    if combine is not None:
        laid_out = combine(laid_out)
    if metrics is not None:
        obs, exprs = metrics
        laid_out = laid_out.observe(obs, *exprs)
    if keep is not None:
        laid_out = laid_out.where(keep)
    laid_out.drop(*internal).sortWithinPartitions(*order).write.mode("errorifexists").parquet(target)


def save_rows(
    table: KeyedTable,
    rows: DataFrame,
    target: str,
    *,
    columns: Sequence[str] | None = None,
    written: Column | None = None,
    ttl: Column | int | None = None,
    as_of: Column | None = None,
) -> tuple[KeyedTable, int]:
    """Save ``rows`` into ``table``; the result is a new table at ``target``.

    ``columns`` names the values of ``rows`` by position; without it they go by
    their own names.  Columns that ``rows`` lacks keep their values, nulls clear
    them.  ``written`` is the write time (default: now) and ``ttl`` the seconds
    that the values live from then on; both may be columns of ``rows``, which are
    then not saved unless the table has them too.  Expiry is judged at ``as_of``
    (default: now).  A null in the key fails the job.  Returns the new table and
    the number of records saved, repeated ones included.
    """
    key = list(table.primary_key)
    named = rows if columns is None else from_positional(rows, columns)
    values = [c for c in named.columns if c in table.frame.columns and c not in key]
    missing = [c for c in key if c not in named.columns]
    if missing:
        raise ValueError(f"the rows lack the key columns {missing}")
    if written is None and ttl is None and len(values) + len(key) < len(named.columns):
        raise ValueError(f"the table has only the columns {table.frame.columns}")
    at = (F.current_timestamp() if written is None else written).cast("timestamp")
    lifetime = F.lit(ttl) if ttl is None or isinstance(ttl, int) else ttl
    null_key = F.greatest(*[F.col(c).isNull() for c in key], F.lit(False))
    stamped = named.select(
        *[F.col(c).cast(table.frame.schema[c].dataType).alias(c) for c in [*key, *values]],
        F.when(null_key, F.raise_error(F.lit("a saved row has a null in its key")).cast("long"))
        .otherwise(F.unix_micros(at))
        .alias("_at"),
        F.timestamp_micros(F.unix_micros(at) + lifetime.cast("long") * 1_000_000).alias("_until"),
    )
    changes = change_set(stamped, key, values, version=F.col("_at"), expires=F.col("_until"))
    others = [c for c in table.frame.columns if c not in key and c not in values]
    merged = merge_cells(
        table.frame,
        changes,
        base_only=others,
        as_of=F.current_timestamp() if as_of is None else as_of,
        count_column="_saved",
        keep_absent=True,
    )
    saved = Observation("saved")
    write_keyed(
        merged.select(*table.frame.columns, "_saved", "_present"),
        key,
        target,
        metrics=(saved, [F.sum("_saved").alias("records")]),
        internal=["_saved", "_present"],
        keep="_present",
    )
    stored = table.frame.sparkSession.read.schema(table.frame.schema).parquet(target)
    return KeyedTable(stored, table.partition_key, table.clustering, table.name, unique=True), int(saved.get["records"] or 0)


def load_keyed(table: KeyedTable, target: str, num_partitions: int | None = None) -> dict[str, int]:
    """Write ``table`` as a keyed table at ``target`` and return load counts.

    Rows with a null key column are rejected (not written).  A key with two
    different rows raises :class:`KeyConflictError` after the job.  The
    output is range-partitioned on the primary key and sorted within each
    file, so a partition's rows are contiguous and ordered by clustering, and
    a very wide partition spreads over several files.  All counts are
    observed in the writing job itself.
    """
    key = list(table.primary_key)
    null_key = F.lit(False)
    for c in key:
        null_key = null_key | F.col(c).isNull()
    order = [F.col(c).asc() for c in key]
    # Repeats are collapsed first: the aggregation's map-side step merges
    # copies before any shuffle, so a row copied very many times cannot
    # crowd one task.  A range exchange then lays the keys out.
    collapsed, conflict = collapse_repeats(table)
    obs = Observation("load")
    exprs = [
        F.sum("_rows").alias("rows_read"),
        F.sum(F.when(F.col("_null_key"), F.col("_rows"))).alias("null_key_rows"),
        F.count_if(~F.col("_null_key")).alias("rows_written"),
        F.count_if(conflict & ~F.col("_null_key")).alias("conflicting_keys"),
    ]
    flagged = collapsed.withColumn("_null_key", null_key)
    laid = flagged.repartitionByRange(num_partitions, *order) if num_partitions else flagged.repartitionByRange(*order)
    # Observed above the range exchange (its bound sampling re-reads the
    # input); null-key groups are counted, then rejected.
    laid = laid.observe(obs, *exprs).where(~F.col("_null_key"))
    laid.drop("_rows", "_conflict", "_null_key").sortWithinPartitions(*table.key_order()).write.mode(
        "errorifexists"
    ).parquet(target)
    stats = {k: int(v or 0) for k, v in obs.get.items()}
    if stats.get("conflicting_keys", 0):
        raise KeyConflictError(
            f"{stats['conflicting_keys']} keys of {key} carry different rows; the load at {target} is invalid"
        )
    return stats


def store_in_buckets(table: KeyedTable, name: str, path: str, buckets: int = 32) -> KeyedTable:
    """Store the distinct rows in buckets by partition key, as the session's table ``name`` with its files at ``path``.

    Tables with the same partition key and number of buckets lie side by side:
    grouping, spans, co-scans and joins by that key read them without a shuffle (joins
    by more columns too if ``spark.sql.requireAllClusterKeysForCoPartition`` is off).  A bucket is
    one file, sorted by key, and is read by one task, so choose enough buckets for the
    data, and leave tables with a very wide partition in key ranges instead
    (:func:`load_keyed`).
    """
    rows = table.distinct_rows().frame.repartition(buckets, *table.partition_key)
    writer = rows.write.format("parquet").bucketBy(buckets, *table.partition_key).sortBy(*table.primary_key)
    writer.option("path", path).saveAsTable(name)
    stored = table.frame.sparkSession.table(name)
    return KeyedTable(stored, table.partition_key, table.clustering, table.name, unique=True)
