"""Mutations of keyed tables as pure transformations ``(table, changes) -> table``.

A wide-column store resolves concurrent writes cell by cell: every cell keeps
the value with the highest write time, a delete hides everything written at
or before it, and a value written with a time to live disappears when it
expires, without bringing back the value it replaced.  This module computes
that result for a whole batch of changes with **one aggregation per primary
key**:

* base rows and change records are unioned into one frame (base rows are
  older than every change);
* per key and per column the winner is ``max_by(cell, (version, is_null,
  value))``: the highest version wins, on a tie a null (a clearing write)
  wins, then the greater value, then the later expiry; lists compare
  element-wise and maps as their key-sorted entry lists;
* deletes contribute the key's latest delete version, applied after the
  winners are known, and expiry is applied to the winners last.

Every aggregate is a maximum, so the merge is idempotent, commutative and
associative: repeated rows, re-delivered records, any arrival order and any
split into batches give the same table.  Map-side partial aggregation
collapses repeats before the shuffle, and the shuffle key is the whole
primary key, which spreads a wide partition over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from keyedframe.operators.joins import splittable

# Base rows are older than any change; "no delete" is older still.
BASE_VERSION = -(2**63) + 1
NO_DELETE = -(2**63)


def orderable(column: Column, dtype: str) -> Column:
    """A comparable stand-in for a value: maps become key-sorted entry lists."""
    if dtype.startswith("map"):
        # sort_array compares entries natively; keys are distinct, so this is key order.
        return F.sort_array(F.map_entries(column))
    return column


def cell_order(version: Column, value: Column, dtype: str, expires: Column | None = None) -> Column:
    """Ordering key of a cell write: version, then a null, then the value, then the expiry.

    Of equal values written at the same time, the one that lives longest wins.
    """
    parts = [version.alias("v"), value.isNull().alias("n"), orderable(value, dtype).alias("x")]
    if expires is not None:
        parts += [expires.isNull().alias("forever"), expires.alias("exp")]
    return F.struct(*parts)


@dataclass(frozen=True)
class ChangeSet:
    """Change records normalised for merging.

    ``frame`` holds the key columns, the value columns, and:

    * ``_version`` (long): write time; higher wins;
    * ``_delete`` (boolean): the record deletes the whole row;
    * ``_expires`` (timestamp or null): when the written cells expire;
    * ``_set_<col>`` (boolean) per value column: the record supplies it;
    * ``_expires_<col>`` (timestamp or null), if columns expire on their own.
    """

    frame: DataFrame
    key: tuple[str, ...]
    columns: tuple[str, ...]

    def expiry_of(self, column: str) -> Column:
        """When the written cell of a column expires."""
        own = f"_expires_{column}"
        return F.col(own if own in self.frame.columns else "_expires")


def change_set(
    changes: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    *,
    version: Column,
    supplied: Mapping[str, Column] | None = None,
    delete: Column | None = None,
    expires: Column | Mapping[str, Column] | None = None,
    carry: Sequence[str] = (),
) -> ChangeSet:
    """Normalise a change frame.  ``supplied`` defaults to every column.

    ``expires`` is the expiry of a whole record, or of each column by name.
    ``carry`` names extra columns kept alongside (e.g. a record id).
    """
    supplied = supplied or {}
    cols = [F.col(k) for k in key] + [F.col(c) for c in carry]
    cols += [F.col(c) for c in columns]
    cols.append(version.cast("long").alias("_version"))
    cols.append((delete if delete is not None else F.lit(False)).alias("_delete"))
    of_column = expires if isinstance(expires, Mapping) else {}
    of_record = F.lit(None).cast("timestamp") if expires is None or of_column else expires
    cols.append(of_record.alias("_expires"))
    cols += [until.cast("timestamp").alias(f"_expires_{c}") for c, until in of_column.items()]
    for c in columns:
        cols.append(F.coalesce(supplied.get(c, F.lit(True)), F.lit(False)).alias(f"_set_{c}"))
    return ChangeSet(changes.select(*cols), tuple(key), tuple(columns))


def _base_as_changes(base: DataFrame, key: Sequence[str], columns: Sequence[str], base_only: Sequence[str]) -> DataFrame:
    cols = [F.col(k) for k in key] + [F.col(c) for c in columns] + [F.col(c) for c in base_only]
    cols += [
        F.lit(BASE_VERSION).alias("_version"),
        F.lit(False).alias("_delete"),
        F.lit(None).cast("timestamp").alias("_expires"),
        F.lit(True).alias("_base"),
    ]
    cols += [F.lit(True).alias(f"_set_{c}") for c in columns]
    return base.select(*cols)


def _live(expires: Column, as_of: Column | None) -> Column:
    if as_of is None:
        return F.lit(True)
    return expires.isNull() | (as_of < expires)


def merge_cells(
    base: DataFrame | None,
    changes: ChangeSet,
    *,
    base_only: Sequence[str] = (),
    as_of: Column | None = None,
    presence: str = "any",
    with_versions: bool = False,
    changed_flag: str | None = None,
    count_column: str | None = None,
    with_previous: bool = False,
    keep_absent: bool = False,
) -> DataFrame:
    """Apply ``changes`` to ``base`` cell by cell and return the live table.

    ``base_only``: base columns that changes never write; they survive unless
    the row is deleted.  ``as_of``: the instant at which expiry is judged
    (``None``: nothing expires).  ``presence``:

    * ``"any"``: a key is present if its base row, or any upsert newer than
      its latest delete, is unexpired at ``as_of``;
    * ``"latest"``: a key is present if it has a base row or its latest
      change is unexpired.

    ``with_versions`` adds ``<col>__version`` and ``<col>__expires`` for the
    winning cell of each value column (null when the base value stands or the
    cell was deleted).  ``changed_flag`` names an extra boolean column telling
    whether the key received any change, ``count_column`` one with the number
    of its change records.  ``with_previous`` keeps absent keys
    and adds ``_present`` (the key is in the result) and ``_previous`` (the
    base row before the changes, null for new keys), so a diff of the two
    tables needs no second pass.  ``keep_absent`` keeps absent keys and adds
    ``_present`` alone.
    """
    if presence not in ("any", "latest"):
        raise ValueError("presence must be 'any' or 'latest'")
    key, columns = list(changes.key), list(changes.columns)
    frame = changes.frame.withColumn("_base", F.lit(False))
    for c in base_only:
        frame = frame.withColumn(c, F.lit(None).cast(base.schema[c].dataType) if base is not None else F.lit(None))
    if base is not None:
        frame = _base_as_changes(base, key, columns, base_only).unionByName(frame)
    dtypes = dict(frame.dtypes)
    upsert = ~F.col("_delete")
    unexpired = _live(F.col("_expires"), as_of)

    aggs = [
        F.max(F.when(F.col("_delete"), F.col("_version"))).alias("_deleted_at"),
        F.max(F.col("_base").cast("int")).alias("_has_base"),
        F.min(F.col("_base").cast("int")).alias("_only_base"),
    ]
    for c in columns:
        cell = F.struct(F.col(c).alias("value"), F.col("_version").alias("v"), F.col("_expires").alias("exp"))
        # A key has one base version, so base rows need no value ordering.
        value = F.when(~F.col("_base"), F.col(c))
        order = F.when(upsert & F.col(f"_set_{c}"), cell_order(F.col("_version"), value, dtypes[c], F.col("_expires")))
        aggs.append(F.max_by(cell, order).alias(f"_win_{c}"))
    for c in base_only:
        aggs.append(F.max_by(F.col(c), F.when(F.col("_base"), F.lit(1))).alias(f"_base_{c}"))
    if with_previous:
        previous = F.struct(*[F.col(c) for c in columns + list(base_only)])
        aggs.append(F.max_by(previous, F.when(F.col("_base"), F.lit(1))).alias("_previous"))
    if count_column:
        aggs.append(F.count_if(~F.col("_base")).alias("_changes"))
    if presence == "any":
        aggs.append(F.max(F.when(upsert & unexpired, F.col("_version"))).alias("_live_version"))
    else:
        latest = F.struct(F.col("_base").alias("b"), unexpired.alias("live"))
        aggs.append(F.max_by(latest, F.when(upsert & ~F.col("_base"), F.col("_version"))).alias("_latest"))
    # Cell winners carry lists and maps, so the aggregation is sort-based.
    # Its map-side partial step collapses repeated writes and copies of one
    # key before the shuffle, so a key written very often never lands whole
    # in one task.
    grouped = frame.groupBy(*key).agg(*aggs)

    deleted_at = F.coalesce(F.col("_deleted_at"), F.lit(NO_DELETE))
    out = [F.col(k) for k in key]
    for c in columns:
        win = F.col(f"_win_{c}")
        survives = win.isNotNull() & (win["v"] > deleted_at)
        live = survives & _live(win["exp"], as_of)
        out.append(F.when(live, win["value"]).alias(c))
        if with_versions:
            changed = survives & (win["v"] != F.lit(BASE_VERSION))
            out.append(F.when(changed, win["v"]).alias(f"{c}__version"))
            out.append(F.when(changed, win["exp"]).alias(f"{c}__expires"))
    for c in base_only:
        out.append(F.when(F.col("_deleted_at").isNull(), F.col(f"_base_{c}")).alias(c))
    if changed_flag:
        out.append((F.col("_only_base") == 0).alias(changed_flag))
    if count_column:
        out.append(F.col("_changes").alias(count_column))
    if presence == "any":
        present = F.col("_live_version") > deleted_at
    else:
        present = (F.col("_has_base") == 1) | F.coalesce(F.col("_latest")["live"], F.lit(False))
    if with_previous or keep_absent:
        previous = ["_previous"] if with_previous else []
        return grouped.select(*out, F.coalesce(present, F.lit(False)).alias("_present"), *previous)
    return grouped.where(present).select(*out)


def superseded(changes: ChangeSet) -> DataFrame:
    """Upsert records none of whose supplied cells is the winning write.

    A record ties with the winner when its ordering key equals the winner's;
    a tie is not a loss.  The winning ordering per key and column is a
    maximum (combined map-side, so a key written very often is reduced
    before the shuffle); each record is then compared with it through an
    equi-join on the key, where adaptive execution splits a hot key.
    """
    key, columns = list(changes.key), list(changes.columns)
    frame = changes.frame.where(~F.col("_delete"))
    dtypes = dict(frame.dtypes)

    def mine(c: str) -> Column:
        return F.when(F.col(f"_set_{c}"), cell_order(F.col("_version"), F.col(c), dtypes[c]))

    best = frame.groupBy(*key).agg(*[F.max(mine(c)).alias(f"_best_{c}") for c in columns])
    judged = frame.join(splittable(best, key), on=key, how="inner")
    lost = F.lit(True)
    for c in columns:
        lost = lost & (~F.col(f"_set_{c}") | (mine(c) < F.col(f"_best_{c}")))
    return judged.withColumn("_superseded", lost).drop(*[f"_best_{c}" for c in columns])


def upsert_by_order(
    base: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    order: Column,
    *,
    supplied: Mapping[str, Column] | None = None,
    base_only: Sequence[str] = (),
    changed_flag: str | None = None,
    count_column: str | None = None,
) -> DataFrame:
    """Upsert without write times: per cell the change last in ``order`` wins.

    Any change beats the base.  Columns a change does not supply keep their
    value; a supplied null clears the cell.
    """
    cs = change_set(changes, key, columns, version=order, supplied=supplied)
    return merge_cells(base, cs, base_only=base_only, changed_flag=changed_flag, count_column=count_column)


def from_positional(frame: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Name positional record fields: position *i* becomes ``columns[i]``.

    ``keep`` names trailing columns that are passed through unchanged.
    """
    positional = [c for c in frame.columns if c not in keep]
    if len(positional) != len(columns):
        raise ValueError(f"{len(positional)} positional values for {len(columns)} columns {list(columns)}")
    return frame.select(*[F.col(p).alias(c) for p, c in zip(positional, columns)], *keep)


def insert_if_absent(base_keys: DataFrame, candidates: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """Conditional insert: per new key the first candidate in ``order`` is applied.

    Candidates whose key exists in the base are refused (an anti-join on the
    key); among the rest the lowest ``order`` wins per key.
    """
    fresh = candidates.join(base_keys.select(*key).distinct(), on=list(key), how="left_anti")
    value_cols = [c for c in fresh.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in value_cols])
    first = fresh.groupBy(*key).agg(F.min_by(packed, order).alias("_first"))
    return first.select(*key, *[F.col("_first")[c].alias(c) for c in value_cols])


def update_if(
    base: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    order: Column,
    condition: Callable[[Callable[[str], Column], Callable[[str], Column]], Column],
) -> tuple[DataFrame, DataFrame]:
    """Conditional updates of existing rows, judged against the stored snapshot.

    ``condition(old, new)`` receives accessors for the stored row and the
    change (``old("comments")``, ``new("comments")``) and returns a boolean
    column.  Every change is judged against the row as stored before this
    batch; among the changes that pass, the last in ``order`` per key sets
    ``columns``.  Changes to absent keys never apply.  Returns the new table
    and the applied changes.
    """
    key = list(key)
    stored = base.select(*key, *[F.col(c).alias(f"_old_{c}") for c in base.columns if c not in key])
    judged = changes.join(stored, on=key, how="inner")
    passed = judged.where(condition(lambda c: F.col(f"_old_{c}"), lambda c: F.col(c)))
    packed = F.struct(*[F.col(c) for c in columns])
    winners = passed.groupBy(*key).agg(F.max_by(packed, order).alias("_new"), F.max(order).alias("_order"))
    updated = base.join(winners, on=key, how="left")
    out = [
        (F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(c)) if c in columns else F.col(c)).alias(c)
        for c in base.columns
    ]
    applied = winners.select(*key, "_order", *[F.col("_new")[c].alias(c) for c in columns])
    return updated.select(*out), applied


def delete_rows(table: DataFrame, row_keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Remove the rows whose whole primary key is listed (a left anti-join).

    The listed keys are made distinct first (combined map-side), so a key
    named by very many deletes is one row on the join's build side.
    """
    keys = row_keys.select(*key).where(_not_null(key)).distinct()
    return table.join(keys, on=list(key), how="left_anti")


def delete_cells(table: DataFrame, row_keys: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Clear the named columns of the rows whose whole primary key is listed.

    The rows stay, as do their other columns.  Keys that the table lacks, and
    keys with a null, change nothing.
    """
    unknown = [c for c in columns if c in key or c not in table.columns]
    if unknown:
        raise ValueError(f"{unknown} are not value columns of the table")
    listed = row_keys.select(*key).where(_not_null(key)).distinct().withColumn("_cleared", F.lit(True))
    joined = table.join(splittable(listed, key), on=list(key), how="left")
    return joined.select(
        *[F.when(F.col("_cleared").isNull(), F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns]
    )


def delete_named_cells(
    table: DataFrame, deletes: DataFrame, key: Sequence[str], columns: Sequence[str], named: str = "cols"
) -> DataFrame:
    """Clear, in the row of each delete, the columns that its list ``named`` names.

    The rows stay.  Deletes of one key are combined before they meet the table, so
    their order and repeats do not matter.
    """
    flags = [F.max(F.array_contains(named, c)).alias(f"_clear_{c}") for c in columns]
    cleared = splittable(deletes.where(_not_null(key)).groupBy(*key).agg(*flags), key)
    joined = table.join(cleared, on=list(key), how="left")
    return joined.select(
        *[F.when(~F.coalesce(f"_clear_{c}", F.lit(False)), F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns]
    )


def keep_partitions(table: DataFrame, allowed: DataFrame, partition_key: Sequence[str]) -> DataFrame:
    """Keep only partitions whose key is listed (a left semi-join on distinct keys)."""
    listed = splittable(allowed.select(*partition_key).distinct(), partition_key)
    return table.join(listed, on=list(partition_key), how="left_semi")


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def apply_updates(
    base: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    order: Column,
    *,
    add: Sequence[str] = (),
    append: Sequence[str] = (),
    put: Sequence[str] = (),
    union: Sequence[str] = (),
) -> DataFrame:
    """Keyed updates that combine with the stored value instead of replacing it.

    * ``add``: counters; the result is the base plus the sum of non-null
      increments (a null base counts as 0 once something is added);
    * ``append``: lists; increments are appended in ``order``, repeats kept;
    * ``put``: maps; entries are put in ``order``, replacing equal keys;
    * ``union``: sets, held as arrays; elements are added and sorted.

    Empty collection results are null, as the store keeps no empty
    collections.  One row per key in the base or the updates.  The base may
    repeat a row (copies are read once); each update row counts, so repeated
    deliveries of one update must be removed beforehand.
    """
    key = list(key)
    cols = list(add) + list(append) + list(put) + list(union)
    b = base.select(*key, *cols, F.lit(True).alias("_base"), F.lit(None).cast("long").alias("_ord"))
    u = updates.select(*key, *cols, F.lit(False).alias("_base"), order.cast("long").alias("_ord"))
    frame = b.unionByName(u)
    is_base = F.when(F.col("_base"), F.lit(1))
    aggs = []
    out = [F.col(k) for k in key]
    for c in add:
        aggs.append(F.max_by(F.col(c), is_base).alias(f"_b_{c}"))
        aggs.append(F.sum(F.when(~F.col("_base"), F.col(c).cast("long"))).alias(f"_d_{c}"))
        total = F.when(
            F.col(f"_d_{c}").isNull(), F.col(f"_b_{c}").cast("long")
        ).otherwise(F.coalesce(F.col(f"_b_{c}").cast("long"), F.lit(0)) + F.col(f"_d_{c}"))
        out.append(total.alias(c))
    for c in append:
        aggs.append(F.max_by(F.col(c), is_base).alias(f"_b_{c}"))
        parts = F.collect_list(
            F.when(~F.col("_base") & F.col(c).isNotNull(), F.struct(F.col("_ord").alias("o"), F.col(c).alias("v")))
        )
        aggs.append(F.sort_array(parts).alias(f"_l_{c}"))
        added = F.flatten(F.transform(F.col(f"_l_{c}"), lambda x: x["v"]))
        joined = F.concat(F.coalesce(F.col(f"_b_{c}"), F.array().cast(frame.schema[c].dataType)), added)
        # Keys without updates keep the stored list; the list functions run
        # only where something was appended.
        result = F.when(F.size(F.col(f"_l_{c}")) == 0, F.col(f"_b_{c}")).otherwise(joined)
        out.append(F.when(F.size(result) > 0, result).alias(c))
    for c in put:
        aggs.append(F.max_by(F.col(c), is_base).alias(f"_b_{c}"))
        parts = F.collect_list(
            F.when(
                ~F.col("_base") & F.col(c).isNotNull(),
                F.struct(F.col("_ord").alias("o"), F.map_entries(F.col(c)).alias("e")),
            )
        )
        aggs.append(F.sort_array(parts).alias(f"_m_{c}"))
        stored = F.coalesce(F.map_entries(F.col(f"_b_{c}")), F.array().cast(f"array<struct<key:{frame.schema[c].dataType.keyType.simpleString()},value:{frame.schema[c].dataType.valueType.simpleString()}>>"))
        # One update after the other: its entries replace those with the same key.
        merged = F.aggregate(
            F.col(f"_m_{c}"),
            stored,
            lambda held, x: F.concat(F.filter(held, lambda old: ~F.exists(x["e"], lambda new: new["key"] == old["key"])), x["e"]),
            F.map_from_entries,
        )
        result = F.when(F.size(F.col(f"_m_{c}")) == 0, F.col(f"_b_{c}")).otherwise(merged)
        out.append(F.when(F.size(result) > 0, result).alias(c))
    for c in union:
        aggs.append(F.max_by(F.col(c), is_base).alias(f"_b_{c}"))
        aggs.append(F.collect_set(F.when(~F.col("_base"), F.col(c))).alias(f"_u_{c}"))
        held = F.coalesce(F.col(f"_b_{c}"), F.array().cast(frame.schema[c].dataType))
        result = F.sort_array(F.array_compact(F.array_union(held, F.flatten(f"_u_{c}"))))
        out.append(F.when(F.size(result) > 0, result).alias(c))
    return frame.groupBy(*key).agg(*aggs).select(*out)


def counted(frame: DataFrame, name: str = "records") -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by whatever action runs the frame.

    The count is collected from the tasks that do the work (e.g. the write),
    not by a second pass over the data.
    """
    obs = Observation(name)
    return frame.observe(obs, F.count(F.lit(1)).alias("rows")), obs
