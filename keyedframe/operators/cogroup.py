"""Co-scan: an N-way full-outer cogroup of keyed tables on a key prefix.

Every key value found in *any* input gives one output row.  Each input fills
one slot: a record (or null) when the key is that input's whole primary key,
otherwise the ordered list of its rows under the key (``[]`` when it has
none).  Each input keeps its own filter and projection, applied before the
cogroup.

All inputs are tagged, unioned and grouped **once** by the key, so N inputs
cost one shuffle rather than N-1 chained full joins; on inputs bucketed by the
key the union and aggregation need no shuffle at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedframe.operators.nesting import empty_if_null, sort_records
from keyedframe.table import KeyedTable


@dataclass(frozen=True)
class Slot:
    """One co-scan input: the table, its alignment key, the record fields."""

    name: str
    table: KeyedTable
    fields: Sequence[str]
    keys: Sequence[str] | None = None  # default: the first input's key length

    def is_row(self, keys: Sequence[str]) -> bool:
        return tuple(keys) == self.table.primary_key


def _resolve_keys(slots: Sequence[Slot]) -> list[tuple[str, ...]]:
    if len(slots) < 2:
        raise ValueError("a co-scan needs at least two inputs")
    names = [s.name for s in slots]
    if len(set(names)) != len(names):
        raise ValueError(f"slot names must differ: {names}")
    resolved = []
    for s in slots:
        keys = tuple(s.keys) if s.keys is not None else None
        resolved.append(keys)
    if any(k is None for k in resolved):
        lengths = {len(s.table.primary_key) for s in slots}
        given = [k for k in resolved if k is not None]
        if given:
            n = len(given[0])
        elif len(lengths) == 1:
            n = lengths.pop()
        else:
            raise ValueError("without keys all inputs need primary keys of the same length")
        resolved = [k if k is not None else s.table.primary_key[:n] for k, s in zip(resolved, slots)]
    lengths = {len(k) for k in resolved}
    if len(lengths) != 1:
        raise ValueError(f"co-scan keys have different lengths: {resolved}")
    for k, s in zip(resolved, slots):
        s.table.check_prefix(k, proper=False)
    types = [[dict(s.table.frame.dtypes)[c] for c in k] for k, s in zip(resolved, slots)]
    if any(t != types[0] for t in types):
        raise ValueError(f"co-scan key types differ across inputs: {types}")
    return resolved


def coscan(slots: Sequence[Slot], key_names: Sequence[str] | None = None) -> DataFrame:
    """Align the inputs on their keys; one row per key present anywhere."""
    keys = _resolve_keys(slots)
    out_keys = list(key_names) if key_names is not None else list(keys[0])
    if len(out_keys) != len(keys[0]):
        raise ValueError("key_names must name every key column")
    parts: list[DataFrame] = []
    aggs = []
    finish = []
    for i, (slot, k) in enumerate(zip(slots, keys)):
        tag = f"__slot{i}"
        frame = slot.table.frame
        fields = list(slot.fields)
        dtypes = dict(frame.dtypes)
        has_map = any(dtypes[f].startswith("map") for f in fields)
        if slot.is_row(k):
            record = F.struct(*[F.col(f) for f in fields])
            aggs.append(F.first(F.col(tag), ignorenulls=True).alias(slot.name))
            finish.append(F.col(slot.name))
        else:
            rest = [(c, a) for c, a in slot.table.clustering if c not in k]
            missing = [c for c, _ in rest if c not in fields]
            if missing:
                raise ValueError(f"list slot {slot.name!r} must carry its clustering columns {missing}")
            if has_map:
                frame = slot.table.distinct_rows().frame
            record = F.struct(*[F.col(f) for f in fields])
            aggs.append(_sorted_slot(tag, fields, rest, not has_map).alias(slot.name))
            element = frame.select(record.alias("r")).schema["r"].dataType.simpleString()
            finish.append(empty_if_null(F.col(slot.name), element).alias(slot.name))
        parts.append(frame.select(*[F.col(c).alias(o) for c, o in zip(k, out_keys)], record.alias(tag)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    grouped = union.groupBy(*out_keys).agg(*aggs)
    return grouped.select(*out_keys, *finish)


def _sorted_slot(tag: str, fields: Sequence[str], order, orderable: bool):
    collected = F.collect_set(F.col(tag)) if orderable else F.collect_list(F.col(tag))
    return sort_records(collected, list(fields), order, orderable)



def differences(one: KeyedTable, other: KeyedTable, columns: Sequence[str], names: tuple[str, str]) -> DataFrame:
    """Compare two tables key by key and column by column, in one shuffle.

    One row per key of either table: status (``same``, ``missing`` from the other
    table, ``extra`` there, or ``changed``), differing (the columns that differ if
    changed) and both records under ``names``, null where a table lacks the key.
    Two nulls are equal.
    """
    slots = [Slot(name, table, list(columns)) for name, table in zip(names, (one, other), strict=True)]
    both = coscan(slots)
    left, right = F.col(names[0]), F.col(names[1])
    unequal = F.array_compact(F.array(*[F.when(~left[c].eqNullSafe(right[c]), F.lit(c)) for c in columns]))
    status = (
        F.when(right.isNull(), "missing").when(left.isNull(), "extra").when(F.size(unequal) > 0, "changed").otherwise("same")
    )
    keys = [c for c in both.columns if c not in names]
    marked = both.select(*keys, status.alias("status"), unequal.alias("differing"), *names)
    return marked.withColumn("differing", F.when(F.col("status") == "changed", F.col("differing")))
