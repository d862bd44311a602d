"""``KeyedTable``: a DataFrame with a declared partition key and clustering.

A keyed table is the data model of a wide-column store: rows are identified
by a primary key made of a *partition key* (which decides where a partition
lives) followed by *clustering columns* (which order the rows inside a
partition).  Spark does not enforce keys, so ``KeyedTable`` carries them as
metadata next to an ordinary ``DataFrame`` and every operator in this package
uses them to decide how to group, order, join and deduplicate.

The wrapper is immutable and lazy: each method returns a new ``KeyedTable``
or ``DataFrame`` and nothing runs until an action.  Filters accumulate with
AND; a projection is kept aside and applied last, so ``where`` can always use
columns that are not selected.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedframe.functions.tokens import partition_token


def _norm_clustering(clustering: Iterable[str | tuple[str, bool]]) -> tuple[tuple[str, bool], ...]:
    out = []
    for c in clustering:
        if isinstance(c, str):
            out.append((c, True))
        else:
            name, ascending = c
            out.append((name, bool(ascending)))
    return tuple(out)


@dataclass(frozen=True)
class KeyedTable:
    """A DataFrame plus its primary-key roles.

    ``partition_key``: column names hashed to place a partition.
    ``clustering``: column names, or ``(name, ascending)`` pairs, ordering rows
    within a partition.
    ``unique``: the rows are known to hold one row per primary key, so
    deduplication by key is skipped.
    """

    frame: DataFrame
    partition_key: tuple[str, ...]
    clustering: tuple[tuple[str, bool], ...] = ()
    name: str | None = None
    projection: tuple[Any, ...] | None = field(default=None)
    unique: bool = False

    def __init__(
        self,
        frame: DataFrame,
        partition_key: Sequence[str] | str,
        clustering: Iterable[str | tuple[str, bool]] = (),
        name: str | None = None,
        projection: tuple[Any, ...] | None = None,
        unique: bool = False,
    ) -> None:
        pk = (partition_key,) if isinstance(partition_key, str) else tuple(partition_key)
        if not pk:
            raise ValueError("a keyed table needs a partition key")
        ck = _norm_clustering(clustering)
        names = [n for n in pk] + [c for c, _ in ck]
        if len(set(names)) != len(names):
            raise ValueError(f"primary key repeats a column: {names}")
        missing = [n for n in names if n not in frame.columns]
        if missing:
            raise ValueError(f"key columns {missing} are not in the table {frame.columns}")
        object.__setattr__(self, "frame", frame)
        object.__setattr__(self, "partition_key", pk)
        object.__setattr__(self, "clustering", ck)
        object.__setattr__(self, "name", name)
        object.__setattr__(self, "projection", projection)
        object.__setattr__(self, "unique", unique)

    # ----------------------------------------------------------------- keys
    @property
    def clustering_columns(self) -> tuple[str, ...]:
        return tuple(c for c, _ in self.clustering)

    @property
    def primary_key(self) -> tuple[str, ...]:
        return self.partition_key + self.clustering_columns

    def key_roles(self) -> dict[str, str]:
        """Column name -> ``partition_key`` / ``clustering`` / ``regular``."""
        roles = {}
        for c in self.frame.columns:
            if c in self.partition_key:
                roles[c] = "partition_key"
            elif c in self.clustering_columns:
                roles[c] = "clustering"
            else:
                roles[c] = "regular"
        return roles

    def clustering_order(self) -> list[Column]:
        """Sort expressions for rows within a partition."""
        return [F.col(c).asc() if asc else F.col(c).desc() for c, asc in self.clustering]

    def key_order(self) -> list[Column]:
        """Sort expressions for the whole primary key."""
        return [F.col(c).asc() for c in self.partition_key] + self.clustering_order()

    def check_prefix(self, columns: Sequence[str], *, proper: bool) -> tuple[str, ...]:
        """Validate a primary-key prefix that covers the partition key.

        ``proper=True`` also rejects the whole primary key.  Raises
        ``ValueError`` for non-key columns, wrong order or a partial partition
        key.
        """
        cols = tuple(columns)
        pk = self.primary_key
        if not cols:
            raise ValueError(f"empty key; the primary key is {list(pk)}")
        if cols != pk[: len(cols)]:
            raise ValueError(
                f"{list(cols)} is not a prefix of the primary key {list(pk)} "
                "(key columns, in key order)"
            )
        if len(cols) < len(self.partition_key):
            raise ValueError(f"{list(cols)} does not cover the partition key {list(self.partition_key)}")
        if proper and len(cols) == len(pk):
            raise ValueError(f"{list(cols)} is the whole primary key; spans need a proper prefix")
        return cols

    # ------------------------------------------------------------ building
    def _with(self, **changes: Any) -> KeyedTable:
        return replace(self, **changes)

    def where(self, condition: str | Column, *values: Any) -> KeyedTable:
        """Keep rows matching ``condition``; several calls combine with AND.

        ``condition`` is a ``Column`` or SQL text.  Text may hold positional
        ``?`` markers bound to ``values``; bound values are literals, so they
        reach the file scan as pushed filters.
        """
        if isinstance(condition, Column):
            if values:
                raise ValueError("bound values need a text condition")
            return self._with(frame=self.frame.where(condition))
        if values:
            spark = self.frame.sparkSession
            filtered = spark.sql(
                f"SELECT * FROM {{t}} WHERE {condition}", args=list(values), t=self.frame
            )
            return self._with(frame=filtered)
        return self._with(frame=self.frame.where(condition))

    def select(self, *columns: str | Column) -> KeyedTable:
        """Set the projection, applied after all filters.  A later call replaces it."""
        return self._with(projection=tuple(columns) if columns else None)

    def distinct_rows(self) -> KeyedTable:
        """One row per primary key.

        Exported tables can repeat a row (overlapping range exports); rows equal
        in the primary key are copies, so one is kept.  This is an aggregation
        on the primary key whose map-side partial step collapses copies before
        the shuffle (so even a row copied very many times is spread over the
        map tasks), and it works on tables with map columns, which
        ``distinct()`` cannot compare.
        """
        if self.unique:
            return self
        key = list(self.primary_key)
        return self._with(frame=self.frame.dropDuplicates(key), unique=True)

    def with_token(self, column: str = "token") -> KeyedTable:
        """Add the partition token as a column."""
        return self._with(frame=self.frame.withColumn(column, partition_token(*self.partition_key)))

    # -------------------------------------------------------------- output
    @property
    def df(self) -> DataFrame:
        """The rows, with filters and projection applied."""
        if self.projection is None:
            return self.frame
        return self.frame.select(*self.projection)

    def select_expr(self, *selectors: str) -> DataFrame:
        """Project through selector text such as ``"comments + likes AS engagement"``."""
        return self.frame.selectExpr(*selectors)

    def count(self) -> int:
        """Number of rows passing the filters (partial counts per task, then a sum)."""
        return self.frame.count()

    def as_tuples(self, *columns: str, name: str = "rec") -> DataFrame:
        """Each row as one positional record with fields ``_1.._n``."""
        cols = columns or tuple(self.df.columns)
        fields = [F.col(c).alias(f"_{i + 1}") for i, c in enumerate(cols)]
        return self.frame.select(F.struct(*fields).alias(name))

    def as_dicts(self, *columns: str, name: str = "rec") -> DataFrame:
        """Each row as one record addressed by column name (``Row.asDict()`` on collect)."""
        cols = columns or tuple(self.df.columns)
        return self.frame.select(F.struct(*[F.col(c) for c in cols]).alias(name))

    def as_dataframe(self, *columns: str):
        """A distributed pandas frame indexed by the selected primary-key columns.

        Key columns among ``columns`` become the index, in primary-key order,
        whatever the selection order; other columns follow in selection order.
        With no key column selected the frame keeps Spark's default index.
        """
        frame, index = self.frame_and_index(*columns)
        if index:
            return frame.pandas_api(index_col=list(index))
        return frame.pandas_api()

    def frame_and_index(self, *columns: str) -> tuple[DataFrame, tuple[str, ...]]:
        """The Spark frame behind :meth:`as_dataframe` and its index columns."""
        cols = columns or tuple(self.df.columns)
        index = tuple(c for c in self.primary_key if c in cols)
        rest = [c for c in cols if c not in index]
        return self.frame.select(*index, *rest), index

    def take_first(self, n: int) -> DataFrame:
        """The first ``n`` rows in primary-key order; ``n = 0`` gives no rows.

        Planned as a per-task top-n followed by a final merge
        (``TakeOrderedAndProject``), so no task sorts the whole table.
        """
        if n < 0:
            raise ValueError("n must not be negative")
        return self.frame.orderBy(*self.key_order()).limit(n).select(*self.df.columns)

    def clustered(self, num_partitions: int | None = None) -> DataFrame:
        """Rows laid out by partition key, sorted by clustering within each.

        Uses range partitioning on the whole primary key: a partition holding a
        large share of the table is spread over several tasks instead of
        landing in one, while each output file stays sorted by key.
        """
        order = [F.col(c).asc() for c in self.primary_key]
        frame = (
            self.frame.repartitionByRange(num_partitions, *order)
            if num_partitions
            else self.frame.repartitionByRange(*order)
        )
        return frame.sortWithinPartitions(*self.key_order())

    def positions(self, *prefix: str) -> DataFrame:
        """Each distinct row with ``pos`` and ``pos_desc`` within its span.

        Spans are by ``prefix`` (default: the primary key minus its last
        column) and follow the clustering directions.  Computed by the
        skew-balanced ordered pass, so a very wide partition is split across
        tasks.
        """
        from keyedframe.operators.sequences import positions_in_order

        pk = self.primary_key
        span = self.check_prefix(prefix or pk[:-1], proper=True)
        order = [(c, a) for c, a in self.clustering if c not in span]
        return positions_in_order(self.distinct_rows().frame, list(span), order)

    def save(self, rows: DataFrame, target: str, **options: Any) -> tuple[KeyedTable, int]:
        """Save ``rows`` into this table, as a new one at ``target``.

        Options are ``columns`` (names for positional rows), ``written`` (write
        time), ``ttl`` (seconds) and ``as_of``; see
        :func:`keyedframe.operators.loading.save_rows`.  Returns the new table
        and the number of records saved.
        """
        from keyedframe.operators.loading import save_rows

        return save_rows(self, rows, target, **options)

    def cache(self) -> KeyedTable:
        """Materialise the rows once; counts and first rows then read the copy."""
        return self._with(frame=self.frame.cache())

    def unpersist(self) -> KeyedTable:
        return self._with(frame=self.frame.unpersist())

    @property
    def is_cached(self) -> bool:
        return self.frame.storageLevel.useMemory or self.frame.storageLevel.useDisk
