"""Tables that know when each of their cells was written and when it expires.

A plain table holds values alone, so a save can't tell whether what it replaces is
newer.  Here every row is a *state*: for each column the winning write (value, write
time, expiry), the latest delete, and which upserts keep the row present.  States of
one key merge by maxima, so saves, deletes and whole change feeds may be applied in
any order, in any batches and more than once, and give the same table.

A row is present while an upsert newer than its last delete has not expired, or while
one of its cells is live and not null.  Of upserts with an expiry a state keeps those
that no newer one outlives, as an earlier one may outlast a later one.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from keyedframe.functions.timecols import MICROS_PER_SECOND
from keyedframe.operators.loading import write_keyed
from keyedframe.operators.writes import BASE_VERSION, NO_DELETE, ChangeSet, cell_order, change_set, from_positional
from keyedframe.table import KeyedTable

EXPIRING = "array<struct<v: bigint, exp: timestamp>>"
#: Into how many groups the expiring upserts of one key are dealt before they meet.
DEALT = 64
#: A key with more states than this is crowded: they are merged in the tasks that read them before they move.
CROWDED = 100_000


def base_states(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """The rows of a plain table as states: older than any change, and without expiry."""
    cell = lambda c: F.struct(F.col(c).alias("value"), F.lit(BASE_VERSION).alias("v"), F.lit(None).cast("timestamp").alias("exp"))
    return table.select(
        *key,
        F.lit(None).cast("long").alias("_deleted"),
        F.lit(BASE_VERSION).alias("_lasting"),
        F.lit(None).cast(EXPIRING).alias("_expiring"),
        F.lit(0).cast("long").alias("_records"),
        *[cell(c).alias(c) for c in table.columns if c not in key],
    )


def change_states(changes: ChangeSet, rows: bool = True) -> DataFrame:
    """Every change record as a state; ``rows`` says whether upserts keep their row present."""
    frame, upsert = changes.frame, ~F.col("_delete")
    makes_row = upsert & F.lit(rows)

    def cell(c: str) -> Column:
        written = F.struct(F.col(c).alias("value"), F.col("_version").alias("v"), changes.expiry_of(c).alias("exp"))
        return F.when(upsert & F.col(f"_set_{c}"), written).alias(c)

    states = frame.select(
        *changes.key,
        F.when(F.col("_delete"), F.col("_version")).alias("_deleted"),
        F.when(makes_row & F.col("_expires").isNull(), F.col("_version")).alias("_lasting"),
        F.lit(None).cast(EXPIRING).alias("_expiring"),
        F.lit(1).cast("long").alias("_records"),
        *[cell(c) for c in changes.columns],
    )
    # The expiring upserts of a hot key first meet in groups, each of which keeps only the outlasting ones.
    expiring = frame.where(makes_row & F.col("_expires").isNotNull()).select(*changes.key, "_version", "_expires")
    dealt = expiring.withColumn("_dealt", F.pmod(F.xxhash64("_version"), F.lit(DEALT)))
    newer = Window.partitionBy(*changes.key, "_dealt").orderBy(F.desc("_version"), F.desc("_expires"))
    outlived = F.max("_expires").over(newer.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("_expires")
    left = dealt.withColumn("_outlived", F.coalesce(outlived, F.lit(False))).where("not _outlived")
    upserts = F.array(F.struct(F.col("_version").alias("v"), F.col("_expires").alias("exp"))).alias("_expiring")
    return states.unionByName(left.select(*changes.key, upserts), allowMissingColumns=True)


def merge_states(states: DataFrame, key: Sequence[str]) -> DataFrame:
    """One state per key; any grouping of the same states gives the same result."""
    own = ["_deleted", "_lasting", "_expiring", "_records"]
    columns = [c for c in states.columns if c not in key and c not in own]

    def winner(c: str) -> Column:
        cell, dtype = F.col(c), states.schema[c].dataType["value"].dataType.simpleString()
        value = F.when(cell["v"] != BASE_VERSION, cell["value"])  # a key has one base row
        return F.max_by(cell, F.when(cell.isNotNull(), cell_order(cell["v"], value, dtype, cell["exp"]))).alias(c)

    grouped = states.groupBy(*key).agg(
        F.max("_deleted").alias("_deleted"),
        F.max("_lasting").alias("_lasting"),
        F.array_distinct(F.flatten(F.collect_list("_expiring"))).alias("_expiring"),
        F.sum("_records").alias("_records"),
        *[winner(c) for c in columns],
    )
    gone = F.greatest(F.coalesce("_deleted", F.lit(NO_DELETE)), F.coalesce("_lasting", F.lit(NO_DELETE)))
    outlives = lambda x, y: (y["v"] >= x["v"]) & (y["exp"] >= x["exp"]) & (x != y)
    kept = F.filter("_expiring", lambda x: (x["v"] > gone) & ~F.exists("_expiring", lambda y: outlives(x, y)))
    return grouped.withColumn("_expiring", kept)


def merge_crowded(states: DataFrame, key: Sequence[str]) -> DataFrame:
    """``states`` with one state for each crowded key; the others stay as they are.

    So no task gets all the writes or copies of a key that has very many.
    """
    place = F.xxhash64(*key)
    most = states.select(place.alias("place")).agg(F.expr("approx_top_k(place, 1000, 8192)").alias("most")).first()["most"]
    crowded = [found["item"] for found in most or [] if found["count"] > CROWDED]
    if not crowded:
        return states
    return merge_states(states.where(place.isin(crowded)), key).unionByName(states.where(~place.isin(crowded)))


def packed(states: DataFrame, key: Sequence[str]) -> DataFrame:
    """States in the form in which they are moved: the plain values, and ``_written`` with all else.

    ``_written`` is null for rows of a plain table that nothing has changed, mostly the larger part.
    """
    columns = [c for c in states.columns if c not in key and not c.startswith("_")]
    unchanged = [F.col("_lasting") == BASE_VERSION, F.col("_records") == 0, *[F.col(c)["v"] == BASE_VERSION for c in columns]]
    is_plain = reduce(lambda a, b: a & b, unchanged, F.col("_deleted").isNull() & (F.coalesce(F.size("_expiring"), F.lit(0)) <= 0))
    times = [F.when(F.col(c).isNotNull(), F.struct(F.col(c)["v"].alias("v"), F.col(c)["exp"].alias("exp"))).alias(c) for c in columns]
    written = F.when(~F.coalesce(is_plain, F.lit(False)), F.struct("_deleted", "_lasting", "_expiring", "_records", *times))
    return states.select(*key, written.alias("_written"), *[F.col(c)["value"].alias(c) for c in columns])


def unpacked(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """The states that ``packed`` was given."""
    written, is_plain = F.col("_written"), F.col("_written").isNull()

    def cell(c: str) -> Column:
        made = lambda v, exp: F.struct(F.col(c).alias("value"), v.alias("v"), exp.cast("timestamp").alias("exp"))
        changed = F.when(written[c].isNotNull(), made(written[c]["v"], written[c]["exp"]))
        return F.when(is_plain, made(F.lit(BASE_VERSION), F.lit(None))).otherwise(changed).alias(c)

    return rows.select(
        *key,
        written["_deleted"].alias("_deleted"),
        F.when(is_plain, BASE_VERSION).otherwise(written["_lasting"]).alias("_lasting"),
        written["_expiring"].alias("_expiring"),
        F.when(is_plain, 0).otherwise(written["_records"]).cast("long").alias("_records"),
        *[cell(c) for c in rows.columns if c not in key and c != "_written"],
    )


def upserted() -> Column:
    """Whether a merged state has an upsert newer than its last delete."""
    deleted = F.coalesce("_deleted", F.lit(NO_DELETE))
    return F.coalesce(F.col("_lasting") > deleted, F.lit(False)) | (F.size("_expiring") > 0)


def row_expiry() -> Column:
    """When the last upsert of a merged state expires; null if one never does, or there is none."""
    lasting = F.coalesce(F.col("_lasting") > F.coalesce("_deleted", F.lit(NO_DELETE)), F.lit(False))
    return F.when(~lasting, F.array_max(F.transform("_expiring", lambda x: x["exp"])))


def surviving(column: str) -> Column:
    """The winning write of a column in a merged state, or null if none is newer than the last delete."""
    return F.when(F.col(column)["v"] > F.coalesce("_deleted", F.lit(NO_DELETE)), F.col(column))


@dataclass(frozen=True)
class VersionedTable:
    """A keyed table of states.  Changes gather unmerged and are merged once, when the table is read or stored."""

    states: DataFrame
    partition_key: tuple[str, ...]
    clustering: tuple[tuple[str, bool], ...] = ()
    merged: bool = False

    @classmethod
    def of(cls, table: KeyedTable) -> VersionedTable:
        """A plain table, whose rows are older than anything applied later."""
        return cls(base_states(table.frame, table.primary_key), table.partition_key, table.clustering)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, partition_key: Sequence[str], clustering: Iterable[tuple[str, bool]] = ()
    ) -> VersionedTable:
        """A table that ``store`` or ``save`` wrote."""
        return cls(spark.read.parquet(path), tuple(partition_key), tuple(clustering), merged=True)

    @property
    def primary_key(self) -> list[str]:
        return [*self.partition_key, *[c for c, _ in self.clustering]]

    @property
    def columns(self) -> list[str]:
        """The value columns."""
        return [c for c in self.states.columns if c not in self.primary_key and not c.startswith("_")]

    def apply(self, *changes: ChangeSet, rows: bool = True) -> VersionedTable:
        """The table with some changes.

        Without ``rows``, a write keeps its row present only while its own cells live.
        """
        frames = [self.states, *[change_states(c, rows) for c in changes]]
        both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
        return replace(self, states=both, merged=False)

    def merge(self) -> VersionedTable:
        """The table with one state per key."""
        return self if self.merged else replace(self, states=merge_states(self.states, self.primary_key), merged=True)

    def store(self, target: str) -> tuple[VersionedTable, int]:
        """Write the table to a new location, laid out by key; returns it and how many records were applied to it.

        The shuffle that lays the rows out also brings the states of a key together, so each moves once.
        """
        key, records = self.primary_key, Observation("records")

        def combine(rows: DataFrame) -> DataFrame:
            states = rows if self.merged else merge_states(unpacked(rows, key), key)
            return states.withColumn("_applied", F.col("_records")).withColumn("_records", F.lit(0).cast("long"))

        write_keyed(
            self.states if self.merged else packed(merge_crowded(self.states, key), key),
            key,
            target,
            metrics=(records, [F.sum("_applied").alias("applied")]),
            internal=["_applied"],
            combine=combine,
        )
        states = self.merge().states
        stored = states.sparkSession.read.schema(states.schema).parquet(target)
        return replace(self, states=stored, merged=True), int(records.get["applied"] or 0)

    def save(
        self,
        rows: DataFrame,
        target: str,
        *,
        columns: Sequence[str] | None = None,
        at: Column | None = None,
        written: Column | None = None,
        ttl: int | None = None,
    ) -> tuple[VersionedTable, int]:
        """Save rows and store the result at ``target``; returns it and the number of records.

        ``columns`` names the values of ``rows`` by position.  The save is made
        ``at`` an instant (default: now) and its values live ``ttl`` seconds from
        then on; ``written`` is their write time (default: the same instant), by
        which they win over older writes and lose to newer ones.  Columns that
        ``rows`` lacks keep their values, nulls clear them, and a null in the key
        fails the job.  The number includes what was applied before and not stored.
        """
        key = self.primary_key
        named = rows if columns is None else from_positional(rows, columns)
        unknown = [c for c in named.columns if c not in key and c not in self.columns]
        missing = [c for c in key if c not in named.columns]
        if unknown or missing:
            raise ValueError(f"the rows lack the key columns {missing} or have unknown ones {unknown}")
        at = F.current_timestamp() if at is None else at
        types = {c: self.states.schema[c].dataType for c in key}
        types |= {c: self.states.schema[c].dataType["value"].dataType for c in self.columns}
        no_key = F.greatest(*[F.col(c).isNull() for c in key], F.lit(False))
        version = F.when(no_key, F.raise_error(F.lit("a saved row has a null in its key")).cast("long"))
        stamped = named.select(
            *[F.col(c).cast(types[c]).alias(c) for c in named.columns],
            version.otherwise(F.unix_micros(at if written is None else written)).alias("_at"),
        )
        until = None if ttl is None else F.timestamp_micros(F.unix_micros(at) + F.lit(ttl * MICROS_PER_SECOND))
        values = [c for c in named.columns if c not in key]
        return self.apply(change_set(stamped, key, values, version=F.col("_at"), expires=until)).store(target)

    def at(self, as_of: Column, versions_of: Sequence[str] = ()) -> DataFrame:
        """The rows present at an instant, with their live cells.

        For the columns ``versions_of``, ``<column>__written`` is the write time of
        the live cell in microseconds and ``<column>__expires`` its expiry; both are
        null for a cell that is null or comes from the plain table.
        """
        merged, deleted = self.merge(), F.coalesce("_deleted", F.lit(NO_DELETE))

        def live(c: str) -> Column:
            cell = F.col(c)
            return F.when((cell["v"] > deleted) & (cell["exp"].isNull() | (as_of < cell["exp"])), cell["value"])

        kept = F.coalesce(F.col("_lasting") > deleted, F.lit(False)) | F.exists("_expiring", lambda x: as_of < x["exp"])
        out = [live(c).alias(c) for c in self.columns]
        for c in versions_of:
            written = live(c).isNotNull() & (F.col(c)["v"] != BASE_VERSION)
            out += [F.when(written, F.col(c)["v"]).alias(f"{c}__written"), F.when(written, F.col(c)["exp"]).alias(f"{c}__expires")]
        present = reduce(lambda a, b: a | b, [live(c).isNotNull() for c in self.columns], kept)
        return merged.states.where(present).select(*self.primary_key, *out)
