"""Catalog: find keyed tables by namespace and name.

A namespace is a folder (any Hadoop-compatible URI) holding one table per
entry, either ``<name>.parquet`` or ``<name>/``.  Tables with a declared
schema in :mod:`keyedframe.sources.schemas` are read with that schema and get
their key roles; other tables need their keys passed explicitly.

An unknown table name raises ``KeyError`` naming up to two existing tables
with the closest names.
"""

from __future__ import annotations

import difflib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyedframe.session import list_children
from keyedframe.sources.schemas import TABLES, TableSpec
from keyedframe.table import KeyedTable

_SUFFIXES = (".parquet", ".orc", ".json", ".csv")


class Catalog:
    """Tables under one or more namespaces, addressed as ``name`` or ``namespace.name``."""

    def __init__(
        self,
        spark: SparkSession,
        namespaces: dict[str, str] | str,
        fmt: str = "parquet",
        options: dict[str, str] | None = None,
    ):
        """``fmt`` is the format of tables whose name has no ending; ``options`` go to Spark's reader."""
        self.spark = spark
        self.options = options or {}
        if isinstance(namespaces, str):
            namespaces = {"default": namespaces}
        if not namespaces:
            raise ValueError("a catalog needs at least one namespace")
        self.namespaces = {k: v.rstrip("/") for k, v in namespaces.items()}
        self.default_namespace = next(iter(self.namespaces))
        self.fmt = fmt

    # ------------------------------------------------------------- lookup
    def table_names(self, namespace: str | None = None) -> list[str]:
        ns = namespace or self.default_namespace
        root = self._namespace_root(ns)
        names = []
        for entry in list_children(self.spark, root):
            if entry.startswith((".", "_")):
                continue
            for suffix in _SUFFIXES:
                if entry.endswith(suffix):
                    entry = entry[: -len(suffix)]
                    break
            names.append(entry)
        return sorted(set(names))

    def _namespace_root(self, namespace: str) -> str:
        if namespace not in self.namespaces:
            close = difflib.get_close_matches(namespace, list(self.namespaces), n=2, cutoff=0.0)
            raise KeyError(f"namespace {namespace!r} not found, did you mean {_or(close)}?")
        return self.namespaces[namespace]

    def _split(self, qualified: str) -> tuple[str, str]:
        if "." in qualified:
            ns, name = qualified.split(".", 1)
            return ns, name
        return self.default_namespace, qualified

    def path(self, qualified: str) -> str:
        ns, name = self._split(qualified)
        root = self._namespace_root(ns)
        existing = self.table_names(ns)
        if name not in existing:
            close = difflib.get_close_matches(name, existing, n=2, cutoff=0.0)
            raise KeyError(f"table {ns}.{name} not found, did you mean {_or(close)}?")
        for entry in list_children(self.spark, root):
            if entry == name or any(entry == name + s for s in _SUFFIXES):
                return f"{root}/{entry}"
        raise KeyError(f"table {ns}.{name} not found")

    # --------------------------------------------------------------- read
    def read(self, qualified: str, spec: TableSpec | None = None) -> DataFrame:
        """Read a table's rows with its declared schema (no inference)."""
        path = self.path(qualified)
        name = self._split(qualified)[1]
        spec = spec or TABLES.get(name)
        fmt = next((suffix[1:] for suffix in _SUFFIXES if path.endswith(suffix)), self.fmt)
        reader = self.spark.read.format(fmt).options(**self.options)
        if spec is not None:
            reader = reader.schema(spec.schema)
        return reader.load(path)

    def table(
        self,
        qualified: str,
        partition_key: Sequence[str] | None = None,
        clustering: Sequence[str] | None = None,
    ) -> KeyedTable:
        """A :class:`KeyedTable` over the named table, with its key roles."""
        self.path(qualified)  # unknown names fail here, with suggestions
        name = self._split(qualified)[1]
        spec = TABLES.get(name)
        unique = False
        if partition_key is None:
            if spec is None:
                raise ValueError(f"table {name!r} has no declared key; pass partition_key")
            partition_key, clustering, unique = spec.partition_key, spec.clustering, spec.unique
        frame = self.read(qualified, spec)
        return KeyedTable(frame, partition_key, clustering or (), name=name, unique=unique)


def session_table(
    spark: SparkSession, namespace: str, name: str, partition_key: Sequence[str], clustering: Sequence[str] = ()
) -> KeyedTable:
    """A table of the session's own catalog; an unknown name raises ``KeyError`` naming close ones."""
    if not spark.catalog.tableExists(f"{namespace}.{name}"):
        existing = [t.name for t in spark.catalog.listTables(namespace)]
        close = difflib.get_close_matches(name, existing, n=2, cutoff=0.0)
        raise KeyError(f"table {namespace}.{name} not found, did you mean {_or(close)}?")
    return KeyedTable(spark.table(f"{namespace}.{name}"), partition_key, clustering, name=name)


def _or(names: list[str]) -> str:
    quoted = [repr(n) for n in names]
    if not quoted:
        return "nothing similar"
    return " or ".join(quoted)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one declared table from a namespace folder."""
    return Catalog(spark, root).read(name)


def keyed(spark: SparkSession, root: str, name: str) -> KeyedTable:
    """A declared table from a namespace folder as a :class:`KeyedTable`."""
    return Catalog(spark, root).table(name)
