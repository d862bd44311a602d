"""Streaming reads of keyed tables stored as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyedframe.sources.schemas import TABLES
from keyedframe.session import is_folder, path_exists


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming read of a declared table under ``root``.

    A table stored as a folder, ``<name>`` or ``<name>.parquet``, is streamed
    file by file; a table stored as a single ``<name>.parquet`` file is streamed from ``root`` with a file-name
    filter, since a file source watches folders.  The declared schema is
    always used: streams cannot infer schemas safely.
    """
    spec = TABLES[name]
    reader = spark.readStream.schema(spec.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    root = root.rstrip("/")
    for folder in (f"{root}/{name}.parquet", f"{root}/{name}"):
        if is_folder(spark, folder):
            return reader.parquet(folder)
    if not path_exists(spark, f"{root}/{name}.parquet"):
        raise FileNotFoundError(f"no table {name} under {root}")
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
