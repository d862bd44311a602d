"""Files that tasks write to and read from shared storage.

Executors share nothing but the storage that the session names, so a task
writes its file under a temporary name and renames it when it is complete.  A
task that is run again, or twice at once, replaces the file by an equal one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs
from pyspark.sql import DataFrame, SparkSession

from keyedframe.session import new_output_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    This cuts the lineage: a lost executor costs a reread, not a rerun.
    """
    spark = df.sparkSession
    path = new_output_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def task_count(spark: SparkSession) -> int:
    """How many tasks a shuffle of this session has."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def new_file(uri: str) -> Iterator[NativeFile]:
    """Open a file for writing that appears at ``uri`` only when complete."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    partial = f"{path}.{uuid.uuid4().hex}.partial"
    with store.open_output_stream(partial) as out:
        yield out
    store.move(partial, path)


def open_file(uri: str) -> NativeFile:
    """Open a file of shared storage for reading at any position."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)
