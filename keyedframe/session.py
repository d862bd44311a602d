"""Session helpers: where jobs keep durable intermediate and output tables.

Jobs that write tables, checkpoint streams or cut long lineages put their
files under the shared folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder must be on shared storage (HDFS, S3, ...), so every
executor and a restarted driver see the same files.  Only a local-mode
session without that setting gets a fresh private folder, which keeps tests
and notebooks working without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for durable job files.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and the
    session runs in local mode, a new folder is created and registered as the
    checkpoint folder.  On a cluster an unset value is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{_CHECKPOINT_KEY} is not set; point it at shared storage so that "
            "job outputs and checkpoints survive executor loss"
        )
    local = tempfile.mkdtemp(prefix="keyedframe-")
    sc.setCheckpointDir(local)
    spark.conf.set(_CHECKPOINT_KEY, local)
    # setCheckpointDir creates a sub-folder; report that one so that
    # checkpoint() and our own tables share a root.
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used location under the shared folder for one output.

    Writes never go over their input: every run of a job gets its own path.
    """
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through Hadoop's file system API.

    Works for any storage the cluster is configured for, not only local disk.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small marker file durably (overwriting an existing one)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or None when it does not exist."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def ensure_importable(spark: SparkSession) -> None:
    """Make this package importable by Python workers of a local session.

    Jobs that run pandas code on executors (grouped-map and map-in-pandas
    stages) need the package on the workers' path.  Cluster deployments ship
    it with ``--py-files``; a local session without it gets a zip of the
    package added once per context.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or getattr(sc, "_keyedframe_shipped", False):
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="keyedframe-code-")
    archive = shutil.make_archive(
        os.path.join(staging, "keyedframe"), "zip", root_dir=os.path.dirname(package_dir), base_dir="keyedframe"
    )
    sc.addPyFile(archive)
    sc._keyedframe_shipped = True
