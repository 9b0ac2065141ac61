"""Spark session defaults and the shared work folder for written tables.

Jobs that write (staging, warehouse rebuilds, streaming sinks and their
checkpoints) keep their files under the folder the cluster names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, object store); a machine-local folder would lose data when an executor
goes away.  Only :func:`build_session` on a single machine picks a private
temporary folder; any other session without the setting gets an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings this package relies on.  AQE re-plans joins from runtime sizes,
# coalesces small shuffle partitions and splits skewed join partitions; the
# RocksDB state store keeps streaming deduplication state off the JVM heap;
# Kryo makes checkpoint files and shuffled objects smaller and faster.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "workforce",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    # A session started from plain Python without a cluster's address runs on this machine
    # alone, so a temporary folder is shared by all of it; spark-submit brings its own settings.
    alone = master.startswith("local") if master else "PYSPARK_GATEWAY_PORT" not in os.environ
    if alone and CHECKPOINT_CONF not in conf:
        conf[CHECKPOINT_CONF] = tempfile.mkdtemp(prefix="workforce-")
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def batch_bytes(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs started in this block hand their rows to Python in batches of about ``size`` bytes.

    A batch lies in the memory of the JVM and of the Python worker at once, and
    Spark's own limits let a single one of long texts grow to 64 MB.
    """
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, as ``spark.checkpoint.dir`` names it."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at shared storage the executors can "
                           "reach, or build the session with workforce.session.build_session")
    return str(root).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/workforce/{label}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and ``path`` as it takes it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Hadoop can reach."""
    fs, hpath = _file_system(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    fs, hpath = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def claim_path(spark: SparkSession, folder: str, target: str) -> bool:
    """Move ``folder``, made in this run, to ``target`` in one step unless someone else was faster.

    Of several jobs that claim the same target, exactly one gets True.  A file
    system may answer a rename onto an existing folder by moving the source into
    it, so a mark inside the folder shows whose it is.
    """
    fs, source = _file_system(spark, folder)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    mark = f"_owner-{uuid.uuid4().hex}"
    fs.create(path(source, mark)).close()
    destination = path(target)
    if fs.exists(destination):
        return False
    fs.mkdirs(destination.getParent())
    if fs.rename(source, destination) and fs.exists(path(destination, mark)):
        return True
    stray = path(destination, source.getName())
    if fs.exists(path(stray, mark)):
        fs.delete(stray, True)
    return False


def remove_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a work folder that this run made, if it is still there.

    Only paths under the package's own work area are accepted.
    """
    if "/workforce/" not in path and "/_workforce/" not in path:
        raise ValueError(f"refusing to remove {path}: not a work folder of this package")
    fs, hpath = _file_system(spark, path)
    fs.delete(hpath, True)
