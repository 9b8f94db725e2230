"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import re
import tempfile
from collections.abc import Callable

from pyspark import InheritableThread
from pyspark.sql import SparkSession

# Session settings the jobs assume: UTC timestamps and adaptive execution
# (runtime partition coalescing, size-checked broadcast, skew-join splitting).
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "flowscope", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's checkpoint directory.

    Jobs keep stream checkpoints, saved models and intermediate tables in the
    shared folder the cluster names in ``spark.checkpoint.dir``. Only when the
    session has none (a local run) is a fresh scratch folder created and set. On
    a cluster that is an error, since executors would not see such a folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="flowscope-"))
        base = spark.sparkContext.getCheckpointDir()
    base = base.rstrip("/")
    path = "/".join([base, *parts]) if parts else base
    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        os.makedirs(local, exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def side_by_side(*jobs: Callable[[], None]) -> None:
    """Run several Spark jobs at the same time; once all have ended, raise the first error."""
    errors: list[Exception] = []

    def run(job: Callable[[], None]) -> None:
        try:
            job()
        except Exception as error:
            errors.append(error)

    threads = [InheritableThread(target=run, args=(job,)) for job in jobs]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    if errors:
        raise errors[0]


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; a storage error is raised, not taken for a no."""
    fs, target = _file_system(spark, path)
    return fs.exists(target)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is missing."""
    fs, target = _file_system(spark, path)
    return [child.getPath().getName() for child in fs.listStatus(target)] if fs.exists(target) else []


def path_version(spark: SparkSession, path: str) -> str:
    """Text that changes when the files below ``path`` are replaced, added or removed."""
    fs, target = _file_system(spark, path)
    summary = fs.getContentSummary(target)
    return f"{summary.getFileCount()}-{summary.getLength()}-{fs.getFileStatus(target).getModificationTime()}"


def ensure_dir(spark: SparkSession, path: str) -> str:
    """Create ``path`` (on any Hadoop-supported file system) if it is missing."""
    fs, target = _file_system(spark, path)
    fs.mkdirs(target)
    return path


def move_file(spark: SparkSession, src: str, dst_dir: str, name: str | None = None) -> str:
    """Move one file into ``dst_dir`` (a rename on the same file system), under ``name`` if given.

    A file of that name that is already there stays; the new one gets a number.
    """
    fs, source = _file_system(spark, src)
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    folder = new_path(dst_dir)
    fs.mkdirs(folder)
    name = name or source.getName()
    target, number = new_path(folder, name), 0
    while fs.exists(target):
        number += 1
        target = new_path(folder, f"{name}.{number}")
    if not fs.rename(source, target):
        raise OSError(f"cannot move {src} to {target.toString()}")
    return target.toString()
