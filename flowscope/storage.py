"""Per-batch output folders for idempotent micro-batch and job writes.

A writer that may be replayed (a ``foreachBatch`` body after a failure, a
job re-run after a crash) writes each batch to its own folder in overwrite
mode, so a replay replaces its own output and never duplicates it. Readers
read the parent folder; the ``batch`` partition column is dropped.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowscope.session import path_exists, work_dir


def batch_folder(path: str, batch_id: int | str) -> str:
    tag = f"{batch_id:012d}" if isinstance(batch_id, int) else batch_id
    return f"{path.rstrip('/')}/batch={tag}"


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written under ``path`` by :func:`batch_folder` writers."""
    reader = spark.read.option("basePath", path)
    if schema:
        reader = reader.schema(schema + ", batch string")
    try:
        df = reader.parquet(f"{path.rstrip('/')}/batch=*")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows once to the shared work folder and read them back.

    Later steps start from the files, so losing an executor does not repeat the
    work before them, and several steps can read the rows without computing
    them again. Each call has a folder of its own below the session's work
    folder, which its owner clears as a whole.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def count_existing(exists: Callable[[int], bool]) -> int:
    """How many of the things numbered 0, 1, 2, … exist, where none is left out.

    The number of look-ups grows with the logarithm of the result.
    """
    high = 1
    while exists(high - 1):
        high *= 2
    low = high // 2
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if exists(middle - 1) else (low, middle)
    return low


def replace_table(df: DataFrame, path: str) -> None:
    """Make ``df`` the contents of the table at ``path``, all at once.

    Each call writes a new version beside the earlier ones. Readers take the newest
    complete one, so they find the old rows until the last file is written, and also
    after a failed write. ``df`` may read the table itself. One writer at a time.
    """
    version = count_existing(lambda n: path_exists(df.sparkSession, f"{path}/version-{n}"))
    df.write.parquet(f"{path}/version-{version}")


def current_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete contents written by :func:`replace_table`, or None if there are none."""
    versions = count_existing(lambda n: path_exists(spark, f"{path}/version-{n}"))
    for version in reversed(range(versions)):
        if path_exists(spark, f"{path}/version-{version}/_SUCCESS"):
            return spark.read.parquet(f"{path}/version-{version}")
    return None
