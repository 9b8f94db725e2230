"""The preparation job: raw labelled flows -> stored model-ready table.

It checks the input schema, applies the cleaning steps, overwrites the
model-ready table as Snappy Parquet and stores the per-step funnel beside it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from flowscope.operators import clean as cl
from flowscope.session import path_version, work_dir
from flowscope.sources.tables import read_dataset, read_flows, table_path, write_dataset


def prepare(spark: SparkSession, base_dir: str, out_dir: str, keep_id: bool = False) -> DataFrame:
    """Write ``out_dir/model_ready`` and ``out_dir/funnel``; return the table.

    The schema check runs first and raises on a mismatch, before anything is
    written.
    """
    raw = read_flows(spark, base_dir, check=True)
    ready = cl.clean_flows(raw, keep=["id"] if keep_id else [])
    write_dataset(ready, f"{out_dir}/model_ready")
    write_dataset(cl.cleaning_funnel(raw), f"{out_dir}/funnel")
    return read_dataset(spark, f"{out_dir}/model_ready")


def dataset_dir(spark: SparkSession, base_dir: str, kind: str, table: str = "labelled_flows") -> str:
    """Folder under the shared work area for outputs derived from ``table`` in ``base_dir``.

    Replacing that table leads to a new folder, so a model is never taken for one
    that was trained on the new flows.
    """
    version = path_version(spark, table_path(base_dir, table))
    tag = hashlib.sha1(f"{base_dir.rstrip('/')} {version}".encode()).hexdigest()[:12]
    return work_dir(spark, kind, tag)


def prepare_training_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the preparation job into the shared work area; return the stored table."""
    return prepare(spark, base_dir, dataset_dir(spark, base_dir, "prepared"))
