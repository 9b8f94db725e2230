"""Capture jobs: decode packet captures, assemble flows, summarise traffic.

The captures table has the shape of Spark's ``binaryFile`` source (path,
modification_time, length, content), so the same jobs run on a folder read
with :func:`flowscope.sources.files.read_captures`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.operators import flows as fl
from flowscope.plans.prepare import dataset_dir
from flowscope.sources.tables import read_table, write_dataset
from flowscope.storage import stored


def candidate_captures(captures: DataFrame) -> DataFrame:
    """Non-empty ``.pcap`` files; the filter reaches the Parquet scan."""
    return captures.filter(F.col("path").endswith(".pcap") & (F.col("length") > 0)).select("path", "content")


def decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.decode_captures(candidate_captures(read_table(spark, base_dir, "captures")))


def status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Processed or failed per capture file; failed ones also go to a quarantine table with the error."""
    per_file = stored(fl.capture_status(decoded(spark, base_dir)), "capture-status")
    write_dataset(fl.failed_captures(per_file), failed_path(spark, base_dir))
    return per_file.orderBy("path")


def failed_path(spark: SparkSession, base_dir: str) -> str:
    """Where the quarantine table of these captures lies."""
    return f"{dataset_dir(spark, base_dir, 'quarantine', 'captures')}/captures"


def packet_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per IP packet of every processed capture."""
    return fl.packets(decoded(spark, base_dir))


def assembled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each packet's per-file flow: flow_start, flow_packet_no, forward."""
    return fl.assign(packet_rows(spark, base_dir)).select(
        "source_file", "packet_no", "flow_start", "flow_packet_no", "forward"
    )


def per_file_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow records with flows kept inside their capture file."""
    return fl.flow_features(fl.assign(packet_rows(spark, base_dir)))


def stitched_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flow records with conversations followed across capture files."""
    return fl.stitched_features(fl.assign(packet_rows(spark, base_dir)))


def volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traffic per capture file and protocol."""
    return fl.traffic_volume(packet_rows(spark, base_dir))
