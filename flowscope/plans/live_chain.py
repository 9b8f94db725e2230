"""The whole live chain in one job: captures -> flows -> topic -> detector.

New captures (non-empty ``.pcap`` files the ledger does not list) are decoded
and assembled into per-file flows carrying every live extractor column,
published as JSON messages to a topic folder, and scored by the streaming
detector, which logs detections and keeps the attack summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import base_name
from flowscope.models.bundle import Bundle
from flowscope.operators import flows as fl
from flowscope.operators import messages as ms
from flowscope.operators.ledger import capture_candidates, unprocessed
from flowscope.sources.tables import read_table
from flowscope.sources.topic import read_topic_files
from flowscope.streaming import detector as dt


def publish_captures(captures: DataFrame, ledger: DataFrame, topic_dir: str, topic: str = "network-flows") -> None:
    """Decode new captures into live flow messages in ``topic_dir``."""
    new_names = unprocessed(capture_candidates(captures), ledger)
    new = captures.withColumn("file_name", base_name("path")).join(
        new_names.select("file_name"), "file_name", "left_semi"
    )
    records = fl.live_records(fl.assign(fl.packets(fl.decode_captures(new.select("path", "content")))))
    msgs = ms.encode_records(records).select(
        F.monotonically_increasing_id().alias("msg_offset"), F.lit(topic).alias("topic"),
        F.lit(0).alias("topic_partition"), F.lit(None).cast("binary").alias("msg_key"), "value",
        F.current_timestamp().alias("msg_ts"),
    )
    msgs.write.mode("overwrite").parquet(topic_dir)


def detect_captures(spark: SparkSession, captures: DataFrame, ledger: DataFrame, bundle: Bundle,
                    run_dir: str) -> DataFrame:
    """Run the chain into ``run_dir``; return the detection log."""
    publish_captures(captures, ledger, f"{run_dir}/topic")
    paths = dt.DetectorPaths(
        detections=f"{run_dir}/detections", attacks=f"{run_dir}/attacks", quarantine=f"{run_dir}/quarantine",
        prediction_summary=f"{run_dir}/prediction_summary", attack_summary=f"{run_dir}/attack_summary",
        checkpoints=f"{run_dir}/checkpoints",
    )
    dt.run_detector(read_topic_files(spark, f"{run_dir}/topic", 4), bundle, paths, available_now=True)
    return dt.read_log(spark, paths.detections)


def live_capture_detection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chain over the stored captures and ledger, with the saved forest."""
    import uuid

    from flowscope.plans.detectors import forest_bundle
    from flowscope.session import work_dir

    run = work_dir(spark, "runs", f"live-chain-{uuid.uuid4().hex[:10]}")
    return detect_captures(
        spark, read_table(spark, base_dir, "captures"), read_table(spark, base_dir, "processed_files"),
        forest_bundle(spark, base_dir), run,
    )
