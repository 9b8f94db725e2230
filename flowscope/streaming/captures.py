"""Extracting flows from packet captures as they arrive.

Spark's file source finds new captures and records them in the checkpoint. What a
capture gives goes to a folder of its own, which a repeated batch replaces, so each
capture adds its flows once however files are grouped and wherever the job stops.

A batch that was stopped half-way is repeated from the same files. A capture is
therefore moved out of the incoming folder only when a later batch has begun, or
the job has ended: then the checkpoint has its batch as done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowscope.functions import base_name
from flowscope.operators import flows as fl
from flowscope.plans.ingest_files import TIMESTAMP_FORMAT, read_flow_csv, write_by_file
from flowscope.session import ensure_dir, move_file
from flowscope.storage import batch_folder, read_batches

STATUS_SCHEMA = ("path string, source_file string, status string, packets bigint, error string, "
                 "modificationTime timestamp, number bigint")


class CaptureFolders:
    """Where a capture job keeps its results, below one folder unless named otherwise."""

    def __init__(self, root: str, archive: str | None = None, failed: str | None = None):
        self.flows = f"{root}/flows"
        self.status = f"{root}/status"
        self.checkpoint = f"{root}/checkpoint"
        self.archive = archive or f"{root}/archive"
        self.failed = failed or f"{root}/failed"


def capture_stream(spark: SparkSession, incoming: str, max_files: int = 100) -> DataFrame:
    """Non-empty ``.pcap`` files of a folder as a stream, at most ``max_files`` at a time."""
    files = (spark.readStream.format("binaryFile").option("pathGlobFilter", "*.pcap").option("maxFilesPerTrigger", max_files)
             .schema("path string, modificationTime timestamp, length bigint, content binary").load(ensure_dir(spark, incoming)))
    return files.filter(F.col("length") > 0)


def capture_outcomes(spark: SparkSession, folders: CaptureFolders) -> DataFrame:
    """Every capture handled so far: processed or failed, its packets and its error."""
    return read_batches(spark, folders.status, STATUS_SCHEMA).drop("modificationTime", "number")


def _move_handled(spark: SparkSession, incoming: str, folders: CaptureFolders, before: int | None = None) -> None:
    """Move captures of finished batches away; their paths reach the driver one at a time."""
    done = read_batches(spark, folders.status, STATUS_SCHEMA)
    if before is not None:
        done = done.filter(F.col("number") < before)
    there = spark.read.format("binaryFile").option("pathGlobFilter", "*.pcap").load(incoming).select("path", "modificationTime")
    for row in there.join(done, ["path", "modificationTime"]).select("path", "status").distinct().toLocalIterator():
        move_file(spark, row["path"], folders.failed if row["status"] == "failed" else folders.archive)


def _extract_batch(incoming: str, folders: CaptureFolders):
    def extract(captures: DataFrame, number: int) -> None:
        spark = captures.sparkSession
        decoded = fl.decode_captures(captures).persist()
        try:
            flows = fl.flow_features(fl.assign(fl.packets(decoded)))
            write_by_file(flows, "source_file").option("header", True).option("timestampFormat", TIMESTAMP_FORMAT) \
                .csv(folders.flows)
            status = fl.capture_status(decoded).join(captures.select("path", "modificationTime"), "path")
            status.withColumn("number", F.lit(number).cast("long")).write.mode("overwrite").parquet(
                batch_folder(folders.status, number))
        finally:
            decoded.unpersist()
        _move_handled(spark, incoming, folders, before=number)
    return extract


def start_extraction(spark: SparkSession, incoming: str, folders: CaptureFolders, max_files: int = 100,
                     available_now: bool = False, interval: str = "5 seconds") -> StreamingQuery:
    """Start turning arriving captures into flow records, written as CSV with a header.

    Failed captures add no flows and stop nothing: their error is in
    :func:`capture_outcomes`, and they are moved to a folder of their own. With
    ``available_now`` the job handles what is there and ends.

    A capture counts by its name. One that arrives under a name that was handled
    before is not read, and stays in the incoming folder.
    """
    writer = (capture_stream(spark, incoming, max_files).writeStream.foreachBatch(_extract_batch(incoming, folders))
              .option("checkpointLocation", folders.checkpoint).queryName("extract_captures"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        _move_handled(spark, incoming, folders)
    return query


def extracted_flows(spark: SparkSession, folders: CaptureFolders) -> DataFrame:
    """All flow records so far."""
    return read_flow_csv(spark, ensure_dir(spark, folders.flows))
