"""File-handling jobs: extract flows from new captures, publish new flow CSVs.

Both jobs handle only files that the ledger does not list, and can be stopped
anywhere. What a file gives (flows, messages, its error) goes to a folder of its
own, which a repeated run overwrites, so nothing is written twice even when more
files have arrived since. The ledger is written next. Last, every incoming file
that the ledger lists is moved away, also those a stopped run left behind.
Only file names reach the driver, one at a time, to rename the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import base_name
from flowscope.operators import flow_csv as fc
from flowscope.operators import flows as fl
from flowscope.operators.ledger import ledger_rows
from flowscope.session import ensure_dir, move_file
from flowscope.sources.files import read_captures, read_lines
from flowscope.storage import batch_folder, read_batches

LEDGER_SCHEMA = "file_name string, processed_at timestamp, status string"
FLOW_CSV_SCHEMA = (
    "source_file string, flow_start timestamp, src_ip string, dst_ip string, src_port int, dst_port int, "
    "protocol int, flow_duration bigint, total_fwd_packets int, total_bwd_packets int, total_fwd_bytes bigint, "
    "total_bwd_bytes bigint, packet_length_mean double, packet_length_std double, flow_bytes_s double, "
    "flow_packets_s double, syn_flag_count int, fin_flag_count int, rst_flag_count int, psh_flag_count int, "
    "ack_flag_count int"
)
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
MESSAGE_SCHEMA = "source_file string, line_no int, value string"


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    return read_batches(spark, ledger, LEDGER_SCHEMA)


def write_by_file(rows: DataFrame, name: str):
    """Writer that replaces the folder of each file that has rows, and no other."""
    return (rows.withColumn("file", F.col(name)).repartition("file").write.partitionBy("file")
            .mode("overwrite").option("partitionOverwriteMode", "dynamic"))


def _record(spark: SparkSession, outcomes: DataFrame, ledger: str) -> None:
    """Add files with their status to the ledger."""
    ledger_rows(outcomes).repartition(1).write.mode("append").parquet(batch_folder(ledger, "files"))


def _clear_incoming(spark: SparkSession, files: DataFrame, ledger: str, archive_dir: str, failed_dir: str) -> None:
    """Move incoming files (path, file_name) that the ledger lists, by their latest status."""
    latest = read_ledger(spark, ledger).groupBy("file_name").agg(F.max_by("status", "processed_at").alias("status"))
    for row in files.join(latest, "file_name").select("path", "status").toLocalIterator():
        move_file(spark, row["path"], failed_dir if row["status"] == "failed" else archive_dir)


def extract_captures(spark: SparkSession, incoming: str, ledger: str, flows_out: str, quarantine_table: str,
                     quarantine_dir: str, archive_dir: str) -> DataFrame:
    """Turn new captures in ``incoming`` into flow CSV files; return all flows extracted so far.

    Captures whose base name is in the ledger are skipped. Failed captures
    add no flows; they get a quarantine row with the error and move to
    ``quarantine_dir``. Processed ones move to ``archive_dir``.
    """
    caps = read_captures(spark, incoming).filter(F.col("length") > 0).withColumn("file_name", base_name("path"))
    new = caps.join(read_ledger(spark, ledger).select("file_name"), "file_name", "left_anti")
    if not new.select("file_name").isEmpty():
        decoded = fl.decode_captures(new.select("path", "content")).persist()
        try:
            flows = fl.flow_features(fl.assign(fl.packets(decoded)))
            write_by_file(flows, "source_file").option("header", True).option("timestampFormat", TIMESTAMP_FORMAT) \
                .csv(flows_out)
            status = fl.capture_status(decoded)
            write_by_file(fl.failed_captures(status), "source_file").parquet(quarantine_table)
            _record(spark, status.select(F.col("source_file").alias("file_name"), "status"), ledger)
        finally:
            decoded.unpersist()
    _clear_incoming(spark, caps.select("path", "file_name"), ledger, archive_dir, quarantine_dir)
    return read_flow_csv(spark, ensure_dir(spark, flows_out))


def read_flow_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read flow records written by :func:`extract_captures`."""
    return spark.read.schema(f"{FLOW_CSV_SCHEMA}, file string").option("header", True) \
        .option("timestampFormat", TIMESTAMP_FORMAT).csv(path).drop("file")


def publish_flow_files(spark: SparkSession, incoming: str, ledger: str, topic_out: str, rejected_out: str,
                       archive_dir: str, servers: str | None = None, topic: str | None = None) -> DataFrame:
    """Publish every data row of new flow CSV files as one JSON message; return all messages so far.

    Messages go to Kafka when ``servers`` and ``topic`` are given (at least
    once), and always to ``topic_out`` as a record. Rejected files (failed
    header check) publish nothing and are listed with the reason; both kinds
    are recorded in the ledger and moved to ``archive_dir``.
    """
    lines = read_lines(spark, incoming)
    new_lines = lines.join(read_ledger(spark, ledger).select("file_name"), "file_name", "left_anti").persist()
    try:
        if not new_lines.isEmpty():
            write_by_file(fc.encode(new_lines), "source_file").parquet(topic_out)
            if servers and topic:
                from flowscope.sources.topic import publish

                names = new_lines.select(F.col("file_name").alias("file")).distinct()
                publish(_messages(spark, topic_out).join(names, "file", "left_semi").drop("file"), servers, topic)
            verdicts = fc.header_verdicts(new_lines).unionByName(fc.files_without_header(new_lines))
            rejected = verdicts.filter(~F.col("accepted")).select("file_name", "reason")
            write_by_file(rejected, "file_name").parquet(rejected_out)
            _record(spark, verdicts.select(
                "file_name", F.when(F.col("accepted"), "processed").otherwise("failed").alias("status")), ledger)
    finally:
        new_lines.unpersist()
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(incoming).select(
        "path", base_name("path").alias("file_name"))
    _clear_incoming(spark, files, ledger, archive_dir, archive_dir)
    return _messages(spark, ensure_dir(spark, topic_out)).drop("file")


def _messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{MESSAGE_SCHEMA}, file string").parquet(path)
