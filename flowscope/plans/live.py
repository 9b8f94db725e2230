"""Batch jobs over the live topic and the live CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.functions import taxonomy as tx
from flowscope.operators import clean as cl
from flowscope.operators import flow_csv as fc
from flowscope.operators import ledger as lg
from flowscope.operators import messages as ms
from flowscope.operators.drift import distribution_distance
from flowscope.plans.prepare import dataset_dir
from flowscope.sources.tables import read_table, write_dataset


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flow_messages")


def decoded_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid live messages as typed rows."""
    return ms.decode(messages(spark, base_dir))


def quarantined_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live messages that cannot be scored, with one reason each."""
    return ms.quarantine(messages(spark, base_dir))


def csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flow_csv_lines")


def typed_flow_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of live CSV files whose header passes the check; the others are listed with the reason."""
    write_dataset(fc.rejected_files(csv_lines(spark, base_dir)), rejected_path(spark, base_dir))
    return fc.load(csv_lines(spark, base_dir))


def rejected_path(spark: SparkSession, base_dir: str) -> str:
    """Where the table of rejected live CSV files lies."""
    return f"{dataset_dir(spark, base_dir, 'rejected', 'flow_csv_lines')}/flow_csv"


def encoded_flow_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """One JSON message per accepted live CSV data row."""
    return fc.encode(csv_lines(spark, base_dir))


def new_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capture and CSV files not yet recorded in the ledger."""
    return lg.new_files(
        read_table(spark, base_dir, "captures").select("path", "length"),
        csv_lines(spark, base_dir).select("file_name"),
        read_table(spark, base_dir, "processed_files"),
    )


UNPROCESSED_FILES_SQL = """
SELECT DISTINCT file_name, kind FROM (
  SELECT url_decode(replace(regexp_extract(path, '([^/]*)$', 1), '+', '%2B')) AS file_name, 'capture' AS kind
  FROM captures WHERE ends_with(path, '.pcap') AND length > 0
  UNION ALL
  SELECT DISTINCT file_name, 'flow_csv' FROM flow_csv_lines WHERE ends_with(file_name, '.csv')) c
WHERE file_name NOT IN (SELECT file_name FROM processed_files)
ORDER BY kind, file_name
"""


def dedupe_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delay that a de-duplication watermark on the stored topic needs."""
    return ms.dedupe_delay(read_table(spark, base_dir, "flow_messages"))


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each model feature between the training data and the live messages."""
    training = cl.clean_flows(read_table(spark, base_dir, "labelled_flows"))
    return distribution_distance(training, decoded_messages(spark, base_dir), tx.FEATURES)
