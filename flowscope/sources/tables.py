"""Reading and writing the stored tables.

Tables are Parquet. Reads go through ``spark.read.parquet`` so that filters
and column selections reach the scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of the labelled flow table (one row per flow).
LABELLED_FLOWS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("flow_id", T.StringType()),
    T.StructField("src_ip", T.StringType()),
    T.StructField("src_port", T.IntegerType()),
    T.StructField("dst_ip", T.StringType()),
    T.StructField("dst_port", T.IntegerType()),
    T.StructField("protocol", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("flow_duration", T.LongType()),
    T.StructField("total_fwd_packets", T.IntegerType()),
    T.StructField("total_bwd_packets", T.IntegerType()),
    T.StructField("total_fwd_bytes", T.LongType()),
    T.StructField("total_bwd_bytes", T.LongType()),
    T.StructField("fwd_packet_length_max", T.IntegerType()),
    T.StructField("packet_length_mean", T.DoubleType()),
    T.StructField("packet_length_std", T.DoubleType()),
    T.StructField("flow_iat_mean", T.DoubleType()),
    T.StructField("flow_bytes_s", T.StringType()),
    T.StructField("flow_packets_s", T.StringType()),
    T.StructField("syn_flag_count", T.IntegerType()),
    T.StructField("fin_flag_count", T.IntegerType()),
    T.StructField("rst_flag_count", T.IntegerType()),
    T.StructField("psh_flag_count", T.IntegerType()),
    T.StructField("ack_flag_count", T.IntegerType()),
    T.StructField("down_up_ratio", T.DoubleType()),
    T.StructField("total_tcp_flow_time", T.LongType()),
    T.StructField("raw_label", T.StringType()),
    T.StructField("attempted_category", T.IntegerType()),
    T.StructField("source_file", T.StringType()),
])


class SchemaMismatch(ValueError):
    """Raised when a table's columns differ from the declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def check_schema(df: DataFrame, schema: T.StructType = LABELLED_FLOWS_SCHEMA) -> DataFrame:
    """Fail unless ``df`` has exactly the declared columns and types, in order."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise SchemaMismatch(f"flow table schema mismatch: missing {missing}, unexpected {extra}")
    return df


def read_flows(spark: SparkSession, base_dir: str, check: bool = True) -> DataFrame:
    """Labelled flow records, optionally checked against the declared schema."""
    df = read_table(spark, base_dir, "labelled_flows")
    return check_schema(df) if check else df


def write_dataset(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a table as Snappy Parquet."""
    writer = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read back a table written by :func:`write_dataset`."""
    return spark.read.parquet(path)


def query(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames passed by name, e.g. ``query(s, q, flows=df)``."""
    return spark.sql(text, **tables)
