"""Collapsing re-published live messages, however far apart the copies are.

Messages with identical value bytes are copies. What each micro-batch saw of each
distinct value (first offset, copies, last offset) is kept as a running summary,
so arrival order, batch boundaries and late copies change nothing.
NULL values are never copies: each one is its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.operators import messages as ms
from flowscope.streaming.summaries import Summary, totals


def _key_columns(df: DataFrame) -> DataFrame:
    """Group key: the value digest, or the offset for NULL values."""
    key = F.when(F.col("value").isNull(), F.concat(F.lit("null:"), F.col("msg_offset").cast("string"))) \
        .otherwise(F.sha2(F.col("value"), 256))
    parsed = ms.parse(df)
    return parsed.select(
        key.alias("value_key"), "msg_offset", ms.source_file_of(F.col("_m")).alias("source_file"),
    )


def copies_in_batch(messages: DataFrame) -> DataFrame:
    """What one batch of messages holds of each distinct value."""
    return _key_columns(messages).groupBy("value_key").agg(
        F.min(F.struct("msg_offset", "source_file")).alias("first"), F.count(F.lit(1)).alias("copies"),
        F.max("msg_offset").alias("last_offset"))


def _merge_copies(rows: DataFrame) -> DataFrame:
    return rows.groupBy("value_key").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies"), F.max("last_offset").alias("last_offset"))


COPIES = Summary(
    "value_key string, first struct<msg_offset: bigint, source_file: string>, copies bigint, last_offset bigint",
    copies_in_batch, _merge_copies)


def merged_copies(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per distinct value over all batches written so far, by one stream or several."""
    return totals(spark, path, COPIES).select("first.msg_offset", "first.source_file", "copies", "last_offset")
