"""Preparing a text corpus for training: each stage works on what the one before kept.

Stages take the session, the documents and the folder of the other tables. All
but the last return the columns of the documents.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from flowscope.llm.benchmarks import mark_benchmark_passages
from flowscope.llm.near_copies import near_copy_groups
from flowscope.llm.pieces import default_model, encode_and_decode
from flowscope.llm.quality import fit_quality, score_quality
from flowscope.llm.secrets import mask_secrets
from flowscope.session import work_dir
from flowscope.sources.tables import read_table


def _packed(docs: DataFrame) -> DataFrame:
    """``text``, and all other columns as ``row``, so that no name clashes with what a stage adds."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("row"), "text")


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network accepts; null and empty texts are judged like any other."""
    network = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return _unpacked(score_quality(_packed(docs), network).filter("score >= 0.7"), docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its runs of five words.

    Of rows with the same id, the first by text and then by the other columns stays.
    Rows without an id all stay.
    """
    copies = near_copy_groups(docs, length=5, percent=80).filter("not kept").select("doc_id")
    kept = docs.filter("doc_id is not null").join(copies, "doc_id", "left_anti").select(docs.columns)
    number = F.row_number().over(W.partitionBy("row.doc_id").orderBy("text", "row"))
    first = _packed(kept).withColumn("number", number).filter("number = 1")
    return _unpacked(first, docs).unionByName(docs.filter("doc_id is null"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item, with or without an id."""
    found = mark_benchmark_passages(_packed(docs), read_table(spark, sf_dir, "benchmark"), window=10)
    return _unpacked(found.filter("n_hit = 0"), docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by their kind; ``n_chars`` follows if there is one."""
    masked = mask_secrets(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokens of each document, and whether its text comes back from them."""
    return encode_and_decode(docs, default_model())


STAGES = [
    ("quality", good_quality),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the shared work folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
