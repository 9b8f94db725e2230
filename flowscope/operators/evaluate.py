"""Classification metrics from actual/predicted pairs.

Metrics are computed from the long-form confusion matrix, which has at most
``classes^2`` rows, so every step after the first grouped count is tiny and
the scored table is scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Rows per occurring (actual, predicted) pair, ordered by both."""
    return (
        df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
        .agg(F.count(F.lit(1)).alias("flows"))
        .orderBy("actual", "predicted")
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def class_metrics(pairs: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class of a confusion matrix.

    A class appears when it occurs as actual or predicted; each ratio is 0
    when its divisor is 0.
    """
    as_actual = pairs.select(
        F.col("actual").alias("class_name"),
        F.col("flows").alias("support"),
        F.lit(0).cast("bigint").alias("predicted"),
        F.when(F.col("actual") == F.col("predicted"), F.col("flows")).otherwise(0).alias("correct"),
    )
    as_predicted = pairs.select(
        F.col("predicted").alias("class_name"),
        F.lit(0).cast("bigint").alias("support"),
        F.col("flows").alias("predicted"),
        F.lit(0).cast("bigint").alias("correct"),
    )
    per = as_actual.unionByName(as_predicted).groupBy("class_name").agg(
        F.sum("support").cast("bigint").alias("support"),
        F.sum("predicted").cast("bigint").alias("predicted"),
        F.sum("correct").cast("bigint").alias("correct"),
    )
    p = _ratio(F.col("correct"), F.col("predicted"))
    r = _ratio(F.col("correct"), F.col("support"))
    return (
        per.withColumn("precision", p)
        .withColumn("recall", r)
        .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
        .orderBy(F.desc("support"), "class_name")
    )


def overall_metrics(pairs: DataFrame) -> DataFrame:
    """One row: test rows, accuracy and support-weighted F1."""
    per = class_metrics(pairs)
    return per.agg(
        F.sum("support").cast("bigint").alias("rows"),
        _ratio(F.sum("correct"), F.sum("support")).alias("accuracy"),
        _ratio(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("weighted_f1"),
    )


def evaluate(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Accuracy and weighted F1 of a scored table."""
    return overall_metrics(confusion(df, actual, predicted))
