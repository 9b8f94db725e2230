"""Train/test splits, label indexing and feature vectors.

The keyed split hashes each row's id, so a row's side never depends on row
order, partitioning or which executor reads it; copies of a row share a side.
Everything here is a per-row projection (no shuffle) except the small
label-index and balance reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope.functions import split_bucket
from flowscope.functions import taxonomy as tx


def keyed_split(df: DataFrame, key: str = "id", seed: int = tx.SPLIT_SEED,
                train_buckets: int = tx.SPLIT_TRAIN_BUCKETS) -> DataFrame:
    """Add ``bucket`` (0..99, from md5 of 'seed:key') and ``split`` (train/test)."""
    bucket = split_bucket(key, seed)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") < train_buckets, F.lit("train")).otherwise(F.lit("test"))
    )


def random_split(df: DataFrame, seed: int = tx.SPLIT_SEED, train_share: float = 0.7) -> DataFrame:
    """Unstratified random split: each row goes to train with ``train_share``.

    The row-wise ``rand(seed)`` draw is what ``randomSplit`` does, in one pass;
    like it, the assignment can change with partitioning.
    """
    return df.withColumn(
        "split", F.when(F.rand(seed) < train_share, F.lit("train")).otherwise(F.lit("test"))
    )


def split_balance(split: DataFrame) -> DataFrame:
    """Rows per split and family, with the family's share of its split."""
    counts = split.groupBy("split", tx.TARGET).agg(F.count(F.lit(1)).alias("flows"))
    total = F.sum("flows").over(Window.partitionBy("split"))
    return counts.withColumn("share", F.col("flows") / total).orderBy(
        "split", F.desc("flows"), tx.TARGET
    )


def label_index(train: DataFrame, target: str = tx.TARGET) -> DataFrame:
    """Families numbered from 0 by descending training frequency, ties by label.

    This is the order ``StringIndexer(stringOrderType='frequencyDesc')`` uses.
    """
    counts = train.groupBy(F.col(target).alias("label")).agg(F.count(F.lit(1)).alias("flows"))
    order = Window.orderBy(F.desc("flows"), F.col("label"))
    return counts.select(
        (F.row_number().over(order) - 1).cast("int").alias("index"), "label", "flows"
    ).orderBy("index")


def feature_vectors(df: DataFrame, features: list[str] = tx.FEATURES, out: str = "features") -> DataFrame:
    """Replace the feature columns by one ordered array of doubles; NULL -> NaN."""
    arr = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(float("nan"))) for f in features])
    keep = [c for c in df.columns if c not in features]
    return df.select(*keep, arr.alias(out))


def feature_scales(spark: SparkSession, train: DataFrame, features: list[str] = tx.FEATURES) -> list[float]:
    """Sample standard deviation of each feature over ``train``; 0 when undefined.

    One aggregate returns a single row of ``len(features)`` numbers, the only
    data brought to the driver.
    """
    exprs = [
        F.stddev_samp(F.coalesce(F.col(f).cast("double"), F.lit(float("nan")))).alias(f"s{i}")
        for i, f in enumerate(features)
    ]
    row = train.agg(*exprs).first()
    scales = []
    for i in range(len(features)):
        s = row[f"s{i}"] if row is not None else None
        scales.append(0.0 if s is None or s != s or s == 0 else float(s))
    return scales


def scale_vectors(df: DataFrame, scales: list[float], col: str = "features", out: str = "scaled") -> DataFrame:
    """Divide element i by ``scales[i]`` without centring; 0 where the scale is 0."""
    divisors = F.array(*[F.lit(float(s)) for s in scales])
    scaled = F.transform(
        F.col(col),
        lambda x, i: F.when(F.get(divisors, i) == 0, F.lit(0.0)).otherwise(x / F.get(divisors, i)),
    )
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, scaled.alias(out))
