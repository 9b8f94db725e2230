"""Training and scoring the two detectors with MLlib pipelines.

Both pipelines index the family labels by descending training frequency
(``StringIndexer``, unseen labels kept), assemble the ordered features into a
vector (NULL read as NaN) and fit a distributed MLlib model. The logistic
pipeline also divides each feature by its training standard deviation
without centring.
"""

from __future__ import annotations

import math
import time
from functools import partial

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from flowscope.functions import class_name, confidence
from flowscope.functions import taxonomy as tx
from flowscope.models.bundle import Bundle
from flowscope.operators.evaluate import confusion, overall_metrics
from flowscope.session import side_by_side


def label_indexer(target: str = tx.TARGET) -> StringIndexer:
    return StringIndexer(inputCol=target, outputCol="label", handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def forest_pipeline(features: list[str], target: str = tx.TARGET, **params) -> Pipeline:
    p = {**tx.FOREST_PARAMS, **params}
    # Each level of the trees starts from the nodes that rows have reached instead of walking there from the roots.
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", cacheNodeIds=True, checkpointInterval=-1, **p)
    return Pipeline(stages=[label_indexer(target), assembler(features), forest])


def logistic_pipeline(features: list[str], target: str = tx.TARGET, **params) -> Pipeline:
    p = {**tx.LOGISTIC_PARAMS, **params}
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=False, withStd=True)
    lr = LogisticRegression(labelCol="label", featuresCol="scaled", **p)
    return Pipeline(stages=[label_indexer(target), assembler(features), scaler, lr])


def dealt_out(train: DataFrame) -> DataFrame:
    """The training rows in parts of equal size, as many for each core as for any other.

    Fitting goes over the same rows many times. A table of few large files would keep few cores busy, and
    one part more than there are cores would make all others wait for it in every step.
    """
    cores = train.sparkSession.sparkContext.defaultParallelism
    return train.repartition(cores * math.ceil(train.rdd.getNumPartitions() / cores))


def _fit(pipeline: Pipeline, train: DataFrame, features: list[str]) -> Bundle:
    # On disk, since it is read a few times only. Memory is for what MLlib makes of it and reads at every step.
    cached = dealt_out(train).persist(StorageLevel.DISK_ONLY)
    try:
        model = pipeline.fit(cached)
    finally:
        cached.unpersist()
    indexer = model.stages[0]
    return Bundle(model, list(features), list(indexer.labels))


def train_forest(train: DataFrame, features: list[str] = tx.FEATURES, target: str = tx.TARGET,
                 **params) -> Bundle:
    return _fit(forest_pipeline(features, target, **params), train, features)


def train_logistic(train: DataFrame, features: list[str] = tx.FEATURES, target: str = tx.TARGET,
                   **params) -> Bundle:
    return _fit(logistic_pipeline(features, target, **params), train, features)


def score(df: DataFrame, bundle: Bundle) -> DataFrame:
    """Add prediction, probability (array of doubles), predicted_class and confidence."""
    bundle.require_features(df)
    scored = bundle.model.transform(df.drop("label", "features", "scaled"))
    return scored.select(
        *df.columns,
        F.col("prediction"),
        vector_to_array(F.col("probability")).alias("probability"),
        class_name(F.col("prediction"), bundle.labels).alias("predicted_class"),
        confidence(F.col("probability")).alias("confidence"),
    )


def test_predictions(test: DataFrame, bundle: Bundle, keep: list[str] | None = None) -> DataFrame:
    """Scored test rows: id, attack_category, predicted_class, confidence."""
    keep = keep or ["id", tx.TARGET]
    return score(test, bundle).select(*keep, "predicted_class", "confidence")


def metrics(predictions: DataFrame, actual: str = tx.TARGET, predicted: str = "predicted_class") -> DataFrame:
    """rows, accuracy and weighted F1 of scored rows."""
    return overall_metrics(confusion(predictions, actual, predicted))


def tune_forest(spark: SparkSession, train: DataFrame, test: DataFrame, features: list[str] = tx.FEATURES,
                grid: dict[str, list[int]] | None = None) -> DataFrame:
    """Fit and score one forest per grid point; rank by weighted F1.

    Each point is a distributed fit; ``seconds`` is the wall time of fitting
    plus scoring it. Forests of one size are grown side by side, one for each depth,
    since a single fit leaves cores idle between its many short jobs. The rows of
    both sides are cached once for all points.
    """
    grid = grid or tx.FOREST_GRID
    sides = [side.persist(StorageLevel.MEMORY_AND_DISK) for side in (dealt_out(train), test)]
    rows = []

    def point(depth: int, trees: int) -> None:
        t0 = time.perf_counter()
        model = forest_pipeline(features, maxDepth=depth, numTrees=trees).fit(sides[0])
        bundle = Bundle(model, list(features), list(model.stages[0].labels))
        m = metrics(test_predictions(sides[1], bundle)).first()
        rows.append((depth, trees, float(m["accuracy"]), float(m["weighted_f1"]), time.perf_counter() - t0))

    try:
        for side in sides:
            side.count()
        for trees in grid["numTrees"]:
            side_by_side(*(partial(point, depth, trees) for depth in grid["maxDepth"]))
    finally:
        for side in sides:
            side.unpersist()
    out = spark.createDataFrame(rows, "max_depth int, num_trees int, accuracy double, f1 double, seconds double")
    return out.orderBy(F.desc("f1"), "max_depth", "num_trees")
