"""Model explanations: forest importances and logistic coefficients.

Both are read from the fitted model (a features-sized vector, or a
classes x features matrix), so they are small and bounded by the model,
not by the data. Rankings over them are window functions.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowscope.models.bundle import Bundle


def importances(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """Impurity importance per feature (averaged over trees, normalised)."""
    forest = bundle.stage(RandomForestClassificationModel)
    vec = forest.featureImportances.toArray()
    rows = [(i, f, float(vec[i])) for i, f in enumerate(bundle.features)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def top_features(imp: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most important features, ties by smaller position."""
    order = [F.desc("importance"), F.col("position")]
    return imp.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "feature", "position", "importance"
    ).filter(F.col("rank") <= k).orderBy("rank")


def coefficients(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """Coefficient per labelled class and feature (on the scaled features).

    The extra row the model keeps for unseen labels is left out.
    """
    lr = bundle.stage(LogisticRegressionModel)
    matrix = lr.coefficientMatrix.toArray()
    rows = [
        (label, i, f, float(matrix[c, i]))
        for c, label in enumerate(bundle.labels)
        for i, f in enumerate(bundle.features)
    ]
    return spark.createDataFrame(rows, "class_name string, position int, feature string, coefficient double")


def top_coefficients(coefs: DataFrame, k: int = 10) -> DataFrame:
    """Per class, the ``k`` highest and ``k`` lowest coefficients; ties by position."""
    hi = Window.partitionBy("class_name").orderBy(F.desc("coefficient"), "position")
    lo = Window.partitionBy("class_name").orderBy(F.asc("coefficient"), "position")
    highest = coefs.select("*", F.row_number().over(hi).alias("rank"), F.lit("highest").alias("direction"))
    lowest = coefs.select("*", F.row_number().over(lo).alias("rank"), F.lit("lowest").alias("direction"))
    both = highest.unionByName(lowest).filter(F.col("rank") <= k)
    return both.select(
        "class_name", "direction", F.col("rank").cast("int"), "feature", "position", "coefficient"
    ).orderBy("class_name", "direction", "rank")
