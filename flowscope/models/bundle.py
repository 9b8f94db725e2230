"""Saved model bundles: fitted pipeline, ordered feature names, ordered labels.

A bundle folder holds ``model/`` (a ``PipelineModel``), ``features/`` and
``labels/`` (one-row JSON manifests written through Spark, so they live on
the same shared file system as the model). Loading checks that the three
agree: the assembler's input columns must equal the feature list and the
indexer's labels the label list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from flowscope.session import path_exists


class BundleMismatch(ValueError):
    """Raised when a bundle's model, features and labels disagree."""


@dataclass
class Bundle:
    model: PipelineModel
    features: list[str]
    labels: list[str]

    def stage(self, kind):
        for s in self.model.stages:
            if isinstance(s, kind):
                return s
        raise BundleMismatch(f"bundle has no {kind.__name__} stage")

    def require_features(self, df: DataFrame) -> None:
        """Raise unless ``df`` has every feature that the model was trained on."""
        missing = [f for f in self.features if f not in df.columns]
        if missing:
            raise BundleMismatch(f"input lacks the features {missing}")

    def check(self) -> Bundle:
        assembler = self.stage(VectorAssembler)
        if list(assembler.getInputCols()) != list(self.features):
            raise BundleMismatch(
                f"feature list {self.features} differs from the model's inputs {assembler.getInputCols()}"
            )
        indexer = self.stage(StringIndexerModel)
        if list(indexer.labels) != list(self.labels):
            raise BundleMismatch(f"label list {self.labels} differs from the model's labels {indexer.labels}")
        return self


def save_bundle(spark: SparkSession, bundle: Bundle, path: str) -> None:
    """Write model, feature list and label list under ``path``, overwriting."""
    bundle.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(list(bundle.features),)], "names array<string>").coalesce(1) \
        .write.mode("overwrite").json(f"{path}/features")
    spark.createDataFrame([(list(bundle.labels),)], "names array<string>").coalesce(1) \
        .write.mode("overwrite").json(f"{path}/labels")


def _names(spark: SparkSession, path: str) -> list[str]:
    row = spark.read.schema("names array<string>").json(path).first()
    return list(row["names"]) if row is not None and row["names"] is not None else []


def load_bundle(spark: SparkSession, path: str) -> Bundle:
    """Load and check a bundle saved by :func:`save_bundle`."""
    model = PipelineModel.load(f"{path}/model")
    return Bundle(model, _names(spark, f"{path}/features"), _names(spark, f"{path}/labels")).check()


def bundle_exists(spark: SparkSession, path: str) -> bool:
    """Whether a bundle was saved in full: the label list is written last."""
    return path_exists(spark, f"{path}/labels/_SUCCESS")


def contents(spark: SparkSession, bundle: Bundle) -> DataFrame:
    """Class labels and features of a bundle by the index the model uses."""
    rows = [(kind, position, name) for kind, names in (("label", bundle.labels), ("feature", bundle.features))
            for position, name in enumerate(names)]
    return spark.createDataFrame(rows, "kind string, position int, name string")
