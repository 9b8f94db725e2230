"""Training, tuning, scoring and explaining the two flow detectors.

Training reads the model-ready rows with their ids, splits them by the keyed
hash, fits on the training side and scores the test side. The forest bundle
is saved to the shared work area; scoring and explanation jobs load it
(training it first only when no bundle exists yet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import taxonomy as tx
from flowscope.models import explain as ex
from flowscope.models import train as tr
from flowscope.models.bundle import Bundle, bundle_exists, contents, load_bundle, save_bundle
from flowscope.operators import clean as cl
from flowscope.operators.activity import ACTIVITY, with_source_activity
from flowscope.operators.split import keyed_split
from flowscope.plans.prepare import dataset_dir
from flowscope.plans.reports import keyed
from flowscope.sources.tables import read_flows
from flowscope.storage import stored


def _sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test side of the clean flows, which are written once and read by every step."""
    k = stored(keyed(spark, base_dir), "clean-flows")
    return k.filter(F.col("split") == "train"), k.filter(F.col("split") == "test")


def bundle_path(spark: SparkSession, base_dir: str, name: str) -> str:
    return f"{dataset_dir(spark, base_dir, 'bundles')}/{name}"


def fit_forest(spark: SparkSession, base_dir: str, path: str | None = None,
               sides: tuple[DataFrame, DataFrame] | None = None) -> tuple[Bundle, DataFrame, DataFrame]:
    """Train the forest on the training side, save the bundle and its test metrics.

    ``sides`` are the clean flows of both sides, for callers that have them already.
    Returns the bundle, the test predictions and the metrics row.
    """
    path = path or bundle_path(spark, base_dir, "forest")
    train, test = sides or _sides(spark, base_dir)
    bundle = tr.train_forest(train)
    save_bundle(spark, bundle, path)
    preds = stored(tr.test_predictions(test, bundle), "test-predictions")
    m = tr.metrics(preds)
    m.write.mode("overwrite").parquet(f"{path}/metrics")
    return bundle, preds, m


def forest_bundle(spark: SparkSession, base_dir: str, sides: tuple[DataFrame, DataFrame] | None = None) -> Bundle:
    """The saved forest bundle for these tables, trained first if absent."""
    path = bundle_path(spark, base_dir, "forest")
    if not bundle_exists(spark, path):
        fit_forest(spark, base_dir, path, sides)
    return load_bundle(spark, path)


def saved_forest_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class labels and features of the saved forest, after checking that its parts agree."""
    return contents(spark, forest_bundle(spark, base_dir))


def fit_logistic(spark: SparkSession, base_dir: str, path: str | None = None,
                 sides: tuple[DataFrame, DataFrame] | None = None) -> tuple[Bundle, DataFrame, DataFrame]:
    path = path or bundle_path(spark, base_dir, "logistic")
    train, test = sides or _sides(spark, base_dir)
    bundle = tr.train_logistic(train)
    save_bundle(spark, bundle, path)
    preds = stored(tr.test_predictions(test, bundle), "test-predictions")
    m = tr.metrics(preds)
    m.write.mode("overwrite").parquet(f"{path}/metrics")
    return bundle, preds, m


def logistic_bundle(spark: SparkSession, base_dir: str, sides: tuple[DataFrame, DataFrame] | None = None) -> Bundle:
    path = bundle_path(spark, base_dir, "logistic")
    if not bundle_exists(spark, path):
        fit_logistic(spark, base_dir, path, sides)
    return load_bundle(spark, path)


def train_forest_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save the forest; return its test-side predictions."""
    _, preds, _ = fit_forest(spark, base_dir)
    return preds


def active_flows(flows: DataFrame) -> DataFrame:
    """Clean flows with ``id``, every numeric feature and their source's recent activity, split by id.

    Activity is taken over all flows, also those that cleaning removes.
    """
    ready = cl.clean_flows(flows, keep=["id", "src_ip", "ts"], features=cl.numeric_features(flows))
    return keyed_split(with_source_activity(ready, flows).drop("src_ip", "ts"))


def train_with_source_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit and save a forest that also knows what each source did in the last minute.

    Scans and floods show in many flows together. Every column but the target is a
    feature, so numeric columns added to the table are trained on too. Returns the
    test-side predictions with the activity they were based on.
    """
    rows = stored(active_flows(read_flows(spark, base_dir, check=False)), "active-flows")
    features = [c for c in rows.columns if c not in ("id", "bucket", "split", tx.TARGET)]
    bundle = tr.train_forest(rows.filter("split = 'train'"), features)
    save_bundle(spark, bundle, bundle_path(spark, base_dir, "active-forest"))
    return tr.test_predictions(rows.filter("split = 'test'"), bundle, ["id", tx.TARGET, *ACTIVITY])


def train_logistic_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the scaled multinomial logistic model; return its test-side predictions."""
    _, preds, _ = fit_logistic(spark, base_dir)
    return preds


def tune_forest_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = _sides(spark, base_dir)
    return tr.tune_forest(spark, train, test)


def compare_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and weighted F1 of both saved detectors on the same test side."""
    sides = _sides(spark, base_dir)
    out = None
    for name, bundle in (("random_forest", forest_bundle(spark, base_dir, sides)),
                         ("logistic_regression", logistic_bundle(spark, base_dir, sides))):
        m = tr.metrics(tr.test_predictions(sides[1], bundle)).select(F.lit(name).alias("model"), "*")
        out = m if out is None else out.unionByName(m)
    return out


def score_flows_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every clean flow with the saved forest bundle."""
    from flowscope.plans.reports import clean_with_id

    scored = tr.score(clean_with_id(spark, base_dir), forest_bundle(spark, base_dir))
    return scored.select("id", tx.TARGET, "prediction", "probability", "predicted_class")


def forest_importances(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.importances(spark, forest_bundle(spark, base_dir))


def top_forest_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.top_features(forest_importances(spark, base_dir))


def logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.coefficients(spark, logistic_bundle(spark, base_dir))


def top_logistic_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.top_coefficients(logistic_coefficients(spark, base_dir))


def live_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement of the forest's classes with the labels carried in live messages.

    Scoring the decoded messages in batch gives the same predictions as the
    streaming scorer (same decode, same bundle); messages without a mapped
    label are left out.
    """
    from flowscope.functions import attack_family
    from flowscope.operators import messages as ms
    from flowscope.sources.tables import read_table

    dec = ms.decode(read_table(spark, base_dir, "flow_messages"), with_label=True)
    scored = tr.score(dec.withColumn("actual", attack_family("message_label")), forest_bundle(spark, base_dir))
    return (
        scored.filter(F.col("actual") != tx.UNMAPPED)
        .groupBy("actual", "predicted_class").agg(F.count(F.lit(1)).alias("flows"))
        .orderBy("actual", "predicted_class")
    )
