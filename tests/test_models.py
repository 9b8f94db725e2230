"""Model invariants on the smallest tables."""

import os

import pytest
from pyspark.sql import functions as F

from flowscope.functions import taxonomy as tx
from flowscope.models import explain as ex
from flowscope.models import train as tr
from flowscope.models.bundle import bundle_exists, contents, load_bundle, save_bundle
from flowscope.operators import split as sp
from flowscope.operators.clean import clean_flows
from flowscope.plans import detectors
from flowscope.plans.reports import keyed
from flowscope.session import work_dir
from flowscope.sources.tables import read_flows


def test_forest_invariants_and_reload(spark, data_dir, scratch):
    k = keyed(spark, os.path.join(data_dir, "sf0.01"))
    train, test = k.filter("split = 'train'"), k.filter("split = 'test'")
    bundle = tr.train_forest(train, numTrees=10, maxDepth=6)
    index = [r["label"] for r in sp.label_index(train).collect()]
    assert bundle.labels == index and bundle.features == tx.FEATURES
    scored = tr.score(test, bundle)
    sums = scored.select(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x).alias("s"))
    assert sums.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0
    acc = tr.metrics(tr.test_predictions(test, bundle)).first()["accuracy"]
    majority = train.groupBy(tx.TARGET).count().orderBy(F.desc("count")).first()[0]
    assert acc >= test.filter(F.col(tx.TARGET) == majority).count() / test.count()
    save_bundle(spark, bundle, f"{scratch}/forest")
    again = load_bundle(spark, f"{scratch}/forest")
    listed = {(r["kind"], r["position"]): r["name"] for r in contents(spark, again).collect()}
    assert listed == {**{("label", i): name for i, name in enumerate(index)},
                      **{("feature", i): name for i, name in enumerate(tx.FEATURES)}}
    assert bundle_exists(spark, f"{scratch}/forest") and not bundle_exists(spark, f"{scratch}/other")
    a = tr.test_predictions(test, bundle).orderBy("id").collect()
    b = tr.test_predictions(test, again).orderBy("id").collect()
    assert a == b
    imp = ex.importances(spark, bundle)
    assert abs(imp.agg(F.sum("importance")).first()[0] - 1) < 1e-9
    assert ex.top_features(imp).count() == 15


def test_logistic_coefficients_shape(spark, data_dir):
    k = keyed(spark, os.path.join(data_dir, "sf0.001"))
    bundle = tr.train_logistic(k.filter("split = 'train'"))
    coefs = ex.coefficients(spark, bundle)
    assert coefs.count() == len(bundle.labels) * len(tx.FEATURES)
    top = ex.top_coefficients(coefs)
    assert top.count() == 20 * len(bundle.labels)


def test_forests_of_a_grid_are_grown_in_parts_for_each_core(spark, data_dir):
    k = keyed(spark, os.path.join(data_dir, "sf0.001")).coalesce(1)
    train, test = k.filter("split = 'train'"), k.filter("split = 'test'")
    dealt = tr.dealt_out(train)
    assert dealt.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert dealt.exceptAll(train).isEmpty() and dealt.count() == train.count()
    ranked = tr.tune_forest(spark, train, test, grid={"maxDepth": [2, 5], "numTrees": [3, 4]}).collect()
    assert {(r["max_depth"], r["num_trees"]) for r in ranked} == {(2, 3), (2, 4), (5, 3), (5, 4)} and len(ranked) == 4
    alone = tr.metrics(tr.test_predictions(test, tr.train_forest(train, maxDepth=5, numTrees=4))).first()
    assert [r["accuracy"] for r in ranked if (r["max_depth"], r["num_trees"]) == (5, 4)] == [alone["accuracy"]]


def test_each_core_gets_as_many_training_parts(spark, data_dir):
    cores = spark.sparkContext.defaultParallelism
    train = keyed(spark, os.path.join(data_dir, "sf0.001"))
    for parts, dealt in ((1, cores), (cores + 1, 2 * cores)):
        assert tr.dealt_out(train.repartition(parts)).rdd.getNumPartitions() == dealt


def test_flows_are_cleaned_once_for_both_models(spark, data_dir, monkeypatch):
    cleaned = []
    monkeypatch.setattr(detectors, "keyed", lambda *args: cleaned.append(args) or keyed(*args))
    monkeypatch.setattr(detectors, "bundle_path", lambda spark, base, name: f"{work_dir(spark, 'bundles-of-a-test')}/{name}")
    base = os.path.join(data_dir, "sf0.001")
    rows = {r["model"]: r for r in detectors.compare_models(spark, base).collect()}
    assert len(cleaned) == 1 and set(rows) == {"random_forest", "logistic_regression"}
    assert {r["rows"] for r in rows.values()} == {keyed(spark, base).filter("split = 'test'").count()}


def test_a_rate_is_parsed_once_to_filter_by_it(spark, data_dir):
    plan = clean_flows(read_flows(spark, os.path.join(data_dir, "sf0.001"))).select("protocol")
    text = spark._jvm.PythonSQLUtils.explainString(plan._jdf.queryExecution(), "simple")
    assert text.count("RLIKE(") == 2


@pytest.mark.parametrize("job", [detectors.train_forest_bundle, detectors.train_logistic_model])
def test_reading_test_predictions_scores_nothing_again(spark, data_dir, job):
    base = os.path.join(data_dir, "sf0.001")
    predictions = job(spark, base)
    assert predictions.columns == ["id", tx.TARGET, "predicted_class", "confidence"]
    assert predictions.count() == keyed(spark, base).filter("split = 'test'").count()
    assert not any("labelled_flows" in file for file in predictions.inputFiles())
