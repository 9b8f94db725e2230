"""Recent activity of sources against a direct count, and training on every numeric column."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from flowscope.functions import taxonomy as tx
from flowscope.models.bundle import BundleMismatch
from flowscope.models.train import score, train_forest
from flowscope.operators.activity import ACTIVITY, with_source_activity
from flowscope.operators.clean import numeric_features
from flowscope.plans.detectors import active_flows, train_with_source_activity
from flowscope.sources.tables import read_flows


@pytest.mark.parametrize("origin", [datetime(2026, 3, 2, 8, tzinfo=timezone.utc), datetime(1970, 1, 1, tzinfo=timezone.utc)])
def test_activity_matches_direct_count(spark, origin):
    """Times lie on both sides of the origin; many are exactly a minute apart."""
    rng = random.Random(3)
    step = lambda: timedelta(seconds=rng.choice([rng.randint(-200, 200), 60 * rng.randint(-3, 3)]),
                             microseconds=rng.choice([0, 0, 1, -1]))
    flows = [(i, rng.choice(["a", "a", "a", "b", None]), rng.choice([*"xyz", None]), rng.choice([1, 2, 3, 4, None]),
              origin + step() if rng.random() < 0.95 else None) for i in range(300)]
    flows += flows[:20]
    df = spark.createDataFrame(flows, "id long, src_ip string, dst_ip string, dst_port int, ts timestamp")
    got = {(r.id, *(r[c] for c in ACTIVITY)) for r in with_source_activity(df.withColumn("recent_ports", F.lit("x")), df).collect()}
    want = set()
    for i, source, _, _, ts in flows:
        near = [f for f in flows if source and ts and f[1] == source and f[4] and timedelta(0) <= ts - f[4] <= timedelta(minutes=1)]
        want.add((i, len(near), len({f[2] for f in near} - {None}), len({f[3] for f in near} - {None})))
    assert got == want
    assert with_source_activity(df, df).count() == len(flows)
    assert with_source_activity(df.limit(0), df.limit(0)).count() == 0


def test_added_numeric_column_is_trained_on_and_required(spark, data_dir):
    flows = read_flows(spark, f"{data_dir}/sf0.001")
    assert numeric_features(flows) == tx.FEATURES
    rows = active_flows(flows.withColumn("mean ttl", F.col("protocol") * 2.5).withColumn("note", F.lit("text")))
    features = [c for c in rows.columns if c not in ("id", "bucket", "split", tx.TARGET)]
    assert features == [*tx.FEATURES, "mean ttl", *ACTIVITY]
    bundle = train_forest(rows.filter("split = 'train'"), features, numTrees=2, maxDepth=3)
    assert bundle.features == features
    with pytest.raises(BundleMismatch, match="mean ttl"):
        score(rows.drop("mean ttl"), bundle)


def test_training_with_activity_beats_the_most_frequent_class(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = train_with_source_activity(spark, folder)
    rows = active_flows(read_flows(spark, folder))
    test = rows.filter("split = 'test'")
    assert got.count() == test.count()
    most = rows.filter("split = 'train'").groupBy(tx.TARGET).count().orderBy(F.desc("count")).first()[0]
    right = got.filter(F.col(tx.TARGET) == F.col("predicted_class")).count()
    assert right >= test.filter(F.col(tx.TARGET) == most).count()
