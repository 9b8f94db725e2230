"""Drift, de-duplication delay and lab labels against direct computations."""

import os
import random

import numpy as np
from pyspark.sql import functions as F
from flowscope.operators.drift import distribution_distance
from flowscope.operators.ranges import running_sum
from flowscope.plans import lab, live
from flowscope.plans.prepare import prepare
from flowscope.sources.tables import read_table


def distance(a, b):
    a, b = (np.sort([x for x in side if x is not None and np.isfinite(x)]) for side in (a, b))
    if not len(a) or not len(b):
        return len(a), len(b), None
    at = np.concatenate([a, b])
    return len(a), len(b), np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()


def test_distance_equals_brute_force(spark):
    rng = random.Random(1)
    pick = lambda: rng.choice([None, float("nan"), float("inf"), -0.0, 0.0, 1.5, rng.gauss(0, 1), rng.gauss(0, 1)])
    sides = [[(pick(), float(shift + i), 1.0, None) for i in range(n)] for n, shift in ((700, 0), (300, 700))]
    frames = [spark.createDataFrame(side, "a double, b double, c double, d double") for side in sides]
    for (x, y), (left, right) in (((0, 1), frames), ((1, 0), frames[::-1])):
        got = distribution_distance(left, right, ["a", "b", "c", "d"]).collect()
        assert [r.feature for r in got] == ["a", "b", "c", "d"]
        for i, r in enumerate(got):
            n, m, far = distance([row[i] for row in sides[x]], [row[i] for row in sides[y]])
            assert (r.training_values, r.live_values) == (n, m)
            assert r.distance is None if far is None else abs(r.distance - far) < 1e-12
        assert got[1].distance == 1 and got[2].distance == 0


def test_distance_prepares_each_row_once(spark):
    prepared = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(number):
        prepared.add(1)
        return float(number)

    sides = [spark.range(rows).select(counted("id").alias("a")) for rows in (50, 100)]
    assert [r.distance for r in distribution_distance(*sides, ["a"]).collect()] == [0.5]
    assert prepared.value == 150


def test_stored_drift(spark, data_dir):
    rows = live.feature_drift(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len(rows) == 19 and all(0 <= r.distance <= 1 for r in rows)


def test_running_sum_over_several_ranges(spark):
    df = spark.range(1000).selectExpr("id % 3 g", "id o", "id * 7 % 11 v")
    got = {(r.g, r.o): r.v for r in running_sum(df.repartition(5), ["g"], "o", ["v"]).collect()}
    sums = {}
    for i in range(1000):
        sums[i % 3] = sums.get(i % 3, 0) + i * 7 % 11
        assert got[i % 3, i] == sums[i % 3]


def test_lab_flows_and_detection(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.01")
    flows = lab.lab_dataset(spark, read_table(spark, base, "lab_captures"), read_table(spark, base, "attack_runs"), scratch)
    runs = read_table(spark, base, "attack_runs").orderBy("run_id").collect()
    rows = flows.collect()
    assert len(rows) == flows.select("path", "flow_start", "src_ip", "dst_ip", "src_port", "dst_port", "protocol").distinct().count()
    for r in rows:
        own = [x for x in runs if {x.src_ip, x.dst_ip} == {r.src_ip, r.dst_ip} and x.started_at <= r.flow_start <= x.ended_at]
        assert (r.run_id, r.raw_label) == ((own[0].run_id, own[0].raw_label) if own else (None, "BENIGN"))
        assert r.down_up_ratio == r.total_bwd_packets // r.total_fwd_packets
    assert len({r.run_id for r in rows}) > 3
    assert prepare(spark, scratch, f"{scratch}/ready").count() > 0
    mix = lab.detect_recorded_attacks(spark, flows, "/train/", f"{scratch}/detector").collect()
    scored = sum(r.expected_flows for r in mix)
    assert scored == sum(r.detected_flows for r in mix) == spark.read.parquet(f"{scratch}/detector/detections.parquet").count()
    assert sum(abs(r.expected_flows - r.detected_flows) for r in mix) <= 0.2 * scored
    assert len(mix) == 6 * len({r.path for r in mix})
