"""The live detector: every message once in every output, also when a batch is replayed."""

import datetime as dt
import itertools
import threading

import pytest
from pyspark.sql import functions as F

from flowscope.models.train import train_forest
from flowscope.operators import clean as cl
from flowscope.operators.incidents import incidents
from flowscope.plans.api_activity import record_activity
from flowscope.session import side_by_side
from flowscope.sources.tables import read_flows, read_table
from flowscope.storage import current_table, replace_table


@pytest.fixture(scope="module")
def bundle(spark, data_dir):
    return train_forest(cl.clean_flows(read_flows(spark, f"{data_dir}/sf0.001")), numTrees=3, maxDepth=4)


def test_jobs_side_by_side_all_run_and_report_an_error(spark):
    done, both = [], threading.Barrier(2, timeout=30)

    def fail():
        both.wait()
        raise OSError("stopped")

    def finish():
        both.wait()
        done.append(1)

    with pytest.raises(OSError, match="stopped"):
        side_by_side(fail, finish)
    assert done == [1]


def _brute_incidents(rows, pause=120):
    found = []
    by_source = {}
    for row in rows:
        by_source.setdefault((row[0], row[3]), []).append(row)
    for (source, attack), flows in by_source.items():
        flows.sort(key=lambda r: r[4])
        groups = [[flows[0]]]
        for flow in flows[1:]:
            if (flow[4] - groups[-1][-1][4]).total_seconds() > pause:
                groups.append([])
            groups[-1].append(flow)
        for g in groups:
            found.append((source, attack, g[0][4], g[-1][4], len(g), len({r[1] for r in g} - {None}),
                          len({r[2] for r in g} - {None})))
    return sorted(found, key=str)


def test_incidents_equal_brute_force(spark):
    start = dt.datetime(2024, 1, 1)
    # Pauses of exactly 120 s, one microsecond more, and none; sources and targets that are missing.
    pauses = [0, 120, 120.000001, 1, 119, 121, 0, 240, 60, 60, 60, 500]
    rows = []
    for number, source in enumerate(["10.0.0.1", None, "10.0.0.2"]):
        at = start + dt.timedelta(seconds=37 * number)
        for n, pause in enumerate(pauses * 3):
            at += dt.timedelta(seconds=pause)
            rows.append((source, None if n % 5 == 0 else f"t{n % 4}", None if n % 7 == 0 else n % 3,
                         "DOS" if n % 11 else "SCAN", at))
    df = spark.createDataFrame(rows, "src_ip string, dst_ip string, dst_port int, predicted_class string, msg_ts timestamp")
    assert sorted(map(tuple, incidents(df.repartition(5)).collect()), key=str) == _brute_incidents(rows)
    assert incidents(df.limit(0)).count() == 0


def test_failed_write_leaves_the_old_table(spark, scratch):
    path = f"{scratch}/table"
    assert current_table(spark, path) is None
    replace_table(spark.range(3), path)
    with pytest.raises(Exception):
        replace_table(spark.range(5).select(F.raise_error(F.lit("stopped")).alias("id")), path)
    assert current_table(spark, path).count() == 3
    replace_table(current_table(spark, path).unionByName(spark.range(4)), path)
    assert current_table(spark, path).count() == 7


def test_counters_grow_from_their_own_table_and_events_are_logged_once(spark, data_dir, scratch):
    events, requests, counters = (
        read_table(spark, f"{data_dir}/sf0.001", name) for name in ["api_events", "api_requests", "api_counters"])
    where = (f"{scratch}/log", f"{scratch}/counters")
    first = {r["name"]: r["value"] for r in record_activity(spark, events, requests, counters, *where).collect()}
    again = record_activity(spark, events, requests, current_table(spark, where[1]), *where)
    added = {r["counter_name"]: r["count"] for r in requests.groupBy("counter_name").count().collect()}
    assert {r["name"]: r["value"] for r in again.collect()} == {n: v + added.get(n, 0) for n, v in first.items()}
    assert spark.read.parquet(where[0]).count() == events.count()
