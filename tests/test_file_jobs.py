"""File jobs that are stopped half-way and run again after more files have arrived."""

import os

import pyarrow.parquet as pq
import pytest
from flowscope.plans import captures as cp
from flowscope.plans import ingest_files as jobs
from flowscope.sources.tables import read_table


class Stopped(Exception):
    """Stands for the job being killed."""


def _stop(*args, **kwargs):
    raise Stopped


def _capture_files(base):
    table = pq.read_table(f"{base}/captures.parquet").to_pylist()
    return {os.path.basename(r["path"]): r["content"] for r in table if r["path"].endswith(".pcap") and r["length"]}


def _put(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, content in files:
        with open(os.path.join(folder, name.replace("%20", " ")), "wb") as out:
            out.write(content)


@pytest.mark.parametrize("step", ["_record", "_clear_incoming"])
def test_stopped_extraction_repeats_no_flow(spark, data_dir, scratch, monkeypatch, step):
    base = os.path.join(data_dir, "sf0.01")
    files = sorted(_capture_files(base).items())
    args = [f"{scratch}/{name}" for name in ("incoming", "ledger", "flows", "errors", "failed", "archive")]
    _put(args[0], files[:-1])
    with monkeypatch.context() as patched:
        patched.setattr(jobs, step, _stop)
        with pytest.raises(Stopped):
            jobs.extract_captures(spark, *args)
    _put(args[0], files[-1:])
    jobs.extract_captures(spark, *args)
    got = jobs.extract_captures(spark, *args)
    want = cp.per_file_flows(spark, base)
    assert sorted(map(str, got.select("source_file", "flow_start", "src_ip", "src_port", "dst_ip", "dst_port").collect())) \
        == sorted(map(str, want.select("source_file", "flow_start", "src_ip", "src_port", "dst_ip", "dst_port").collect()))
    status = cp.status(spark, base).collect()
    assert not [name for name in os.listdir(args[0]) if name.endswith(".pcap")]
    for folder, kind in ((args[4], "failed"), (args[5], "processed")):
        moved = {n for n in os.listdir(folder) if n.endswith(".pcap")} if os.path.isdir(folder) else set()
        assert moved == {r["source_file"] for r in status if r["status"] == kind}
    errors = spark.read.parquet(cp.failed_path(spark, base)).collect()
    assert {r["source_file"] for r in errors if r["error"]} == {r["source_file"] for r in status if r["status"] == "failed"}
