"""Captures that arrive while the extraction job is stopped and started again."""

import os

import pytest

from flowscope.plans import captures as cp
from flowscope.streaming import captures as cs
from tests.test_file_jobs import _capture_files, _put, _stop


@pytest.mark.parametrize("step", [None, "_move_handled", "write_by_file", "batch_folder"])
def test_stream_equals_batch_wherever_it_stops(spark, data_dir, scratch, monkeypatch, step):
    base = os.path.join(data_dir, "sf0.01")
    files = sorted(_capture_files(base).items())
    folders, incoming = cs.CaptureFolders(scratch), f"{scratch}/incoming"
    start = lambda: cs.start_extraction(spark, incoming, folders, max_files=3, available_now=True)
    _put(incoming, files[:4])
    start()
    _put(incoming, files[4:7])
    if step:
        with monkeypatch.context() as patched:
            patched.setattr(cs, step, _stop)
            with pytest.raises(Exception, match="Stopped|_stop"):
                start()
    _put(incoming, files[7:])
    start()
    start()
    got, want = cs.extracted_flows(spark, folders), cp.per_file_flows(spark, base)
    assert got.columns == want.columns and got.count() == want.count()
    assert got.exceptAll(want).isEmpty()
    status = {r.source_file: (r.status, r.packets, r.error) for r in cs.capture_outcomes(spark, folders).collect()}
    assert status == {r.source_file: (r.status, r.packets, r.error) for r in cp.status(spark, base).collect()}
    assert not [n for n in os.listdir(incoming) if n.endswith(".pcap")]
    for folder, kind in ((folders.failed, "failed"), (folders.archive, "processed")):
        assert {n for n in os.listdir(folder) if n.endswith(".pcap")} == {n for n, s in status.items() if s[0] == kind}


def test_name_that_was_handled_is_not_read_again(spark, data_dir, scratch):
    files = [f for f in sorted(_capture_files(os.path.join(data_dir, "sf0.01")).items()) if len(f[1]) > 5000]
    folders, incoming = cs.CaptureFolders(scratch), f"{scratch}/incoming"
    flows = []
    for content in (files[0][1], files[1][1]):
        _put(incoming, [("same.pcap", content)])
        cs.start_extraction(spark, incoming, folders, available_now=True)
        flows.append(sorted(cs.extracted_flows(spark, folders).collect(), key=str))
    assert flows[0] == flows[1] != []
    assert "same.pcap" in os.listdir(incoming) and "same.pcap" in os.listdir(folders.archive)
