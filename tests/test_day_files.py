"""Loading day files: text survives, and a file with other columns fails."""

import csv
import datetime as dt
import os

import pytest

from flowscope.plans.load_days import load_days, loaded_files
from flowscope.plans.prepare import prepare
from flowscope.sources.labelled_csv import DAY_COLUMNS, read_labelled_csv
from flowscope.sources.tables import LABELLED_FLOWS_SCHEMA

NAMES = LABELLED_FLOWS_SCHEMA.names[:-1]


def _row(**changes):
    # A flow made up for the test.
    row = dict.fromkeys(NAMES, 1) | {
        "flow_id": "a-b", "src_ip": "10.0.0.1", "dst_ip": "10.0.0.2", "protocol": 6, "ts": "2026-03-02 09:00:00.123456",
        "flow_bytes_s": "12.5", "flow_packets_s": "3", "packet_length_mean": 0.1, "raw_label": "BENIGN", "attempted_category": -1}
    return row | changes


def _write(folder, name, rows, columns=DAY_COLUMNS, names=NAMES):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\n")
        writer.writerow(columns)
        writer.writerows([[("" if r[n] is None else r[n]) for n in names] for r in rows])


def test_values_and_names_survive(spark, scratch):
    odd = ['a,"b"\nc\r\nd', " padded\t", "Ünïcode – x", "n/a"]
    _write(f"{scratch}/in", "my day+1.csv", [_row(id=i, raw_label=x, flow_bytes_s=" inf ") for i, x in enumerate(odd)])
    _write(f"{scratch}/in", "50%20.x.csv", [_row(id=9, src_port=None, ts=None, raw_label=""), _row(id=9, src_port=None, ts=None, raw_label="")])
    _write(f"{scratch}/in", "notes.txt", [_row(id=99)])
    days = load_days(spark, f"{scratch}/in", f"{scratch}/out")
    assert days.columns == [*LABELLED_FLOWS_SCHEMA.names, "day"]
    rows = {r.id: r for r in days.filter("id < 9").collect()}
    assert [rows[i].raw_label for i in range(4)] == odd
    assert {(r.source_file, r.day, r.flow_bytes_s) for r in rows.values()} == {("my day+1.csv", "my day+1", " inf ")}
    assert rows[0].ts.replace(tzinfo=None).microsecond == 123456 and isinstance(rows[0].ts, dt.datetime)
    other = days.filter("id = 9").collect()
    assert len(other) == 2 and {(r.src_port, r.ts, r.raw_label) for r in other} == {(None, None, None)}
    assert [(r.rows, r.columns) for r in loaded_files(days).collect()] == [(2, 30), (4, 30)]
    assert prepare(spark, f"{scratch}/out", f"{scratch}/ready").count() == 0  # infinite rates and no labels


@pytest.mark.parametrize("change", ["reordered", "renamed", "missing", "bad value"])
def test_other_columns_fail(spark, scratch, change):
    columns, names, row = list(DAY_COLUMNS), list(NAMES), _row()
    if change == "reordered":
        for order in (columns, names):
            order[2], order[4] = order[4], order[2]
    elif change == "renamed":
        columns[3] = "Port"
    elif change == "missing":
        columns, names = columns[:-1], names[:-1]
    else:
        row["src_port"] = "eighty"
    _write(f"{scratch}/in", "good.csv", [_row()])
    _write(f"{scratch}/in", "other.csv", [row], columns, names)
    with pytest.raises(Exception, match="(?i)header|malformed|column"):
        read_labelled_csv(spark, f"{scratch}/in").collect()
