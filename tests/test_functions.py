"""Column functions on small hand-built rows, including odd values."""

import math

from pyspark.sql import functions as F

from flowscope.functions import (
    attack_family, base_name, class_name, file_stem, is_finite, json_number, parse_number, parse_whole, protocol_name,
)


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_parse_number(spark):
    got = _one(spark, parse_number, ["12", " 1250.5 ", "1e3", "-2.5E-1", ".5", "Infinity", "-inf", "INF",
                                     "+infinity", "NaN", "nan", "n/a", "", None, "1d", "0x10", "1,5", '"12"'])
    assert got[:5] == [12.0, 1250.5, 1000.0, -0.25, 0.5]
    assert got[5] == math.inf and got[6] == -math.inf and got[7] == math.inf and got[8] == math.inf
    assert math.isnan(got[9]) and math.isnan(got[10])
    assert got[11:] == [None] * 7


def test_parse_whole(spark):
    got = _one(spark, lambda c: parse_whole(c, "int"), ["80", "80.0", " 443 ", "80.5", "Infinity", "x", None,
                                                        "99999999999"])
    assert got == [80, 80, 443, None, None, None, None, None]
    got = _one(spark, lambda c: parse_whole(c, "bigint"), [
        "9007199254740993.0", "9.007199254740993e15", "9223372036854775807", "9223372036854775808", "8e1", "-3.", "1d"])
    assert got == [9007199254740993, 9007199254740993, 9223372036854775807, None, 80, -3, None]


def test_attack_family_is_exact(spark):
    labels = ["BENIGN", "DDoS", "DDoS ", "ddos", "Portѕcan", "Infiltration - Portscan", "DoS Hulk - Attempted",
              None, "FTP-Patator", "SSH-Patator\t", "DoS Slowhttptest"]
    got = _one(spark, attack_family, labels)
    assert got == ["BENIGN", "DDOS", "OTHER", "OTHER", "OTHER", "PORTSCAN", "OTHER", "OTHER", "BRUTE_FORCE",
                   "OTHER", "DOS_SLOW_HTTP"]


def test_file_stem_and_base_name(spark):
    assert _one(spark, file_stem, ["day1_monday.csv", "/a/b/day3 wednesday+rerun.csv", "c:\\x\\d.csv",
                                   "notes.txt", "x.csv.bak"]) == \
        ["day1_monday", "day3 wednesday+rerun", "d", "", ""]
    assert _one(spark, base_name, ["file:///d/S00%20night%20run%20(copy).pcap", "file:///d/a+b.pcap"]) == \
        ["S00 night run (copy).pcap", "a+b.pcap"]


def test_protocol_name(spark):
    assert _one(spark, protocol_name, [1, 6, 17, 0], "int") == ["ICMP", "TCP", "UDP", "0"]


def test_class_name_unknown(spark):
    got = _one(spark, lambda c: class_name(c, ["BENIGN", "DDOS"]), [0.0, 1.0, 2.0, None, -1.0], "double")
    assert got == ["BENIGN", "DDOS", "UNKNOWN", "UNKNOWN", "UNKNOWN"]


def test_json_number(spark):
    got = _one(spark, json_number, [80.0, 0.25, float("inf"), float("-inf"), float("nan"), None], "double")
    assert got == ["80", "0.25", "Infinity", "-Infinity", "null", "null"]


def test_is_finite(spark):
    got = _one(spark, is_finite, [1.5, -0.0, 1.7e308, math.inf, -math.inf, math.nan, None], "double")
    assert got == [True, True, True, False, False, False, False]
