"""Capture decoding and flow assembly on captures built in the test."""

import struct

from pyspark.sql import functions as F

from flowscope.operators import flows as fl

T0 = 1_772_700_000  # 2026-03-05, seconds


def _eth_ipv4_tcp(src, dst, sport, dport, flags, payload=0, proto=6):
    ip_src = bytes(int(x) for x in src.split("."))
    ip_dst = bytes(int(x) for x in dst.split("."))
    l4 = struct.pack(">HHIIBBHHH", sport, dport, 0, 0, 5 << 4, flags, 0, 0, 0) if proto == 6 else \
        struct.pack(">HHHH", sport, dport, 8 + payload, 0)
    total = 20 + len(l4) + payload
    ip = struct.pack(">BBHHHBBH4s4s", 0x45, 0, total, 0, 0, 64, proto, 0, ip_src, ip_dst)
    frame = b"\x00" * 12 + b"\x08\x00" + ip + l4 + b"\xaa" * payload
    return frame


def _eth_ipv6_udp(src16, dst16, sport, dport, payload=0):
    l4 = struct.pack(">HHHH", sport, dport, 8 + payload, 0)
    ip = struct.pack(">IHBB", 6 << 28, 8 + payload, 17, 64) + src16 + dst16
    return b"\x00" * 12 + b"\x86\xdd" + ip + l4 + b"\xbb" * payload


def _pcap(records, order="<", nanos=False, snap=96):
    magic = 0xA1B23C4D if nanos else 0xA1B2C3D4
    out = struct.pack(order + "IHHiIII", magic, 2, 4, 0, 0, 65535, 1)
    for sec, frac, frame in records:
        cap = frame[:snap]
        out += struct.pack(order + "IIII", sec, frac, len(cap), len(frame)) + cap
    return out


def _decode(spark, files):
    df = spark.createDataFrame([(f"file:///caps/{n}", c) for n, c in files.items()], "path string, content binary")
    return fl.decode_captures(df)


def test_decode_fields_and_odd_files(spark):
    arp = b"\x00" * 12 + b"\x08\x06" + b"\x00" * 28
    v6a, v6b = bytes.fromhex("fd00" + "00" * 12 + "0a01"), bytes.fromhex("fd00" + "00" * 11 + "01ac1c")
    good = _pcap([
        (T0, 5, _eth_ipv4_tcp("10.0.0.1", "10.0.0.2", 40000, 80, 2, payload=100)),
        (T0, 10, arp),
        (T0 + 1, 0, _eth_ipv6_udp(v6a, v6b, 5353, 53, payload=30)),
    ])
    big_ns = _pcap([(T0, 1_500_999, _eth_ipv4_tcp("10.0.0.3", "10.0.0.4", 1, 2, 18))], order=">", nanos=True)
    files = {
        "good.pcap": good,
        "be ns.pcap": big_ns,
        "cut.pcap": good[:-5],
        "header.pcap": good[:24],
        "ng.pcap": b"\x0a\x0d\x0d\x0a" + b"\x00" * 40,
        "only_arp.pcap": _pcap([(T0, 0, arp)]),
        "tiny.pcap": b"\xd4\xc3",
    }
    decoded = _decode(spark, files)
    status = {r["source_file"]: (r["status"], r["packets"], r["error"]) for r in fl.capture_status(decoded).collect()}
    assert status["good.pcap"][:2] == ("processed", 2) and status["good.pcap"][2] is None
    assert status["be ns.pcap"][:2] == ("processed", 1)
    for bad in ["cut.pcap", "header.pcap", "ng.pcap", "only_arp.pcap", "tiny.pcap"]:
        assert status[bad][0] == "failed" and status[bad][1] == 0 and status[bad][2]
    pk = {(r["source_file"], r["packet_no"]): r for r in fl.packets(decoded).collect()}
    assert set(pk) == {("good.pcap", 0), ("good.pcap", 2), ("be ns.pcap", 0)}
    tcp = pk[("good.pcap", 0)]
    assert (tcp["src_ip"], tcp["dst_ip"], tcp["src_port"], tcp["dst_port"], tcp["protocol"]) == \
        ("10.0.0.1", "10.0.0.2", 40000, 80, 6)
    assert (tcp["ip_length"], tcp["payload_len"], tcp["tcp_flags"], tcp["frame_len"]) == (140, 100, 2, 154)
    udp6 = pk[("good.pcap", 2)]
    assert (udp6["src_ip"], udp6["dst_ip"], udp6["protocol"], udp6["ip_length"], udp6["payload_len"]) == \
        ("fd00::a01", "fd00::1:ac1c", 17, 78, 30)
    assert udp6["tcp_flags"] is None
    ns = pk[("be ns.pcap", 0)]
    assert ns["ts"].microsecond == 1500 and ns["tcp_flags"] == 18


def _packets_df(spark, rows):
    """rows: (file, packet_no, sec, src, dst, sport, dport, payload, flags)."""
    import datetime as dt

    data = [(f, n, dt.datetime.fromtimestamp(T0 + s, dt.timezone.utc).replace(tzinfo=None), a, b, sp, dp, 6,
             40 + p, p, fg, 54 + p) for f, n, s, a, b, sp, dp, p, fg in rows]
    return spark.createDataFrame(data, "source_file string, packet_no long, ts timestamp, src_ip string, "
                                       "dst_ip string, src_port int, dst_port int, protocol int, ip_length int, "
                                       "payload_len int, tcp_flags int, frame_len int")


def test_gap_of_exactly_120_seconds_continues(spark):
    rows = [
        ("a.pcap", 0, 0, "1.1.1.1", "2.2.2.2", 1000, 80, 10, 2),
        ("a.pcap", 1, 120, "2.2.2.2", "1.1.1.1", 80, 1000, 20, 18),
        ("a.pcap", 2, 241, "1.1.1.1", "2.2.2.2", 1000, 80, 30, 16),
    ]
    assigned = fl.assign(_packets_df(spark, rows)).orderBy("packet_no").collect()
    assert [r["flow_packet_no"] for r in assigned] == [1, 2, 1]
    assert [r["forward"] for r in assigned] == [True, False, True]
    feats = fl.flow_features(fl.assign(_packets_df(spark, rows))).orderBy("flow_start").collect()
    assert len(feats) == 2
    f = feats[0]
    assert (f["total_fwd_packets"], f["total_bwd_packets"], f["total_fwd_bytes"], f["total_bwd_bytes"]) == (1, 1, 10, 20)
    assert f["flow_duration"] == 120_000_000 and f["syn_flag_count"] == 2 and f["ack_flag_count"] == 1
    assert abs(f["flow_bytes_s"] - 30 * 1e6 / 120e6) < 1e-12
    single = feats[1]
    assert single["flow_duration"] == 0 and single["flow_bytes_s"] == 0 and single["packet_length_std"] == 0


def test_stitched_flows_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for f, (lo, hi) in enumerate([(0, 60), (60, 120), (100, 400), (500, 560)]):
        for n in range(40):
            sec = rnd.randint(lo, hi)
            fwd = rnd.random() < 0.5
            a, b = ("1.1.1.1", "2.2.2.2") if fwd else ("2.2.2.2", "1.1.1.1")
            sp, dp = (1000, 80) if fwd else (80, 1000)
            rows.append((f"f{f}.pcap", n, sec, a, b, sp, dp, rnd.randint(0, 1400), 16))
    pk = _packets_df(spark, rows)
    got = fl.stitched_features(fl.assign(pk)).orderBy("flow_start").collect()
    ordered = sorted(rows, key=lambda r: (r[2], r[0], r[1]))
    flows, cur = [], [ordered[0]]
    for r in ordered[1:]:
        if r[2] - cur[-1][2] > 120:
            flows.append(cur)
            cur = [r]
        else:
            cur.append(r)
    flows.append(cur)
    assert len(got) == len(flows)
    for g, f in zip(got, flows):
        first = f[0]
        fwd = [r for r in f if (r[3], r[5]) == (first[3], first[5])]
        pays = [r[7] for r in f]
        mean = sum(pays) / len(pays)
        std = (sum((p - mean) ** 2 for p in pays) / (len(pays) - 1)) ** 0.5 if len(pays) > 1 else 0.0
        assert g["source_file"] == first[0] and g["src_ip"] == first[3]
        assert g["total_fwd_packets"] == len(fwd) and g["total_bwd_packets"] == len(f) - len(fwd)
        assert g["total_fwd_bytes"] == sum(r[7] for r in fwd)
        assert abs(g["packet_length_std"] - std) < 1e-6 * max(1.0, std)
        assert g["flow_duration"] == (f[-1][2] - first[2]) * 1_000_000
    per_file = fl.flow_features(fl.assign(pk))
    total = per_file.agg(F.sum(F.col("total_fwd_packets") + F.col("total_bwd_packets"))).first()[0]
    assert total == len(rows) and per_file.count() >= len(got)


def test_captures_of_one_file_are_decoded_by_several_tasks(spark):
    # Contents made up for the test: none is a capture, so each gives one row with its error.
    captures = spark.createDataFrame([(f"/in/{i}.pcap", b"no capture") for i in range(40)], "path string, content binary").coalesce(1)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        tasks = fl.decode_captures(captures).groupBy(F.spark_partition_id().alias("task")).agg(F.count("error").alias("n")).collect()
    finally:
        spark.conf.set(name, before)
    assert len(tasks) > 1 and sum(row["n"] for row in tasks) == 40
