"""From decoded packets to bidirectional flows and per-flow statistics.

Per capture file, a conversation is a protocol plus an unordered pair of
(address, port) endpoints. Packets are assigned to flows with window
functions partitioned by file and conversation (bounded by the capture file,
which covers one rotation interval): ``lag`` finds idle gaps and a running
``sum`` numbers the flows. Each per-file flow is then reduced to a segment
carrying mergeable statistics (counts, sums, sums of squares, flag counts).

Flows across capture files are stitched from those segments, not from
packets: a segment continues the previous flow unless it starts more than the
gap after every earlier segment of the conversation has ended. Only one row
per segment is windowed, so even a conversation that holds a large share of
all packets reaches the stitching step as a handful of rows per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowscope.functions import base_name
from flowscope.operators.pcap import DECODED_SCHEMA, decode_partition

GAP_SECONDS = 120
CONVERSATION = ["protocol", "ep_lo", "ep_hi"]

# Output columns of a flow record, in order.
FLOW_COLUMNS = [
    "source_file", "flow_start", "src_ip", "dst_ip", "src_port", "dst_port", "protocol",
    "flow_duration", "total_fwd_packets", "total_bwd_packets", "total_fwd_bytes", "total_bwd_bytes",
    "packet_length_mean", "packet_length_std", "flow_bytes_s", "flow_packets_s",
    "syn_flag_count", "fin_flag_count", "rst_flag_count", "psh_flag_count", "ack_flag_count",
]

# TCP flag bits counted per flow.
FLAG_BITS = {"syn": 2, "fin": 1, "rst": 4, "psh": 8, "ack": 16}


def decode_captures(captures: DataFrame) -> DataFrame:
    """Decode capture rows (path, content) into packet rows and per-file errors.

    Processed files give one row per IP packet with ``error`` NULL; failed
    files give one row with the error and no packet fields. ``source_file`` is
    the percent-decoded base name of the path.

    Decoding takes far longer than moving the files' bytes, and a small table of
    captures would be read by one task or two, so the files are dealt out first.
    """
    decoded = captures.select("path", "content").repartition("path").mapInPandas(decode_partition, DECODED_SCHEMA)
    return decoded.withColumn("source_file", base_name("path"))


def packets(decoded: DataFrame) -> DataFrame:
    cols = ["source_file", "packet_no", "ts", "src_ip", "dst_ip", "src_port", "dst_port", "protocol",
            "ip_length", "payload_len", "tcp_flags", "frame_len"]
    return decoded.filter(F.col("error").isNull()).select(*cols)


def capture_status(decoded: DataFrame) -> DataFrame:
    """One row per file: processed or failed, its packet count and error."""
    per = decoded.groupBy("path", "source_file").agg(
        F.count("packet_no").alias("packets"), F.max("error").alias("error")
    )
    return per.select(
        "path", "source_file",
        F.when(F.col("error").isNull(), F.lit("processed")).otherwise(F.lit("failed")).alias("status"),
        F.when(F.col("error").isNull(), F.col("packets")).otherwise(F.lit(0)).cast("bigint").alias("packets"),
        "error",
    )


def failed_captures(status: DataFrame) -> DataFrame:
    """The quarantine table's rows: each failed capture with its error."""
    return status.filter(F.col("status") == "failed").select("path", "source_file", "error")


def with_conversation(pk: DataFrame) -> DataFrame:
    a = F.struct(F.col("src_ip").alias("ip"), F.col("src_port").alias("port"))
    b = F.struct(F.col("dst_ip").alias("ip"), F.col("dst_port").alias("port"))
    return pk.withColumn("ep_lo", F.least(a, b)).withColumn("ep_hi", F.greatest(a, b))


def assign(pk: DataFrame, gap_s: int = GAP_SECONDS) -> DataFrame:
    """Add flow_start, flow_packet_no and forward to each packet (per-file flows)."""
    conv = with_conversation(pk)
    keys = ["source_file", *CONVERSATION]
    order = [F.col("ts"), F.col("packet_no")]
    w = Window.partitionBy(*keys).orderBy(*order)
    us = F.unix_micros("ts")
    gap = us - F.lag(us).over(w)
    flagged = conv.withColumn("_new", F.when(gap.isNull() | (gap > gap_s * 1_000_000), 1).otherwise(0))
    numbered = flagged.withColumn("_flow", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wf = Window.partitionBy(*keys, "_flow").orderBy(*order)
    first = F.first(F.struct("ts", "src_ip", "src_port")).over(wf.rowsBetween(Window.unboundedPreceding, 0))
    return numbered.select(
        "*",
        first["ts"].alias("flow_start"),
        F.row_number().over(wf).cast("int").alias("flow_packet_no"),
        (F.col("src_ip").eqNullSafe(first["src_ip"]) & F.col("src_port").eqNullSafe(first["src_port"]))
        .alias("forward"),
    ).drop("_new", "_flow")


def segments(assigned: DataFrame) -> DataFrame:
    """One row per per-file flow with mergeable statistics.

    Grouped by the same keys the assignment window partitioned on (plus the
    flow start), so Spark reuses that partitioning with no further shuffle.
    """
    first_key = F.struct("ts", "packet_no")
    fwd = F.col("forward")
    pay = F.col("payload_len").cast("bigint")
    aggs = [
        F.max("ts").alias("last_ts"),
        F.min_by(F.struct("src_ip", "dst_ip", "src_port", "dst_port", "packet_no"), first_key).alias("first"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(fwd).alias("n_fwd"),
        F.sum(F.when(fwd, pay).otherwise(0)).alias("b_fwd"),
        F.sum(F.when(~fwd, pay).otherwise(0)).alias("b_bwd"),
        F.sum(pay * pay).alias("sq"),
        F.stddev_samp(pay).alias("sd"),
        F.max(F.when(fwd, pay)).alias("fwd_max"),
    ]
    aggs += [F.count_if((F.col("tcp_flags").bitwiseAND(bit)) != 0).alias(f"{name}_n") for name, bit in FLAG_BITS.items()]
    return assigned.groupBy("source_file", *CONVERSATION, "flow_start").agg(*aggs)


def _features(df: DataFrame, source: str, start: str, end: str, std, extra=()) -> DataFrame:
    """Final flow columns from merged statistics."""
    dur = F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))
    total = (F.col("b_fwd") + F.col("b_bwd")).cast("double")
    n = F.col("n").cast("double")
    return df.select(
        F.col(source).alias("source_file"),
        F.col(start).alias("flow_start"),
        F.col("first.src_ip").alias("src_ip"),
        F.col("first.dst_ip").alias("dst_ip"),
        F.col("first.src_port").alias("src_port"),
        F.col("first.dst_port").alias("dst_port"),
        F.col("protocol").cast("int"),
        dur.alias("flow_duration"),
        F.col("n_fwd").cast("int").alias("total_fwd_packets"),
        (F.col("n") - F.col("n_fwd")).cast("int").alias("total_bwd_packets"),
        F.col("b_fwd").cast("bigint").alias("total_fwd_bytes"),
        F.col("b_bwd").cast("bigint").alias("total_bwd_bytes"),
        (total / n).alias("packet_length_mean"),
        std.alias("packet_length_std"),
        F.when(dur == 0, F.lit(0.0)).otherwise(total * 1_000_000 / dur).alias("flow_bytes_s"),
        F.when(dur == 0, F.lit(0.0)).otherwise(n * 1_000_000 / dur).alias("flow_packets_s"),
        *[F.col(f"{name}_n").cast("int").alias(f"{name}_flag_count") for name in FLAG_BITS],
        *extra,
    )


def flow_features(assigned: DataFrame, extra=()) -> DataFrame:
    """Per-file flow records (duration, counts, sizes, rates, flag counts), and ``extra`` columns of segments."""
    seg = segments(assigned)
    return _features(seg, "source_file", "flow_start", "last_ts", F.coalesce(F.col("sd"), F.lit(0.0)), extra)


def stitched_features(assigned: DataFrame, gap_s: int = GAP_SECONDS) -> DataFrame:
    """Flows across capture files, stitched from per-file segments.

    Segments of one conversation are ordered by (start, file, first packet);
    a segment opens a new flow when it starts more than ``gap_s`` after the
    latest end of all earlier segments, which is exactly when the merged
    packet sequence has an idle gap above ``gap_s`` there. A flow's direction
    is that of its first segment's first packet; later segments whose first
    packet runs the other way have their directions swapped when merged.
    """
    seg = segments(assigned)
    w = Window.partitionBy(*CONVERSATION).orderBy("flow_start", "source_file", F.col("first.packet_no"))
    prev_end = F.max("last_ts").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("flow_start") - F.unix_micros(prev_end)
    seg = seg.withColumn("_new", F.when(prev_end.isNull() | (gap > gap_s * 1_000_000), 1).otherwise(0))
    seg = seg.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    wg = Window.partitionBy(*CONVERSATION, "_g").orderBy("flow_start", "source_file", F.col("first.packet_no"))
    lead = F.first(F.struct(F.col("flow_start").alias("start"), F.col("source_file").alias("file"),
                            F.col("first").alias("first"))).over(wg.rowsBetween(Window.unboundedPreceding, 0))
    seg = seg.withColumn("_lead", lead)
    same_dir = (F.col("first.src_ip").eqNullSafe(F.col("_lead.first.src_ip"))
                & F.col("first.src_port").eqNullSafe(F.col("_lead.first.src_port")))
    n_bwd = F.col("n") - F.col("n_fwd")
    merged = seg.groupBy(*CONVERSATION, "_g").agg(
        F.first("_lead").alias("_lead"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n").alias("n"),
        F.sum(F.when(same_dir, F.col("n_fwd")).otherwise(n_bwd)).alias("n_fwd"),
        F.sum(F.when(same_dir, F.col("b_fwd")).otherwise(F.col("b_bwd"))).alias("b_fwd"),
        F.sum(F.when(same_dir, F.col("b_bwd")).otherwise(F.col("b_fwd"))).alias("b_bwd"),
        F.sum("sq").alias("sq"),
        *[F.sum(f"{name}_n").alias(f"{name}_n") for name in FLAG_BITS],
    )
    merged = merged.select("*", F.col("_lead.start").alias("start"), F.col("_lead.file").alias("file"),
                           F.col("_lead.first").alias("first"))
    n, total, squares = (c.cast("decimal(19,0)") for c in (F.col("n"), F.col("b_fwd") + F.col("b_bwd"), F.col("sq")))
    # Exact in decimals, so that packets of one size have no deviation however many they are.
    spread = (n * squares - total * total).cast("double")
    std = F.when(F.col("n") < 2, F.lit(0.0)).otherwise(F.sqrt(spread / F.col("n") / (F.col("n") - 1)))
    return _features(merged, "file", "start", "last_ts", std)


def live_records(assigned: DataFrame) -> DataFrame:
    """Per-file flows with every feature the live extractor publishes.

    Adds what the flow record lacks: the largest forward payload, the mean
    inter-arrival time (duration over the gaps between packets), the down/up
    packet ratio (0 without forward packets) and the connection time (the
    duration).
    """
    dur = F.unix_micros("last_ts") - F.unix_micros("flow_start")
    n_bwd = F.col("n") - F.col("n_fwd")
    extra = [
        F.coalesce(F.col("fwd_max"), F.lit(0)).cast("double").alias("fwd_packet_length_max"),
        F.when(F.col("n") > 1, dur / (F.col("n") - 1)).otherwise(F.lit(0.0)).alias("flow_iat_mean"),
        F.when(F.col("n_fwd") > 0, n_bwd / F.col("n_fwd")).otherwise(F.lit(0.0)).alias("down_up_ratio"),
        dur.alias("total_tcp_flow_time"),
    ]
    return flow_features(assigned, extra)


def traffic_volume(pk: DataFrame) -> DataFrame:
    """Packets, bytes, distinct sources and time range per file and protocol."""
    return (
        pk.groupBy("source_file", "protocol")
        .agg(
            F.count(F.lit(1)).alias("packets"),
            F.sum(F.col("frame_len").cast("bigint")).alias("frame_bytes"),
            F.sum(F.col("payload_len").cast("bigint")).alias("payload_bytes"),
            F.count_distinct("src_ip").alias("sources"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .orderBy("source_file", "protocol")
    )
