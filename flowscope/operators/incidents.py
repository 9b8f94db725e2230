"""Incidents: the attacks of one source and class that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A longer pause between two attacks of a source starts a new incident.
MAX_PAUSE_SECONDS = 120


def incidents(attacks: DataFrame, max_pause: int = MAX_PAUSE_SECONDS) -> DataFrame:
    """One row per incident, with its time span, flows, targets and target ports.

    ``attacks`` has src_ip, dst_ip, dst_port, predicted_class and msg_ts, one row per
    flow. A pause of exactly ``max_pause`` seconds continues an incident. Flows
    without a source are a source of their own; rows without msg_ts belong to no
    incident.

    Time is cut into slots as long as the pause. Attacks within a slot are always
    one incident, so only slots are put in order: a source that sends a third of
    all flows is still one row per slot there.
    """
    pause = max_pause * 1_000_000
    source = F.struct("src_ip", "predicted_class").alias("source")
    placed = attacks.filter(F.col("msg_ts").isNotNull()).select(
        source, F.expr(f"unix_micros(msg_ts) div {pause}").alias("slot"), "msg_ts", "dst_ip", "dst_port")
    slots = placed.groupBy("source", "slot").agg(
        F.min("msg_ts").alias("first"), F.max("msg_ts").alias("last"), F.count(F.lit(1)).alias("flows"))

    in_order = Window.partitionBy("source").orderBy("slot")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    begins = slots.withColumn("begin", F.when(silence.isNull() | (silence > pause), F.col("first")))
    chained = begins.withColumn("started_at", F.max("begin").over(in_order))

    spans = chained.groupBy("source", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("flows").alias("flows"))
    reached = placed.select("source", "slot", "dst_ip", "dst_port").distinct().join(
        chained.select("source", "slot", "started_at"), ["source", "slot"])
    widths = [reached.select("source", "started_at", column).distinct()
              .groupBy("source", "started_at").agg(F.count(column).alias(name))
              for column, name in [("dst_ip", "targets"), ("dst_port", "target_ports")]]
    for width in widths:
        spans = spans.join(width, ["source", "started_at"])
    return spans.select("source.src_ip", "source.predicted_class", "started_at", "ended_at", "flows",
                        "targets", "target_ports")
