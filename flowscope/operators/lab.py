"""Labelling flows of recorded captures by the log of attack runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions import base_name
from flowscope.functions import taxonomy as tx
from flowscope.operators import flows as fl
from flowscope.sources.tables import LABELLED_FLOWS_SCHEMA

# Time span in which flows and runs meet; long runs lie in several.
BUCKET_SECONDS = 600

FLOW_KEY = ["path", "flow_start", "src_ip", "dst_ip", "src_port", "dst_port", "protocol"]


def recorded_flows(decoded: DataFrame) -> DataFrame:
    """Flows of decoded captures, each path on its own, with all features that training needs."""
    dur = F.unix_micros("last_ts") - F.unix_micros("flow_start")
    extra = [
        F.coalesce("fwd_max", F.lit(0)).cast("int").alias("fwd_packet_length_max"),
        F.when(F.col("n") > 1, dur / (F.col("n") - 1)).otherwise(0.0).alias("flow_iat_mean"),
        F.floor((F.col("n") - F.col("n_fwd")) / F.col("n_fwd")).cast("double").alias("down_up_ratio"),
        F.when(F.col("protocol") == 6, dur).otherwise(0).alias("total_tcp_flow_time"),
    ]
    packets = fl.packets(decoded.withColumn("source_file", F.col("path")))
    return fl.flow_features(fl.assign(packets), extra).withColumnRenamed("source_file", "path")


def label_by_runs(flows: DataFrame, runs: DataFrame) -> DataFrame:
    """Add ``run_id`` and ``raw_label`` of the attack run that a flow belongs to.

    A flow belongs to a run between its two addresses, in either order, that was on
    when the flow started; of several runs, that with the smallest id counts. Other
    flows have no run and are BENIGN. Flows and runs meet by addresses and time
    span, so no pair of them is compared that can't match.
    """
    ends = [F.least("src_ip", "dst_ip").alias("low"), F.greatest("src_ip", "dst_ip").alias("high")]
    span = lambda ts: F.floor(F.unix_seconds(ts) / BUCKET_SECONDS)
    log = runs.filter("started_at <= ended_at").select(
        *ends, "run_id", "raw_label", "started_at", "ended_at",
        F.explode(F.sequence(span("started_at"), span("ended_at"))).alias("span"))
    near = flows.select(*FLOW_KEY, *ends, span("flow_start").alias("span")).join(log, ["low", "high", "span"])
    run = F.min(F.struct("run_id", "raw_label")).alias("run")
    matched = near.filter("flow_start between started_at and ended_at").groupBy(FLOW_KEY).agg(run)
    found = flows.join(matched, FLOW_KEY, "left")
    label = F.when(F.col("run").isNull(), tx.BENIGN).otherwise(F.col("run.raw_label"))
    return found.select(*flows.columns, F.col("run.run_id").alias("run_id"), label.alias("raw_label"))


def as_labelled_flows(flows: DataFrame) -> DataFrame:
    """Labelled flows of captures in the form of the flow table, so that the preparation job accepts them.

    ``id`` is a hash of what identifies the flow, and every labelled flow counts as a real attack.
    """
    own = {
        "id": F.xxhash64(*FLOW_KEY), "ts": F.col("flow_start"), "attempted_category": F.lit(-1),
        "flow_id": F.concat_ws("-", "src_ip", "dst_ip", "src_port", "dst_port", "protocol"),
        "source_file": base_name("path"),
    }
    return flows.select(*((own[f.name] if f.name in own else F.col(f.name)).cast(f.dataType).alias(f.name)
                          for f in LABELLED_FLOWS_SCHEMA.fields))
