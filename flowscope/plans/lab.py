"""Jobs over captures recorded in the lab: a labelled dataset, and a detector trained on it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import attack_family
from flowscope.functions import taxonomy as tx
from flowscope.models.bundle import save_bundle
from flowscope.models.train import score, train_forest
from flowscope.operators import flows as fl
from flowscope.operators.lab import as_labelled_flows, label_by_runs, recorded_flows
from flowscope.plans.captures import candidate_captures
from flowscope.session import work_dir
from flowscope.sources.tables import read_dataset, read_table, table_path, write_dataset
from flowscope.storage import stored

# Features that flow records of captures have; addresses, ports and names are none.
RECORD_FEATURES = ["protocol", *fl.FLOW_COLUMNS[fl.FLOW_COLUMNS.index("flow_duration"):]]


def lab_dataset(spark: SparkSession, captures: DataFrame, runs: DataFrame, out_dir: str) -> DataFrame:
    """Label the flows of captures by the attack runs, and store them for training.

    ``out_dir`` gets the labelled flows as ``lab_flows``, the same in the flow
    table's form as ``labelled_flows``, and failed captures with their error as
    ``failed_captures``. Returns the labelled flows.
    """
    decoded = stored(fl.decode_captures(candidate_captures(captures)), "lab-packets")
    write_dataset(fl.failed_captures(fl.capture_status(decoded)), table_path(out_dir, "failed_captures"))
    write_dataset(label_by_runs(recorded_flows(decoded), runs), table_path(out_dir, "lab_flows"))
    flows = read_dataset(spark, table_path(out_dir, "lab_flows"))
    write_dataset(as_labelled_flows(flows), table_path(out_dir, "labelled_flows"))
    return flows


def _run_dir(spark: SparkSession, name: str) -> str:
    return work_dir(spark, "runs", f"{name}-{uuid.uuid4().hex[:10]}")


def build_lab_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled flows of all lab captures."""
    captures, runs = (read_table(spark, base_dir, name) for name in ("lab_captures", "attack_runs"))
    return lab_dataset(spark, captures, runs, _run_dir(spark, "lab-dataset"))


def detect_recorded_attacks(spark: SparkSession, flows: DataFrame, training: str, out_dir: str) -> DataFrame:
    """Train on labelled flows of paths that contain ``training`` and compare classes on the others.

    ``out_dir`` gets the model bundle and the scored flows as ``detections``. Returns
    for each scored path and family the flows of that family and those predicted
    as it. Flows whose label has no family are left out.
    """
    known = flows.withColumn(tx.TARGET, attack_family("raw_label")).filter(F.col(tx.TARGET) != tx.UNMAPPED)
    recorded = F.col("path").contains(training)
    bundle = train_forest(known.filter(recorded), RECORD_FEATURES)
    save_bundle(spark, bundle, f"{out_dir}/bundle")
    scored = score(known.filter(~recorded), bundle).select(
        "path", "flow_start", "src_ip", "dst_ip", "src_port", "dst_port", "protocol", tx.TARGET, "predicted_class", "confidence")
    write_dataset(scored, table_path(out_dir, "detections"))
    return class_mix(read_dataset(spark, table_path(out_dir, "detections")))


def class_mix(scored: DataFrame) -> DataFrame:
    """Expected and detected flows of each path and family."""
    families = F.array(*(F.lit(f) for f in sorted(set(tx.LABEL_FAMILIES.values()))))
    counts = scored.groupBy("path", tx.TARGET, "predicted_class").agg(F.count(F.lit(1)).alias("n"))
    rows = counts.select("path", "n", tx.TARGET, "predicted_class", F.explode(families).alias("family"))
    return rows.groupBy("path", F.col("family").alias(tx.TARGET)).agg(
        F.sum(F.when(F.col(f"{tx.TARGET}") == F.col("family"), F.col("n")).otherwise(0)).alias("expected_flows"),
        F.sum(F.when(F.col("predicted_class") == F.col("family"), F.col("n")).otherwise(0)).alias("detected_flows"))


def detect_captures_with_live_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detector trained on the training captures' flows, compared on all later captures."""
    return detect_recorded_attacks(spark, build_lab_dataset(spark, base_dir), "/train/", _run_dir(spark, "lab-detector"))
