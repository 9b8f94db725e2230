"""The processed-files ledger: which capture and CSV files are still new."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions import base_name


def capture_candidates(captures: DataFrame) -> DataFrame:
    """Non-empty ``.pcap`` files (case-sensitive suffix) by decoded base name."""
    return captures.filter(F.col("path").endswith(".pcap") & (F.col("length") > 0)).select(
        base_name("path").alias("file_name"), F.lit("capture").alias("kind")
    )


def csv_candidates(lines: DataFrame) -> DataFrame:
    return lines.select("file_name").filter(F.col("file_name").endswith(".csv")).select(
        "file_name", F.lit("flow_csv").alias("kind")
    )


def unprocessed(candidates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Candidates whose exact name has no ledger row (any status counts)."""
    done = ledger.select("file_name")
    return candidates.join(done, "file_name", "left_anti").distinct()


def new_files(captures: DataFrame, lines: DataFrame, ledger: DataFrame) -> DataFrame:
    cands = capture_candidates(captures).unionByName(csv_candidates(lines).distinct())
    return unprocessed(cands, ledger).orderBy("kind", "file_name")


def ledger_rows(names: DataFrame, status: str | None = None) -> DataFrame:
    """Ledger rows for handled files, stamped now."""
    st = F.lit(status) if status is not None else F.col("status")
    return names.select("file_name", F.current_timestamp().alias("processed_at"), st.alias("status"))
