"""Cleaning labelled flows into the model-ready table.

The preparation keeps only real attacks and benign traffic with valid
endpoints and a mapped label, parses the two text rates and drops rows whose
rates are not finite. Every step is a native filter, so Catalyst can push the
plain column predicates into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flowscope.functions import attack_family, is_finite, parse_number
from flowscope.functions import taxonomy as tx

# Numeric columns that name or label a flow.
NOT_FEATURES = frozenset({"id", "src_port", "dst_port", "attempted_category"})

# Cleaning steps in the order they are applied.
STEPS: list[str] = ["drop_attempted", "drop_zero_endpoints", "drop_unmapped", "drop_non_finite"]


def attempted_ok(df: DataFrame | None = None):
    """Keep real attacks and benign rows: ``attempted_category = -1``; NULL fails."""
    return F.coalesce(F.col("attempted_category") == -1, F.lit(False))


def endpoints_ok():
    """Both ports and the protocol are non-zero; NULL fails."""
    return F.coalesce(
        (F.col("src_port") != 0) & (F.col("dst_port") != 0) & (F.col("protocol") != 0), F.lit(False)
    )


def mapped_ok():
    return attack_family("raw_label") != F.lit(tx.UNMAPPED)


def rates_ok(cols: Iterable[str] = tx.RATE_COLUMNS, nan: bool = True):
    """All rate columns finite; with ``nan=False`` NaN passes (the original filter)."""
    cond = F.lit(True)
    for c in cols:
        parsed = parse_number(c)
        ok = is_finite(parsed) if nan else (parsed.isNotNull() & ~(F.abs(parsed) == F.lit(float("inf"))))
        cond = cond & F.coalesce(ok, F.lit(False))
    return cond


def drop_attempted(df: DataFrame) -> DataFrame:
    return df.filter(attempted_ok())


def drop_zero_endpoints(df: DataFrame) -> DataFrame:
    return df.filter(endpoints_ok())


def with_family(df: DataFrame, label: str = "raw_label", out: str = tx.TARGET) -> DataFrame:
    return df.withColumn(out, attack_family(label))


def drop_unmapped(df: DataFrame) -> DataFrame:
    return df.filter(mapped_ok())


def cast_numeric(df: DataFrame, cols: Iterable[str] = tx.RATE_COLUMNS) -> DataFrame:
    """Parse the text rate columns that are present into doubles."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: parse_number(c) for c in present})


def drop_non_finite(df: DataFrame, cols: Iterable[str] = tx.RATE_COLUMNS, nan: bool = True) -> DataFrame:
    """Drop rows whose (parsed) rate is NULL, infinite or, by default, NaN."""
    cond = F.lit(True)
    for c in cols:
        ok = is_finite(c) if nan else (F.col(c).isNotNull() & ~(F.abs(F.col(c)) == F.lit(float("inf"))))
        cond = cond & F.coalesce(ok, F.lit(False))
    return df.filter(cond)


def row_filters(df: DataFrame) -> DataFrame:
    """Steps 1 to 3: attempts, zero or NULL endpoints and unmapped labels removed."""
    return drop_unmapped(drop_zero_endpoints(drop_attempted(df)))


def numeric_features(df: DataFrame) -> list[str]:
    """Every column that a model can learn from, in table order: all numbers but ids, ports and labels."""
    return [f.name for f in df.schema.fields if f.name not in NOT_FEATURES
            and (isinstance(f.dataType, NumericType) or f.name in tx.RATE_COLUMNS)]


def clean_flows(df: DataFrame, keep: Iterable[str] = (), features: Iterable[str] = tx.FEATURES) -> DataFrame:
    """The model-ready table: the features in table order plus ``attack_category``.

    ``keep`` names identity columns to carry along (for instance ``id`` for the
    keyed split); they come first.
    """
    wanted = set(features)
    keep = list(keep)
    kept = row_filters(df)
    kept = cast_numeric(kept)
    kept = drop_non_finite(kept)
    kept = with_family(kept)
    return kept.select(*keep, *[F.col(f"`{c}`") for c in df.columns if c in wanted], tx.TARGET)


def cleaning_funnel(df: DataFrame) -> DataFrame:
    """Rows entering, removed and kept at each cleaning step, in one scan.

    Each step's condition includes the previous ones, so a single aggregate of
    ``count_if`` values gives every step; the one-row result is unpivoted.
    """
    s1 = attempted_ok()
    s2 = s1 & endpoints_ok()
    s3 = s2 & mapped_ok()
    s4 = s3 & rates_ok()
    counts = df.agg(
        F.count(F.lit(1)).alias("c0"),
        F.count_if(s1).alias("c1"),
        F.count_if(s2).alias("c2"),
        F.count_if(s3).alias("c3"),
        F.count_if(s4).alias("c4"),
    )
    rows = F.array(*[
        F.struct(
            F.lit(i + 1).alias("step_no"),
            F.lit(name).alias("step"),
            F.col(f"c{i}").alias("rows_in"),
            F.col(f"c{i + 1}").alias("kept"),
        )
        for i, name in enumerate(STEPS)
    ])
    return (
        counts.select(F.inline(rows))
        .select(
            F.col("step_no").cast("int"),
            "step",
            F.col("rows_in").cast("bigint"),
            (F.col("rows_in") - F.col("kept")).cast("bigint").alias("removed"),
            F.col("kept").cast("bigint"),
        )
        .orderBy("step_no")
    )
