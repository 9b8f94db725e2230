"""SQL fragments shared by the reference queries that check the jobs.

The reference queries restate, in plain portable SQL, what each job returns;
tests run them in DuckDB over the same Parquet tables and compare results.
"""

from __future__ import annotations

from flowscope.functions import taxonomy as tx


def number(x: str) -> str:
    """SQL for parsing extractor number text (see ``parse_number``)."""
    t = f"trim(CAST({x} AS VARCHAR))"
    return (
        f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        f"THEN CAST({t} AS DOUBLE) "
        f"WHEN regexp_matches(lower({t}), '^[+-]?(inf|infinity)$') "
        f"THEN (CASE WHEN starts_with({t}, '-') THEN CAST('-Infinity' AS DOUBLE) ELSE CAST('Infinity' AS DOUBLE) END) "
        f"WHEN lower({t}) = 'nan' THEN CAST('NaN' AS DOUBLE) END)"
    )


def finite(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND abs({x}) < CAST('Infinity' AS DOUBLE))"


def family(label: str = "raw_label") -> str:
    """SQL CASE mapping an original label to its attack family."""
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in tx.LABEL_FAMILIES.items())
    return f"(CASE {label} {whens} ELSE '{tx.UNMAPPED}' END)"


def day(source: str = "source_file") -> str:
    return f"coalesce(regexp_extract({source}, '([^/\\\\]*)\\.csv$', 1), '')"


ROW_FILTERS = (
    "coalesce(attempted_category = -1, false) "
    "AND coalesce(src_port <> 0 AND dst_port <> 0 AND protocol <> 0, false) "
    f"AND {family()} <> '{tx.UNMAPPED}'"
)

FEATURE_LIST = ", ".join(
    f"{number(f)} AS {f}" if f in tx.RATE_COLUMNS else f for f in tx.FEATURES
)

# Clean flows with id kept: the body of the model-ready table.
CLEAN_FLOWS = f"""
SELECT id, {FEATURE_LIST}, {family()} AS attack_category
FROM labelled_flows
WHERE {ROW_FILTERS}
  AND {finite(number('flow_bytes_s'))}
  AND {finite(number('flow_packets_s'))}
"""

SPLIT_BUCKET = (
    "CAST(CAST('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) % 100 AS INTEGER)"
)

# Clean flows with their keyed split.
KEYED_SPLIT = f"""
SELECT *, CASE WHEN bucket < 70 THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, {SPLIT_BUCKET} AS bucket FROM ({CLEAN_FLOWS}) c) b
"""
