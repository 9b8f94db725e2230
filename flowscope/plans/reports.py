"""Profiling and preparation reports over the labelled flow table.

Each function takes a session and the folder holding the tables, and returns
the report as a DataFrame. The ``*_SQL`` constants restate the same report in
portable SQL over a view named after the table; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.functions import taxonomy as tx
from flowscope.operators import clean as cl
from flowscope.operators import profile as pr
from flowscope.operators import split as sp
from flowscope.plans import sql
from flowscope.sources.tables import read_flows


def flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_flows(spark, base_dir)


def clean_with_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model-ready rows with ``id`` kept for splitting."""
    return cl.clean_flows(flows(spark, base_dir), keep=["id"])


def keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.keyed_split(clean_with_id(spark, base_dir))


# -- table shape and raw counts ------------------------------------------------

def flow_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the raw labelled flow table."""
    return pr.shape(flows(spark, base_dir))


FLOW_SHAPE_SQL = """
SELECT count(*) AS rows,
       (SELECT count(*) FROM (DESCRIBE labelled_flows)) AS columns
FROM labelled_flows
"""


def flows_per_protocol(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.protocol_counts(flows(spark, base_dir))


PROTOCOL_COUNTS_SQL = """
SELECT protocol, count(*) AS flows FROM labelled_flows
GROUP BY protocol ORDER BY protocol NULLS FIRST
"""


def flows_per_protocol_and_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.protocol_label_counts(flows(spark, base_dir))


PROTOCOL_LABEL_COUNTS_SQL = """
SELECT CASE protocol WHEN 1 THEN 'ICMP' WHEN 6 THEN 'TCP' WHEN 17 THEN 'UDP' END AS protocol_name,
       protocol AS protocol_id, raw_label, count(*) AS flow_count
FROM labelled_flows WHERE protocol IN (1, 6, 17)
GROUP BY protocol, raw_label
ORDER BY protocol_id, flow_count DESC, raw_label NULLS FIRST
"""


def flows_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.day_counts(flows(spark, base_dir))


DAY_COUNTS_SQL = f"""
SELECT {sql.day()} AS day, count(*) AS flows FROM labelled_flows GROUP BY 1 ORDER BY 1
"""


def infinite_rate_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.infinite_rows(flows(spark, base_dir))


INFINITE_RATE_ROWS_SQL = f"""
SELECT id, flow_id, flow_duration, b AS flow_bytes_s, p AS flow_packets_s FROM (
  SELECT id, flow_id, flow_duration, {sql.number('flow_bytes_s')} AS b, {sql.number('flow_packets_s')} AS p
  FROM labelled_flows) t
WHERE coalesce(isinf(b), false) OR coalesce(isinf(p), false)
"""


def first_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.preview(flows(spark, base_dir))


FLOW_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id NULLS LAST, flow_id NULLS FIRST, raw_label NULLS FIRST) AS INTEGER)
         AS position, id, src_ip, dst_ip, src_port, dst_port, protocol, raw_label
FROM labelled_flows
ORDER BY id NULLS LAST, flow_id NULLS FIRST, raw_label NULLS FIRST
LIMIT 5
"""


# -- labels and families --------------------------------------------------------

def label_family_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.label_families(flows(spark, base_dir))


LABEL_FAMILIES_SQL = f"""
SELECT raw_label, {sql.family()} AS attack_category, count(*) AS flows
FROM labelled_flows GROUP BY raw_label
"""


def families_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.family_by_day(flows(spark, base_dir))


FAMILY_BY_DAY_SQL = f"""
SELECT {sql.day()} AS day, {sql.family()} AS attack_category, count(*) AS flows
FROM labelled_flows GROUP BY 1, 2 ORDER BY day, flows DESC, attack_category
"""


def usable_family_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.family_distribution(flows(spark, base_dir))


FAMILY_DISTRIBUTION_SQL = f"""
SELECT raw_label, {sql.family()} AS attack_category, count(*) AS flows
FROM labelled_flows WHERE {sql.ROW_FILTERS}
GROUP BY raw_label ORDER BY attack_category, flows DESC, raw_label
"""


def top_attackers(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.top_attack_sources(flows(spark, base_dir))


TOP_ATTACK_SOURCES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY attack_flows DESC, src_ip NULLS FIRST) AS INTEGER) AS rank, *
FROM (
  SELECT src_ip, count(*) AS attack_flows, count(DISTINCT fam) AS families, count(DISTINCT dst_ip) AS targets
  FROM (SELECT *, {sql.family()} AS fam FROM labelled_flows WHERE {sql.ROW_FILTERS}) t
  WHERE fam <> 'BENIGN' GROUP BY src_ip) s
ORDER BY attack_flows DESC, src_ip NULLS FIRST LIMIT 10
"""


def attacking_sources_per_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.distinct_sources(flows(spark, base_dir))


DISTINCT_SOURCES_APPROX_SQL = f"""
SELECT {sql.day()} AS day, fam AS attack_category, count(DISTINCT src_ip) AS sources
FROM (SELECT *, {sql.family()} AS fam FROM labelled_flows WHERE {sql.ROW_FILTERS}) t
WHERE fam <> 'BENIGN' GROUP BY 1, 2
"""


# -- cleaning ---------------------------------------------------------------------

def funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.cleaning_funnel(flows(spark, base_dir))


CLEANING_FUNNEL_SQL = f"""
WITH c AS (
  SELECT count(*) AS c0,
    count(*) FILTER (WHERE coalesce(attempted_category = -1, false)) AS c1,
    count(*) FILTER (WHERE coalesce(attempted_category = -1, false)
                     AND coalesce(src_port <> 0 AND dst_port <> 0 AND protocol <> 0, false)) AS c2,
    count(*) FILTER (WHERE {sql.ROW_FILTERS}) AS c3,
    count(*) FILTER (WHERE {sql.ROW_FILTERS} AND {sql.finite(sql.number('flow_bytes_s'))}
                     AND {sql.finite(sql.number('flow_packets_s'))}) AS c4
  FROM labelled_flows)
SELECT * FROM (
  SELECT 1 AS step_no, 'drop_attempted' AS step, c0 AS rows_in, c0 - c1 AS removed, c1 AS kept FROM c
  UNION ALL SELECT 2, 'drop_zero_endpoints', c1, c1 - c2, c2 FROM c
  UNION ALL SELECT 3, 'drop_unmapped', c2, c2 - c3, c3 FROM c
  UNION ALL SELECT 4, 'drop_non_finite', c3, c3 - c4, c4 FROM c) s
ORDER BY step_no
"""

PREPARE_TRAINING_FLOWS_SQL = f"SELECT * EXCLUDE (id) FROM ({sql.CLEAN_FLOWS}) c"


def features_per_family(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.feature_summary(cl.clean_flows(flows(spark, base_dir)), tx.FEATURES)


FEATURE_SUMMARY_SQL = f"""
SELECT attack_category, feature, count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM (
  UNPIVOT (SELECT attack_category, {', '.join(f'CAST({f} AS DOUBLE) AS {f}' for f in tx.FEATURES)}
           FROM ({sql.CLEAN_FLOWS}) c)
  ON {', '.join(tx.FEATURES)} INTO NAME feature VALUE v)
GROUP BY attack_category, feature
"""


def rate_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.rate_percentiles(cl.clean_flows(flows(spark, base_dir)))


def catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model features in vector order: every model-ready column but the target."""
    ready = cl.clean_flows(flows(spark, base_dir))
    names = [c for c in ready.columns if c != tx.TARGET]
    return spark.createDataFrame(list(enumerate(names)), "position int, feature string")


FEATURE_CATALOG_SQL = " UNION ALL ".join(
    f"SELECT {i} AS position, '{f}' AS feature" for i, f in enumerate(tx.FEATURES)
)


# -- splits -----------------------------------------------------------------------

def keyed_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    return keyed(spark, base_dir).select("id", "bucket", "split", tx.TARGET)


KEYED_SPLIT_SQL = f"SELECT id, bucket, split, attack_category FROM ({sql.KEYED_SPLIT}) k"


def random_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.random_split(clean_with_id(spark, base_dir)).select("id", "split")


def side_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.split_balance(keyed(spark, base_dir))


SPLIT_BALANCE_SQL = f"""
SELECT split, attack_category, flows, flows / sum(flows) OVER (PARTITION BY split) AS share
FROM (SELECT split, attack_category, count(*) AS flows FROM ({sql.KEYED_SPLIT}) k GROUP BY 1, 2) t
ORDER BY split, flows DESC, attack_category
"""


def training_label_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.label_index(keyed(spark, base_dir).filter(F.col("split") == "train"))


LABEL_INDEX_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY flows DESC, label) - 1 AS INTEGER) AS index, label, flows
FROM (SELECT attack_category AS label, count(*) AS flows FROM ({sql.KEYED_SPLIT}) k
      WHERE split = 'train' GROUP BY 1) t
ORDER BY index
"""


def vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    k = keyed(spark, base_dir)
    return sp.feature_vectors(k.select("id", "split", *tx.FEATURES))


_VECTOR_ITEMS = ", ".join(f"coalesce(CAST({f} AS DOUBLE), CAST('NaN' AS DOUBLE))" for f in tx.FEATURES)

FEATURE_VECTORS_SQL = f"""
SELECT id, split, [{_VECTOR_ITEMS}] AS features
FROM ({sql.KEYED_SPLIT}) k
"""


def scaled_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    k = keyed(spark, base_dir).select("id", "split", *tx.FEATURES)
    scales = sp.feature_scales(spark, k.filter(F.col("split") == "train"))
    return sp.scale_vectors(sp.feature_vectors(k), scales)
