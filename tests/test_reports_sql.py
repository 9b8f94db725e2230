"""Each report equals its reference SQL run in DuckDB over the same tables."""

import os

import pytest

from flowscope.plans import api_activity as api
from flowscope.plans import live, prepare, reports
from helpers import duck, rows_equal

CASES = [
    ("flow_shape", reports.flow_shape, reports.FLOW_SHAPE_SQL, False),
    ("protocol_counts", reports.flows_per_protocol, reports.PROTOCOL_COUNTS_SQL, True),
    ("protocol_label_counts", reports.flows_per_protocol_and_label, reports.PROTOCOL_LABEL_COUNTS_SQL, True),
    ("day_counts", reports.flows_per_day, reports.DAY_COUNTS_SQL, True),
    ("infinite_rate_rows", reports.infinite_rate_flows, reports.INFINITE_RATE_ROWS_SQL, False),
    ("flow_preview", reports.first_flows, reports.FLOW_PREVIEW_SQL, True),
    ("label_families", reports.label_family_map, reports.LABEL_FAMILIES_SQL, False),
    ("family_by_day", reports.families_per_day, reports.FAMILY_BY_DAY_SQL, True),
    ("family_distribution", reports.usable_family_counts, reports.FAMILY_DISTRIBUTION_SQL, True),
    ("top_attack_sources", reports.top_attackers, reports.TOP_ATTACK_SOURCES_SQL, True),
    ("cleaning_funnel", reports.funnel, reports.CLEANING_FUNNEL_SQL, True),
    ("prepare_training_flows", prepare.prepare_training_flows, reports.PREPARE_TRAINING_FLOWS_SQL, False),
    ("feature_summary", reports.features_per_family, reports.FEATURE_SUMMARY_SQL, False),
    ("feature_catalog", reports.catalog, reports.FEATURE_CATALOG_SQL, False),
    ("keyed_split", reports.keyed_sides, reports.KEYED_SPLIT_SQL, False),
    ("split_balance", reports.side_balance, reports.SPLIT_BALANCE_SQL, True),
    ("label_index", reports.training_label_index, reports.LABEL_INDEX_SQL, True),
    ("feature_vectors", reports.vectors, reports.FEATURE_VECTORS_SQL, False),
    ("event_defaults", api.defaulted_events, api.EVENT_DEFAULTS_SQL, False),
    ("count_events", api.request_counts, api.COUNT_EVENTS_SQL, True),
    ("merge_counters", api.merged_counters, api.MERGE_COUNTERS_SQL, True),
    ("latest_events", api.newest_events, api.LATEST_EVENTS_SQL, True),
    ("record_api_activity", api.record_api_activity, api.MERGE_COUNTERS_SQL, True),
    ("unprocessed_files", live.new_files, live.UNPROCESSED_FILES_SQL, True),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, scale, name, job, sql, ordered):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    cols, rows = duck(base, sql)
    rows_equal(job(spark, base), cols, rows, ordered=ordered)
