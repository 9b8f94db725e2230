"""Jobs over the lab web service's events, requests and counters."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowscope.operators import events as ev
from flowscope.session import work_dir
from flowscope.sources.tables import read_table
from flowscope.storage import current_table, replace_table


def defaulted_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.with_event_defaults(read_table(spark, base_dir, "api_events"))


EVENT_DEFAULTS_SQL = """
SELECT id, coalesce(event_type, 'generic_event') AS event_type, coalesce(source, 'unknown') AS source,
       coalesce(message, 'No message') AS message, created_at
FROM api_events
"""


def request_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.count_events(read_table(spark, base_dir, "api_requests"))


COUNT_EVENTS_SQL = """
SELECT counter_name AS name, count(*) AS value, max(requested_at) AS updated_at
FROM api_requests GROUP BY counter_name ORDER BY name
"""


def merged_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.merge_counters(read_table(spark, base_dir, "api_counters"), request_counts(spark, base_dir))


MERGE_COUNTERS_SQL = f"""
WITH inc AS ({COUNT_EVENTS_SQL}),
cur AS (
  SELECT name, value, updated_at FROM api_counters
  UNION ALL SELECT 'requests', 0, NULL WHERE NOT EXISTS (SELECT 1 FROM api_counters WHERE name = 'requests'))
SELECT coalesce(cur.name, inc.name) AS name,
       coalesce(cur.value, 0) + coalesce(inc.value, 0) AS value,
       CASE WHEN inc.name IS NOT NULL THEN inc.updated_at ELSE cur.updated_at END AS updated_at
FROM cur FULL OUTER JOIN inc ON cur.name = inc.name
ORDER BY name
"""


def newest_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.latest(defaulted_events(spark, base_dir))


LATEST_EVENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS position, *
FROM ({EVENT_DEFAULTS_SQL}) e ORDER BY created_at DESC, id DESC LIMIT 5
"""


def record_activity(spark: SparkSession, events: DataFrame, requests: DataFrame, counters: DataFrame,
                    log_path: str, counters_path: str) -> DataFrame:
    """Append defaulted events to the log and replace the counter table.

    Events whose id is already in the log are skipped, so a re-run adds no
    event twice; requests are counted again on a re-run, as the service does.
    The merged counters become current only when they are complete, so a failure
    leaves the old ones. ``counters`` may be the table at ``counters_path`` itself.
    """
    fresh = ev.with_event_defaults(events)
    try:
        log = spark.read.parquet(log_path)
        fresh = ev.append_events(log, fresh)
    except Exception as err:  # first run: no log yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        fresh = fresh.dropDuplicates(["id"])
    fresh.write.mode("append").parquet(log_path)

    merged = ev.merge_counters(counters, ev.count_events(requests))
    replace_table(merged, counters_path)
    return current_table(spark, counters_path).orderBy("name")


def record_api_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run :func:`record_activity` on the stored tables into the work area."""
    out = work_dir(spark, "runs", f"api-{uuid.uuid4().hex[:10]}")
    return record_activity(
        spark,
        read_table(spark, base_dir, "api_events"),
        read_table(spark, base_dir, "api_requests"),
        read_table(spark, base_dir, "api_counters"),
        f"{out}/event_log",
        f"{out}/counters",
    ).select("name", "value", F.col("updated_at"))
