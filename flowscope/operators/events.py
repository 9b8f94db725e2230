"""Event log and request counters of the lab web service, as table operations.

The service inserts one event per call and bumps one counter per request.
Here a batch of events is defaulted and appended, requests are counted per
name, and the counts are merged into the counter table with a full outer
join (an upsert that works on plain Parquet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values the service stores for missing event fields.
EVENT_DEFAULTS = {"event_type": "generic_event", "source": "unknown", "message": "No message"}

# Counter that always exists, seeded at 0.
SEEDED_COUNTER = "requests"


def with_event_defaults(df: DataFrame, defaults: dict[str, str] = EVENT_DEFAULTS) -> DataFrame:
    """Replace NULL event fields by their defaults; empty strings stay."""
    return df.select(
        "id",
        *[F.coalesce(F.col(c), F.lit(v)).alias(c) for c, v in defaults.items()],
        "created_at",
    )


def count_events(df: DataFrame, key: str = "counter_name", ts: str = "requested_at") -> DataFrame:
    """Requests per exact name with the latest request time."""
    return (
        df.groupBy(F.col(key).alias("name"))
        .agg(F.count(F.lit(1)).alias("value"), F.max(ts).alias("updated_at"))
        .orderBy("name")
    )


def merge_counters(current: DataFrame, delta: DataFrame, seed: str | None = SEEDED_COUNTER) -> DataFrame:
    """Upsert increments into counters: add, insert, or keep unchanged.

    Names match exactly. A name with an increment takes the increment's
    ``updated_at``; others keep theirs. ``seed`` is created at 0 when absent.
    """
    cur = current.select(
        F.col("name"), F.col("value").alias("cur_value"), F.col("updated_at").alias("cur_updated_at")
    )
    if seed is not None:
        seeded = cur.sparkSession.createDataFrame([(seed,)], "name string").select(
            "name", F.lit(0).cast("bigint").alias("cur_value"), F.lit(None).cast("timestamp").alias("cur_updated_at")
        )
        cur = cur.unionByName(seeded.join(cur.select("name"), "name", "left_anti"))
    inc = delta.select(
        F.col("name"), F.col("value").alias("inc_value"), F.col("updated_at").alias("inc_updated_at")
    )
    merged = cur.join(inc, "name", "full_outer")
    return merged.select(
        "name",
        (F.coalesce("cur_value", F.lit(0)) + F.coalesce("inc_value", F.lit(0))).cast("bigint").alias("value"),
        F.when(F.col("inc_value").isNotNull(), F.col("inc_updated_at"))
        .otherwise(F.col("cur_updated_at")).alias("updated_at"),
    ).orderBy("name")


def latest(df: DataFrame, n: int = 5, ts: str = "created_at", key: str = "id") -> DataFrame:
    """The ``n`` most recent rows, newest first, ties by larger id first."""
    order = [F.col(ts).desc_nulls_last(), F.col(key).desc_nulls_last()]
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *df.columns) \
        .orderBy("position")


def append_events(log: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """New events not already in the log (by id), each id once.

    Within a batch the first row per id is kept, with no ordering assumption
    beyond the id itself; the result is what gets appended to the log.
    """
    fresh = new.join(log.select(key), key, "left_anti")
    return fresh.dropDuplicates([key])
