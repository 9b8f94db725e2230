"""What each source did shortly before each of its flows.

A value seen at some moment counts for the window's length after it, so the
counts of a window are those of the values still counting at its end. They come
from sums over time of the moments at which values begin and cease to count.
Repeated values are merged to one row for each span of time before any sorting,
so a source with a large share of all flows is not sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACTIVITY: list[str] = ["recent_flows", "recent_targets", "recent_ports"]


def _changes(begun: DataFrame, count: str) -> DataFrame:
    """Two rows for each of ``begun(src_ip, start, stop, n)``: ``n`` more from start on, ``n`` less from stop on."""
    n = {name: F.col("n") if name == count else F.lit(0).cast("long") for name in ACTIVITY}
    return begun.select("src_ip", F.inline(F.array(
        F.struct(F.col("start").alias("at"), *[value.alias(name) for name, value in n.items()]),
        F.struct(F.col("stop").alias("at"), *[(-value).alias(name) for name, value in n.items()]))))


def source_activity(flows: DataFrame, seconds: int = 60) -> DataFrame:
    """``src_ip``, ``at`` (microseconds) and the counts of the ``seconds`` up to then, both ends included.

    One row for each moment at which a source's counts change, so there is one for
    each time at which it sent a flow. ``recent_flows`` counts rows, repeated ones
    each time; ``recent_targets`` and ``recent_ports`` count distinct ``dst_ip`` and
    ``dst_port``, without NULLs. Flows without a source or time count for nothing.
    """
    length = seconds * 1_000_000
    seen = flows.filter("src_ip is not null and ts is not null").select(
        "src_ip", F.unix_micros("ts").alias("start"), "dst_ip", "dst_port")
    span = lambda at: (F.col(at) - F.pmod(at, F.lit(length))).alias("span")

    rows = seen.groupBy("src_ip", "start").agg(F.count(F.lit(1)).alias("n"))
    changes = _changes(rows.withColumn("stop", F.col("start") + length + 1), "recent_flows")
    for value, count in (("dst_ip", "recent_targets"), ("dst_port", "recent_ports")):
        # Within a span, which is as long as the window, a value never ceases to count between two flows.
        merged = seen.filter(F.col(value).isNotNull()).groupBy("src_ip", value, span("start")).agg(
            F.min("start").alias("start"), F.max("start").alias("last"))
        again = F.lead("start").over(Window.partitionBy("src_ip", value).orderBy("span"))
        changes = changes.union(_changes(
            merged.withColumn("stop", F.least(F.col("last") + length + 1, again)).withColumn("n", F.lit(1).cast("long")), count))

    changes = changes.groupBy("src_ip", "at").agg(*[F.sum(c).alias(c) for c in ACTIVITY]).withColumn("span", span("at"))
    before = Window.partitionBy("src_ip").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("src_ip", "span").agg(*[F.sum(c).alias(c) for c in ACTIVITY]).select(
        "src_ip", "span", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ACTIVITY])
    within = Window.partitionBy("src_ip", "span").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.select("src_ip", "span", "at", *[F.sum(c).over(within).alias(c) for c in ACTIVITY])
    return running.join(carried, ["src_ip", "span"]).select(
        "src_ip", "at", *[(F.col(c) + F.col(f"{c}_before")).alias(c) for c in ACTIVITY])


def with_source_activity(rows: DataFrame, flows: DataFrame, seconds: int = 60) -> DataFrame:
    """Add to ``rows`` what their source did in ``flows`` in the ``seconds`` up to their own time.

    Rows without a source or time get zeros. Columns of the same names are replaced.
    """
    rows = rows.drop(*ACTIVITY)
    activity = source_activity(flows, seconds).withColumnsRenamed({"src_ip": "active_ip", "at": "active_at"})
    same = (F.col("src_ip") == F.col("active_ip")) & (F.unix_micros("ts") == F.col("active_at"))
    return rows.join(activity, same, "left").select(
        *[F.col(f"`{c}`") for c in rows.columns], *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ACTIVITY])
