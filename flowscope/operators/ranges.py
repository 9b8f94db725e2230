"""Running totals and maxima over a whole table, without one task for all rows.

Rows are dealt into ranges of their order. What each range adds is one row, so the
totals before a range are cheap, and only the rows within a range are windowed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowscope.storage import stored


def running(df: DataFrame, by: list[str], order: str, columns: list[str], combine: Callable[[str], Column],
            join: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace ``columns`` by their running value in ``order``, for each group of ``by``.

    ``combine`` aggregates a column (``F.sum``, ``F.max``), ``join`` combines two
    results. The rows of one group and place in the order should be one row.
    """
    ranged = stored(df.repartitionByRange(*by, order).withColumn("_range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_range", *by).agg(*(combine(c).alias(c) for c in columns))
    before = totals.select("_range", *by, *(combine(c).over(earlier).alias(f"_before_{c}") for c in columns))
    inside = Window.partitionBy("_range", *by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    rows = ranged.select("*", *(combine(c).over(inside).alias(f"_inside_{c}") for c in columns))
    rest = [c for c in df.columns if c not in columns]
    return rows.join(before, ["_range", *by]).select(*rest, *(
        F.coalesce(join(F.col(f"_before_{c}"), F.col(f"_inside_{c}")), F.col(f"_inside_{c}")).alias(c) for c in columns))


def running_sum(df: DataFrame, by: list[str], order: str, columns: list[str]) -> DataFrame:
    return running(df, by, order, columns, F.sum, lambda a, b: a + b)


def running_max(df: DataFrame, by: list[str], order: str, columns: list[str]) -> DataFrame:
    return running(df, by, order, columns, F.max, F.greatest)
