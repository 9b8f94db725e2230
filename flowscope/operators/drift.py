"""How far the distributions of two tables' columns lie apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.functions import is_finite
from flowscope.operators.ranges import running_sum
from flowscope.storage import stored


def _values(df: DataFrame, features: list[str], side: str) -> DataFrame:
    """How often each feature has each value; NULL, NaN and infinite values are left out."""
    pairs = F.explode(F.array(*(F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features)))
    counted = df.select(pairs.alias("pair")).select("pair.*").filter(is_finite("value")).groupBy("feature", "value").count()
    return counted.select("feature", "value", *(F.when(F.lit(s == side), F.col("count")).otherwise(0).alias(s)
                                                for s in ("training", "live")))


def distribution_distance(training: DataFrame, live: DataFrame, features: list[str]) -> DataFrame:
    """The Kolmogorov-Smirnov distance of each feature between two tables.

    That is the largest difference, over all numbers, between the shares of values
    up to that number. Returns ``feature``, ``training_values``, ``live_values``
    (finite values on each side) and ``distance``, NULL if a side has none. Exact:
    equal values are counted first, and the counts are summed up in ranges. The counts
    are stored, so both tables are read and prepared only once.
    """
    counts = stored(_values(training, features, "training").unionByName(_values(live, features, "live")).groupBy(
        "feature", "value").agg(F.sum("training").alias("training"), F.sum("live").alias("live")), "value-counts")
    sums = running_sum(counts, ["feature"], "value", ["training", "live"])
    sizes = counts.groupBy("feature").agg(F.sum("training").alias("training_values"), F.sum("live").alias("live_values"))
    shares = sums.join(F.broadcast(sizes), "feature").withColumn(
        "apart", F.abs(F.try_divide("training", "training_values") - F.try_divide("live", "live_values")))
    found = shares.groupBy("feature").agg(
        F.first("training_values").alias("training_values"), F.first("live_values").alias("live_values"),
        F.max("apart").alias("distance"))
    named = df_of_names(counts, features).join(found, "feature", "left")
    return named.orderBy("position").select(
        "feature", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("training_values", "live_values")), "distance")


def df_of_names(like: DataFrame, names: list[str]) -> DataFrame:
    return like.sparkSession.createDataFrame(list(enumerate(names)), "position int, feature string")
