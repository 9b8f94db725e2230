"""Connected components of a graph of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked with, for all nodes in ``links(a, b)``.

    Each step gives a node the smallest root of its neighbours and then that
    root's own root, so distances halve. Steps are written to the shared folder.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")), "roots")
    while True:
        near = (both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("root"), F.col("root").alias("old"))
        own = roots.select(F.col("node").alias("root"), F.col("root").alias("far"))
        step = stored(lower.join(own, "root", "left")
                      .select("node", F.least("root", F.coalesce("far", "root")).alias("root"), "old"), "roots")
        roots = step.drop("old")
        if step.filter("root < old").isEmpty():
            return roots
