"""Connected components of a link table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.llm.saving import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node in ``links`` (``a``, ``b``).

    Each round gives a node the smallest label around it and then follows that
    label once more, so distances to the root halve. Nodes are pointed at by
    label, never gathered by component, so a component may hold any share of
    all nodes. Repeated links, loops and empty tables are fine; null ends are not links.
    """
    both = (links.select("a", "b").union(links.select("b", "a"))
            .where(F.col("a").isNotNull() & F.col("b").isNotNull()).distinct())
    both = saved(both)
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                   .select("node", F.least("node", "b").alias("root")))
    while True:
        around = (both.join(labels.withColumnRenamed("node", "b"), "b")
                  .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        lower = labels.join(around, "node").select("node", "root", F.least("root", "near").alias("low"))
        jump = lower.select(F.col("node").alias("low"), F.col("low").alias("lower"))
        following = saved(lower.join(jump, "low").select("node", F.col("lower").alias("root"),
                                                         (F.col("lower") < F.col("root")).alias("moved")))
        labels = following.select("node", "root")
        if following.where("moved").isEmpty():
            return labels
