"""Groups of things that are linked to each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.session import new_run_folder


def written(frame: DataFrame) -> DataFrame:
    """Write a frame that is read several times to the shared checkpoint folder, and return what was written.

    What is read back from files starts a plan of its own. A frame from ``checkpoint()`` would still carry all that Spark
    has concluded about its columns, which doubles with every round of a loop until planning takes longer than the work.
    """
    path = f"{new_run_folder(frame.sparkSession, 'steps')}/data"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def linked_groups(links: DataFrame) -> DataFrame:
    """``node`` and ``group`` (the lowest node it is linked to in any number of steps) for every end ``a`` or ``b`` of ``links``.

    Each round merges every node into the first one around it, in an order that is shuffled anew, and goes on with the links
    between what is left. Since that is a fraction of the nodes whatever the links are like, all rounds together cost little
    more than the first, also for long chains. Repeated links are fine.
    """
    ends = written(links.select("a", "b").union(links.select("b", "a")).union(links.select("a", F.col("a"))).distinct())
    nodes = ends.select(F.col("a").alias("node")).distinct()
    merges: list[DataFrame] = []
    ends = ends.where("a != b")
    while not ends.isEmpty():
        def drawn(name: str) -> Column:
            return F.struct(F.xxhash64(F.lit(len(merges)), name).alias("turn"), F.col(name).alias("node"))

        merge = written(ends.groupBy("a").agg(F.min(drawn("b")).alias("first")).select("a", F.least("first", drawn("a"))["node"].alias("into")))
        merges.append(merge)
        ends = written(ends.join(merge, "a").select("b", F.col("into").alias("from"))
                       .join(merge.select(F.col("a").alias("b"), "into"), "b").where("from != into")
                       .select(F.col("from").alias("a"), F.col("into").alias("b")).distinct())
    # From the last round back to the first, each node learns where the one that it was merged into has ended.
    ended = None
    for merge in reversed(merges):
        if ended is not None:
            merge = merge.join(ended.select(F.col("a").alias("into"), F.col("into").alias("end")), "into", "left").select("a", F.coalesce("end", "into").alias("into"))
        ended = merge
    if ended is None:
        return nodes.select("node", F.col("node").alias("group"))
    ended = written(ended)
    lowest = ended.groupBy("into").agg(F.min("a").alias("group"))
    return (nodes.join(ended.join(lowest, "into").select(F.col("a").alias("node"), "group"), "node", "left")
            .select("node", F.coalesce("group", "node").alias("group")))
