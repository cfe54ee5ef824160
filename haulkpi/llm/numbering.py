"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 256


def numbered(frame: DataFrame, group: str, order: list[str], name: str, spread: list[str] | None = None) -> DataFrame:
    """Add ``name``: numbers from 0, without gaps, to the rows of each value of ``group``.

    Rows are ordered by a hash bucket of ``order`` and then by ``order``, which should tell rows apart. Only one
    bucket of one group is ever sorted in a task, so a group may hold most of the table. Null is a group too.
    ``spread`` names what the bucket is hashed from, if not all of ``order``: rows that agree in it stay neighbours, and
    a task sorts all of them.
    """
    frame = frame.withColumn("_bucket", F.pmod(F.xxhash64(*(spread or order)), F.lit(BUCKETS)).cast("int"))
    sizes = frame.groupBy(group, "_bucket").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy(group).orderBy("_bucket")) - F.col("_size")
    offsets = sizes.select(F.col(group).alias("_group"), F.col("_bucket").alias("_at"), before.alias("_before"))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return (frame.withColumn("_place", place)
            .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
            .withColumn(name, F.col("_before") + F.col("_place") - 1)
            .drop("_bucket", "_group", "_at", "_before", "_place"))
