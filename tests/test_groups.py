"""Groups of linked things, and the frames that are written on the way to them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from haulkpi.operators.groups import linked_groups, written


def test_written_frames_carry_no_conclusions_about_their_columns(spark):
    frame = written(spark.range(9).select(F.col("id").alias("a"), (F.col("id") % 3).alias("b")).where("a = b"))
    assert sorted(frame.collect()) == [(0, 0), (1, 1), (2, 2)]
    assert frame._jdf.queryExecution().optimizedPlan().constraints().isEmpty()


def test_long_chains_rings_and_lone_nodes_are_grouped(spark):
    names = [f"n{i:04}" for i in range(900)]
    random.Random(5).shuffle(names)
    chain, ring, lone = names[:600], names[600:890], names[890:]
    links = [*zip(chain, chain[1:]), *zip(ring, ring[1:] + ring[:1]), *zip(lone, lone), (chain[0], chain[1])]
    got = {row.node: row.group for row in linked_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {name: min(part) for part in (chain, ring, *([x] for x in lone)) for name in part}
    assert linked_groups(spark.createDataFrame([], "a string, b string")).count() == 0
