"""Interleave the sources of a corpus so that any stretch of it holds their target weights.

Documents of a source are cut into blocks. A source with weight ``w`` may place
its j-th block from slot ``(j - 1) / w`` on and must have placed it by slot
``j / w``; of the blocks released, the one with the earliest deadline goes next.
At every slot each source is then less than one block away from its weight.
Weights are taken as they are, in whole-number arithmetic, so nothing drifts
however long the schedule is.

When a source runs out, its slots stay empty and the others go on in proportion.
Once half of the weight has run out, the schedule starts afresh with the sources
that are left, so every document is placed and few slots are empty.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import batched
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.llm.numbering import numbered
from haulkpi.llm.saving import saved

BLOCK_ROWS = 16
FLATTENING = 0.7  # default weight: share of rows to this power, which lifts small sources
BATCH_BLOCKS = 1 << 14


def block_schedule(weights: Sequence[float], blocks: Sequence[int]) -> Iterator[tuple[int, int, int, int, int]]:
    """Every block in order: (source, block within the source, release, deadline, slot).

    Sources of weight 0 come after all others, in equal parts.
    """
    exact = [Fraction(weight) for weight in weights]
    if any(weight < 0 for weight in exact):
        raise ValueError("a target weight is negative")
    scale = lcm(*(weight.denominator for weight in exact))
    whole = [int(weight * scale) for weight in exact]
    placed = [0] * len(blocks)
    start = 0
    while left := [k for k, count in enumerate(blocks) if placed[k] < count]:
        share = {k: whole[k] for k in left if whole[k]} or dict.fromkeys(left, 1)
        total = open_weight = sum(share.values())
        # A source that has run out still takes its slots, or the others would come too early.
        waiting = [(0, -(-total // part), k, 0) for k, part in share.items()]
        heapq.heapify(waiting)
        ready: list[tuple[int, int, int, int]] = []
        slot = 0
        while 2 * open_weight > total:
            while waiting and waiting[0][0] <= slot:
                release, deadline, k, number = heapq.heappop(waiting)
                heapq.heappush(ready, (deadline, k, number, release))
            deadline, k, number, release = heapq.heappop(ready)
            if placed[k] < blocks[k]:
                yield k, placed[k], start + release, start + deadline, start + slot
                placed[k] += 1
                if placed[k] == blocks[k]:
                    open_weight -= share[k]
            number += 1
            heapq.heappush(waiting, (number * total // share[k], -(-(number + 1) * total // share[k]), k, number))
            slot += 1
        start += slot


def _planned(batches: Iterator[pa.RecordBatch], sources: list[str | None], weights: list[float],
             blocks: list[int]) -> Iterator[pa.RecordBatch]:
    for _ in batches:
        for part in batched(block_schedule(weights, blocks), BATCH_BLOCKS):
            of, *numbers = zip(*part)
            yield pa.RecordBatch.from_arrays([pa.array([sources[k] for k in of], pa.string()), *(pa.array(x, pa.int64()) for x in numbers)],
                                             ["of", "at", "release", "deadline", "slot"])


def schedule(documents: DataFrame, weights: Mapping[str | None, float] | None = None, document_id: str = "doc_id",
             source: str = "source", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: its id, source, ``block`` within the source, ``release``, ``deadline`` and ``slot``.

    ``weights`` maps sources to target weights; a source without one weighs as much as its share of rows to the power
    0.7. A null source is a source; repeated ids are rows of their own. One row per source reaches the driver, the
    documents never do. Each slot depends on the one before, so one task works out the order of the blocks, from the
    row counts alone and without holding it.
    """
    rows = documents.select(F.col(document_id).alias("id"), F.col(source).cast("string").alias("source"))
    sizes = rows.groupBy("source").count().orderBy("source").collect()
    total = sum(row["count"] for row in sizes)
    target = [(weights or {}).get(row.source, (row["count"] / total) ** FLATTENING) for row in sizes]
    plan = partial(_planned, sources=[row.source for row in sizes], weights=target, blocks=[-(-row["count"] // block_rows) for row in sizes])
    plan = rows.sparkSession.range(0, 1, 1, 1).mapInArrow(plan, "of string, at long, release long, deadline long, slot long")
    placed = numbered(rows, "source", ["id"], "number").withColumn("block", F.floor(F.col("number") / block_rows))
    return (placed.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
            .select(F.col("id").alias(document_id), F.col("source").alias(source), "block", "release", "deadline", "slot"))


def mixed(documents: DataFrame, weights: Mapping[str | None, float] | None = None, document_id: str = "doc_id",
          source: str = "source") -> DataFrame:
    """All documents with all their columns, sorted into the order of :func:`schedule`."""
    slots = saved(schedule(documents, weights, document_id, source)
                  .groupBy(F.col(document_id).alias("id")).agg(F.min("slot").alias("slot")))
    one = F.col("row")[document_id]  # rows travel as structs, so their columns may have any names
    return (documents.select(F.struct("*").alias("row")).join(slots, one.eqNullSafe(F.col("id")), "left")
            .sort("slot", F.xxhash64(one)).select("row.*"))


def document_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Mixing order of the ``documents`` table of ``folder``."""
    return schedule(spark.read.parquet(f"{folder}/documents.parquet"))
