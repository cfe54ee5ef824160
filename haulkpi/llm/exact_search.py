"""Exact top-k search by inner product, one block of vectors at a time.

Components are integers after scaling. Vectors are packed into blocks with the
largest and smallest value of each component. For a query, every block has a
bound on the score that any of its vectors can reach: the sum over components
of the larger product. Blocks are taken from the highest bound down and scored
in full through their stored vectors, until the bound of the next one is below
the k-th score so far. Nothing that could enter the result is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 256
PACK_ROWS = 8192  # vectors that travel together
LANE_ROWS = 1024  # queries answered together
EXACT = 2**53  # whole numbers below this are exact in double precision
WIDE = 2**62  # and below this in 64 bits


def _pack(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Gather rows of ``id``, ``vector``, ``lane`` into rows that hold up to ``most`` of one lane."""
    held: dict[int, list] = {}

    def packed(lane: int) -> pa.RecordBatch:
        ids, vectors = zip(*held.pop(lane))
        return pa.RecordBatch.from_arrays([pa.array([lane], pa.int32()), pa.array([ids], pa.list_(pa.int64())),
                                           pa.array([vectors], pa.list_(pa.list_(pa.int64())))], ["lane", "ids", "vectors"])

    for batch in batches:
        for one, vector, lane in zip(*(column.to_pylist() for column in batch.columns)):
            held.setdefault(lane, []).append((one, vector))
            if len(held[lane]) >= most:
                yield packed(lane)
    for lane in list(held):
        yield packed(lane)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    vectors = column.to_pylist()
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in enumerate(vectors):
        out[row, : len(vector)] = vector
    return out


def top_scores(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, list[tuple]]]:
    """For each query row, its ``k`` best (score, id), ties to the smaller id.

    Products are taken in the narrowest numbers that hold them exactly. One that does not fit 64 bits is an error.
    """
    peak = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0)) * max(1, queries.shape[1])
    kind = float if peak < EXACT else np.int64 if peak < WIDE else object
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    order = np.lexsort((ids, np.argmax(np.abs(vectors.astype(float)), axis=1) if vectors.shape[1] else ids))
    ids, vectors = ids[order], vectors[order]
    blocks = [slice(a, a + BLOCK_ROWS) for a in range(0, len(ids), BLOCK_ROWS)]
    high = np.array([vectors[b].max(axis=0) for b in blocks])
    low = np.array([vectors[b].min(axis=0) for b in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    if kind is object:
        bounds = bounds.astype(float) * (1 + np.sign(bounds.astype(float)) * 1e-12)  # never below the true bound
    for row, query in enumerate(queries):
        best: list[tuple] = []
        for b in np.argsort(-bounds[row], kind="stable"):
            if len(best) == k and bounds[row, b] < best[-1][0]:
                break
            scores, own = vectors[blocks[b]] @ query, ids[blocks[b]]
            if kind is object:
                scores = scores.astype(np.int64)
            if len(best) == k:
                near = np.flatnonzero(scores >= best[-1][0])
                scores, own = scores[near], own[near]
            if len(scores) > k:
                first = np.lexsort((own, -scores))[:k]
                scores, own = scores[first], own[first]
            best = sorted([*best, *((int(s), int(i)) for s, i in zip(scores, own))], key=lambda x: (-x[0], x[1]))[:k]
        yield row, best


def _answer(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            asked, at, ids, vectors = (batch.column(c)[row].values for c in range(4))
            width = max((len(x) for x in (*at, *vectors)), default=0)
            queries, held = _matrix(at, width), _matrix(vectors, width)
            rows = [(q, rank, one, score) for q, best in top_scores(queries, ids.to_numpy(), held, k)
                    for rank, (score, one) in enumerate(best)]
            number, _, found, score = zip(*rows) if rows else ((), (), (), ())
            number = pa.array(number, pa.int64())
            yield pa.RecordBatch.from_arrays([asked.take(number), at.take(number), pa.array(found, pa.int64()),
                                              pa.array(score, pa.int64())], ["query_id", "query", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query, vector_id: str = "vec_id", vector: str = "embedding",
            k: int = 5, scale: int = 256) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` of the ``k`` best other rows for each query row.

    Components become ``floor(scale * x)``. Ties go to the smaller id. Null vectors and vectors with null or
    non-finite components take no part; shorter vectors count as ending in zeros. Rows with a repeated id are rows of
    their own: each query row gets its own answer and meets all rows but itself. An empty table gives an empty result.
    Scores are exact; a product of two vectors, or of one with itself, that does not fit 64 bits is an error.
    """
    usable = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    too_large = F.raise_error(F.lit("a vector component is too large for exact scores")).cast("long")
    source = (vectors.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
              .where(usable & F.col("id").isNotNull())
              .select("id", F.transform("vector", lambda x: F.when(F.abs(x * scale) < 2.0**63, F.floor(x * scale)).otherwise(too_large)).alias("vector")))
    asked = source.where(is_query(F.col("id"))).groupBy("id", "vector").agg(F.count("*").alias("rows"))
    lanes = asked.count() // LANE_ROWS + 1
    shares = source.count() // (4 * PACK_ROWS) + 1  # of the vectors; each lane meets every share in a task of its own
    pack = "lane int, ids array<long>, vectors array<array<long>>"
    queries = (asked.select("id", "vector", F.pmod(F.xxhash64("id", "vector"), F.lit(lanes)).cast("int").alias("lane"))
               .repartition("lane").mapInArrow(partial(_pack, most=LANE_ROWS), pack)
               .select("lane", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"),
                       F.col("ids").alias("asked"), F.col("vectors").alias("at")))
    held = (source.select("id", "vector", F.lit(0)).mapInArrow(partial(_pack, most=PACK_ROWS), pack)
            .select(F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"),
                    F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int").alias("share"), "ids", "vectors"))
    # One answer more than asked for: a query also meets its own row, which goes afterwards.
    found = (queries.join(held, ["lane", "share"]).select("asked", "at", "ids", "vectors")
             .mapInArrow(partial(_answer, k=k + 1), "query_id long, query array<long>, vec_id long, score long"))
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
    itself = F.expr("vec_id = query_id AND score = aggregate(query, 0L, (a, x) -> a + x * x)")
    own = F.min(F.when(itself, F.col("place"))).over(Window.partitionBy("query_id", "query"))
    found = (found.withColumn("own", F.coalesce(own, F.lit(k + 1))).where(F.col("place") != F.col("own"))
             .withColumn("rank", F.col("place") - (F.col("place") > F.col("own")).cast("int")))
    return (found.join(asked.select(F.col("id").alias("query_id"), F.col("vector").alias("query"), "rows"), ["query_id", "query"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows for every fiftieth vector of the ``embeddings`` table of ``folder``."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), lambda one: one % 50 == 0)
