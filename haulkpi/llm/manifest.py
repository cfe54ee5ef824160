"""A hash tree over a dataset, to prove that single documents are unchanged.

Every document is a leaf, the leaves of a source form a tree, and the roots of
the sources form one more tree, whose root stands for the whole dataset. Levels
are built by a slot pivot: one row for each parent, with a column for each place
among its children. The concatenated columns hash to the parent; without a child's
own column they are its siblings, with which anyone can recompute the root.

A parent is one row however large its source is, so a source may hold most of the
documents. Leaves are numbered by a distributed sort; paths are built from the
root down, and only the last step meets a row for every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.llm.saving import saved

FANOUT = 16
SLOTS = [f"slot{k}" for k in range(FANOUT)]
PARTITION_BITS = 33  # monotonically_increasing_id counts rows in these, below the number of the partition


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 in lowercase hex over the fields, each ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256)


def _ranked(frame: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``tree`` from 0 in ``order`` (``at``) and count them (``size``)."""
    ordered = saved(frame.orderBy("tree", *order).withColumn("at", F.monotonically_increasing_id()))
    part = F.shiftright("at", PARTITION_BITS)
    runs = ordered.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("tree").orderBy("part")) - F.col("rows")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    return (ordered.withColumn("part", part).join(runs, ["tree", "part"])
            .withColumn("at", F.col("at") + F.col("shift")).drop("part", "shift"))


def _parents(nodes: DataFrame) -> DataFrame:
    """One row per ``FANOUT`` consecutive ``nodes``, with their digests as columns. The only node of a tree passes as it is."""
    slot = F.col("at") % FANOUT
    rows = (nodes.groupBy("tree", F.floor(F.col("at") / FANOUT).alias("at"))
            .agg(*(F.max(F.when(slot == k, F.col("digest"))).alias(name) for k, name in enumerate(SLOTS)), F.first("size").alias("below")))
    digest = F.when(F.col("below") == 1, F.col(SLOTS[0])).otherwise(F.sha2(F.concat_ws("", *SLOTS), 256))
    return rows.select("tree", "at", digest.alias("digest"), F.ceil(F.col("below") / FANOUT).alias("size"), "below",
                       F.array_compact(F.array(*SLOTS)).alias("children"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels of parents over ``nodes``, from the lowest to the one with a single node for each tree."""
    left = nodes.agg(F.max("size")).first()[0] or 1
    levels = [saved(_parents(nodes))]
    while left > FANOUT:
        left = -(-left // FANOUT)
        levels.append(saved(_parents(levels[-1])))
    return levels


def _with_path(nodes: DataFrame, parents: DataFrame) -> DataFrame:
    """Give nodes what their parents have: ``path``, the digests to the left and right of each node on the way up, and ``roots``."""
    above = parents.select("tree", F.col("at").alias("up"), F.col("below").alias("among"), F.col("children").alias("run"), "path", "roots")
    left, right = (F.array_join(F.expr(part), "") for part in (f"slice(run, 1, int(at % {FANOUT}))", f"slice(run, int(at % {FANOUT}) + 2, {FANOUT})"))
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    return (nodes.withColumn("up", F.floor(F.col("at") / FANOUT)).join(above, ["tree", "up"])
            .withColumn("path", F.when(F.col("among") == 1, F.col("path")).otherwise(F.concat(step, "path")))
            .drop("up", "among", "run"))


def _down(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest level with paths, given the highest one with them."""
    for level in reversed(levels[:-1]):
        top = _with_path(level, top)
    return top


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def manifest(documents: DataFrame, fields: list[str], document_id: str = "doc_id", source: str = "source",
             received: Column | None = None) -> DataFrame:
    """One row per document: its id, ``leaf``, ``subroot`` of its source, ``root`` and ``path``.

    ``fields`` are the columns hashed into a leaf. Leaves of a source are in the order of their ids (nulls first), rows
    with equal ids in that of their hashes; sources are in byte order, after null. ``received`` is the leaf hash of a copy
    of the document, such as one from another site; it is returned beside the others for a check with ``folded``.

    Null fields, repeated rows and texts of any length are leaves like all others, extra columns are ignored, and an
    empty table gives an empty result.
    """
    leaf = leaf_hash(*(documents[name] for name in fields))
    text = documents[source].cast("string")
    rows = documents.select(F.coalesce(F.concat(F.lit("="), text), F.lit("")).alias("tree"), documents[document_id].alias("id"),
                            leaf.alias("digest"), (leaf if received is None else received).alias("received"))
    leaves = saved(_ranked(rows, ["id", "digest"]))
    levels = _levels(leaves)
    sources = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = saved(_ranked(sources, ["source"]))
    over = _levels(sources)
    root = over[-1].withColumns({"path": F.expr("cast(array() AS array<struct<left: string, right: string>>)"), "roots": F.array("digest")})
    subroots = _with_path(sources, _down(over, root)).select(F.col("source").alias("tree"), "path", F.concat(F.array("digest"), "roots").alias("roots"))
    paths = saved(_down(levels, levels[-1].join(subroots, "tree")))
    return (_with_path(leaves, paths)
            .select(F.col("id").alias(document_id), F.col("digest").alias("leaf"), "received",
                    F.col("roots")[0].alias("subroot"), F.col("roots")[1].alias("root"), "path"))


def checked(proofs: DataFrame) -> DataFrame:
    """Check the received documents of a manifest: ``proof_sha256`` over all siblings, ``folded_root``, and whether it is the root."""
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["left"], step["right"])), "")
    again = proofs.withColumns({"proof_sha256": F.sha2(siblings, 256), "folded_root": folded(F.col("received"), F.col("path"))})
    return again.withColumn("verified", F.col("folded_root") == F.col("root")).drop("path", "received")
