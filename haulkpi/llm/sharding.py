"""Shards of equal row counts that keep linked documents together.

Documents with equal texts are linked. From a first spread over all shards,
every round of label propagation moves the linked rows of a shard towards the
shard that holds most of their group, as far as that shard has room for linked
rows. A group that is still spread then, but would fit into one shard, goes to the
one that holds most of it. Shards that this overfills pass on whole groups to those
with room; only the group at the edge of what is passed on is split. Rows without
links fill up what is left, so that the counts of any two shards differ by one at
most. All steps are joins and aggregations; the tables
that carry the rounds hold groups by shard, never documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulkpi.llm.numbering import numbered
from haulkpi.llm.saving import saved

ROUNDS = 4
FIXED_BYTES = 16  # size of a row besides its text
TOGETHER = 100_000  # larger groups are dealt to several tasks when rows are numbered


def _best(cells: DataFrame) -> DataFrame:
    """The shard that holds most of each group, as ``goal``, and the number of rows of the ``group``."""
    votes = cells.groupBy("link", "shard").agg(F.sum("n").alias("votes"))
    return (votes.groupBy("link").agg(F.max(F.struct("votes", F.xxhash64("link", "shard"), "shard")).alias("best"), F.sum("votes").alias("group"))
            .select("link", F.col("best.shard").alias("goal"), "group"))


def _propagated(cells: DataFrame, shards: int, room: float) -> DataFrame:
    """One round over ``cells`` (``link``, ``start``, ``shard``, ``n``): linked rows move towards their neighbours."""
    wishes = cells.join(_best(cells), "link")
    stay = wishes.where("shard = goal").groupBy("goal").agg(F.sum("n").alias("staying"))
    come = wishes.where("shard != goal").groupBy("goal").agg(F.sum("n").alias("coming"))
    quota = (come.join(stay, "goal", "left")
             .select("goal", ((F.lit(room) - F.coalesce("staying", F.lit(0))) / F.col("coming")).alias("open")))
    draw = F.pmod(F.xxhash64("link", "goal", "start"), F.lit(1 << 20)) / (1 << 20)
    moves = (F.col("shard") != F.col("goal")) & (draw < F.col("open"))
    return (wishes.join(F.broadcast(quota), "goal", "left")  # one row per shard
            .select("link", "start", F.when(moves, F.col("goal")).otherwise(F.col("shard")).alias("shard"), "n"))


def balanced_shards(documents: DataFrame, shards: int = 40, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0, without gaps).

    Null texts have size 16 and form a group like any other text. A group larger than a shard is spread over several.
    Repeated ids are rows of their own. An empty table gives an empty result; other columns are ignored.
    """
    content = F.col(text).cast("string")
    rows = saved(documents.select(
        F.col(document_id).alias("id"), (F.coalesce(F.octet_length(content), F.lit(0)) + FIXED_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce(content, F.lit("")).cast("binary")).alias("text_crc32"), F.xxhash64(content).alias("link")))
    total = rows.count()
    rows = rows.withColumn("start", F.pmod(F.xxhash64("id", "link"), F.lit(shards)).cast("int"))
    first = rows.groupBy("link", "start").agg(F.count("*").alias("n"))
    linked = first.groupBy("link").agg(F.sum("n").alias("group")).where(F.col("group") > 1).select("link")
    cells = first.join(linked, "link").select("link", "start", F.col("start").alias("shard"), "n")
    for _ in range(ROUNDS):
        cells = saved(_propagated(cells, shards, total / shards))
    whole = F.when(F.col("group") <= total // shards, F.col("goal")).otherwise(F.col("shard"))
    cells = cells.join(_best(cells), "link").select("link", "start", whole.alias("shard"), "group")
    lump = F.when(F.col("group") > TOGETHER, F.xxhash64("link", "id")).otherwise(F.col("link"))
    placed = (rows.join(cells, ["link", "start"], "left")
              .select("id", "size", "text_crc32", "link", lump.alias("lump"), F.coalesce("shard", "start").alias("wish"),
                      F.col("shard").isNull().alias("free")))
    return _filled(placed, shards, total)


def _filled(placed: DataFrame, shards: int, total: int) -> DataFrame:
    """Move the rows that a shard has too many, those without links first, to shards that have too few."""
    spark = placed.sparkSession
    quota = spark.range(shards).select(F.col("id").cast("int").alias("of"), (F.lit(total // shards) + (F.col("id") < total % shards).cast("long")).alias("quota"))
    kept = numbered(placed.withColumn("part", 2 * F.col("wish") + F.col("free").cast("int")), "part", ["link", "id"], "number", ["lump"])
    counts = placed.groupBy("wish").agg(F.count_if(~F.col("free")).alias("linked"), F.count("*").alias("held"))
    room = saved(quota.join(counts, F.col("of") == F.col("wish"), "left")
                 .select("of", "quota", F.coalesce("linked", F.lit(0)).alias("linked"), F.coalesce("held", F.lit(0)).alias("held")))
    place = F.col("number") + F.when(F.col("free"), F.col("linked")).otherwise(0)
    ranked = saved(kept.join(F.broadcast(room), F.col("wish") == F.col("of"))  # one row per shard
                   .select("id", "size", "text_crc32", "link", "lump", "wish", place.alias("slot"), (place >= F.col("quota")).alias("over")))
    missing = F.greatest(F.col("quota") - F.col("held"), F.lit(0))
    upto = F.sum(missing).over(Window.orderBy("of").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    gaps = room.select("of", "held", missing.alias("missing"), upto.alias("upto")).where("missing > 0")
    gaps = gaps.select(F.col("of").alias("shard"), "held", (F.col("upto") - F.col("missing")).alias("since"), "upto")
    moved = numbered(ranked.where("over").withColumn("all", F.lit(0)), "all", ["link", "id"], "number", ["lump"])
    moved = (moved.join(F.broadcast(gaps), (F.col("number") >= F.col("since")) & (F.col("number") < F.col("upto")))
             .select("id", "size", "text_crc32", "shard", (F.col("held") + F.col("number") - F.col("since")).alias("slot")))
    return ranked.where("NOT over").select("id", "size", "text_crc32", F.col("wish").alias("shard"), "slot").union(moved)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of the ``documents`` table of ``folder``, equal in row counts."""
    placed = balanced_shards(spark.read.parquet(f"{folder}/documents.parquet"))
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
