"""Prepare a text corpus for training: clean it, mix its sources and cut it into shards.

Every stage takes the session, the documents that the stage before it kept, and
the folder with the ``labels`` and ``benchmark`` tables. Between stages the
documents are written to the shared folder and read again, so a stage that
fails or loses executors starts from whole files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulkpi.llm.decontaminate import without_leaks
from haulkpi.llm.mixing import mixed
from haulkpi.llm.sharding import balanced_shards
from haulkpi.llm.simhash import one_per_group
from haulkpi.llm.toxicity import trained_on_labels, without_toxic
from haulkpi.session import new_run_folder


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, as learned from the ``labels`` table."""
    return without_toxic(docs, trained_on_labels(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    return one_per_group(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share ten words in a row, or a whole shorter item, with the ``benchmark`` table."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that interleaves their sources by weight."""
    return mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add ``shard`` and ``position``, the place of a document in its shard, from 0 and without gaps.

    Positions follow the order in which ``docs`` was written, which only its files still tell; so ``docs`` must be read
    from Parquet files. Earlier columns of these names are replaced. Rows with one id share a shard.
    """
    shards = balanced_shards(docs).groupBy("id").agg(F.min("shard").alias("shard"))
    # Spark numbers the files of a sorted table in order: by task, then by file of the task.
    task = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("long")
    piece = F.regexp_extract(F.col("_metadata.file_name"), r"-c(\d+)\.", 1).cast("long")
    columns = [docs[name] for name in docs.columns if name.lower() not in ("shard", "position")]
    # Documents travel as structs, so their columns may have any names.
    rows = docs.select(F.struct(*columns).alias("doc"), docs["doc_id"].alias("of"), F.struct(task, piece).alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = rows.join(shards, F.col("of").eqNullSafe(F.col("id")))
    # Rows are ranked within one file of one shard; the counts of the files before give the rest of the position.
    counts = rows.groupBy("shard", "file").agg(F.count("*").alias("count"))
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("file")) - F.col("count")
    place = F.row_number().over(Window.partitionBy("shard", "file").orderBy("row")) - 1
    return (rows.withColumn("place", place).join(counts.select("shard", "file", before.alias("before")), ["shard", "file"])
            .select("doc.*", "shard", (F.col("before") + F.col("place")).alias("position")))


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_test_passages),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; read each shard in the order of ``position``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
