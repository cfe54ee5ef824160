"""The corpus pipeline over the smallest tables."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*documents.columns, "shard", "position"]
    kept = [r.doc_id for r in result.select("doc_id").collect()]
    assert len(kept) == len(set(kept)) and 0.6 * documents.count() < len(kept) < documents.count()
    sizes = [r["count"] for r in result.groupBy("shard").count().collect()]
    assert max(sizes) - min(sizes) <= 1


def test_documents_may_have_columns_of_any_name(spark, data_root, tmp_path):
    names = ["kept", "gone", "_slot", "row", "id", "doc", "of", "file", "place", "before", "count", "slot", "print", "root", "copy"]
    for table in ("labels", "benchmark", "documents"):
        frame = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
        if table == "documents":
            frame = frame.withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
            frame = frame.union(frame.limit(3)).withColumn("text", F.when(F.col("doc_id") % 50 != 7, F.col("text")))
        frame.write.parquet(f"{tmp_path}/{table}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*frame.columns, "shard", "position"]
    rows = result.collect()
    assert len(rows) > 100 and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)


def test_positions_in_a_shard_follow_the_mixed_order(spark, data_root, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files, as for a large corpus
    folder = f"{data_root}/sf0.001"
    mixed = corpus_pipeline.mix_sources(session, session.read.parquet(f"{folder}/documents.parquet"), folder)
    order = [r.doc_id for r in mixed.select("doc_id").collect()]
    mixed.write.option("maxRecordsPerFile", 20).parquet(f"{tmp_path}/mixed")
    docs = session.read.parquet(f"{tmp_path}/mixed")
    assert len(docs.inputFiles()) > 8
    shards = defaultdict(list)
    for r in corpus_pipeline.assign_shards(session, docs, folder).select("shard", "position", "doc_id").collect():
        shards[r.shard].append((r.position, r.doc_id))
    place = {doc: k for k, doc in enumerate(order)}
    assert sum(map(len, shards.values())) == len(order)
    for rows in shards.values():
        assert [position for position, _ in sorted(rows)] == list(range(len(rows)))
        assert [doc for _, doc in sorted(rows)] == sorted((doc for _, doc in rows), key=place.get)
