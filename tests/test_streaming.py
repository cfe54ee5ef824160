"""Streaming ingest: exactly-once landing across restarts and batch splits."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from haulkpi.operators import silver
from haulkpi.plans.warehouse import Warehouse
from haulkpi.sources.tables import API_PAGES_SCHEMA, BRONZE_SCHEMA, ENTITY_CONFIG_SCHEMA
from haulkpi.streaming.pages import start_page_landing
from haulkpi.streaming.silver import start_silver_tickets
from tests.conftest import bronze_frame

D = dt.datetime


def _config(spark):
    return spark.createDataFrame([("tickets", 1, "q", "data.tickets.nodes", "data.tickets.pageInfo", "first",
                                   "after", "updatedAfter", "updatedBefore", "lastUpdatedAt")], ENTITY_CONFIG_SCHEMA)


def _page(pid, fid, nodes, ok=True):
    payload = json.dumps({"data": {"tickets": {"nodes": nodes, "pageInfo": {"hasNextPage": False}}}}) if ok \
        else json.dumps({"errors": [{"message": "throttled"}], "data": None})
    return (pid, fid, "tickets", D(2026, 1, 1), D(2026, 1, 2), 1, None, 25, D(2026, 1, 2, 6), payload)


def test_page_stream_restart_exactly_once(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    pages_dir = f"{folder}/api_pages.parquet"
    _config(spark).write.parquet(f"{folder}/entity_config.parquet")
    # Made-up pages for the test, landed as two separate files.
    spark.createDataFrame([_page(1, 1, [{"id": "T1"}, {"id": "T2"}]), _page(2, 2, [], ok=False)],
                          API_PAGES_SCHEMA).coalesce(1).write.mode("append").parquet(pages_dir)
    wh = Warehouse.open(spark, folder)
    for q in start_page_landing(wh):
        q.awaitTermination()
    spark.createDataFrame([_page(3, 3, [{"id": "T3"}])], API_PAGES_SCHEMA).coalesce(1).write.mode(
        "append").parquet(pages_dir)
    for q in start_page_landing(wh):
        q.awaitTermination()
    for q in start_page_landing(wh):  # nothing new: lands nothing
        q.awaitTermination()
    landed = spark.read.schema(BRONZE_SCHEMA).parquet(f"{wh.store.root}/bronze_stream/data")
    assert sorted(json.loads(r.record_json)["id"] for r in landed.collect()) == ["T1", "T2", "T3"]
    quarantined = spark.read.parquet(f"{wh.store.root}/quarantine_pages_stream/data").collect()
    assert [(r.page_id, r.reason) for r in quarantined] == [(2, "errors")]


def test_silver_stream_matches_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    # Made-up ticket records for the test.
    first = bronze_frame(spark, "tickets", [{"id": "T1", "netWeight": 3}, {"ticketId": "T2"}])
    first.unionByName(bronze_frame(spark, "orders", [{"id": "O1"}])).coalesce(1).write.parquet(
        f"{folder}/bronze_events.parquet")
    wh = Warehouse.open(spark, folder)
    start_silver_tickets(wh).awaitTermination()
    second = bronze_frame(spark, "tickets", [{"id": "T1", "netWeight": 4}])
    second.coalesce(1).write.mode("append").parquet(f"{folder}/bronze_events.parquet")
    start_silver_tickets(wh, max_files_per_trigger=1).awaitTermination()
    streamed = spark.read.parquet(f"{wh.store.root}/silver_tickets_stream/data")
    batch = silver.normalise(spark.read.schema(BRONZE_SCHEMA).parquet(f"{folder}/bronze_events.parquet"), "tickets")
    assert sorted(map(tuple, streamed.select(*batch.columns).collect()), key=str) == \
        sorted(map(tuple, batch.collect()), key=str)
    assert streamed.count() == 3
