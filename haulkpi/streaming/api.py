"""Follow the paged API as a stream of update-time windows and land their records in bronze.

Each micro-batch first writes the pages it has fetched, so nothing is fetched twice
after that, then appends the records of complete windows to bronze and moves the
checkpoint of each entity to the end of its last landed window. All three steps can be
run again after a stop: a table that a batch has written is not written a second time.

A window that could not be fetched in full holds back itself and all later windows of
its entity; other entities go on. To take an entity up again, start a new stream from
its checkpoint.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.plans.warehouse import Warehouse
from haulkpi.sources import pages as pg
from haulkpi.sources.recorded import RecordedApi, recorded_windows
from haulkpi.sources.tables import BRONZE_SCHEMA, SYNC_STATE_SCHEMA
from haulkpi.sources.windowed import PAGES, Paging, Window, paging_config, register_api

WINDOW = ["entity", "window_start", "window_end"]
STALLED = "entity string, window_start timestamp_ntz"


def land_windows(pages: DataFrame, batch: int, wh: Warehouse) -> None:
    """Land one micro-batch of fetched pages."""
    key, store = f"batch{batch:09d}", wh.store
    fetched = wh.spark.read.schema(PAGES).parquet(store.append_once("api_stream_pages", pages, key))
    windows = fetched.where("complete IS NOT NULL").select(*WINDOW, "complete")
    stalled = windows.where("NOT complete").select("entity", "window_start")
    store.append_once("stalled_windows", stalled, key)
    held = store.read_appended("stalled_windows", wh.spark.createDataFrame([], STALLED).schema)
    first = held.groupBy("entity").agg(F.min("window_start").alias("held_from"))
    free = (windows.where("complete").join(first, "entity", "left")
            .where("held_from IS NULL OR window_start < held_from").select(*WINDOW))
    due = (fetched.where("page_no IS NOT NULL").join(free, WINDOW, "left_semi")
           .withColumns({"fetch_id": F.xxhash64(*WINDOW), "page_id": F.xxhash64(*WINDOW, "page_no")}))
    records = pg.page_records(pg.parse_pages(due, wh.table("entity_config")))
    bronze = pg.bronze_rows(records, F.col("received_at")).select(*BRONZE_SCHEMA.fieldNames())
    store.append_once("bronze_events", bronze, key, partition_by=["entity"])
    ends = free.groupBy("entity").agg(F.max("window_end").alias("landed"))
    state = (wh.sync_state().join(ends, "entity", "full_outer")
             .select("entity", F.greatest("landed", "last_synced_at").alias("last_synced_at")))
    store.overwrite("sync_state", state.select(*SYNC_STATE_SCHEMA.fieldNames()))


def start_api_landing(wh: Warehouse, api: str, trigger_once: bool = True):
    """Start landing the registered API ``api``; with ``trigger_once`` the stream ends when all due windows are read."""
    writer = (wh.spark.readStream.format(api).load().writeStream.foreachBatch(partial(land_windows, wh=wh))
              .option("checkpointLocation", f"{wh.store.root}/_checkpoints/api_stream"))
    return (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")).start()


def register_recording(wh: Warehouse, api: str, windows: list[Window] | None = None, max_pages: int = 2000) -> None:
    """Register the recorded answers of ``wh`` as API ``api``, for all their windows or those given."""
    answers, config = wh.table("api_responses"), paging_config(wh.table("entity_config"))
    recording = RecordedApi.write(answers, f"{wh.store.root}/recorded_answers/{api}", config)
    known = recorded_windows(answers) if windows is None else windows
    register_api(wh.spark, api, Paging(recording, config, max_pages=max_pages, wait=0.0), lambda: known)


def fetched_pages(wh: Warehouse, max_pages: int = 2000) -> DataFrame:
    """All pages of all recorded windows, fetched once and kept as files."""
    register_recording(wh, "recorded_api", max_pages=max_pages)
    path = wh.store.append("fetched_pages", wh.spark.read.format("recorded_api").load())
    return wh.spark.read.schema(PAGES).parquet(path)


def continuous_sync(wh: Warehouse, max_pages: int = 2000) -> DataFrame:
    """Stream all recorded windows into bronze; returns what landed."""
    register_recording(wh, "recorded_api", max_pages=max_pages)
    start_api_landing(wh, "recorded_api").awaitTermination()
    landed = wh.bronze_appended()
    return landed.select("entity", "window_start", "window_end", "record_json", "record_updated_at")
