"""Land API page files continuously with Structured Streaming.

Page files are read as a file stream; each page is checked on its own (page
checks only: there is no fetch-level check and no stop rule here), valid pages
are unnested into bronze rows (``pulled_at`` is the page's receive time) and
invalid pages go to a quarantine sink with their payload.

Both sinks are file sinks with their own checkpoint folders, so a restart
resumes from the committed offsets: nothing is lost or written twice, however
many micro-batches the input is split into. The entity configuration is a
static table joined to the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.plans.warehouse import Warehouse
from haulkpi.sources import pages as pg
from haulkpi.sources.tables import API_PAGES_SCHEMA, BRONZE_SCHEMA, stream_reader_path


def page_stream(wh: Warehouse, max_files_per_trigger: int | None = None) -> DataFrame:
    path, options = stream_reader_path(wh.spark, wh.inputs, "api_pages")
    reader = wh.spark.readStream.schema(API_PAGES_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_page_landing(wh: Warehouse, source: DataFrame | None = None, trigger_once: bool = True):
    """Start the bronze and quarantine streaming queries; returns both handles."""
    stream = source if source is not None else page_stream(wh)
    parsed = pg.parse_pages(stream, wh.table("entity_config"))
    records = pg.page_records(parsed)
    bronze = pg.bronze_rows(records, F.col("received_at")).select(*BRONZE_SCHEMA.fieldNames())
    quarantine = parsed.where(F.col("page_reason").isNotNull()).select(
        "page_id", "fetch_id", "entity", "window_start", "window_end", "page_no",
        F.col("page_reason").alias("reason"), "payload")
    root = wh.store.root
    queries = []
    for name, frame in (("bronze_stream", bronze), ("quarantine_pages_stream", quarantine)):
        writer = (frame.writeStream.format("parquet")
                  .option("path", f"{root}/{name}/data")
                  .option("checkpointLocation", f"{root}/_checkpoints/{name}")
                  .outputMode("append"))
        writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
        queries.append(writer.start())
    return queries


def land_pages_stream(wh: Warehouse) -> DataFrame:
    """Run the page-landing stream until the available input is processed; returns bronze rows."""
    for query in start_page_landing(wh):
        query.awaitTermination()
    return wh.spark.read.schema(BRONZE_SCHEMA).parquet(f"{wh.store.root}/bronze_stream/data")
