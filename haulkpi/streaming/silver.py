"""Keep silver tickets current from the bronze table read as a stream.

Each micro-batch normalises the new ticket rows with the same field
specification as the batch silver job (one output row per bronze ticket row,
nothing deduplicated) and appends them to a file sink. The checkpoint makes a
restart resume without loss or repetition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from haulkpi.operators import silver
from haulkpi.plans.models import silver_schema
from haulkpi.plans.warehouse import Warehouse
from haulkpi.sources.tables import BRONZE_SCHEMA, stream_reader_path


def start_silver_tickets(wh: Warehouse, max_files_per_trigger: int | None = None, trigger_once: bool = True):
    path, options = stream_reader_path(wh.spark, wh.inputs, "bronze_events")
    reader = wh.spark.readStream.schema(BRONZE_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bronze = reader.parquet(path)
    tickets = silver.normalise(bronze, "tickets")
    root = wh.store.root
    writer = (tickets.writeStream.format("parquet")
              .option("path", f"{root}/silver_tickets_stream/data")
              .option("checkpointLocation", f"{root}/_checkpoints/silver_tickets_stream")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")
    return writer.start()


def silver_tickets_stream(wh: Warehouse) -> DataFrame:
    """Run until the available bronze is processed; returns the sink's rows."""
    start_silver_tickets(wh).awaitTermination()
    return wh.spark.read.schema(silver_schema("tickets")).parquet(f"{wh.store.root}/silver_tickets_stream/data")
