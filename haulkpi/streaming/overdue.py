"""Report trucks that stand in a yard for too long, as soon as they are overdue.

Bronze is read as a stream whose clock is the landing time. Each visit (a truck's
check-in for a ticket at a yard) is judged once, when it is due or first seen,
whichever is later, by the rows that have landed until then. Rows that land
afterwards change nothing, for which the visit stays in the state.

Visits that began on the same day share ``GROUPS_A_DAY`` states, each with one timer
for its next judgement: a call for each visit would cost far more than the judgement.

Rows of one landing time should arrive together or in batches that follow each other.
"""

from __future__ import annotations

import datetime as dt
import io
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from haulkpi.operators import silver
from haulkpi.plans.warehouse import Warehouse
from haulkpi.sources.tables import BRONZE_SCHEMA, stream_reader_path

LONGEST_STAY = dt.timedelta(minutes=75)
GROUPS_A_DAY = 32  # part of the state's key: a stream with another number cannot go on from its checkpoint
NEVER = np.iinfo(np.int64).max
VISIT = ["ticket_id", "location_id", "truck_id", "check_in"]
REPORT = "ticket_id string, location_id string, truck_id string, check_in_ts timestamp_ntz, due_at timestamp_ntz"


def _judged(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState, stay: int) -> Iterator[pd.DataFrame]:
    """Update a group's visits, and report each once if it is overdue. Times are microseconds, timers milliseconds.

    A visit is kept like a landed row: its first landing, and the earliest departure known at its judgement.
    """
    visits = pd.read_parquet(io.BytesIO(state.get[0])) if state.exists else None
    if not state.hasTimedOut:
        landed = pd.concat(rows)[[*VISIT, "landed", "gone"]].assign(done=False)
        landed = landed if visits is None else pd.concat([visits, landed], ignore_index=True)
        first = landed.groupby(VISIT, dropna=False, sort=False)["landed"].transform("min")
        in_time = landed["landed"] <= np.maximum(first, landed["check_in"] + stay)
        visits = (landed.assign(gone=landed["gone"].where(in_time, NEVER)).groupby(VISIT, dropna=False, sort=False, as_index=False)
                  .agg({"landed": "min", "gone": "min", "done": "max"}))
    due = visits["check_in"] + stay
    # The watermark stays a millisecond behind the clock, so that a later batch may go on with the same landing time.
    moment, clock = -(-np.maximum(due, visits["landed"]) // 1000), state.getCurrentWatermarkMs() + 1
    judged = ~visits["done"] & (moment <= clock)
    overdue = visits[VISIT].assign(due=due)[judged & (visits["gone"] > due)]
    visits["done"] |= judged
    state.update((visits.to_parquet(index=False),))
    if not visits["done"].all():
        state.setTimeoutTimestamp(max(int(moment[~visits["done"]].min()) - 2, clock))
    if len(overdue):
        yield overdue


def overdue_visits(bronze: DataFrame, longest_stay: dt.timedelta = LONGEST_STAY) -> DataFrame:
    """Stream of overdue visits from a stream of bronze rows; a truck has left once it is loaded or, failing that, ticketed."""
    rows = silver.normalise(bronze, "tickets", keep=["pulled_at"], instants=["check_in_ts", "loaded_ts", "ticket_ts"])
    visits = (rows.where("check_in_ts_utc IS NOT NULL")
              .withColumn("clock", F.col("bronze_pulled_at").cast("timestamp")).withWatermark("clock", "1 millisecond")
              .select(*VISIT[:3], F.unix_micros(F.col("check_in_ts_utc").cast("timestamp")).alias("check_in"), "clock",
                      F.unix_micros("clock").alias("landed"),
                      F.coalesce(F.unix_micros(F.coalesce("loaded_ts_utc", "ticket_ts_utc").cast("timestamp")), F.lit(NEVER)).alias("gone")))
    groups = {"day": F.to_date(F.timestamp_micros("check_in")), "part": F.pmod(F.xxhash64(*VISIT), F.lit(GROUPS_A_DAY))}
    judged = visits.withColumns(groups).groupBy(*groups).applyInPandasWithState(
        partial(_judged, stay=longest_stay // dt.timedelta(microseconds=1)),
        "ticket_id string, location_id string, truck_id string, check_in long, due long",
        "visits binary", "append", GroupStateTimeout.EventTimeTimeout)
    times = [F.timestamp_micros(name).cast("timestamp_ntz").alias(alias) for name, alias in (("check_in", "check_in_ts"), ("due", "due_at"))]
    return judged.select(*VISIT[:3], *times)


def start_overdue_reports(wh: Warehouse, source: str | None = None, max_files_per_trigger: int | None = None, trigger_once: bool = True):
    """Append reports to a sink of their own; a stopped stream goes on from its checkpoint. ``source`` is a bronze folder."""
    path, options = (source, {}) if source else stream_reader_path(wh.spark, wh.inputs, "bronze_events")
    reader = wh.spark.readStream.schema(BRONZE_SCHEMA).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (overdue_visits(reader.parquet(path)).writeStream.format("parquet").outputMode("append")
              .option("path", f"{wh.store.root}/overdue_visits/data").option("checkpointLocation", f"{wh.store.root}/_checkpoints/overdue_visits"))
    return (writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="1 minute")).start()


def overdue_yard_visits(wh: Warehouse) -> DataFrame:
    """Judge all visits in the landed bronze table; returns the reports."""
    start_overdue_reports(wh).awaitTermination()
    return wh.spark.read.schema(REPORT).parquet(f"{wh.store.root}/overdue_visits/data")
