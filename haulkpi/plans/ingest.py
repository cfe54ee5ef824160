"""Incremental ingest: plan windows, validate landed pages, land bronze, advance state.

The run, for the requested entities:

1. ``sync_windows`` plans consecutive update-time windows of N days from each
   entity's start (explicit start, else its checkpoint, else end - N) to the
   run end; the last window is clipped.
2. Each window is matched to landed fetches (equal entity and bounds); a fetch
   is valid per ``sources.pages.fetch_validation``.
3. Windows are processed in (config position, window start) order. The first
   window without a valid fetch stops the run: it and all later windows land
   nothing, and the run is reported failed after writing what landed.
4. Every record of every page row of a valid fetch of a landed window is
   appended to bronze (partitioned by entity).
5. Only then is the new checkpoint written: per entity the end of its last
   completed window (a backfill may move it back); other rows are kept.
6. A manifest of rows landed per requested entity (zeros included) is saved as
   a JSON object with sorted keys.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.plans.warehouse import Warehouse
from haulkpi.settings import RunSettings
from haulkpi.sources import pages as pg
from haulkpi.sources.api import Fetch, fetch_pages
from haulkpi.sources.recorded import recorded_pages
from haulkpi.sources.tables import API_PAGES_SCHEMA, BRONZE_SCHEMA, SYNC_STATE_SCHEMA


class UnknownEntityError(ValueError):
    """A requested entity is not in the entity configuration."""


class SyncStoppedError(RuntimeError):
    """A planned window had no valid fetch; later windows were not landed."""


def requested_entities(entity_config: DataFrame, entities: tuple[str, ...] | list[str] | None) -> DataFrame:
    """Configuration of the requested entities (all by default); unknown names fail."""
    if entities is None:
        return entity_config
    names = entity_config.sparkSession.createDataFrame([(name,) for name in entities], "entity string")
    unknown = sorted(row.entity for row in names.join(entity_config, "entity", "left_anti").distinct().collect())
    if unknown:
        raise UnknownEntityError(f"unknown entities: {', '.join(unknown)}")
    return entity_config.join(names.distinct(), "entity", "left_semi")


def sync_windows(entity_config: DataFrame, sync_state: DataFrame, *, end_at: dt.datetime, start_at: dt.datetime | None = None,
                 window_days: int = 1) -> DataFrame:
    """(entity, position, window_no, window_start, window_end) tiling [start, end_at]."""
    if window_days < 1:
        raise ValueError("window_days must be at least 1")
    end = F.lit(end_at).cast("timestamp_ntz")
    step = F.expr(f"INTERVAL {int(window_days)} DAYS")
    config = entity_config.select("entity", "position")
    start = F.coalesce(F.lit(start_at).cast("timestamp_ntz") if start_at else F.lit(None).cast("timestamp_ntz"),
                       F.col("last_synced_at"), end - step)
    planned = (config.join(sync_state.select("entity", "last_synced_at"), "entity", "left")
               .select("entity", "position", start.alias("_start"))
               .where(F.col("_start") < end))
    starts = F.sequence(F.col("_start"), end - F.expr("INTERVAL 1 MICROSECOND"), step)
    return (planned.select("entity", "position", F.posexplode(starts).alias("_pos", "window_start"))
            .select("entity", "position", (F.col("_pos") + 1).cast("int").alias("window_no"),
                    "window_start", F.least(F.col("window_start") + step, end).alias("window_end")))


@dataclasses.dataclass
class SyncResult:
    landed: DataFrame          # bronze rows appended by this run
    state: DataFrame           # checkpoint after the run
    manifest: DataFrame        # (entity, rows_landed)
    manifest_path: str
    stopped_at: tuple[str, dt.datetime] | None

    @property
    def failed(self) -> bool:
        return self.stopped_at is not None

    def raise_if_failed(self) -> None:
        if self.stopped_at is not None:
            entity, start = self.stopped_at
            raise SyncStoppedError(f"no valid fetch for {entity} window starting {start}")


def _window_status(windows: DataFrame, fetches: DataFrame) -> DataFrame:
    valid = (fetches.where("valid").groupBy("entity", "window_start", "window_end")
             .agg(F.lit(True).alias("has_valid")))
    return windows.join(valid, ["entity", "window_start", "window_end"], "left").select(
        "entity", "position", "window_no", "window_start", "window_end",
        F.coalesce(F.col("has_valid"), F.lit(False)).alias("has_valid"))


def _stop_key(status: DataFrame) -> tuple[int, dt.datetime, str] | None:
    """(position, window_start, entity) of the first window without a valid fetch."""
    row = (status.where(~F.col("has_valid"))
           .agg(F.min(F.struct("position", "window_start", "entity")).alias("k")).collect()[0].k)
    return None if row is None else (row.position, row.window_start, row.entity)


def _before(stop: tuple[int, dt.datetime, str] | None) -> Column:
    if stop is None:
        return F.lit(True)
    position, start, _ = stop
    return ((F.col("position") < F.lit(position))
            | ((F.col("position") == F.lit(position)) & (F.col("window_start") < F.lit(start))))


def manifest_json(counts: DataFrame) -> DataFrame:
    """One-row frame holding the counts as a JSON object with keys sorted."""
    entries = F.array_sort(F.collect_list(F.struct("entity", "rows_landed")))
    return counts.agg(F.to_json(F.map_from_entries(entries)).alias("value"))


def planned_windows(wh: Warehouse, settings: RunSettings) -> DataFrame:
    """Windows that a sync with these settings has to fetch."""
    return sync_windows(requested_entities(wh.table("entity_config"), settings.entities), wh.sync_state(),
                        end_at=settings.resolved_sync_end(), start_at=settings.sync_start,
                        window_days=settings.window_days)


def sync_live(wh: Warehouse, settings: RunSettings, fetch: Fetch, page_size: int = 500) -> SyncResult:
    """Fetch the planned windows from the API, keep the pages as files, and sync from those."""
    settings = settings.replace(sync_end=settings.resolved_sync_end())  # one end for planning and landing
    pages = fetch_pages(planned_windows(wh, settings), wh.table("entity_config"), fetch, page_size=page_size,
                        max_pages=settings.max_pages)
    return run_sync(wh, settings, wh.spark.read.schema(API_PAGES_SCHEMA).parquet(wh.store.append("api_pages", pages)))


def sync_recorded(wh: Warehouse, settings: RunSettings) -> SyncResult:
    """Sync from recorded API answers, from the earliest one on unless the settings name a start."""
    answers = wh.table("api_responses")
    if settings.sync_start is None:
        settings = settings.replace(sync_start=answers.agg(F.min("updated_after")).first()[0])
    return run_sync(wh, settings, recorded_pages(answers, wh.table("entity_config"), settings.max_pages))


def run_sync(wh: Warehouse, settings: RunSettings, pages: DataFrame | None = None) -> SyncResult:
    """Run one sync over ``pages`` (by default the landed page files of ``wh``); see the module docstring."""
    spark = wh.spark
    config = wh.table("entity_config")
    requested = requested_entities(config, settings.entities)
    pulled_at = settings.resolved_pulled_at()
    windows = planned_windows(wh, settings)
    # Only pages of planned windows are parsed, once; validation and landing both read the parsed frame,
    # which is kept for the life of this job and released after the writes.
    bounds = ["entity", "window_start", "window_end"]
    due = (wh.pages() if pages is None else pages).join(windows.select(*bounds), bounds, "left_semi")
    parsed = pg.parse_pages(due, config).persist()
    fetches = pg.validate_parsed(parsed, settings.max_pages)
    status = _window_status(windows, fetches).persist()
    stop = _stop_key(status)
    landed_windows = status.where(_before(stop) & F.col("has_valid"))

    valid_fetches = (fetches.where("valid").select("fetch_id", "entity", "window_start", "window_end")
                     .join(landed_windows.select("entity", "window_start", "window_end"),
                           ["entity", "window_start", "window_end"], "left_semi"))
    landing_pages = parsed.join(valid_fetches.select("fetch_id"), "fetch_id", "left_semi")
    records = pg.page_records(landing_pages)
    bronze = pg.bronze_rows(records, F.lit(pulled_at))
    bronze_path = wh.store.append("bronze_events", bronze.select(*BRONZE_SCHEMA.fieldNames()),
                                  partition_by=["entity"])

    # This run's rows, read back from what was committed (never refetched).
    landed = (spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)
              .select(*BRONZE_SCHEMA.fieldNames()))

    completed = (status.where(_before(stop) & F.col("has_valid"))
                 .groupBy("entity").agg(F.max("window_end").alias("_new")))
    old = wh.sync_state()
    state = (old.join(completed, "entity", "full_outer")
             .select("entity", F.coalesce(F.col("_new"), F.col("last_synced_at")).alias("last_synced_at")))
    wh.store.overwrite("sync_state", state)
    new_state = wh.store.read("sync_state", SYNC_STATE_SCHEMA)

    names = requested.select("entity")
    counts = (names.join(landed.groupBy("entity").agg(F.count(F.lit(1)).alias("rows_landed")),
                         "entity", "left")
              .select("entity", F.coalesce(F.col("rows_landed"), F.lit(0)).cast("bigint").alias("rows_landed")))
    manifest_path = f"{wh.store.root}/sync_manifest/{pulled_at.strftime('%Y%m%d_%H%M%S')}-{uuid.uuid4().hex[:8]}"
    manifest_json(counts).coalesce(1).write.text(manifest_path)
    status.unpersist()
    parsed.unpersist()
    stopped = None if stop is None else (stop[2], stop[1])
    return SyncResult(landed, new_state, counts, manifest_path, stopped)


def land_bronze(wh: Warehouse, pulled_at: dt.datetime, max_pages: int = 2000) -> DataFrame:
    """Append every record of every valid fetch (all windows) to bronze; returns the rows."""
    parsed = pg.parse_pages(wh.pages(), wh.table("entity_config")).persist()
    valid = pg.validate_parsed(parsed, max_pages).where("valid").select("fetch_id")
    bronze = pg.bronze_rows(pg.page_records(parsed.join(valid, "fetch_id", "left_semi")), F.lit(pulled_at))
    path = wh.store.append("bronze_events", bronze.select(*BRONZE_SCHEMA.fieldNames()), partition_by=["entity"])
    parsed.unpersist()
    return wh.spark.read.schema(BRONZE_SCHEMA).parquet(path).select(*BRONZE_SCHEMA.fieldNames())


def validate_fetches(wh: Warehouse, max_pages: int = 2000) -> DataFrame:
    """Fetch-chain report; invalid fetches are also written to a quarantine table."""
    report = pg.fetch_validation(wh.pages(), wh.table("entity_config"), max_pages)
    wh.store.overwrite("quarantine_fetches", report.where(~F.col("valid")))
    return report


def unnest_pages(wh: Warehouse) -> DataFrame:
    """Records of valid pages; invalid pages are quarantined with their payload."""
    parsed = pg.parse_pages(wh.pages(), wh.table("entity_config"))
    wh.store.overwrite("quarantine_pages",
                       parsed.where(F.col("page_reason").isNotNull())
                       .select("page_id", "fetch_id", "entity", "window_start", "window_end",
                               "page_no", F.col("page_reason").alias("reason"), "payload"))
    return pg.page_records(parsed).select("page_id", "fetch_id", "entity", "window_start", "window_end",
                                          "record_no", "record_json")
