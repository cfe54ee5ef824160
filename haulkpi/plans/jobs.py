"""Runnable jobs: each reads the landed tables in a folder and returns a DataFrame.

Every job has the signature ``job(spark, tables_folder, settings=None)``.
Jobs whose product is a table write it through the warehouse's table store
(``settings.warehouse``, where runs go on from each other, or a fresh run
folder under ``spark.checkpoint.dir``) and return what they read back from the committed files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.operators import (alerts, billing, customer_names, dashboard, dispatch, drift, event_orders, fleet, hauler, journeys, pay_matching, plant,
                               quality, silver, stops, versions)
from haulkpi.plans import ingest
from functools import partial

from haulkpi.plans.models import MART_COLUMNS, Models, build_models, read_gold, run_concurrently, silver_schema
from haulkpi.plans.warehouse import Warehouse
from haulkpi.settings import RunSettings
from haulkpi.sources.tables import ALERT_EVENTS_SCHEMA


def _settings(settings: RunSettings | None) -> RunSettings:
    return settings or RunSettings()


def _open(spark: SparkSession, folder: str, settings: RunSettings | None, purpose: str = "warehouse") -> Warehouse:
    return Warehouse.open(spark, folder, _settings(settings).warehouse, purpose)


def _models(wh: Warehouse, settings: RunSettings, latest: bool = False) -> Models:
    return Models(wh.bronze(), settings, latest=latest)


def _written_models(wh: Warehouse, settings: RunSettings, entities=("tickets", "invoices", "hauler_pay"),
                    latest: bool = False) -> Models:
    """Models over silver tables written once to the run store.

    Used where several marts (or several branches of one mart) read the same
    entity: each record is parsed once, and every mart then reads the columnar
    silver copy instead of parsing the JSON again.
    """
    bronze = wh.bronze()

    def frame(entity):
        return versions.latest_silver(bronze, entity) if latest else silver.normalise(bronze, entity)

    tables = {entity: silver.ENTITY_SPECS[entity][0] + ("_latest" if latest else "") for entity in entities}
    run_concurrently([partial(wh.store.overwrite, tables[e], frame(e)) for e in entities])
    written = {silver.ENTITY_SPECS[e][0]: wh.store.read(tables[e], silver_schema(e)) for e in entities}
    return Models(None, settings, silver_tables=written)


# -- silver -------------------------------------------------------------------

def _silver_job(spark: SparkSession, folder: str, settings: RunSettings | None, entity: str) -> DataFrame:
    wh = _open(spark, folder, settings, "silver")
    table, _, _ = silver.ENTITY_SPECS[entity]
    wh.store.overwrite(table, silver.normalise(wh.bronze(), entity))
    return wh.store.read(table, silver_schema(entity))


def silver_tickets(spark, folder, settings=None):
    """Normalised scale tickets, one row per landed ticket record (table replaced)."""
    return _silver_job(spark, folder, settings, "tickets")


def silver_orders(spark, folder, settings=None):
    return _silver_job(spark, folder, settings, "orders")


def silver_dispatch_events(spark, folder, settings=None):
    return _silver_job(spark, folder, settings, "dispatch_events")


def silver_customers(spark, folder, settings=None):
    return _silver_job(spark, folder, settings, "customers")


def silver_invoices(spark, folder, settings=None):
    return _silver_job(spark, folder, settings, "invoices")


def silver_hauler_pay(spark, folder, settings=None):
    return _silver_job(spark, folder, settings, "hauler_pay")


def normalisation_quality(spark, folder, settings=None):
    return silver.normalisation_quality(_open(spark, folder, settings).bronze())


# -- gold ---------------------------------------------------------------------

def ticket_metrics(spark, folder, settings=None):
    return _models(_open(spark, folder, settings), _settings(settings)).ticket_metrics


def lane_hours(spark, folder, settings=None):
    return _models(_open(spark, folder, settings), _settings(settings)).lane_hours()


def delivery_metrics(spark, folder, settings=None):
    return _models(_open(spark, folder, settings), _settings(settings)).delivery_metrics()


def invoice_aging(spark, folder, settings=None):
    return _models(_open(spark, folder, settings), _settings(settings)).invoice_aging()


def hauler_pay_daily(spark, folder, settings=None):
    return _models(_open(spark, folder, settings), _settings(settings)).hauler_pay_daily()


def _gold_job(spark, folder, settings, table: str) -> DataFrame:
    s = _settings(settings)
    wh = _open(spark, folder, settings, "gold")
    # The plant mart reads tickets in two branches; give it a written silver copy.
    models = _written_models(wh, s, ("tickets",)) if table == "gold_plant_ops_daily" else _models(wh, s)
    frame = getattr(models, table.removeprefix("gold_"))()
    wh.store.overwrite(table, frame.select(*MART_COLUMNS[table]))
    return read_gold(wh, table)


def plant_ops_daily(spark, folder, settings=None):
    """Daily plant KPIs per site (gold_plant_ops_daily replaced)."""
    return _gold_job(spark, folder, settings, "gold_plant_ops_daily")


def dispatch_daily(spark, folder, settings=None):
    return _gold_job(spark, folder, settings, "gold_dispatch_daily")


def billing_ar_daily(spark, folder, settings=None):
    return _gold_job(spark, folder, settings, "gold_billing_ar_daily")


def hauler_productivity_daily(spark, folder, settings=None):
    return _gold_job(spark, folder, settings, "gold_hauler_productivity_daily")


def yard_time_percentiles(spark, folder, settings=None):
    """Median and 90th-percentile yard time per site and day."""
    return plant.yard_time_percentiles(_models(_open(spark, folder, settings), _settings(settings)).ticket_metrics)


def plant_ops_daily_lane_once(spark, folder, settings=None):
    wh = _open(spark, folder, settings)
    return _written_models(wh, _settings(settings), ("tickets",)).plant_ops_daily(once_per_lane=True)


def plant_ops_daily_approx(spark, folder, settings=None):
    wh = _open(spark, folder, settings)
    return _written_models(wh, _settings(settings), ("tickets",)).plant_ops_daily(approximate=True)


def dispatch_daily_approx(spark, folder, settings=None):
    return _models(_open(spark, folder, settings), _settings(settings)).dispatch_daily(approximate=True)


def hauler_productivity_daily_approx(spark, folder, settings=None):
    return _models(_open(spark, folder, settings), _settings(settings)).hauler_productivity_daily(approximate=True)


# -- latest versions ----------------------------------------------------------

def latest_record_versions(spark, folder, settings=None):
    return versions.latest_record_versions(_open(spark, folder, settings).bronze())


def plant_ops_daily_dedup(spark, folder, settings=None):
    """Plant mart over latest ticket versions with each lane's hours counted once."""
    wh = _open(spark, folder, settings)
    return _written_models(wh, _settings(settings), ("tickets",), latest=True).plant_ops_daily(once_per_lane=True)


def dispatch_daily_dedup(spark, folder, settings=None):
    return _models(_open(spark, folder, settings), _settings(settings), latest=True).dispatch_daily()


def hauler_productivity_daily_dedup(spark, folder, settings=None):
    return _models(_open(spark, folder, settings), _settings(settings), latest=True).hauler_productivity_daily()


def billing_ar_daily_dedup(spark, folder, settings=None):
    return _models(_open(spark, folder, settings), _settings(settings), latest=True).billing_ar_daily()


# -- alerts and dashboards -----------------------------------------------------

def _marts(spark, folder, settings):
    s = _settings(settings)
    m = _written_models(_open(spark, folder, settings), s, ("tickets", "invoices"))
    return s, m.plant_ops_daily(), m.dispatch_daily(), m.billing_ar_daily()


def _direct(spark, folder, settings) -> tuple[RunSettings, Models]:
    """Marts straight from bronze: nothing is written, and only the records of the marts used are read."""
    return _settings(settings), _models(_open(spark, folder, settings), _settings(settings))


def alert_yard_congestion(spark, folder, settings=None):
    s, m = _direct(spark, folder, settings)
    return alerts.alert_yard_congestion(m.plant_ops_daily(), s.thresholds.yard_time_minutes)


def alert_load_variance(spark, folder, settings=None):
    s, m = _direct(spark, folder, settings)
    return alerts.alert_load_variance(m.plant_ops_daily(), s.thresholds.load_variance_percent)


def alert_late_deliveries(spark, folder, settings=None):
    s, m = _direct(spark, folder, settings)
    return alerts.alert_late_deliveries(m.dispatch_daily(), s.thresholds.late_delivery_minutes)


def alert_ar_aging_risk(spark, folder, settings=None):
    s, m = _direct(spark, folder, settings)
    return alerts.alert_ar_aging_risk(m.billing_ar_daily(), s.thresholds.ar_overdue_amount)


def evaluate_alerts(spark, folder, settings=None):
    s, plant_mart, dispatch_mart, ar = _marts(spark, folder, settings)
    return alerts.evaluate_alerts(plant_mart, dispatch_mart, ar, s.thresholds)


def log_findings(wh: Warehouse, findings: DataFrame, triggered_at: dt.datetime) -> DataFrame:
    """Append findings to the alert log with a UTC trigger time; returns this run's rows."""
    rows = findings.select("alert_name", "severity", "details",
                           F.lit(triggered_at).cast("timestamp_ntz").alias("triggered_at"))
    written = wh.store.append("alert_events", rows)
    return wh.spark.read.schema(ALERT_EVENTS_SCHEMA).parquet(written)


def alert_log(spark, folder, settings=None):
    s = _settings(settings)
    wh = _open(spark, folder, settings, "alerts")
    m = _written_models(wh, s, ("tickets", "invoices"))
    findings = alerts.evaluate_alerts(m.plant_ops_daily(), m.dispatch_daily(), m.billing_ar_daily(), s.thresholds)
    return log_findings(wh, findings, s.resolved_triggered_at())


def latest_kpis(spark, folder, settings=None):
    _, plant_mart, dispatch_mart, ar = _marts(spark, folder, settings)
    return dashboard.latest_kpis(plant_mart, dispatch_mart, ar)


def kpi_trends(spark, folder, settings=None):
    _, m = _direct(spark, folder, settings)
    return dashboard.kpi_trends(m.plant_ops_daily(), m.dispatch_daily())


def ar_buckets_long(spark, folder, settings=None):
    _, m = _direct(spark, folder, settings)
    return dashboard.ar_buckets_long(m.billing_ar_daily())


def hauler_scorecard(spark, folder, settings=None):
    m = _models(_open(spark, folder, settings), _settings(settings))
    return dashboard.hauler_scorecard(m.hauler_productivity_daily())


def kpi_target_compare(spark, folder, settings=None):
    s = _settings(settings)
    wh = _open(spark, folder, settings)
    m = _written_models(wh, s)
    return quality.kpi_target_compare(m.plant_ops_daily(), m.dispatch_daily(), m.hauler_productivity_daily(),
                                      m.billing_ar_daily(), wh.table("kpi_targets"))


def site_daily_overview(spark, folder, settings=None):
    m = _written_models(_open(spark, folder, settings), _settings(settings), ("tickets",))
    return dispatch.site_daily_overview(m.plant_ops_daily(), m.dispatch_daily())


# -- extensions and quality -----------------------------------------------------

def tickets_utc(spark, folder, settings=None):
    return quality.tickets_utc(_open(spark, folder, settings).bronze(), _settings(settings).tenant_zone)


def ar_history(spark, folder, settings=None, first_date: dt.date | None = None,
               last_date: dt.date | None = None):
    """Daily AR snapshots over [first_date, last_date], each as-of date a partition."""
    s = _settings(settings)
    wh = _open(spark, folder, settings, "ar-history")
    last = last_date or s.resolved_as_of_date()
    first = first_date or (last - dt.timedelta(days=30))
    rows = silver.normalise(wh.bronze(), "invoices", keep=["pulled_at"]).withColumn(
        "landed_on", F.to_date("bronze_pulled_at"))
    history = billing.ar_history(rows, first, last)
    wh.store.upsert_partitions("gold_ar_history", history, ["as_of_date"])
    return read_gold_like(wh, "gold_ar_history", MART_COLUMNS["gold_billing_ar_daily"])


def ar_movements_daily(spark, folder, settings=None):
    """What moved open receivables between landing days: new invoices, rises and falls."""
    bronze = _open(spark, folder, settings).bronze()
    return billing.ar_movements_daily(silver.normalise(bronze, "invoices", keep=["pulled_at", "record_json"]))


def ar_forecast(spark, folder, settings=None, first_month: dt.date | None = None, last_month: dt.date | None = None):
    """Open receivables expected next month by aging bucket, with past forecasts beside what came.

    Learns from the first days of months between the two given; by default the six months up to the as-of date.
    """
    last_month = (last_month or _settings(settings).resolved_as_of_date()).replace(day=1)
    year, month = divmod(last_month.year * 12 + last_month.month - 6, 12)
    first_month = first_month or dt.date(year, month + 1, 1)
    bronze = _open(spark, folder, settings).bronze()
    return billing.ar_forecast(silver.normalise(bronze, "invoices", keep=["pulled_at", "record_json"]), first_month, last_month)


def combined_customer_exposure(spark, folder, settings=None):
    """Customers held under several ids, told by similar names, with what they owe together."""
    bronze = _open(spark, folder, settings).bronze()
    return customer_names.combined_customer_exposure(versions.latest_silver(bronze, "customers"), versions.latest_silver(bronze, "invoices"))


def kpi_restatements(spark, folder, settings=None):
    """How far each site-day's delivery figures have moved since they were first reported."""
    tickets = silver.normalise(_open(spark, folder, settings).bronze(), "tickets", keep=["pulled_at"])
    landed = tickets.withColumn("landed_on", F.to_date("bronze_pulled_at"))
    return dispatch.kpi_restatements(dispatch.delivery_metrics(landed, _settings(settings).late_sla_minutes, keep=("landed_on",)))


def load_lifecycle(spark, folder, settings=None):
    """Every load from order to pay, with the stage it has reached."""
    bronze = _open(spark, folder, settings).bronze()
    return journeys.load_lifecycle(*(versions.latest_silver(bronze, entity) for entity in (
        "tickets", "orders", "customers", "dispatch_events", "hauler_pay")))


def truck_distance_daily(spark, folder, settings=None):
    return journeys.truck_distance_daily(_open(spark, folder, settings).bronze())


def yard_peak_occupancy(spark, folder, settings=None):
    return journeys.yard_peak_occupancy(_open(spark, folder, settings).bronze())


def truck_position_at_ticket(spark, folder, settings=None):
    """Where each truck last reported from when its scale ticket was issued: was the load really picked up there?"""
    return journeys.truck_position_at_ticket(_open(spark, folder, settings).bronze())


def truck_stop_places(spark, folder, settings=None):
    """Places where trucks report from again and again; the unofficial ones are where no load is dropped."""
    return stops.truck_stop_places(journeys.truck_fixes(_open(spark, folder, settings).bronze()))


def site_fleet_overlap(spark, folder, settings=None):
    """Trucks and customers that sites share, per month, from summaries stored as table ``site_summaries``."""
    wh = _open(spark, folder, settings, "fleet")
    wh.store.overwrite("site_summaries", fleet.site_summaries(silver.silver_tickets(wh.bronze())))
    return fleet.site_fleet_overlap(wh.store.read("site_summaries"))


def match_pay_to_loads(spark, folder, settings=None):
    """The load that each pay item most likely pays for, found without ticket ids; no load is paid twice."""
    bronze = _open(spark, folder, settings).bronze()
    return pay_matching.match_pay_to_loads(versions.latest_silver(bronze, "hauler_pay"), versions.latest_silver(bronze, "tickets"))


def dispatch_event_orders(spark, folder, settings=None):
    """The orders in which dispatch events follow each other on a load, usual and unusual ones."""
    bronze = _open(spark, folder, settings).bronze()
    return event_orders.event_orders(versions.latest_silver(bronze, "dispatch_events", instants=["event_ts"]))


def read_gold_like(wh: Warehouse, table: str, columns: list[str]) -> DataFrame:
    return wh.store.read(table).select(*columns)


def missing_timestamp_counts(spark, folder, settings=None):
    return plant.missing_timestamp_counts(_models(_open(spark, folder, settings), _settings(settings)).tickets())


def standardised_tonnage(spark, folder, settings=None):
    wh = _open(spark, folder, settings)
    tickets = _models(wh, _settings(settings)).tickets()
    first_seen = F.coalesce("ticket_ts", "loaded_ts", "check_in_ts")
    rows = (tickets.where(first_seen.isNotNull())
            .select(F.to_date(first_seen).alias("service_date"),
                    F.coalesce(F.col("location_id"), F.lit("Unknown")).alias("location_id"),
                    "product_id", "unit_of_measure", "net_weight"))
    return plant.standardised_tonnage(rows, wh.table("unit_factors"))


def plant_ops_by_product(spark, folder, settings=None):
    return plant.plant_ops_by_product(_models(_open(spark, folder, settings), _settings(settings)).tickets())


def ar_aging_by_customer(spark, folder, settings=None):
    s = _settings(settings)
    wh = _open(spark, folder, settings)
    bronze = wh.bronze()
    aged = Models(bronze, s).invoice_aging()
    return billing.ar_aging_by_customer(aged, versions.latest_silver(bronze, "customers"))


def truck_daily_activity(spark, folder, settings=None):
    return dispatch.truck_daily_activity(_models(_open(spark, folder, settings), _settings(settings)).tickets())


def orders_by_schedule(spark, folder, settings=None):
    return quality.orders_by_schedule(_models(_open(spark, folder, settings), _settings(settings)).silver("orders"))


def duplicate_records_report(spark, folder, settings=None):
    return quality.duplicate_records_report(_open(spark, folder, settings).bronze())


def late_revisions(spark, folder, settings=None, max_lag_days: int = 2):
    return quality.late_revisions(_models(_open(spark, folder, settings), _settings(settings)).tickets(), max_lag_days)


def landing_volume_daily(spark, folder, settings=None):
    return quality.landing_volume_daily(_open(spark, folder, settings).bronze())


def orphan_references(spark, folder, settings=None):
    return quality.orphan_references(_open(spark, folder, settings).bronze())


def pay_to_work_reconciliation(spark, folder, settings=None):
    bronze = _open(spark, folder, settings).bronze()
    return hauler.pay_to_work_reconciliation(silver.normalise(bronze, "hauler_pay"),
                                             silver.normalise(bronze, "tickets"),
                                             versions.latest_silver(bronze, "tickets"))


def unmatched_hauler_pay(spark, folder, settings=None):
    m = _models(_open(spark, folder, settings), _settings(settings))
    return hauler.unmatched_hauler_pay(m.hauler_pay_daily(), m.hauler_productivity_daily())


def order_ticket_rollup(spark, folder, settings=None):
    bronze = _open(spark, folder, settings).bronze()
    return quality.order_ticket_rollup(versions.latest_silver(bronze, "tickets"),
                                       silver.normalise(bronze, "orders"))


def dispatch_event_summary(spark, folder, settings=None):
    return quality.dispatch_event_summary(silver.normalise(_open(spark, folder, settings).bronze(), "dispatch_events"))


def bronze_validation(spark, folder, settings=None):
    """Rejected bronze rows with reasons, also written to a quarantine table."""
    wh = _open(spark, folder, settings, "bronze-validation")
    rejected = quality.bronze_validation(wh.bronze(), wh.table("entity_config"))
    wh.store.overwrite("quarantine_bronze", rejected)
    return wh.store.read("quarantine_bronze").select("entity", "pulled_at", "window_start", "record_json", "reason")


# -- schema drift ---------------------------------------------------------------

def schema_fields(spark, folder, settings=None):
    return drift.schema_fields(_open(spark, folder, settings).table("schema_snapshots"))


def schema_breaking_changes(spark, folder, settings=None):
    return drift.schema_breaking_changes(_open(spark, folder, settings).table("schema_snapshots"))


def schema_check(spark, folder, settings=None):
    """Per-candidate pass/fail rows (written to the store); see ``haulkpi.cli`` for the exit-code gate."""
    wh = _open(spark, folder, settings, "schema-check")
    wh.store.overwrite("schema_check", drift.schema_check(wh.table("schema_snapshots")))
    return wh.store.read("schema_check").select("snapshot_id", "tenant", "issues", "passed")


def schema_drift_between_versions(spark, folder, settings=None):
    return drift.schema_drift_between_versions(_open(spark, folder, settings).table("schema_snapshots"))


def renamed_schema_fields(spark, folder, settings=None):
    """Fields that a candidate schema lacks, each with the new field it was most likely renamed to."""
    return drift.renamed_schema_fields(_open(spark, folder, settings).table("schema_snapshots"))


# -- ingest ---------------------------------------------------------------------

def sync_windows(spark, folder, settings=None):
    s = _settings(settings)
    wh = _open(spark, folder, settings)
    config = wh.table("entity_config")
    requested = ingest.requested_entities(config, s.entities)
    return ingest.sync_windows(requested, wh.sync_state(), end_at=s.resolved_sync_end(),
                               start_at=s.sync_start, window_days=s.window_days).drop("position")


def fetch_validation(spark, folder, settings=None):
    return ingest.validate_fetches(_open(spark, folder, settings, "fetch-validation"), _settings(settings).max_pages)


def page_records(spark, folder, settings=None):
    return ingest.unnest_pages(_open(spark, folder, settings, "page-records"))


def land_bronze(spark, folder, settings=None):
    s = _settings(settings)
    return ingest.land_bronze(_open(spark, folder, settings, "land-bronze"), s.resolved_pulled_at(), s.max_pages)


def incremental_sync(spark, folder, settings=None):
    """Land what is new since each checkpoint; fails (after landing) at a window without a valid fetch."""
    result = ingest.run_sync(_open(spark, folder, settings, "sync"), _settings(settings))
    result.raise_if_failed()
    return result.landed


def backfill_sync(spark, folder, settings=None):
    """Re-ingest an explicit range (settings.sync_start .. sync_end) for settings.entities."""
    s = _settings(settings)
    if s.sync_start is None:
        raise ValueError("a backfill needs an explicit sync_start")
    result = ingest.run_sync(_open(spark, folder, settings, "backfill"), s)
    result.raise_if_failed()
    return result.landed


def sync_from_api(spark, folder, settings=None, strict: bool = False):
    """Replay recorded API answers into bronze; returns what landed.

    The first window that cannot be fetched in full ends the run. With ``strict`` it then fails, after landing.
    """
    result = ingest.sync_recorded(_open(spark, folder, settings, "sync"), _settings(settings))
    if strict:
        result.raise_if_failed()
    return result.landed


def advance_checkpoint(spark, folder, settings=None):
    result = ingest.run_sync(_open(spark, folder, settings, "sync"), _settings(settings))
    return result.state


def sync_manifest(spark, folder, settings=None):
    result = ingest.run_sync(_open(spark, folder, settings, "sync"), _settings(settings))
    return result.manifest


# -- composite ------------------------------------------------------------------

def build_models_job(spark, folder, settings=None):
    """Replace six silver tables and then four marts; (table_name, row_count) read back."""
    return build_models(_open(spark, folder, settings, "models"), _settings(settings))


def export_csv(spark, folder, settings=None, destination: str | None = None):
    from haulkpi.plans.exports import export_marts
    s = _settings(settings)
    wh = _open(spark, folder, settings, "export")
    marts = _written_models(wh, s).gold()
    return export_marts(spark, marts, destination or f"{wh.store.root}/exports", s.resolved_report_clock())


def daily_refresh(spark, folder, settings=None):
    from haulkpi.plans.refresh import run_daily_refresh
    return run_daily_refresh(_open(spark, folder, settings, "daily-refresh"), _settings(settings))


def consecutive_daily_runs(spark, folder, settings=None, runs: list[RunSettings] | None = None):
    """Several daily refreshes on one warehouse (by default one), each going on where the last one stopped."""
    from haulkpi.plans.refresh import run_consecutively
    return run_consecutively(_open(spark, folder, settings, "daily-runs"), runs or [_settings(settings)])


def incremental_mart_refresh(spark, folder, settings=None):
    from haulkpi.plans.refresh import refresh_after_sync
    return refresh_after_sync(_open(spark, folder, settings, "mart-refresh"), _settings(settings))


def stream_ingest_pages(spark, folder, settings=None):
    from haulkpi.streaming.pages import land_pages_stream
    return land_pages_stream(_open(spark, folder, settings, "stream-pages"))


def stream_silver_tickets(spark, folder, settings=None):
    from haulkpi.streaming.silver import silver_tickets_stream
    return silver_tickets_stream(_open(spark, folder, settings, "stream-silver"))



def overdue_yard_visits(spark, folder, settings=None):
    """Trucks that stood in a yard for over 75 minutes, as a stream over bronze reports them."""
    from haulkpi.streaming.overdue import overdue_yard_visits
    return overdue_yard_visits(_open(spark, folder, settings, "overdue"))


def paged_source(spark, folder, settings=None):
    """Pages of every recorded window, read through the API data source; a last row tells if a window is complete."""
    from haulkpi.streaming.api import fetched_pages
    return fetched_pages(_open(spark, folder, settings, "paged-source"), _settings(settings).max_pages)


def continuous_api_sync(spark, folder, settings=None):
    """Records that the stream of API windows lands in bronze, from all recorded answers."""
    from haulkpi.streaming.api import continuous_sync
    return continuous_sync(_open(spark, folder, settings, "api-stream"), _settings(settings).max_pages)
