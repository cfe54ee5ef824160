"""Composite runs: the scheduled daily refresh and the incremental mart refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.operators import alerts, dispatch, hauler, plant, silver
from haulkpi.plans import ingest
from haulkpi.plans.exports import export_marts
from haulkpi.plans.models import GOLD_DATES, MART_COLUMNS, Models, build_models, by_month, month_number, read_gold, silver_schema
from haulkpi.plans.warehouse import Warehouse
from haulkpi.settings import RunSettings
from haulkpi.sources.tables import ALERT_EVENTS_SCHEMA


def run_daily_refresh(wh: Warehouse, settings: RunSettings) -> DataFrame:
    """Sync, manifest, models, CSV export, alerts, alert log - in that order.

    A failed sync keeps what it landed and stops the run (the error is raised).
    Returns the alert rows appended by this run with their ``finding_no``.
    """
    result = ingest.run_sync(wh, settings)
    result.raise_if_failed()
    build_models(wh, settings)
    marts = {t: read_gold(wh, t) for t in MART_COLUMNS}
    export_marts(wh.spark, marts, f"{wh.store.root}/exports", settings.resolved_report_clock())
    findings = alerts.evaluate_alerts(marts["gold_plant_ops_daily"], marts["gold_dispatch_daily"],
                                      marts["gold_billing_ar_daily"], settings.thresholds)
    triggered = F.lit(settings.resolved_triggered_at()).cast("timestamp_ntz")
    wh.store.overwrite("alert_findings", findings)
    rows = wh.store.read("alert_findings").select("finding_no", "alert_name", "severity", "details",
                                                  triggered.alias("triggered_at"))
    wh.store.append("alert_events", rows.select(*ALERT_EVENTS_SCHEMA.fieldNames()))
    return rows


def run_consecutively(wh: Warehouse, runs: list[RunSettings]) -> DataFrame:
    """Daily refreshes one after the other on one warehouse, and how each left it.

    One row per run (from 1) and configured entity: rows landed, checkpoint, rows in bronze, rows in the alert log.
    """
    entities = wh.table("entity_config").select("entity")
    before = wh.bronze().groupBy("entity").agg(F.count("*").alias("before"))
    for number, settings in enumerate(runs, 1):
        run_daily_refresh(wh, settings)
        logged = wh.store.read_appended("alert_events", ALERT_EVENTS_SCHEMA).agg(F.count("*").alias("alert_log_rows"))
        held = wh.bronze().groupBy("entity").agg(F.count("*").alias("held"))
        count = F.coalesce("held", F.lit(0))
        report = (entities.join(held, "entity", "left").join(before, "entity", "left").join(wh.sync_state(), "entity", "left")
                  .crossJoin(logged)  # a single row
                  .select(F.lit(number).alias("run_no"), "entity",
                          (count - F.coalesce("before", F.lit(0))).alias("rows_landed"), "last_synced_at",
                          count.alias("bronze_rows"), "alert_log_rows"))
        written = wh.spark.read.parquet(wh.store.append("run_reports", report))
        before = written.select("entity", F.col("bronze_rows").alias("before"))
        reports = written if number == 1 else reports.unionByName(written)
    return reports


def _affected_days(landed: DataFrame, settings: RunSettings) -> dict[str, DataFrame]:
    """Distinct service days each mart must recompute for the newly landed rows."""
    models = Models(landed, settings)
    tickets = models.tickets()
    plant_days = models.ticket_metrics.select("service_date").distinct()
    dispatch_days = models.delivery_metrics().select("service_date").distinct()
    hauler_ticket_days = (tickets.select(F.to_date(F.coalesce("pod_ts", "ticket_ts", "loaded_ts"))
                                         .alias("service_date")))
    pay_days = models.hauler_pay().select(F.col("pay_date").alias("service_date"))
    hauler_days = hauler_ticket_days.unionByName(pay_days).where(F.col("service_date").isNotNull()).distinct()
    return {"gold_plant_ops_daily": plant_days, "gold_dispatch_daily": dispatch_days,
            "gold_hauler_productivity_daily": hauler_days}


def refresh_marts(wh: Warehouse, landed: DataFrame, settings: RunSettings) -> None:
    """Recompute only the service days touched by ``landed`` and merge them into the marts.

    The landed rows join the silver tables, from which the affected days (a
    semi-join with the small set of days) are aggregated; landed JSON of earlier
    runs is not read. Where the silver tables miss rows of bronze, as after a
    sync without a refresh, all models are built anew instead. The marts lie in a folder for each month; only
    the folders of affected months are replaced, where rows of other days stay
    as they are.
    """
    silver_tables = {}
    for entity in ("tickets", "hauler_pay"):
        table, _, _ = silver.ENTITY_SPECS[entity]
        wh.store.extend(table, silver.normalise(landed, entity))
        silver_tables[table] = wh.store.read(table, silver_schema(entity))
        if silver_tables[table].count() != wh.bronze().where(F.col("entity") == entity).count():
            build_models(wh, settings)
            return
    days = _affected_days(landed, settings)
    full = Models(None, settings, silver_tables=silver_tables)
    refreshed = {
        "gold_plant_ops_daily": plant.plant_ops_daily(
            full.ticket_metrics.join(days["gold_plant_ops_daily"], "service_date", "left_semi"),
            high_variance_pct=settings.high_variance_pct),
        "gold_dispatch_daily": dispatch.dispatch_daily(
            full.delivery_metrics().join(days["gold_dispatch_daily"], "service_date", "left_semi")),
    }
    hauler_days = days["gold_hauler_productivity_daily"]
    tickets = full.tickets().withColumn("_day", F.to_date(F.coalesce("pod_ts", "ticket_ts", "loaded_ts")))
    tickets = tickets.join(hauler_days.withColumnRenamed("service_date", "_day"), "_day", "left_semi").drop("_day")
    pay = full.hauler_pay().join(hauler_days.withColumnRenamed("service_date", "pay_date"), "pay_date", "left_semi")
    refreshed["gold_hauler_productivity_daily"] = hauler.hauler_productivity_daily(
        tickets, hauler.hauler_pay_daily(pay))
    for table, frame in refreshed.items():
        months = days[table].select(month_number("service_date")).distinct()
        stay = wh.store.read(table).join(months, "month", "left_semi").join(days[table], GOLD_DATES[table], "left_anti")
        rows = by_month(table, frame).unionByName(stay)
        # Written aside first: the new folders hold rows of the ones that they replace.
        wh.store.upsert_partitions(table, wh.spark.read.schema(rows.schema).parquet(wh.store.overwrite(f"refreshed_{table}", rows)), ["month"])


def refresh_after_sync(wh: Warehouse, settings: RunSettings) -> DataFrame:
    """Bootstrap the marts if absent, sync, then refresh only the affected days.

    Returns the refreshed plant mart.
    """
    if wh.store.table_path("gold_plant_ops_daily") is None:
        build_models(wh, settings)
    result = ingest.run_sync(wh, settings)
    result.raise_if_failed()
    refresh_marts(wh, result.landed, settings)
    return read_gold(wh, "gold_plant_ops_daily")
