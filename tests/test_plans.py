"""Composite jobs over the sf0.01 tables: model rebuilds, exports, refreshes and history."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math

import pytest
from pyspark.sql import functions as F

from haulkpi.operators import billing, silver
from haulkpi.plans import jobs
from haulkpi.plans.exports import export_marts
from haulkpi.plans.models import MART_COLUMNS, Models, build_models, read_gold
from haulkpi.plans.refresh import refresh_after_sync
from haulkpi.plans.warehouse import Warehouse
from tests.conftest import REPLAY


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def test_build_models_twice_replaces_tables(spark, sf001):
    wh = Warehouse.open(spark, sf001)
    first = {r.table_name: r.row_count for r in build_models(wh, REPLAY).collect()}
    second = {r.table_name: r.row_count for r in build_models(wh, REPLAY).collect()}
    assert first == second and len(first) == 10
    assert len(wh.store.versions("silver_tickets")) == 2
    assert first["gold_plant_ops_daily"] == Models(wh.bronze(), REPLAY).plant_ops_daily().count()
    assert first["silver_tickets"] == wh.bronze().where("entity = 'tickets'").count()


def test_export_csv_round_trip(spark, sf001):
    wh = Warehouse.open(spark, sf001)
    marts = Models(wh.bronze(), REPLAY).gold()
    out = export_marts(spark, marts, f"{wh.store.root}/exports", dt.datetime(2026, 7, 6, 6, 30))
    files = {r.file_name: r for r in out.collect()}
    assert set(files) == {f"{t}.csv" for t in MART_COLUMNS}
    folder = f"{wh.store.root}/exports/reports/20260706_063000"
    for table, columns in MART_COLUMNS.items():
        text = "\n".join(r.value for r in spark.read.text(f"{folder}/{table}.csv").collect())
        parsed = list(csv.reader(io.StringIO(text)))
        assert parsed[0] == columns and files[f"{table}.csv"].header == ",".join(columns)
        assert len(parsed) - 1 == files[f"{table}.csv"].rows == marts[table].count()
        back = [[None if v == "" else v for v in row] for row in parsed[1:]]
        expected = marts[table].select(*columns).collect()
        for got_row, exp_row in zip(sorted(back, key=str), sorted(
                [[None if v is None else str(v) for v in r] for r in expected], key=str)):
            for g, e in zip(got_row, exp_row):
                if g is None or e is None:
                    assert g == e
                else:
                    try:
                        assert math.isclose(float(g), float(e), rel_tol=1e-12)
                    except ValueError:
                        assert g == e


def test_incremental_refresh_equals_full_rebuild(spark, sf001):
    wh = Warehouse.open(spark, sf001)
    refreshed = refresh_after_sync(wh, REPLAY)
    full = Models(wh.bronze(), REPLAY)
    assert _rows(refreshed) == _rows(full.plant_ops_daily().select(*MART_COLUMNS["gold_plant_ops_daily"]))
    assert _rows(read_gold(wh, "gold_dispatch_daily")) == _rows(
        full.dispatch_daily().select(*MART_COLUMNS["gold_dispatch_daily"]))
    assert _rows(read_gold(wh, "gold_hauler_productivity_daily")) == _rows(
        full.hauler_productivity_daily().select(*MART_COLUMNS["gold_hauler_productivity_daily"]))


def test_ar_history_matches_snapshot_per_day(spark, sf001):
    first, last = dt.date(2026, 5, 20), dt.date(2026, 6, 28)
    history = {r.as_of_date: r for r in jobs.ar_history(spark, sf001, REPLAY, first, last).collect()}
    bronze = Warehouse.open(spark, sf001).bronze()
    rows = silver.normalise(bronze, "invoices", keep=["pulled_at"])
    for day in (first, dt.date(2026, 6, 1), dt.date(2026, 6, 15), last):
        landed = rows.where(F.col("bronze_pulled_at") < F.lit(day + dt.timedelta(days=1)))
        direct = billing.billing_ar_daily(billing.invoice_aging(landed, day)).collect()
        if not direct:
            assert day not in history
            continue
        d, h = direct[0], history[day]
        for col in ("total_open_ar", "ar_current", "ar_1_30", "ar_31_60", "ar_61_90", "ar_90_plus"):
            assert h[col] == pytest.approx(d[col], abs=1e-6), (day, col)
        assert h.customers_with_open_ar == d.customers_with_open_ar


def test_daily_refresh_logs_findings(spark, sf001):
    out = jobs.daily_refresh(spark, sf001, REPLAY).orderBy("finding_no").collect()
    assert out and [r.finding_no for r in out] == list(range(1, len(out) + 1))
    assert all(r.triggered_at == dt.datetime(2026, 7, 6, 6, 30) for r in out)
    assert len(out) <= 65


def test_tickets_utc_independent_of_session_zone(spark, sf001):
    base = sorted(map(tuple, jobs.tickets_utc(spark, sf001, REPLAY).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        from haulkpi.operators import quality
        other = sorted(map(tuple, quality.tickets_utc(Warehouse(spark, sf001, None).table("bronze_events"))
                           .collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other


def test_latest_versions_keep_null_ids_and_one_per_id(spark, sf001):
    latest = jobs.latest_record_versions(spark, sf001)
    keyed = latest.where("record_id IS NOT NULL")
    assert keyed.count() == keyed.select("entity", "record_id").distinct().count()
    bronze = Warehouse.open(spark, sf001).bronze()
    assert latest.where("record_id IS NULL").count() == \
        jobs.duplicate_records_report(spark, sf001).agg(F.sum("null_id_rows")).collect()[0][0]
    assert keyed.select("entity", "record_id").distinct().count() == \
        jobs.duplicate_records_report(spark, sf001).agg(F.sum("distinct_ids")).collect()[0][0]
    assert bronze.count() >= latest.count()
