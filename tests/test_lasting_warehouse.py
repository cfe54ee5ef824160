"""Runs that go on from each other in one warehouse folder, and rules that inputs made for the tests bring out."""

from __future__ import annotations

import datetime as dt
import pathlib
import tempfile

import pytest
from pyspark.sql import functions as F

from haulkpi.functions import json_fields as jf
from haulkpi.operators import billing
from haulkpi.plans import jobs
from haulkpi.plans.models import MART_COLUMNS, Models, read_gold
from haulkpi.plans.warehouse import Warehouse
from haulkpi.sources import pages as pg
from haulkpi.sources.api import fetch_pages, land_pages
from haulkpi.sources.tables import API_PAGES_SCHEMA
from tests.conftest import REPLAY
from tests.test_api import _config, _fake_api, _windows


def test_second_daily_run_lands_nothing_and_logs_again(spark, data_root):
    folder, root = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="run-")
    settings = REPLAY.replace(warehouse=root)
    first = jobs.daily_refresh(spark, folder, settings).count()
    landed = Warehouse.open(spark, folder, root).bronze_appended().count()
    assert landed > 0
    second = jobs.daily_refresh(spark, folder, settings).count()
    assert Warehouse.open(spark, folder, root).bronze_appended().count() == landed
    assert spark.read.parquet(f"{root}/alert_events/data").count() == first + second > 0
    assert jobs.incremental_sync(spark, folder, settings).count() == 0


def test_pages_of_two_runs_validate_as_separate_fetches(spark):
    target = tempfile.mkdtemp(prefix="run-") + "/pages"
    for _ in range(2):
        land_pages(fetch_pages(_windows(spark, 2), _config(spark), _fake_api(2)), target)
    pages = spark.read.schema(API_PAGES_SCHEMA).parquet(target)
    assert pages.select("page_id").distinct().count() == 8
    report = pg.fetch_validation(pages, _config(spark)).collect()
    assert len(report) == 4 and all(r.valid and r.pages == 2 for r in report)


@pytest.mark.parametrize("name", ["plant_ops_daily", "dispatch_daily", "hauler_productivity_daily"])
def test_approximate_counts_are_within_five_percent(spark, data_root, name):
    folder = f"{data_root}/sf0.1"
    exact = getattr(jobs, name)(spark, folder, REPLAY)
    near = getattr(jobs, f"{name}_approx")(spark, folder, REPLAY)
    keys = exact.columns[:2]
    counts = [c for c in ("tickets_count", "active_lanes", "deliveries", "active_trucks", "active_haulers",
                          "loads_completed", "trucks_used") if c in exact.columns]
    both = exact.alias("e").join(near.alias("n"), [F.col(f"e.{k}").eqNullSafe(F.col(f"n.{k}")) for k in keys])
    far = [F.abs(F.col(f"e.{c}") - F.col(f"n.{c}")) > 0.05 * F.col(f"e.{c}") for c in counts]
    assert both.count() == exact.count()
    assert both.where(" OR ".join("false" for _ in far) if not far else F.greatest(*[f.cast("int") for f in far]) == 1).count() == 0


# Deliberately broken records, made up for the test.
@pytest.mark.parametrize("text, ident", [
    ('{"id":"T1"}', "T1"), (' {"id":"T1"}\n', "T1"), ('{"id":"T1"} trailing', None), ("{'id':'T1'}", None),
    ('{"id":"T1"},{"id":"T2"}', None), ('{"id":"T1","v":NaN}', None), ('["T1"]', None), ("", None), ('{"id":"T1"', None)])
def test_only_whole_json_objects_are_records(spark, text, ident):
    frame = spark.createDataFrame([(text,)], "record_json string")
    assert frame.select(jf.parse_record(F.col("record_json"), ["id"])["id"]).first()[0] == ident


def test_text_ending_in_a_line_break_does_not_convert(spark):
    frame = spark.createDataFrame([("2026-01-01\n", "5\n", "2026-01-01", "5")], "d string, n string, e string, m string")
    got = frame.select(*(F.expr(x) for x in (jf.date_sql("d"), jf.double_sql("n"), jf.date_sql("e"), jf.double_sql("m")))).first()
    assert tuple(got) == (None, None, dt.date(2026, 1, 1), 5.0)


@pytest.mark.parametrize("payload, reason", [
    ('{"data":{"tickets":{"nodes":[{"id":1}],"pageInfo":{}}}}', None),
    ('{"data":{"tickets":{"nodes":"[1,2]","pageInfo":{}}}}', "wrong_type"),
    ('{"data":{"tickets":{"nodes":[],"pageInfo":"{}"}}}', "wrong_type"),
    ('{"errors":false,"data":{"tickets":{"nodes":[],"pageInfo":{}}}}', None),
    ('{"errors":[{"m":1}],"data":{}}', "errors"), ('{"data":null}', "missing_path"), ('{"other":1}', "no_data")])
def test_page_checks_look_at_json_types(spark, payload, reason):
    row = (1, 1, "tickets", None, None, 1, None, 500, None, payload)
    parsed = pg.parse_pages(spark.createDataFrame([row], API_PAGES_SCHEMA), _config(spark))
    assert parsed.first().page_reason == reason


def test_emptied_ar_bucket_is_exactly_zero(spark):
    day = dt.date
    rows = [(f"C{k}", "I", 0.1 + k / 100, day(2026, 1, 1), day(2026, 1, 1)) for k in range(50)]
    frame = spark.createDataFrame(rows, "customer_id string, invoice_id string, open_balance double, due_date date, landed_on date")
    last = billing.ar_history(frame, day(2026, 1, 1), day(2026, 3, 1)).orderBy(F.desc("as_of_date")).first()
    assert (last.ar_current, last.ar_1_30, last.ar_61_90, last.ar_90_plus) == (0.0, 0.0, 0.0, 0.0)
    assert last.ar_31_60 == pytest.approx(sum(r[2] for r in rows))


def test_overdue_alert_reads_no_tickets(spark, data_root):
    plan = jobs.alert_ar_aging_risk(spark, f"{data_root}/sf0.001", REPLAY)._jdf.queryExecution().optimizedPlan().toString()
    assert "invoices" in plan and "tickets" not in plan


def test_units_match_whatever_white_space_surrounds_them(spark):
    from haulkpi.operators.plant import standardised_tonnage
    rows = spark.createDataFrame([("d", "s", "p", "ton\t", 2.0), ("d", "s", "p", "\n Ton", 3.0), ("d", "s", "p", "t on", 9.0)],
                                 "service_date string, location_id string, product_id string, unit_of_measure string, net_weight double")
    units = spark.createDataFrame([("TON", 1.0)], "unit_code string, tons_per_unit double")
    got = standardised_tonnage(rows, units).first()
    assert (got.ticket_rows, got.net_tons, got.unmatched_rows) == (3, 5.0, 1)


def test_refresh_replaces_only_affected_days_and_equals_a_rebuild(spark, data_root):
    folder, root = f"{data_root}/sf0.001", tempfile.mkdtemp(prefix="run-")
    settings = REPLAY.replace(warehouse=root)
    jobs.build_models_job(spark, folder, settings)

    def files():
        return {path: path.stat().st_mtime_ns for path in pathlib.Path(root).glob("gold_plant_ops_daily/*/*/*.parquet")}

    before = files()
    jobs.incremental_mart_refresh(spark, folder, settings)
    after = files()
    kept = {path for path in before if after.get(path) == before[path]}
    assert kept and len(kept) < len(after)
    warehouse = Warehouse.open(spark, folder, root)
    rebuilt = Models(warehouse.bronze(), settings).gold()
    for table in ("gold_plant_ops_daily", "gold_dispatch_daily", "gold_hauler_productivity_daily"):
        def rows(frame):
            values = ([round(x, 6) if isinstance(x, float) else x for x in row] for row in frame.select(*MART_COLUMNS[table]).collect())
            return sorted(values, key=str)
        assert rows(read_gold(warehouse, table)) == rows(rebuilt[table])
