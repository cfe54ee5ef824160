"""Expected receivables and moved delivery figures against plain recomputations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from haulkpi.operators import billing, dispatch, silver
from tests.conftest import bronze_frame

MONTHS = [dt.date(2026, m, 1) for m in range(2, 9)]


@pytest.fixture(scope="module")
def bronze(spark, sf001):
    return spark.read.parquet(f"{sf001}/bronze_events.parquet")


def bucket(day, due):
    if due is None:
        return "unknown"
    late = (day - due).days
    return next((name for most, name in ((0, "current"), (30, "1_30"), (60, "31_60"), (90, "61_90")) if late <= most), "90_plus")


def plain_forecast(invoices):
    held = []
    for day in MONTHS[:-1]:
        latest = {}
        for r in invoices:
            if r.invoice_id is not None and r.bronze_pulled_at.date() < day:
                version = (r.updated_at is not None, r.updated_at or 0, r.bronze_pulled_at, r.bronze_record_json)
                latest[r.invoice_id] = max(latest.get(r.invoice_id, (version, r)), (version, r), key=lambda v: v[0])
        held.append({key: (bucket(day, r.due_date), r.open_balance) for key, (_, r) in latest.items() if (r.open_balance or 0) > 0})
    out = {}
    for known in range(2, len(MONTHS)):
        started, moved, new = defaultdict(float), defaultdict(float), defaultdict(float)
        for before, after in zip(held[:known - 1], held[1:known]):
            for b, amount in before.values():
                started[b] += amount
            for key, (c, amount) in after.items():
                if key in before:
                    moved[before[key][0], c] += amount
                else:
                    new[c] += amount / (known - 1)
        for b, amount in held[known - 1].values():
            for c in (*billing.BUCKETS, "unknown"):
                new[c] += amount * (moved[b, c] / started[b] if started[b] else b == c)
        for c in (*billing.BUCKETS, "unknown"):
            actual = sum(amount for b, amount in held[known].values() if b == c) if known < len(held) else None
            out[MONTHS[known], c] = (new[c], actual)
    return out


def assert_forecast(invoices):
    got = billing.ar_forecast(invoices, MONTHS[0], MONTHS[-2]).collect()
    wanted = plain_forecast(invoices.collect())
    assert len(got) == len(wanted) == 30
    for r in got:
        expected, actual = wanted[r.forecast_date, r.aging_bucket]
        assert r.expected_amount == pytest.approx(expected)
        assert r.actual_amount == (None if actual is None else pytest.approx(actual))
    return got


def test_forecast_equals_a_plain_recomputation(bronze):
    invoices = silver.normalise(bronze, "invoices", keep=["pulled_at", "record_json"])
    got = assert_forecast(invoices)
    for day in MONTHS[3:-1]:  # with two steps or more to learn from
        expected, actual = (sum(r[c] for r in got if r.forecast_date == day) for c in ("expected_amount", "actual_amount"))
        assert abs(expected - actual) < 0.35 * actual


def test_forecast_of_few_or_no_invoices(spark):
    record = {"id": "I1", "dueDate": "2026-03-15", "openBalance": 100.0, "lastUpdatedAt": "2026-02-10T00:00:00Z"}
    late = bronze_frame(spark, "invoices", [record], pulled_at=dt.datetime(2026, 3, 1))  # on a first day: counts from April
    assert_forecast(silver.normalise(late, "invoices", keep=["pulled_at", "record_json"]))
    none = silver.normalise(late.where("false"), "invoices", keep=["pulled_at", "record_json"])
    assert {r.expected_amount for r in billing.ar_forecast(none, MONTHS[0], MONTHS[-2]).collect()} == {0.0}


def test_restatements_equal_the_mart_over_the_first_landing(bronze):
    landed = silver.normalise(bronze, "tickets", keep=["pulled_at"]).withColumn("landed_on", F.to_date("bronze_pulled_at"))
    rows = dispatch.delivery_metrics(landed, keep=("landed_on",)).cache()
    got = {(r.service_date, r.location_id): r for r in dispatch.kpi_restatements(rows).collect()}
    first = rows.groupBy("service_date", "location_id").agg(F.min("landed_on").alias("first"))
    early = rows.join(first, ["service_date", "location_id"]).where("landed_on = first")
    moved = 0
    for frame, names in ((early, ("first_deliveries", "first_avg_delivery_minutes", "first_on_time_rate")),
                         (rows, ("deliveries", "avg_delivery_minutes", "on_time_rate"))):
        mart = dispatch.dispatch_daily(frame).collect()
        assert len(mart) == len(got) > 100
        for r in mart:
            mine = got[r.service_date, r.location_id]
            assert tuple(mine[n] for n in names) == (r.deliveries, r.avg_delivery_minutes, r.on_time_delivery_rate)
            moved += mine.first_deliveries != mine.deliveries
    assert moved > 0
    assert {key: r.first_reported_on for key, r in got.items()} == {(r.service_date, r.location_id): r.first for r in first.collect()}
