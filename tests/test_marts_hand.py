"""Hand-worked mart cases: boundary durations, no dedup, lane-hour fan-out, AR buckets, pay by date."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from haulkpi.operators import alerts, billing, dispatch, hauler, plant, silver
from haulkpi.plans.models import Models
from haulkpi.settings import RunSettings
from tests.conftest import bronze_frame


def ts(hhmmss: str) -> str:
    return f"2026-01-05T{hhmmss}Z"


def ticket(tid, lane, check_in, loaded, ticket_time, assigned, pod, target, net, truck, hauler_id):
    return {"id": tid, "locationId": "L1", "laneId": lane, "checkInTimestamp": ts(check_in),
            "loadedTimestamp": ts(loaded), "ticketTimestamp": ts(ticket_time),
            "dispatchAssignedTimestamp": ts(assigned), "podTimestamp": ts(pod) if pod else None,
            "targetWeight": target, "netWeight": net, "truckId": truck, "haulerId": hauler_id,
            "lastUpdatedAt": ts("12:00:00")}


# Made-up tickets for the test: T2 is landed twice, T3 has no lane, no POD and a zero target.
TICKETS = [
    ticket("T1", "A", "08:00:59", "08:30:00", "08:35:00", "08:00:00", "09:30:59", 20, 21, "K1", "H1"),
    ticket("T2", "A", "09:00:00", "10:00:00", "10:05:00", "09:00:00", "10:31:00", 20, 22, "K2", "H1"),
    ticket("T2", "A", "09:00:00", "10:00:00", "10:05:00", "09:00:00", "10:31:00", 20, 22, "K2", "H1"),
    ticket("T3", None, "11:00:00", "11:30:00", "11:35:00", "11:00:00", None, 0, 10, "K3", None),
]
PAY = [
    {"id": "P1", "haulerId": "H1", "expectedAmount": 100, "paidAmount": 90, "payDate": "2026-01-05"},
    {"id": "P2", "haulerId": "H1", "expectedAmount": 100, "paidAmount": None, "payDate": "2026-01-05"},
    {"id": "P3", "haulerId": "H1", "expectedAmount": 50, "paidAmount": 50, "payDate": "2026-01-06"},
]


@pytest.fixture(scope="module")
def bronze(spark):
    return bronze_frame(spark, "tickets", TICKETS).unionByName(bronze_frame(spark, "hauler_pay", PAY))


def test_plant_mart_hand_case(spark, bronze):
    row = Models(bronze).plant_ops_daily().collect()[0]
    assert (row.service_date, row.location_id) == (dt.date(2026, 1, 5), "L1")
    assert (row.tickets_count, row.active_lanes) == (3, 1)
    assert row.avg_time_in_yard_minutes == pytest.approx(45)
    assert row.avg_time_to_ticket_minutes == pytest.approx(5)
    assert row.avg_load_variance_pct == pytest.approx(25 / 3)
    assert row.high_variance_rate == pytest.approx(0.5)
    assert (row.total_lane_hours, row.tickets_per_lane_hour) == (6, pytest.approx(0.5))


def test_plant_mart_latest_versions_and_lane_once(spark, bronze):
    row = Models(bronze, latest=True).plant_ops_daily(once_per_lane=True).collect()[0]
    assert row.avg_time_in_yard_minutes == pytest.approx(40)
    assert row.avg_load_variance_pct == pytest.approx(7.5)
    assert row.high_variance_rate == pytest.approx(1 / 3)
    assert (row.total_lane_hours, row.tickets_per_lane_hour) == (2, pytest.approx(1.5))


def test_lane_hours_group_null_lane(spark, bronze):
    lanes = {r.lane_id: r for r in Models(bronze).lane_hours().collect()}
    assert (lanes["A"].active_hours, lanes["A"].lane_tickets) == (2, 3)
    assert (lanes[None].active_hours, lanes[None].lane_tickets) == (1, 1)


def test_dispatch_mart_hand_case(spark, bronze):
    row = Models(bronze).dispatch_daily().collect()[0]
    assert (row.deliveries, row.active_trucks, row.active_haulers) == (3, 3, 1)
    assert row.avg_delivery_minutes == pytest.approx(272 / 3)
    assert row.on_time_delivery_rate == pytest.approx(0.25)
    dedup = Models(bronze, latest=True).dispatch_daily().collect()[0]
    assert dedup.avg_delivery_minutes == pytest.approx(90.5)
    assert dedup.on_time_delivery_rate == pytest.approx(1 / 3)


def test_on_time_boundary_90_vs_91(spark):
    rows = [ticket("A", "1", "08:00:00", "08:10:00", "08:20:00", "08:00:00", "09:30:59", 20, 20, "K", "H"),
            ticket("B", "1", "08:00:00", "08:10:00", "08:20:00", "08:00:00", "09:31:00", 20, 20, "K", "H")]
    got = {r.ticket_id: (r.delivery_minutes, r.on_time_flag)
           for r in dispatch.delivery_metrics(silver.normalise(bronze_frame(spark, "tickets", rows), "tickets"))
           .collect()}
    assert got == {"A": (90, 1), "B": (91, 0)}


def test_hauler_mart_pay_by_date(spark, bronze):
    rows = {r.hauler_id: r for r in Models(bronze).hauler_productivity_daily().collect()}
    h1 = rows["H1"]
    assert (h1.loads_completed, h1.trucks_used, h1.active_delivery_minutes) == (2, 2, 272)
    assert (h1.expected_pay, h1.paid_pay) == (200, 90)
    assert h1.pay_variance_pct == pytest.approx(55)
    none = rows[None]
    assert (none.loads_completed, none.trucks_used, none.active_delivery_minutes) == (1, 1, None)
    assert (none.expected_pay, none.paid_pay, none.pay_variance_pct) == (None, None, None)
    unmatched = hauler.unmatched_hauler_pay(Models(bronze).hauler_pay_daily(),
                                            Models(bronze).hauler_productivity_daily()).collect()
    assert [(r.service_date, r.hauler_id, r.expected_pay) for r in unmatched] == [(dt.date(2026, 1, 6), "H1", 50)]


# Made-up invoices for the test, as of 2026-04-01.
INVOICES = [("2026-04-01", 100), ("2026-03-31", 200), ("2026-03-02", 300), ("2026-03-01", 400),
            ("2026-01-31", 500), ("2026-01-30", 600), ("2026-01-01", 700), ("2025-12-31", 12000), (None, 50)]


@pytest.fixture(scope="module")
def invoices(spark):
    recs = [{"id": f"I{i}", "customerId": "C1", "dueDate": due, "openBalance": bal}
            for i, (due, bal) in enumerate(INVOICES)]
    recs += [{"id": "J1", "customerId": "C2", "openBalance": 0}, {"id": "J2", "customerId": "C2", "openBalance": -10},
             {"id": "J3", "customerId": "C2", "openBalance": None}]
    return silver.normalise(bronze_frame(spark, "invoices", recs), "invoices")


def test_invoice_buckets(spark, invoices):
    aged = billing.invoice_aging(invoices, dt.date(2026, 4, 1))
    got = sorted((r.open_balance, r.aging_bucket) for r in aged.collect())
    assert got == sorted([(100, "current"), (200, "1_30"), (300, "1_30"), (400, "31_60"), (500, "31_60"),
                          (600, "61_90"), (700, "61_90"), (12000, "90_plus"), (50, "unknown")])
    ar = billing.billing_ar_daily(aged).collect()[0]
    assert (ar.total_open_ar, ar.ar_current, ar.ar_1_30, ar.ar_31_60, ar.ar_61_90, ar.ar_90_plus) == \
        (14850, 100, 500, 900, 1300, 12000)
    assert ar.customers_with_open_ar == 1


def test_no_open_invoices_gives_no_row(spark, invoices):
    only_c2 = invoices.where(F.col("customer_id") == "C2")
    assert billing.billing_ar_daily(billing.invoice_aging(only_c2, dt.date(2026, 4, 1))).count() == 0


def test_alerts_hand_case(spark, bronze, invoices):
    m = Models(bronze)
    ar = billing.billing_ar_daily(billing.invoice_aging(invoices, dt.date(2026, 4, 1)))
    found = [(r.finding_no, r.alert_name, r.severity, r.details)
             for r in alerts.evaluate_alerts(m.plant_ops_daily(), m.dispatch_daily(), ar).orderBy("finding_no").collect()]
    assert found == [
        (1, "load_variance", "medium", "2026-01-05 location=L1 avg_load_variance_pct=8.33"),
        (2, "late_deliveries", "high", "2026-01-05 location=L1 avg_delivery_minutes=90.7"),
        (3, "ar_aging_risk", "high", "2026-04-01 ar_90_plus=12000.00"),
    ]


def test_alert_threshold_strict_and_half_even(spark):
    mart = spark.createDataFrame(
        [(dt.date(2026, 1, 1), "S1", 75.0), (dt.date(2026, 1, 2), "S1", 75.25), (dt.date(2026, 1, 2), "S0", None)],
        "service_date date, location_id string, avg_time_in_yard_minutes double")
    got = [r.details for r in alerts.alert_yard_congestion(mart).collect()]
    assert got == ["2026-01-02 location=S1 avg_time_in_yard=75.2m"]


def test_alert_keeps_most_recent_not_worst(spark):
    rows = [(dt.date(2026, 1, d), f"S{d % 3}", 100.0 + d) for d in range(1, 31)]
    mart = spark.createDataFrame(rows, "service_date date, location_id string, avg_delivery_minutes double")
    got = alerts.alert_late_deliveries(mart).orderBy("rank").collect()
    assert len(got) == 20 and got[0].details.startswith("2026-01-30") and got[-1].details.startswith("2026-01-11")


def test_sla_parameter(spark, bronze):
    strict = Models(bronze, RunSettings(late_sla_minutes=60)).dispatch_daily().collect()[0]
    assert strict.on_time_delivery_rate == pytest.approx(0.0)


def test_plant_mart_partition_independent(spark, bronze):
    base = Models(bronze).plant_ops_daily().collect()
    spread = Models(bronze.repartition(7)).plant_ops_daily().collect()
    assert sorted(map(tuple, base)) == sorted(map(tuple, spread))
    assert plant.ticket_metrics(silver.normalise(bronze, "tickets")).count() == 4


def test_yard_time_percentiles_match_exact_ranks(spark, sf001):
    from haulkpi.plans.warehouse import Warehouse
    metrics = Models(Warehouse.open(spark, sf001).bronze()).ticket_metrics
    got = {(r.service_date, r.location_id): r for r in plant.yard_time_percentiles(metrics).collect()}
    values: dict = {}
    for r in metrics.where("time_in_yard_minutes IS NOT NULL").select(
            "service_date", "location_id", "time_in_yard_minutes").collect():
        values.setdefault((r.service_date, r.location_id), []).append(r.time_in_yard_minutes)
    assert set(got) == set(values)
    for key, vals in values.items():
        vals.sort()
        row = got[key]
        assert row.timed_rows == len(vals) and row.max_time_in_yard_minutes == vals[-1]
        for q, value in ((0.5, row.p50_time_in_yard_minutes), (0.9, row.p90_time_in_yard_minutes)):
            # The answer is an element whose rank is within the sketch error of q * n.
            rank = vals.index(value) + 1
            last = len(vals) - vals[::-1].index(value)
            target = q * len(vals)
            assert rank - 1 <= target + 1 and last + 1 >= target, (key, q)
