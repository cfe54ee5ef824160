"""Load stages, truck distances, yard occupancy and receivable movements against plain versions of each."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from haulkpi.operators import billing, journeys, silver
from haulkpi.operators.versions import latest_silver
from tests.conftest import bronze_frame

D = dt.datetime


def test_load_takes_missing_times_from_events_and_the_last_stage_with_a_value(spark):
    # Made-up records for the test; O1 has two versions, and nothing matches a missing id.
    frames = {
        "tickets": [{"id": "T1", "orderId": "O1", "customerId": "C1", "lastUpdatedAt": "2026-01-05T10:00:00Z"},
                    {"id": "T2", "checkInTimestamp": "2026-01-05T08:00:00Z"}, {"id": "T3"}, {"id": None},
                    {"id": "T4", "loadedTimestamp": "2026-01-05T08:00:00Z"}],
        "orders": [{"id": "O1", "status": "OPEN", "lastUpdatedAt": "2026-01-05T10:00:00Z"},
                   {"id": "O1", "status": "COMPLETE", "lastUpdatedAt": "2026-01-06T10:00:00Z"}, {"id": None}],
        "customers": [{"id": "C1", "name": "Acme"}, {"id": None, "name": "Nobody"}],
        "dispatch_events": [
            {"id": "E1", "ticketId": "T1", "eventType": "ASSIGNED", "eventTimestamp": "2026-01-05T07:00:00Z"},
            {"id": "E2", "ticketId": "T1", "eventType": "ASSIGNED", "eventTimestamp": "2026-01-05T06:00:00Z"},
            {"id": "E3", "ticketId": "T1", "eventType": "DELIVERED", "eventTimestamp": "2026-01-05T09:00:00Z"},
            {"id": None, "ticketId": "T3", "eventType": "DELIVERED", "eventTimestamp": "2026-01-05T09:00:00Z"}],
        "hauler_pay": [{"id": "P1", "ticketId": "T1", "expectedAmount": 5}, {"id": "P2", "ticketId": "T4", "paidAmount": 0},
                       {"id": "P3", "ticketId": "T4", "paidAmount": 2.5}],
    }
    rows = journeys.load_lifecycle(*(latest_silver(bronze_frame(spark, e, r), e) for e, r in frames.items())).collect()
    found = {r.ticket_id: r for r in rows}
    assert len(rows) == 4 and {k: r.stage for k, r in found.items()} == {
        "T1": "delivered", "T2": "checked_in", "T3": "ordered", "T4": "settled"}
    assert (found["T1"].order_status, found["T1"].customer_name) == ("COMPLETE", "Acme")
    assert (found["T1"].assigned_ts, found["T1"].delivered_ts) == (D(2026, 1, 5, 6), D(2026, 1, 5, 9))
    assert (found["T1"].expected_pay, found["T1"].paid_pay, found["T4"].paid_pay) == (5, None, 2.5)
    assert found["T2"].customer_name is None


def _distance(a, b) -> float:
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 6371 * math.acos(min(1, math.sin(p) * math.sin(r) + math.cos(p) * math.cos(r) * math.cos(q - s)))


def test_truck_distance_follows_fixes_across_days(spark):
    # Made-up fixes for the test: K1 is silent for a day, stands still once, and has one event without a position.
    fixes = [("E1", "2026-01-05T23:00:00-02:00", 10, 20), ("E2", "2026-01-06T09:00:00Z", 10.5, 20.5),
             ("E3", "2026-01-06T09:00:00Z", 11, 20), ("E4", "2026-01-08T09:00:00Z", 12, 21),
             ("E5", "2026-01-08T10:00:00Z", 12, 21), ("E6", "2026-01-08T09:30:00Z", 0, 0)]
    rows = [{"id": i, "truckId": "K1", "eventTimestamp": t, "latitude": a, "longitude": b} for i, t, a, b in fixes]
    rows.append({"id": "E7", "truckId": "K2", "eventTimestamp": "2026-01-06T09:00:00Z", "latitude": 1, "longitude": 1})
    got = {(r.truck_id, r.drive_date): (r.fixes, r.distance_km)
           for r in journeys.truck_distance_daily(bronze_frame(spark, "dispatch_events", rows)).collect()}
    first = _distance((10, 20), (10.5, 20.5)) + _distance((10.5, 20.5), (11, 20))
    assert got == {("K1", dt.date(2026, 1, 6)): (3, pytest.approx(first)),
                   ("K1", dt.date(2026, 1, 8)): (2, pytest.approx(_distance((11, 20), (12, 21)))),
                   ("K2", dt.date(2026, 1, 6)): (1, 0)}


def test_yard_peak_equals_counting_at_every_check_in(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_events.parquet")
    visits = [(r.location_id, r.check_in_ts_utc, r.loaded_ts_utc) for r in
              latest_silver(bronze, "tickets", instants=["check_in_ts", "loaded_ts"])
              .where("location_id IS NOT NULL AND loaded_ts_utc > check_in_ts_utc").collect()]
    wanted: dict = {}
    for yard, start, _ in sorted(visits, key=lambda v: v[1]):
        trucks = sum(a <= start < b for y, a, b in visits if y == yard)
        count, peak, at = wanted.get((yard, start.date()), (0, 0, None))
        wanted[yard, start.date()] = (count + 1, *((trucks, start) if trucks > peak else (peak, at)))
    got = {(r.location_id, r.yard_date): (r.visits, r.peak_trucks, r.peak_at)
           for r in journeys.yard_peak_occupancy(bronze).collect()}
    assert got == wanted


def test_trucks_that_stay_overnight_count_and_leave_at_the_loading_moment(spark):
    # Made-up visits for the test.
    stays = [("T1", "2026-01-05T23:00:00Z", "2026-01-06T08:00:00Z"), ("T2", "2026-01-06T07:00:00Z", "2026-01-06T09:00:00Z"),
             ("T3", "2026-01-06T08:00:00Z", "2026-01-06T08:30:00Z"), ("T4", "2026-01-06T09:00:00Z", "2026-01-06T09:00:00Z")]
    rows = [{"id": i, "locationId": "Y", "checkInTimestamp": a, "loadedTimestamp": b} for i, a, b in stays]
    got = [tuple(r) for r in journeys.yard_peak_occupancy(bronze_frame(spark, "tickets", rows)).orderBy("yard_date").collect()]
    assert got == [("Y", dt.date(2026, 1, 5), 1, 1, D(2026, 1, 5, 23)), ("Y", dt.date(2026, 1, 6), 2, 2, D(2026, 1, 6, 7))]


def test_receivables_move_only_with_the_latest_version(spark):
    def landed(day, *invoices):
        rows = [{"id": i, "openBalance": b, "lastUpdatedAt": f"2026-01-{u:02}T00:00:00Z"} for i, b, u in invoices]
        return bronze_frame(spark, "invoices", rows, pulled_at=D(2026, 1, day, 6))

    # Made-up invoices for the test: on day 4 an older version of A lands late, on day 5 only an invoice without id.
    bronze = (landed(2, ("A", 100.1, 2), ("B", -5, 2)).union(landed(3, ("A", 40.1, 3), ("B", 7, 3), ("C", 1, 3)))
              .union(landed(4, ("A", 90, 1), ("C", 1, 3))).union(landed(5, (None, 9, 5))))
    got = billing.ar_movements_daily(silver.normalise(bronze, "invoices", keep=["pulled_at", "record_json"]))
    assert [tuple(r)[1:] for r in got.orderBy("landed_date").collect()] == [
        (0, 100.1, 0, 0, 100.1), (100.1, 1, 7, 60, 48.1), (48.1, 0, 0, 0, 48.1)]
