"""Positions at ticket time, stop places, shared fleets and pay matching, each against a plain version."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from haulkpi.operators import fleet, journeys, pay_matching, silver, stops
from haulkpi.operators.versions import latest_silver


@pytest.fixture(scope="module")
def bronze(spark, sf001):
    return spark.read.parquet(f"{sf001}/bronze_events.parquet")


def test_position_at_a_ticket_equals_a_search_of_all_fixes(bronze):
    fixes = defaultdict(list)
    for r in journeys.truck_fixes(bronze).collect():
        fixes[r.truck_id].append((r.event_ts_utc, r.dispatch_event_id, r.latitude, r.longitude))
    wanted = set()
    for r in latest_silver(bronze, "tickets", instants=["ticket_ts"]).where("ticket_id IS NOT NULL").collect():
        if r.truck_id is not None and r.ticket_ts_utc is not None:
            at, _, *place = max((f for f in fixes[r.truck_id] if f[0] <= r.ticket_ts_utc), default=(None,) * 4)
            wanted.add((r.ticket_id, r.truck_id, r.ticket_ts_utc, at, *place))
    got = journeys.truck_position_at_ticket(bronze).collect()
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted)


def _apart(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    half = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def plain_places(fixes):
    """DBSCAN by comparing all fixes with each other."""
    near = [[j for j, b in enumerate(fixes) if _apart(a[2:4], b[2:4]) <= 1] for a in fixes]
    dense = [k for k, found in enumerate(near) if len(found) >= 3]
    place, is_dense = {}, set(dense)
    for k in sorted(dense, key=lambda k: fixes[k][0]):
        waiting = [k] if k not in place else []
        while waiting:
            one = waiting.pop()
            if one not in place:
                place[one] = fixes[k][0]
                waiting += [j for j in near[one] if j in is_dense]
    for k in range(len(fixes)):
        around = [(_apart(fixes[k][2:4], fixes[j][2:4]), fixes[j][0], place[j]) for j in near[k] if j in is_dense]
        if k not in is_dense and around:
            place[k] = min(around)[2]
    out = defaultdict(list)
    for k, name in place.items():
        out[name].append(fixes[k])
    return {name: (len(f), len({x[1] for x in f}), pytest.approx(sum(x[2] for x in f) / len(f)), pytest.approx(sum(x[3] for x in f) / len(f)),
                   any(x[4] in stops.OFFICIAL for x in f)) for name, f in out.items()}


def places(frame):
    return {r.place_id: (r.fixes, r.trucks, r.latitude, r.longitude, r.official) for r in frame.collect()}


def test_stop_places_equal_plain_density_clustering(spark):
    # Made-up fixes: clusters of several widths, chains, single fixes, repeated positions, the date line and a pole.
    pick, fixes = random.Random(5), []
    for centre, spread, count in [((50, 10), 0.02, 150), ((50.1, 10.2), 0.004, 60), ((-33, 151), 0.05, 150), ((0, 179.999), 0.02, 80), ((89.99, 0), 0.01, 20)]:
        for _ in range(count):
            lat, lon = centre[0] + pick.gauss(0, spread), centre[1] + pick.gauss(0, spread)
            fixes.append((min(lat, 90 - 1e-6), (lon + 180) % 360 - 180.0))
    fixes += [(40.0, 20 + k * 0.011) for k in range(12)] * 3 + [(10.5, 10.5)] * 4 + [(45.0 + k, 45.0) for k in range(9)]
    rows = [(f"E{k:04}", f"K{pick.randrange(6)}", lat, lon, pick.choice(["DUMPED", "STOPPED", "x", None, "STOPPED"])) for k, (lat, lon) in enumerate(fixes)]
    pick.shuffle(rows)
    schema = "dispatch_event_id string, truck_id string, latitude double, longitude double, event_type string"
    got = places(stops.truck_stop_places(spark.createDataFrame(rows, schema)))
    assert got == plain_places(rows) and len(got) > 20
    assert stops.truck_stop_places(spark.createDataFrame([], schema)).count() == 0


def test_stop_places_of_landed_fixes(bronze):
    fixes = journeys.truck_fixes(bronze)
    rows = [tuple(r) for r in fixes.select("dispatch_event_id", "truck_id", "latitude", "longitude", "event_type").collect()]
    assert places(stops.truck_stop_places(fixes)) == plain_places(rows)


def test_shared_trucks_and_customers_equal_exact_sets(bronze, spark):
    seen = defaultdict(lambda: (set(), set()))
    tickets = silver.silver_tickets(bronze)
    for r in tickets.collect():
        at = r.pod_ts or r.dispatch_assigned_ts or r.ticket_ts
        if at:
            trucks, customers = seen[at.date().replace(day=1), "Unknown" if r.location_id is None else r.location_id]
            trucks.update({r.truck_id} - {None})
            customers.update({r.customer_id} - {None})
    wanted = {(m, a, b, len(ta), len(tb), len(ta & tb), len(ca & cb)) for (m, a), (ta, ca) in seen.items() for (n, b), (tb, cb) in seen.items() if m == n and a < b}
    summaries = fleet.site_summaries(tickets)
    assert {tuple(r) for r in fleet.site_fleet_overlap(summaries).collect()} == wanted
    total = fleet.united(summaries, "location_id").selectExpr("location_id", "theta_sketch_estimate(trucks)").collect()
    exact = defaultdict(set)
    for (_, site), (trucks, _) in seen.items():
        exact[site] |= trucks
    assert {tuple(r) for r in total} == {(site, len(trucks)) for site, trucks in exact.items()}


def test_large_fleets_are_counted_within_five_percent(spark):
    rows = spark.range(120000).selectExpr("timestamp_ntz '2026-01-05 00:00:00' AS pod_ts", "pod_ts AS dispatch_assigned_ts", "pod_ts AS ticket_ts",
                                          "explode(if(id % 3 = 0, array('A', 'B'), array(if(id % 3 = 1, 'A', 'B')))) AS location_id",
                                          "concat('K', id) AS truck_id", "string(null) AS customer_id")
    [row] = fleet.site_fleet_overlap(fleet.site_summaries(rows)).collect()
    assert row.shared_customers == 0
    assert all(abs(got - true) < 0.05 * 120000 for got, true in zip(row[3:6], (80000, 80000, 40000)))


def plain_matches(pay, tickets):
    pairs = sorted(((r.pay_date - day).days, r.pay_item_id, t) for r in pay if r.hauler_id is not None and r.pay_date is not None
                   for t, hauler, day in tickets if hauler == r.hauler_id and day <= r.pay_date)
    item, used = {}, set()
    for days, one, ticket in pairs:
        if one not in item and ticket not in used:
            item[one] = ticket, days
            used.add(ticket)
    return {(r.pay_item_id, *item.get(r.pay_item_id, (None, None))) for r in pay}


def test_pay_matches_equal_picking_the_best_pair_again_and_again(spark, sf001):
    small = spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.001')}/bronze_events.parquet")
    pay, tickets = latest_silver(small, "hauler_pay"), latest_silver(small, "tickets")
    loads = [(r.ticket_id, r.hauler_id, (r.pod_ts or r.ticket_ts or r.loaded_ts).date()) for r in tickets.collect()
             if r.ticket_id is not None and r.hauler_id is not None and (r.pod_ts or r.ticket_ts or r.loaded_ts)]
    got = pay_matching.match_pay_to_loads(pay, tickets).collect()
    wanted = plain_matches(pay.where("pay_item_id IS NOT NULL").collect(), loads)
    assert {tuple(r) for r in got} == wanted and len(got) == len(wanted)
    assert len({r.ticket_id for r in got} - {None}) == sum(r.ticket_id is not None for r in got) > 10
