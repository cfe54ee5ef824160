"""Orders of dispatch events against a plain count of every subsequence."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from haulkpi.operators.event_orders import event_orders
from haulkpi.operators.versions import latest_silver


def plain_orders(events, least):
    trails = defaultdict(list)
    for r in events:
        if None not in (r.dispatch_event_id, r.ticket_id, r.event_ts_utc):
            trails[r.ticket_id].append((r.event_ts_utc, r.dispatch_event_id, r.event_type))
    found = Counter()
    for trail in trails.values():
        types = [kind for *_, kind in sorted(trail, key=lambda x: x[:2]) if kind is not None]
        found.update({" > ".join(p) for n in range(2, len(types) + 1) for p in combinations(types, n)})
    return {pattern: (n, pytest.approx(n / len(trails))) for pattern, n in found.items() if n / len(trails) >= least}


@pytest.mark.parametrize("least", [0.02, 0.001])
def test_orders_equal_a_count_of_all_subsequences(spark, sf001, least):
    events = latest_silver(spark.read.parquet(f"{sf001}/bronze_events.parquet"), "dispatch_events", instants=["event_ts"])
    got = event_orders(events, least).collect()
    wanted = plain_orders(events.collect(), least)
    assert {r.pattern: (r.loads, r.share) for r in got} == wanted and len(got) == len(wanted) > 0


def test_no_events_have_no_order(spark):
    schema = "dispatch_event_id string, ticket_id string, event_ts_utc timestamp_ntz, event_type string"
    assert event_orders(spark.createDataFrame([], schema)).count() == 0
