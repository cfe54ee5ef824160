"""Properties: spelling independence, AR totals, stream/batch agreement and plan shapes."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from haulkpi.operators import billing, silver
from haulkpi.plans.warehouse import Warehouse
from haulkpi.sources import pages as pg
from haulkpi.sources.tables import BRONZE_SCHEMA, read_table
from tests.conftest import REPLAY, bronze_frame


def _random_ticket(rng: random.Random, k: int) -> dict:
    """A made-up ticket for the test, in primary spellings."""
    def stamp():
        return f"2026-0{rng.randint(1, 6)}-{rng.randint(1, 28):02d}T{rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00Z"
    return {"id": f"TK-{k}", "orderId": f"OR-{rng.randint(1, 9)}", "customerId": f"CU-{rng.randint(1, 5)}",
            "locationId": rng.choice(["YD-1", "YD-2", None]), "laneId": rng.choice(["LN-1", "LN-2", None]),
            "productId": "PR-1", "productName": rng.choice(["Sand", " sand ", "Kalksplitt"]),
            "unitOfMeasure": rng.choice(["TON", "tons", None]),
            "targetWeight": rng.choice([20, 0, None, 19.5]), "netWeight": rng.choice([21.25, "n/a", None]),
            "checkInTimestamp": stamp(), "loadedTimestamp": stamp(), "ticketTimestamp": rng.choice([stamp(), None]),
            "dispatchAssignedTimestamp": stamp(), "podTimestamp": rng.choice([stamp(), "", None]),
            "status": "CLOSED", "truckId": f"TR-{rng.randint(1, 3)}", "haulerId": rng.choice(["HL-1", None]),
            "lastUpdatedAt": stamp()}


def _fallback_spelling(t: dict) -> dict:
    """The same made-up ticket written with every fallback spelling."""
    fields = {f.primary: f for f in silver.TICKET_FIELDS}
    out: dict = {}
    for key, value in t.items():
        f = fields[key]
        if f.fallback is None:
            out[key] = value
            continue
        head, _, tail = f.fallback.partition(".")
        if tail:
            out.setdefault(head, {})[tail] = value
        else:
            out[head] = value
    return out


def test_results_do_not_depend_on_field_spelling(spark):
    rng = random.Random(7)
    tickets = [_random_ticket(rng, k) for k in range(200)]
    primary = silver.normalise(bronze_frame(spark, "tickets", tickets), "tickets")
    fallback = silver.normalise(bronze_frame(spark, "tickets", [_fallback_spelling(t) for t in tickets]), "tickets")
    assert sorted(map(tuple, primary.collect()), key=str) == sorted(map(tuple, fallback.collect()), key=str)


def test_ar_buckets_plus_unknown_equal_total(spark, sf001):
    bronze = Warehouse.open(spark, sf001).bronze()
    aged = billing.invoice_aging(silver.normalise(bronze, "invoices"), dt.date(2026, 7, 1))
    unknown = aged.where("aging_bucket = 'unknown'").agg(F.sum("open_balance")).collect()[0][0] or 0.0
    ar = billing.billing_ar_daily(aged).collect()[0]
    named = sum(ar[c] for c in billing.BUCKET_COLUMNS)
    assert abs(named + unknown - ar.total_open_ar) < 1e-6


def test_stream_and_batch_land_the_same_records(spark, sf001):
    from haulkpi.plans import jobs
    streamed = jobs.stream_ingest_pages(spark, sf001)
    parsed = pg.parse_pages(read_table(spark, sf001, "api_pages"), read_table(spark, sf001, "entity_config"))
    batch = pg.bronze_rows(pg.page_records(parsed), F.col("received_at")).select(*BRONZE_SCHEMA.fieldNames())

    def key(df):
        return sorted((r.entity, r.pulled_at, r.window_start, json.dumps(json.loads(r.record_json), sort_keys=True))
                      for r in df.collect())
    assert key(streamed) == key(batch)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_prunes_entity_and_has_no_exchange(spark, sf001):
    bronze = read_table(spark, sf001, "bronze_events")
    plan = _plan(silver.normalise(bronze, "tickets"))
    assert "EqualTo(entity,tickets)" in plan
    assert "Exchange" not in plan
    assert "ReadSchema: struct<entity:string,record_json:string>" in plan


def test_no_python_workers_in_mart_plans(spark, sf001):
    from haulkpi.plans.models import Models
    m = Models(read_table(spark, sf001, "bronze_events"), REPLAY)
    for frame in m.gold().values():
        plan = _plan(frame)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan
