"""Overdue yard visits: the stream against a plain judgement of every visit, in one run and in many."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from haulkpi.operators import silver
from haulkpi.plans.warehouse import Warehouse
from haulkpi.streaming import overdue
from tests.conftest import bronze_frame

STAY = dt.timedelta(minutes=75)


def plain_reports(bronze):
    rows = silver.normalise(bronze, "tickets", keep=["pulled_at"], instants=["check_in_ts", "loaded_ts", "ticket_ts"]).collect()
    visits = defaultdict(list)
    for r in rows:
        if r.check_in_ts_utc is not None:
            visits[r.ticket_id, r.location_id, r.truck_id, r.check_in_ts_utc].append((r.bronze_pulled_at, r.loaded_ts_utc or r.ticket_ts_utc))
    latest = bronze.agg(F.max("pulled_at")).first()[0]
    out = []
    for key, landed in visits.items():
        due = key[3] + STAY
        judged = max(due, min(at for at, _ in landed))
        if judged <= latest and not any(at <= judged and gone is not None and gone <= due for at, gone in landed):
            out.append((*key, due))
    return out


def order(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def landings(spark):
    """Made-up tickets that land every half hour; some have left in time, some are corrected after their judgement."""
    pick, frames = random.Random(8), []
    start = dt.datetime(2026, 1, 5, 6)
    for step in range(12):
        now, records = start + step * dt.timedelta(minutes=30), []
        for _ in range(25):
            visit = random.Random(pick.randrange(60))
            came = start + dt.timedelta(minutes=15 * visit.randrange(24))
            gone = came + dt.timedelta(minutes=pick.choice([20, 75, 76, 200]))
            records.append({"id": visit.choice(["T1", "T2", None]), "truckId": f"K{visit.randrange(9)}", "locationId": visit.choice(["Y", None]),
                            "checkInTimestamp": came.isoformat() + "Z", "loadedTimestamp": gone.isoformat() + "Z" if pick.random() < 0.3 else None,
                            "ticketTimestamp": gone.isoformat() + "Z" if pick.random() < 0.2 else None})
        frames.append(bronze_frame(spark, "tickets", [*records, {"id": "no check-in"}], pulled_at=now))
    return frames


@pytest.mark.parametrize("parts", [[12], [1, 2, 3, 7, 8, 12]])
def test_every_overdue_visit_is_reported_once_also_across_restarts(spark, landings, tmp_path, parts):
    wh, source, done = Warehouse.open(spark, "", str(tmp_path / "warehouse")), str(tmp_path / "bronze"), 0
    for until in parts:
        for frame in landings[done:until]:
            frame.coalesce(1).write.mode("append").parquet(source)
        done = until
        overdue.start_overdue_reports(wh, source, max_files_per_trigger=1 if len(parts) == 1 else None).awaitTermination()
    got = spark.read.schema(overdue.REPORT).parquet(f"{wh.store.root}/overdue_visits/data").collect()
    wanted = plain_reports(spark.read.parquet(source))
    assert order(got) == order(wanted) and len(wanted) > 10


def test_the_landed_table_gives_the_same_reports(spark, sf001, tmp_path):
    wh = Warehouse.open(spark, sf001.replace("sf0.01", "sf0.001"), str(tmp_path))
    assert order(overdue.overdue_yard_visits(wh).collect()) == order(plain_reports(wh.table("bronze_events")))


def test_visits_of_a_day_share_a_bounded_number_of_states(spark, tmp_path):
    came, now = dt.datetime(2026, 1, 5, 6), dt.datetime(2026, 1, 5, 9)
    records = [{"id": f"T{n}", "truckId": "K", "locationId": "Y", "checkInTimestamp": came.isoformat() + "Z"} for n in range(500)]
    wh, source = Warehouse.open(spark, "", str(tmp_path / "warehouse")), str(tmp_path / "bronze")
    bronze_frame(spark, "tickets", records, pulled_at=now).write.parquet(source)
    stream = overdue.start_overdue_reports(wh, source)
    stream.awaitTermination()
    assert stream.lastProgress["stateOperators"][0]["numRowsTotal"] <= overdue.GROUPS_A_DAY
    assert spark.read.schema(overdue.REPORT).parquet(f"{wh.store.root}/overdue_visits/data").count() == len(records)
