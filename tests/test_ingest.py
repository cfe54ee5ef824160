"""Ingest: window planning, page and fetch checks, the stop rule, checkpoints and the manifest."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from haulkpi.plans import ingest
from haulkpi.plans.warehouse import Warehouse
from haulkpi.settings import RunSettings
from haulkpi.sources import pages as pg
from haulkpi.sources.tables import API_PAGES_SCHEMA, ENTITY_CONFIG_SCHEMA, SYNC_STATE_SCHEMA, read_table
from tests.conftest import write_tables

D = dt.datetime


def config(spark, entities=("tickets", "orders")):
    keys = {"tickets": "tickets", "orders": "orders"}
    rows = [(e, i + 1, f"queries/{e}.graphql", f"data.{keys[e]}.nodes", f"data.{keys[e]}.pageInfo",
             "first", "after", "updatedAfter", "updatedBefore", "lastUpdatedAt") for i, e in enumerate(entities)]
    return spark.createDataFrame(rows, ENTITY_CONFIG_SCHEMA)


def page(key, nodes, has_next=None, cursor=None, errors=None, data=True):
    """A made-up API response for the test."""
    if data is False:
        body = {"errors": errors} if errors else {"message": "upstream timeout"}
    else:
        info = {"endCursor": cursor}
        if has_next is not None:
            info["hasNextPage"] = has_next
        body = {"data": {key: {"nodes": nodes, "pageInfo": info}}}
        if errors:
            body["errors"] = errors
    return json.dumps(body)


def pages_frame(spark, rows):
    """rows: (page_id, fetch_id, entity, start, end, page_no, after, payload)."""
    full = [(pid, fid, e, s, w, no, after, 25, s + dt.timedelta(days=1, hours=6), payload)
            for pid, fid, e, s, w, no, after, payload in rows]
    return spark.createDataFrame(full, API_PAGES_SCHEMA)


# Made-up ticket records for the test.
def rec(i, updated="2026-01-01T12:00:00Z"):
    return {"id": f"T{i}", "lastUpdatedAt": updated}


def test_windows_tile_the_range(spark):
    state = spark.createDataFrame([("tickets", D(2026, 1, 1))], SYNC_STATE_SCHEMA)
    w = ingest.sync_windows(config(spark), state, end_at=D(2026, 1, 3, 12)).orderBy("entity", "window_no").collect()
    tickets = [(r.window_start, r.window_end) for r in w if r.entity == "tickets"]
    assert tickets == [(D(2026, 1, 1), D(2026, 1, 2)), (D(2026, 1, 2), D(2026, 1, 3)), (D(2026, 1, 3), D(2026, 1, 3, 12))]
    orders = [(r.window_no, r.window_start, r.window_end) for r in w if r.entity == "orders"]
    assert orders == [(1, D(2026, 1, 2, 12), D(2026, 1, 3, 12))]


def test_windows_start_at_or_after_end_gives_none(spark):
    state = spark.createDataFrame([("tickets", D(2026, 1, 5))], SYNC_STATE_SCHEMA)
    w = ingest.sync_windows(config(spark, ("tickets",)), state, end_at=D(2026, 1, 5))
    assert w.count() == 0


def test_windows_with_longer_step(spark):
    state = spark.createDataFrame([], SYNC_STATE_SCHEMA)
    w = ingest.sync_windows(config(spark, ("tickets",)), state, end_at=D(2026, 1, 10),
                            start_at=D(2026, 1, 1), window_days=4).orderBy("window_no").collect()
    assert [(r.window_start, r.window_end) for r in w] == [
        (D(2026, 1, 1), D(2026, 1, 5)), (D(2026, 1, 5), D(2026, 1, 9)), (D(2026, 1, 9), D(2026, 1, 10))]
    with pytest.raises(ValueError):
        RunSettings(window_days=0)


def test_unknown_entity_rejected(spark):
    with pytest.raises(ingest.UnknownEntityError):
        ingest.requested_entities(config(spark), ["tickets", "yard_checks"])


def test_page_and_fetch_checks(spark):
    s, e = D(2026, 1, 1), D(2026, 1, 2)
    rows = [
        (1, 10, "tickets", s, e, 1, None, page("tickets", [rec(1)], True, "c1")),
        (2, 10, "tickets", s, e, 2, "c1", page("tickets", [rec(2)], False)),
        (3, 10, "tickets", s, e, 2, "c1", page("tickets", [rec(2)], False)),        # received twice
        (4, 11, "tickets", s, e, 1, None, page("tickets", [], None)),               # empty, no hasNextPage
        (5, 12, "tickets", s, e, 1, None, page("tickets", [rec(3)], errors=[{"message": "x"}])),
        (6, 13, "tickets", s, e, 1, None, page("tickets", None, data=False)),
        (7, 14, "tickets", s, e, 1, None, json.dumps({"data": {"tickets": {"nodes": {}, "pageInfo": {}}}})),
        (8, 15, "tickets", s, e, 1, None, page("tickets", [rec(4)], True, "c9")),  # last page claims more
        (9, 16, "tickets", s, e, 1, None, json.dumps({"data": {"tickets": {"nodes": None, "pageInfo": {}}}})),
        (10, 17, "tickets", s, e, 1, None, page("tickets", [rec(5)], True, "c1")),
        (11, 17, "tickets", s, e, 3, "c1", page("tickets", [rec(6)], False)),       # skips page 2
        (12, 18, "tickets", s, e, 1, None, "not json"),
    ]
    report = {r.fetch_id: r for r in pg.fetch_validation(pages_frame(spark, rows), config(spark)).collect()}
    assert (report[10].valid, report[10].pages, report[10].records) == (True, 3, 3)
    assert (report[11].valid, report[11].records) == (True, 0)
    assert report[12].reason == "errors"
    assert report[13].reason == "no_data"
    assert report[14].reason == "wrong_type"
    assert report[15].reason == "incomplete"
    assert report[16].reason == "missing_path"
    assert report[17].reason == "incomplete"
    assert report[18].reason == "no_data"
    assert pg.fetch_validation(pages_frame(spark, rows[:3]), config(spark), max_pages=1).collect()[0].reason == \
        "too_many_pages"
    records = pg.page_records(pg.parse_pages(pages_frame(spark, rows), config(spark)))
    assert records.where("fetch_id = 10").count() == 3
    assert records.where("page_id = 1").select("record_no").collect()[0].record_no == 1


def test_record_update_time_honours_offsets(spark):
    s, e = D(2026, 1, 1), D(2026, 1, 2)
    recs = [rec(1, "2026-01-01T10:00:00-05:00"), rec(2, "2026-01-01T10:00:00"), rec(3, ""), {"id": "T4"},
            {"id": "T5", "lastUpdatedAt": 20260101}, rec(6, "2026-02-30T00:00:00Z")]
    rows = [(1, 10, "tickets", s, e, 1, None, page("tickets", recs, False))]
    parsed = pg.parse_pages(pages_frame(spark, rows), config(spark))
    got = [r.record_updated_at for r in pg.bronze_rows(pg.page_records(parsed), F.lit(D(2026, 1, 2, 6)))
           .orderBy("record_json").collect()]
    assert got == [D(2026, 1, 1, 15), D(2026, 1, 1, 10), None, None, None, None]


def _folder(spark, pages_rows, state_rows):
    folder = tempfile.mkdtemp(prefix="run-")
    return write_tables(spark, folder, api_pages=pages_frame(spark, pages_rows), entity_config=config(spark),
                        sync_state=spark.createDataFrame(state_rows, SYNC_STATE_SCHEMA))


def test_incremental_sync_stops_at_first_window_without_valid_fetch(spark):
    d1, d2, d3 = D(2026, 1, 1), D(2026, 1, 2), D(2026, 1, 3)
    rows = [
        (1, 10, "tickets", d1, d2, 1, None, page("tickets", [rec(1), rec(2)], False)),
        (2, 11, "tickets", d2, d3, 1, None, page("tickets", [rec(3)], errors=[{"m": 1}])),
        (3, 12, "orders", d1, d2, 1, None, page("orders", [{"id": "O1"}], False)),
    ]
    folder = _folder(spark, rows, [("tickets", d1), ("orders", d1), ("yard_checks", D(2025, 1, 1))])
    wh = Warehouse.open(spark, folder)
    result = ingest.run_sync(wh, RunSettings(sync_end=d3, pulled_at=D(2026, 1, 4, 6)))
    assert result.failed and result.stopped_at == ("tickets", d2)
    assert sorted(r.record_json for r in result.landed.collect()) == sorted(
        json.dumps(rec(i), separators=(",", ":")) for i in (1, 2))
    state = {r.entity: r.last_synced_at for r in result.state.collect()}
    assert state == {"tickets": d2, "orders": d1, "yard_checks": D(2025, 1, 1)}
    manifest = {r.entity: r.rows_landed for r in result.manifest.collect()}
    assert manifest == {"tickets": 2, "orders": 0}
    text = spark.read.text(result.manifest_path).collect()[0].value
    assert text == '{"orders":0,"tickets":2}'
    with pytest.raises(ingest.SyncStoppedError):
        result.raise_if_failed()
    # The previous state version stays readable.
    assert len(wh.store.versions("sync_state")) == 1


def test_empty_window_advances_and_rerun_lands_nothing(spark):
    d1, d2 = D(2026, 1, 1), D(2026, 1, 2)
    rows = [(1, 10, "tickets", d1, d2, 1, None, page("tickets", [], False)),
            (2, 11, "orders", d1, d2, 1, None, page("orders", [{"id": "O1"}], False))]
    folder = _folder(spark, rows, [("tickets", d1), ("orders", d1)])
    wh = Warehouse.open(spark, folder)
    settings = RunSettings(sync_end=d2, pulled_at=D(2026, 1, 3, 6))
    first = ingest.run_sync(wh, settings)
    assert not first.failed and first.landed.count() == 1
    assert {r.entity: r.last_synced_at for r in first.state.collect()} == {"tickets": d2, "orders": d2}
    second = ingest.run_sync(wh, settings)
    assert second.landed.count() == 0 and not second.failed
    assert {r.entity: r.rows_landed for r in second.manifest.collect()} == {"tickets": 0, "orders": 0}
    assert wh.bronze_appended().count() == 1


def test_backfill_moves_checkpoint_back_and_lands_duplicates(spark):
    d1, d2, d5 = D(2026, 1, 1), D(2026, 1, 2), D(2026, 1, 5)
    rows = [(1, 10, "tickets", d1, d2, 1, None, page("tickets", [rec(1)], False)),
            (2, 11, "tickets", d1, d2, 1, None, page("tickets", [rec(1)], False))]
    folder = _folder(spark, rows, [("tickets", d5), ("orders", d5)])
    wh = Warehouse.open(spark, folder)
    result = ingest.run_sync(wh, RunSettings(entities=("tickets",), sync_start=d1, sync_end=d2,
                                             pulled_at=D(2026, 1, 6, 6)))
    assert result.landed.count() == 2
    assert {r.entity: r.last_synced_at for r in result.state.collect()} == {"tickets": d2, "orders": d5}


def test_landed_test_run(spark, sf001):
    from tests.conftest import REPLAY
    wh = Warehouse.open(spark, sf001)
    result = ingest.run_sync(wh, REPLAY)
    assert not result.failed
    landed = result.landed.count()
    assert landed == sum(r.rows_landed for r in result.manifest.collect())
    assert read_table(spark, sf001, "api_pages").count() > 0 and landed > 0
