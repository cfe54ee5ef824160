"""The API as a data source: pages by window, and a stream that is stopped and started again."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest

from haulkpi.plans.warehouse import Warehouse
from haulkpi.sources.recorded import recorded_windows
from haulkpi.sources.windowed import Paging, Refused, Window, passed_windows, window_pages
from haulkpi.streaming import api
from tests.conftest import write_tables

DAY = [dt.datetime(2026, 1, d) for d in range(1, 6)]


def page(records, after=None, **more):
    return json.dumps({"data": {"x": {"nodes": records, "pageInfo": {"hasNextPage": after is not None, "endCursor": after}}}, **more})


def plain_landing(answers, config, max_pages=2000):
    """Records that land, from a dictionary of all answers."""
    valid, windows = {}, sorted({(r.entity, r.updated_after, r.updated_before) for r in answers})
    for r in sorted(answers, key=lambda r: r.try_no, reverse=True):
        try:
            root = config[r.entity]["root_path"].split(".")
            body = json.loads(r.payload)
            node, info = body, body
            for part in root:
                node = node[part]
            for part in config[r.entity]["page_info_path"].split("."):
                info = info[part]
        except (ValueError, KeyError, TypeError):
            continue
        if r.http_status == 200 and not body.get("errors") and isinstance(node, list) and isinstance(info, dict):
            valid[r.entity, r.updated_after, r.updated_before, r.after_cursor] = node, info
    landed, held = Counter(), set()
    for window in windows:
        found, cursor, pages = [], "", 0
        while window[0] not in held:
            if pages == max_pages or (*window, cursor) not in valid:
                held.add(window[0])
                break
            node, info = valid[(*window, cursor)]
            found, pages, cursor = found + node, pages + 1, info.get("endCursor") or ""
            if info.get("hasNextPage") is not True:
                landed.update((*window, json.dumps(x, sort_keys=True)) for x in found)
                break
    return landed


def in_bronze(wh):
    return Counter((r.entity, r.window_start, r.window_end, json.dumps(json.loads(r.record_json), sort_keys=True))
                   for r in wh.bronze_appended().collect())


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    """Answers made up for the test: refusals, a window that is never answered in full, endless pages."""
    config = spark.read.parquet(f"{sf001}/entity_config.parquet").collect()
    columns = config[0].__fields__
    rows = [{**r.asDict(), "root_path": "data.x.nodes", "page_info_path": "data.x.pageInfo"} for r in config]
    answers, add = [], lambda entity, day, cursor, status, payload, number=1: answers.append(
        (len(answers), entity, DAY[day], DAY[day + 1], cursor, 2, number, status, payload))
    for day in range(4):
        for number in range(1, 7):
            add("tickets", day, "", 503 if number < 6 else 200, page([{"id": 1}, {"id": 1}], "p2"), number)
        add("tickets", day, "p2", 200, page([{"id": day, "lastUpdatedAt": "2026-01-02T00:00:00Z"}], errors=[]))
        add("tickets", day, "unused", 200, page([{"id": "stray"}]))
        add("orders", day, "", 200, page([{"id": day}], "p2" if day == 1 else None))
        add("customers", day, "", 200, page([{"id": day}], "" if day == 2 else None))
    add("orders", 1, "p2", 200, page([], errors=["busy"]))
    add("invoices", 0, "", 200, page([]))
    schema = "response_id long, entity string, updated_after timestamp_ntz, updated_before timestamp_ntz, after_cursor string, page_size int, try_no int, http_status int, payload string"
    return write_tables(spark, str(tmp_path_factory.mktemp("api")), api_responses=spark.createDataFrame(answers, schema),
                        entity_config=spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], spark.read.parquet(f"{sf001}/entity_config.parquet").schema),
                        sync_state=spark.createDataFrame([("orders", DAY[0])], "entity string, last_synced_at timestamp_ntz"))


def plain(spark, folder, max_pages):
    config = {r.entity: r for r in spark.read.parquet(f"{folder}/entity_config.parquet").collect()}
    return plain_landing(spark.read.parquet(f"{folder}/api_responses.parquet").collect(), config, max_pages)


@pytest.mark.parametrize("stops", [[4], [1, 2, 2, 4]])
def test_a_stopped_stream_goes_on_without_loss_or_repetition(spark, folder, tmp_path, stops):
    wh = Warehouse.open(spark, folder, str(tmp_path / "warehouse"))
    every = recorded_windows(wh.table("api_responses"))
    for number, day in enumerate(stops):
        api.register_recording(wh, f"api{number}", [w for w in every if w.end <= DAY[day]], max_pages=20)
        api.start_api_landing(wh, f"api{number}").awaitTermination()
    wanted = plain(spark, folder, 20)
    assert in_bronze(wh) == wanted and sum(wanted.values()) == 4 * 3 + 1 + 2
    state = {r.entity: r.last_synced_at for r in wh.sync_state().collect()}
    assert state == {"tickets": DAY[4], "orders": DAY[1], "customers": DAY[2], "invoices": DAY[1]}


def test_recorded_answers_land_as_a_plain_replay_says(spark, sf001, tmp_path):
    wh = Warehouse.open(spark, sf001, str(tmp_path))
    landed = api.continuous_sync(wh)
    assert landed.columns == ["entity", "window_start", "window_end", "record_json", "record_updated_at"]
    assert in_bronze(wh) == plain(spark, sf001, 2000)


def test_a_batch_that_is_run_again_lands_once(spark, folder, tmp_path):
    wh = Warehouse.open(spark, folder, str(tmp_path))
    api.register_recording(wh, "again_api", max_pages=20)
    for _ in range(2):
        api.land_windows(spark.read.format("again_api").load(), 0, wh)
    assert in_bronze(wh) == plain(spark, folder, 20)


def test_a_live_api_is_asked_again_and_its_windows_follow_the_clock():
    calls = []

    def fetch(entity, variables):  # made up for the test
        calls.append(variables["after"])
        if len(calls) < 4:
            raise Refused("busy")
        return page([1], "next" if variables["after"] is None else None)

    names = {"tickets": {"root_path": "data.x.nodes", "page_info_path": "data.x.pageInfo", "first_variable": "first", "after_variable": "after",
                         "updated_after_variable": "since", "updated_before_variable": "until"}}
    rows = list(window_pages(Paging(fetch, names, wait=0.0), Window("tickets", DAY[0], DAY[1])))
    assert [r[3] for r in rows] == [1, 2, None] and rows[-1][-1] is True and calls == [None] * 4 + ["next"]
    assert list(window_pages(Paging(fetch, names, tries=3, wait=0.0), Window("unknown", DAY[0], DAY[1])))[-1][-1] is False
    calls.clear()
    assert list(window_pages(Paging(fetch, names, tries=3, wait=0.0), Window("tickets", DAY[0], DAY[1])))[-1][-1] is False
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    windows = passed_windows(["a", "b"], now - dt.timedelta(hours=5, minutes=1), dt.timedelta(hours=2))
    assert len(windows) == 4 and max(w.end for w in windows) <= now
