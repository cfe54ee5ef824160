"""Syncs that replay recorded API answers or fetch live, and several daily runs on one warehouse."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from haulkpi.plans import ingest, jobs
from haulkpi.plans.warehouse import Warehouse
from haulkpi.settings import RunSettings
from haulkpi.sources.tables import API_RESPONSES_SCHEMA, SYNC_STATE_SCHEMA
from tests.conftest import REPLAY, write_tables
from tests.test_api import _config, _fake_api

D = dt.datetime


def _page(ident, following=None):
    info = {"hasNextPage": following is not None, "endCursor": following}
    return json.dumps({"data": {"tickets": {"nodes": [{"id": ident}], "pageInfo": info}}})


def _folder(spark, answers):
    rows = [(k, "tickets", D(2026, 1, day), D(2026, 1, day + 1), cursor, 1, number, status, payload)
            for k, (day, cursor, number, status, payload) in enumerate(answers)]
    return write_tables(spark, tempfile.mkdtemp(prefix="run-"), entity_config=_config(spark),
                        sync_state=spark.createDataFrame([("tickets", D(2026, 1, 1))], SYNC_STATE_SCHEMA),
                        api_responses=spark.createDataFrame(rows, API_RESPONSES_SCHEMA))


def _refused(day, cursor, tries):
    return [(day, cursor, n, 503, "<html>") if n % 2 else (day, cursor, n, 200, '{"errors":[{"message":"busy"}]}')
            for n in range(1, tries + 1)]


def test_recorded_answers_are_retried_four_times_and_followed_by_cursor(spark):
    # Made-up answers for the test: day 1 needs a third try, day 2 a fifth; nothing leads to the cursor "stray".
    folder = _folder(spark, [*_refused(1, "", 2), (1, "", 3, 200, _page("A", "c1")), (1, "c1", 1, 200, _page("B")),
                             (1, "stray", 1, 200, _page("X")), *_refused(2, "", 4), (2, "", 5, 200, _page("C")),
                             (3, "", 1, 200, _page("D"))])
    settings = RunSettings(sync_end=D(2026, 1, 4), pulled_at=D(2026, 1, 5), warehouse=tempfile.mkdtemp(prefix="run-"))
    landed = jobs.sync_from_api(spark, folder, settings)
    assert sorted(json.loads(r.record_json)["id"] for r in landed.collect()) == ["A", "B"]
    state = Warehouse.open(spark, folder, settings.warehouse).sync_state().collect()
    assert [tuple(r) for r in state] == [("tickets", D(2026, 1, 2))]
    with pytest.raises(ingest.SyncStoppedError):
        jobs.sync_from_api(spark, folder, settings.replace(sync_start=D(2026, 1, 2)), strict=True)


def test_cursors_that_lead_back_do_not_complete_a_window(spark):
    folder = _folder(spark, [(1, "", 1, 200, _page("A", "c1")), (1, "c1", 1, 200, _page("B", "c1"))])
    assert jobs.sync_from_api(spark, folder, RunSettings(sync_end=D(2026, 1, 2))).count() == 0


def test_live_sync_lands_what_it_fetches(spark):
    wh = Warehouse.open(spark, _folder(spark, []))
    result = ingest.sync_live(wh, RunSettings(sync_end=D(2026, 1, 3)), _fake_api(2), page_size=1)
    assert not result.failed and result.landed.count() == 4
    assert ingest.sync_live(wh, RunSettings(sync_end=D(2026, 1, 3)), _fake_api(2)).landed.count() == 0


def test_daily_runs_go_on_from_each_other(spark, data_root):
    runs = [REPLAY.replace(entities=("tickets",), sync_end=D(2026, 7, 2)), REPLAY]
    report = jobs.consecutive_daily_runs(spark, f"{data_root}/sf0.001", REPLAY, runs=runs).collect()
    rows = {(r.run_no, r.entity): r for r in report}
    assert len(report) == 12 and rows[1, "orders"].rows_landed == 0
    for (number, entity), row in rows.items():
        if number == 2:
            assert row.bronze_rows == rows[1, entity].bronze_rows + row.rows_landed
            assert row.last_synced_at == D(2026, 7, 5, 14, 30)
            assert row.alert_log_rows > rows[1, entity].alert_log_rows > 0
