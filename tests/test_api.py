"""Paged API source with an in-process fake API (no network, no port)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from haulkpi.sources import pages as pg
from haulkpi.sources.api import fetch_pages
from haulkpi.sources.tables import ENTITY_CONFIG_SCHEMA, SYNC_STATE_SCHEMA

D = dt.datetime


def _config(spark):
    return spark.createDataFrame([("tickets", 1, "q", "data.tickets.nodes", "data.tickets.pageInfo", "first",
                                   "after", "updatedAfter", "updatedBefore", "lastUpdatedAt")], ENTITY_CONFIG_SCHEMA)


def _windows(spark, n):
    from haulkpi.plans.ingest import sync_windows
    state = spark.createDataFrame([("tickets", D(2026, 1, 1))], SYNC_STATE_SCHEMA)
    return sync_windows(_config(spark), state, end_at=D(2026, 1, 1 + n))


def _fake_api(pages_per_window):
    def fetch(entity, variables):
        # Made-up responses for the test: cursor "c<k>" leads to page k+1.
        after = variables["after"]
        k = 0 if after is None else int(after[1:])
        last = k + 1 >= pages_per_window
        nodes = [{"id": f"{variables['updatedAfter']}-{k}", "lastUpdatedAt": variables["updatedAfter"]}]
        info = {"hasNextPage": not last, "endCursor": None if last else f"c{k + 1}"}
        return json.dumps({"data": {entity: {"nodes": nodes, "pageInfo": info}}})
    return fetch


def test_pages_follow_cursors_in_parallel(spark):
    pages = fetch_pages(_windows(spark, 3), _config(spark), _fake_api(3), page_size=1).cache()
    assert pages.count() == 9
    report = pg.fetch_validation(pages, _config(spark)).collect()
    assert len(report) == 3 and all(r.valid and r.pages == 3 and r.records == 3 for r in report)
    pages.unpersist()


def test_page_limit_fails(spark):
    with pytest.raises(Exception, match="exceeds 2 pages"):
        fetch_pages(_windows(spark, 1), _config(spark), _fake_api(3), max_pages=2).collect()
    assert fetch_pages(_windows(spark, 1), _config(spark), _fake_api(2), max_pages=2).count() == 2
