"""A paged API as a Spark data source, for batch and streaming queries.

``register_api`` gives an API a format name; any query can then read its pages with
``spark.read.format(name)`` or ``spark.readStream.format(name)``. Every update-time
window is a partition of its own and is fetched in a task, page by page, so windows
load in parallel. Offsets of a stream are window ends: a stopped stream goes on with
the first window that ends after the last committed offset.

A refused or unreadable answer makes the source send the request again, with growing
waits. Where it gives up, or a window has more pages than allowed, the window's last
row says that it is not complete; consumers leave such windows out.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import json
import operator
import time
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

from haulkpi.sources.api import REQUEST_TIME, Fetch

LONGEST_WAIT = 60.0
PAGES = ("entity string, window_start timestamp_ntz, window_end timestamp_ntz, page_no int, after_cursor string, "
         "page_size int, received_at timestamp_ntz, payload string, complete boolean")


class Refused(RuntimeError):
    """The API turned a request down; the same request may succeed later."""


class Unanswered(RuntimeError):
    """No valid answer came, and none is to be expected."""


@dataclasses.dataclass(frozen=True)
class Window(InputPartition):
    """Update times of one entity that one paging run covers."""

    entity: str
    start: dt.datetime
    end: dt.datetime


@dataclasses.dataclass(frozen=True)
class Paging:
    """How to page through an API: its entity configuration by entity, and the limits."""

    fetch: Fetch
    config: dict[str, dict]
    page_size: int = 500
    max_pages: int = 2000
    tries: int | None = None  # None: for as long as it takes
    wait: float = 1.0


def _at(document, path: str):
    return reduce(operator.getitem, path.split("."), document)


def page_info(payload: str, root_path: str, page_info_path: str) -> dict:
    """Page information of a valid answer: no errors, a record list, and an object that tells about the next page."""
    try:
        document = json.loads(payload)
        records, info = _at(document, root_path), _at(document, page_info_path)
        if not document.get("errors") and isinstance(records, list) and isinstance(info, dict):
            return info
    except (ValueError, KeyError, TypeError, IndexError, AttributeError):
        pass
    raise Refused("the answer holds no valid page")


def _answer(paging: Paging, entity: str, variables: dict) -> tuple[str, dict]:
    paths = paging.config[entity]
    for attempt in count(1):
        try:
            payload = paging.fetch(entity, variables)
            return payload, page_info(payload, paths["root_path"], paths["page_info_path"])
        except Refused as refused:
            if attempt == paging.tries:
                raise Unanswered(f"{entity}: refused {attempt} times") from refused
            time.sleep(min(paging.wait * 2 ** min(attempt - 1, 16), LONGEST_WAIT))
    raise AssertionError("unreachable")


def window_pages(paging: Paging, window: Window) -> Iterator[tuple]:
    """Pages of a window in the order of their cursors, then a row without a page that says whether that is all."""
    key, number, cursor, complete = (window.entity, window.start, window.end), 0, None, False
    try:
        names = paging.config[window.entity]
        bounds = {names["updated_after_variable"]: window.start.strftime(REQUEST_TIME),
                  names["updated_before_variable"]: window.end.strftime(REQUEST_TIME)}
        while number < paging.max_pages and not complete:
            payload, info = _answer(paging, window.entity, {**bounds, names["first_variable"]: paging.page_size, names["after_variable"]: cursor})
            number += 1
            yield *key, number, cursor, paging.page_size, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), payload, None
            complete, cursor = info.get("hasNextPage") is not True, info.get("endCursor")
    except (Unanswered, KeyError):
        complete = False
    yield *key, None, None, None, None, None, complete


class _Reader(DataSourceReader):
    def __init__(self, paging: Paging, due: Callable[[], list[Window]]):
        self.paging, self.due = paging, due

    def partitions(self) -> list[Window]:
        return self.due() or [None]

    def read(self, partition: Window | None) -> Iterator[tuple]:
        return window_pages(self.paging, partition) if partition else iter(())


class _StreamReader(DataSourceStreamReader):
    def __init__(self, paging: Paging, due: Callable[[], list[Window]]):
        self.paging, self.due = paging, due

    def initialOffset(self) -> dict:
        return {"until": ""}

    def latestOffset(self) -> dict:
        return {"until": max((window.end.isoformat() for window in self.due()), default="")}

    def partitions(self, start: dict, end: dict) -> list[Window]:
        return [window for window in self.due() if start["until"] < window.end.isoformat() <= end["until"]]

    def read(self, partition: Window) -> Iterator[tuple]:
        return window_pages(self.paging, partition)


def register_api(spark: SparkSession, name: str, paging: Paging, due: Callable[[], list[Window]]) -> None:
    """Make an API readable as format ``name``. ``due`` names the windows that can be read by now, earlier ones included."""
    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return PAGES

        def reader(self, schema) -> DataSourceReader:
            return _Reader(paging, due)

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _StreamReader(paging, due)

    spark.dataSource.register(PagedApi)


def passed_windows(entities: list[str], since: dt.datetime, step: dt.timedelta) -> list[Window]:
    """All windows of length ``step`` from ``since`` on that have passed by now (UTC); bind it for a live API."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    starts = [since + k * step for k in range(max(0, (now - since) // step))]
    return [Window(entity, start, start + step) for start in starts for entity in entities]


def paging_config(entity_config: DataFrame) -> dict[str, dict]:
    """The entity configuration (one row per entity) by entity."""
    return {row.entity: row.asDict() for row in entity_config.collect()}
