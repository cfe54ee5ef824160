"""Read a paged API into the page-file table, one paging run per update-time window.

Every window is a task's work of its own, so the number of tasks is also the
number of requests under way. Pages stream out as they arrive. A run of more than
``max_pages`` pages fails its task.

``fetch(entity, variables)`` returns the raw response text. It is the caller's:
it must be picklable and takes care of credentials, timeouts and retries. Spark
may run a source again, so write the pages with ``land_pages`` and go on from
the files.
"""

from __future__ import annotations

import datetime as dt
import json
import operator
import uuid
from collections.abc import Callable, Iterator
from functools import partial, reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.sources.tables import API_PAGES_SCHEMA

Fetch = Callable[[str, dict], str]
REQUEST_TIME = "%Y-%m-%dT%H:%M:%SZ"
RECEIVED = "fetch_id long, page_no int, after_cursor string, received_at timestamp_ntz, payload string"


class PageLimitExceeded(RuntimeError):
    """A paging run needed more pages than allowed."""


def next_cursor(payload: str, page_info_path: str) -> str | None:
    """Cursor of the page after this one; None if the response names none or cannot be read."""
    try:
        info = reduce(operator.getitem, page_info_path.split("."), json.loads(payload))
        return info["endCursor"] if info["hasNextPage"] is True else None
    except (ValueError, KeyError, TypeError, IndexError):
        return None


def _received(windows: Iterator[pd.DataFrame], fetch: Fetch, page_size: int, max_pages: int) -> Iterator[pd.DataFrame]:
    for window in (row for batch in windows for row in batch.itertuples(index=False)):
        bounds = {window.updated_after_variable: window.window_start.strftime(REQUEST_TIME),
                  window.updated_before_variable: window.window_end.strftime(REQUEST_TIME)}
        cursor = None
        for number in range(1, max_pages + 1):
            asked = {**bounds, window.first_variable: page_size, window.after_variable: cursor}
            payload = fetch(window.entity, asked)
            now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            yield pd.DataFrame([(window.fetch_id, number, cursor, now, payload)],
                               columns=["fetch_id", "page_no", "after_cursor", "received_at", "payload"])
            cursor = next_cursor(payload, window.page_info_path)
            if cursor is None:
                break
        else:
            raise PageLimitExceeded(f"{window.entity} window {window.window_start} exceeds {max_pages} pages")


def fetch_pages(windows: DataFrame, entity_config: DataFrame, fetch: Fetch, *, page_size: int = 500,
                max_pages: int = 2000, parallelism: int | None = None, run: str | None = None) -> DataFrame:
    """One row per received page, in the page-file schema.

    ``fetch_id`` is derived from the entity, the window and ``run`` (a new name by default), ``page_id`` from the
    fetch and the page number, so pages of several runs can lie in one folder.
    """
    run_name = F.lit(run or uuid.uuid4().hex)
    planned = windows.select("entity", "window_start", "window_end").withColumn(
        "fetch_id", F.xxhash64("entity", "window_start", "window_end", run_name))
    requests = planned.join(entity_config.drop("position"), "entity").repartition(
        parallelism or windows.sparkSession.sparkContext.defaultParallelism, "fetch_id")
    pages = requests.mapInPandas(partial(_received, fetch=fetch, page_size=page_size, max_pages=max_pages), RECEIVED)
    return (pages.join(planned, "fetch_id")
            .withColumns({"page_id": F.xxhash64("fetch_id", "page_no"), "page_size": F.lit(page_size)})
            .select(*API_PAGES_SCHEMA.fieldNames()))


def land_pages(pages: DataFrame, destination: str) -> str:
    """Append fetched pages to a page-file folder (fetch once; replay from files)."""
    pages.write.mode("append").parquet(destination)
    return destination
