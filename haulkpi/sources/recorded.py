"""Replay recorded API answers as the pages that a paging run would have received.

A refused request (any status but 200, errors, or no data) is sent again, up to
``TRIES`` times; the first good answer counts. A window's pages follow each
other by cursor from the request without one, so answers that no page leads to
stay out. Where an answer is missing the chain ends early, and the page checks
then find its last page claiming a next one.

``RecordedApi`` answers single requests from the same recording, try by try, and so
stands in for the live API wherever a ``fetch`` is expected.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.sources.pages import parse_pages
from haulkpi.sources.api import REQUEST_TIME
from haulkpi.sources.tables import API_PAGES_SCHEMA
from haulkpi.sources.windowed import Refused, Unanswered, Window

TRIES = 4
BOUNDS = ["entity", "window_start", "window_end"]


def _chain(answers: pd.DataFrame, max_pages: int) -> pd.DataFrame:
    """Page numbers of one window's answers, in the order in which cursors lead to them."""
    after = {row.after_cursor: row for row in answers.itertuples(index=False)}
    found, cursor = [], ""
    while cursor in after and len(found) <= max_pages:
        page = after.pop(cursor)
        found.append((page.page_id, len(found) + 1))
        cursor = page.end_cursor if page.has_next else None
    return pd.DataFrame(found, columns=["page_id", "page_no"])


def recorded_pages(answers: DataFrame, entity_config: DataFrame, max_pages: int = 2000) -> DataFrame:
    """Recorded answers in the page-file schema, one fetch for each entity and window.

    Payloads stay where they are while the cursors are followed: only ids and cursors are grouped by window.
    """
    received = answers.where(F.col("http_status") == 200).select(
        F.col("response_id").alias("page_id"), "entity", F.col("updated_after").alias("window_start"),
        F.col("updated_before").alias("window_end"), F.coalesce("after_cursor", F.lit("")).alias("after_cursor"),
        "page_size", "payload", "try_no")
    good = (parse_pages(received.where(F.col("try_no") <= TRIES), entity_config)
            .where("page_reason IS NULL OR page_reason NOT IN ('errors', 'no_data')"))
    first = (good.groupBy(*BOUNDS, "after_cursor")
             .agg(F.min(F.struct("try_no", "page_id", "has_next", "end_cursor")).alias("a"))
             .select(*BOUNDS, "after_cursor", "a.page_id", F.coalesce("a.has_next", F.lit(False)).alias("has_next"),
                     "a.end_cursor"))
    numbers = first.groupBy(*BOUNDS).applyInPandas(lambda answers: _chain(answers, max_pages), "page_id long, page_no int")
    return (received.join(numbers, "page_id")
            .withColumns({"fetch_id": F.xxhash64(*BOUNDS), "received_at": F.lit(None).cast("timestamp_ntz"),
                          "after_cursor": F.nullif("after_cursor", F.lit(""))})
            .select(*API_PAGES_SCHEMA.fieldNames()))


class RecordedApi:
    """Answers requests from a recording that :meth:`write` has dealt into one folder for each window.

    Every task has its own copy and reads the answers of its windows only. A request gets the recorded answers in the
    order of its tries, and none once they are used up.
    """

    def __init__(self, folder: str, config: dict[str, dict]):
        self.folder, self.config = folder, config
        self.window: tuple[str, ...] | None = None
        self.answers: dict[str, list[tuple[int, int, str]]] = {}

    @classmethod
    def write(cls, answers: DataFrame, folder: str, config: dict[str, dict]) -> "RecordedApi":
        bounds = [F.date_format(name, "yyyyMMddHHmmss").alias(short) for name, short in (("updated_after", "after"), ("updated_before", "before"))]
        (answers.select(F.col("entity").alias("of"), *bounds, "after_cursor", "try_no", "http_status", "payload")
         .repartition("of", "after", "before").write.partitionBy("of", "after", "before").parquet(folder))
        return cls(folder, config)

    def __call__(self, entity: str, variables: dict) -> str:
        names = self.config[entity]
        bounds = (variables[names[f"updated_{side}_variable"]] for side in ("after", "before"))
        window = (entity, *(pd.to_datetime(x, format=REQUEST_TIME).strftime("%Y%m%d%H%M%S") for x in bounds))
        if window != self.window:
            folder = "/".join(f"{name}={value}" for name, value in zip(("of", "after", "before"), window))
            self.window, self.answers = window, defaultdict(list)
            for row in ds.dataset(f"{self.folder}/{folder}", format="parquet").to_table().to_pylist():
                self.answers[row["after_cursor"] or ""].append((-row["try_no"], row["http_status"], row["payload"]))
            for waiting in self.answers.values():
                waiting.sort(key=lambda answer: answer[0])
        waiting = self.answers.get(variables[names["after_variable"]] or "")
        if not waiting:
            raise Unanswered("no answer is recorded")
        _, status, payload = waiting.pop()
        if status != 200:
            raise Refused(f"status {status}")
        return payload


def recorded_windows(answers: DataFrame) -> list[Window]:
    """The windows of a recording, one for each entity and pair of bounds."""
    bounds = answers.select("entity", "updated_after", "updated_before").distinct().orderBy("updated_before", "entity")
    return [Window(*row) for row in bounds.collect()]
