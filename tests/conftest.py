"""Shared fixtures: a local Spark session, the test-data folder and small-table helpers."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from haulkpi.settings import RunSettings
from haulkpi.sources.tables import BRONZE_SCHEMA

# Clock of the landed test run used by the scale-data tests.
REPLAY = RunSettings(
    sync_end=dt.datetime(2026, 7, 5, 14, 30),
    pulled_at=dt.datetime(2026, 7, 6, 6, 0),
    as_of_date=dt.date(2026, 7, 1),
    triggered_at=dt.datetime(2026, 7, 6, 6, 30),
    report_clock=dt.datetime(2026, 7, 6, 6, 30),
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def bronze_frame(spark, entity: str, records: list, pulled_at=dt.datetime(2026, 1, 6, 6, 0),
                 window=(dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 6))):
    """Bronze rows for ``records`` (dicts are dumped to JSON, strings kept as given)."""
    rows = [(entity, pulled_at, window[0], window[1],
             r if isinstance(r, str) else json.dumps(r, separators=(",", ":")), None) for r in records]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def write_tables(spark, folder: str, **frames) -> str:
    """Write frames as ``<folder>/<name>.parquet`` single tables (a landed-table folder)."""
    for name, frame in frames.items():
        frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def rows_as_dicts(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]
