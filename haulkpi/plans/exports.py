"""CSV report export of the four marts.

Each mart becomes one comma-separated file with a header, rows sorted by the
mart's grain, under ``<destination>/reports/<yyyyMMdd_HHmmss>/``. Quotes are
escaped by doubling, fields with commas, quotes or line breaks are quoted,
leading and trailing spaces are kept and NULL is an empty field. Marts are
aggregates (one row per site- or hauler-day), so a single writer per file is
bounded by the mart size, not by the raw data; the four files are written
concurrently.
"""

from __future__ import annotations

import datetime as dt
import itertools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulkpi.plans.models import MART_COLUMNS

GRAINS = {"gold_plant_ops_daily": ["service_date", "location_id"],
          "gold_dispatch_daily": ["service_date", "location_id"],
          "gold_billing_ar_daily": ["as_of_date"],
          "gold_hauler_productivity_daily": ["service_date", "hauler_id"]}

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "nullValue": "", "lineSep": "\n"}


def _single_file(spark: SparkSession, folder: str, target: str) -> None:
    """Move the one part file Spark wrote in ``folder`` to ``target`` and drop the folder."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(folder)
    fs = src_dir.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {folder}, found {len(parts)}")
    if not fs.rename(parts[0], jvm.org.apache.hadoop.fs.Path(target)):
        raise RuntimeError(f"could not move {parts[0]} to {target}")
    fs.delete(src_dir, True)


def _unused(spark: SparkSession, folder: str) -> str:
    """``folder``, or with the first number that makes it new, so that no earlier report is replaced."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = itertools.chain([folder], (f"{folder}-{number}" for number in itertools.count(2)))
    return next(name for name in names if not fs.exists(path(name)))


def export_marts(spark: SparkSession, marts: dict[str, DataFrame], destination: str,
                 clock: dt.datetime) -> DataFrame:
    """Write the marts as CSV files; returns (file_name, rows, header) read back."""
    folder = _unused(spark, f"{destination.rstrip('/')}/reports/{clock.strftime('%Y%m%d_%H%M%S')}")

    def export(item) -> tuple[str, int, str]:
        table, frame = item
        ordered = frame.select(*MART_COLUMNS[table]).orderBy(
            *[F.col(c).asc_nulls_last() for c in GRAINS[table]])
        staging = f"{folder}/_staging_{table}"
        ordered.coalesce(1).write.options(**CSV_OPTIONS).csv(staging)
        target = f"{folder}/{table}.csv"
        _single_file(spark, staging, target)
        header = spark.read.text(target).first()
        rows = spark.read.options(**{**CSV_OPTIONS, "multiLine": "true"}).csv(target).count()
        return f"{table}.csv", rows, header.value if header else ""

    with ThreadPoolExecutor(max_workers=len(marts) or 1) as pool:
        results = list(pool.map(export, marts.items()))
    return spark.createDataFrame(results, "file_name string, rows bigint, header string")
