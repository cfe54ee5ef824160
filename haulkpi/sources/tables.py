"""Declared schemas and readers for the warehouse's landed tables.

Tables are read with their declared schema, so a scan reads only the columns a
plan needs and filters (for example on ``entity``) reach the Parquet reader.
A table is either one Parquet file ``<folder>/<name>.parquet`` or a Parquet
dataset directory of that name (e.g. bronze partitioned by ``entity``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

BRONZE_SCHEMA = StructType([
    StructField("entity", StringType()),
    StructField("pulled_at", TimestampNTZType()),
    StructField("window_start", TimestampNTZType()),
    StructField("window_end", TimestampNTZType()),
    StructField("record_json", StringType()),
    StructField("record_updated_at", TimestampNTZType()),
])

API_PAGES_SCHEMA = StructType([
    StructField("page_id", LongType()),
    StructField("fetch_id", LongType()),
    StructField("entity", StringType()),
    StructField("window_start", TimestampNTZType()),
    StructField("window_end", TimestampNTZType()),
    StructField("page_no", IntegerType()),
    StructField("after_cursor", StringType()),
    StructField("page_size", IntegerType()),
    StructField("received_at", TimestampNTZType()),
    StructField("payload", StringType()),
])

SYNC_STATE_SCHEMA = StructType([
    StructField("entity", StringType()),
    StructField("last_synced_at", TimestampNTZType()),
])

ENTITY_CONFIG_SCHEMA = StructType([
    StructField("entity", StringType()),
    StructField("position", IntegerType()),
    StructField("query_file", StringType()),
    StructField("root_path", StringType()),
    StructField("page_info_path", StringType()),
    StructField("first_variable", StringType()),
    StructField("after_variable", StringType()),
    StructField("updated_after_variable", StringType()),
    StructField("updated_before_variable", StringType()),
    StructField("updated_at_field", StringType()),
])

SCHEMA_SNAPSHOTS_SCHEMA = StructType([
    StructField("snapshot_id", LongType()),
    StructField("tenant", StringType()),
    StructField("taken_at", TimestampNTZType()),
    StructField("kind", StringType()),
    StructField("snapshot_json", StringType()),
])

API_RESPONSES_SCHEMA = StructType([
    StructField("response_id", LongType()),
    StructField("entity", StringType()),
    StructField("updated_after", TimestampNTZType()),
    StructField("updated_before", TimestampNTZType()),
    StructField("after_cursor", StringType()),
    StructField("page_size", IntegerType()),
    StructField("try_no", IntegerType()),
    StructField("http_status", IntegerType()),
    StructField("payload", StringType()),
])

UNIT_FACTORS_SCHEMA = StructType([
    StructField("unit_code", StringType()),
    StructField("tons_per_unit", DoubleType()),
    StructField("description", StringType()),
])

KPI_TARGETS_SCHEMA = StructType([
    StructField("location_id", StringType()),
    StructField("kpi", StringType()),
    StructField("comparator", StringType()),
    StructField("target", DoubleType()),
])

ALERT_EVENTS_SCHEMA = StructType([
    StructField("alert_name", StringType()),
    StructField("severity", StringType()),
    StructField("details", StringType()),
    StructField("triggered_at", TimestampNTZType()),
])

SCHEMAS = {
    "bronze_events": BRONZE_SCHEMA,
    "api_pages": API_PAGES_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "sync_state": SYNC_STATE_SCHEMA,
    "entity_config": ENTITY_CONFIG_SCHEMA,
    "schema_snapshots": SCHEMA_SNAPSHOTS_SCHEMA,
    "unit_factors": UNIT_FACTORS_SCHEMA,
    "kpi_targets": KPI_TARGETS_SCHEMA,
    "alert_events": ALERT_EVENTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_bronze(spark: SparkSession, folder: str, entities: list[str] | None = None) -> DataFrame:
    """Bronze rows, optionally only those of some entities (pushed to the scan)."""
    bronze = read_table(spark, folder, "bronze_events")
    if entities is not None:
        bronze = bronze.where(bronze.entity.isin(list(entities)))
    return bronze


def stream_reader_path(spark: SparkSession, folder: str, name: str) -> tuple[str, dict[str, str]]:
    """Path and options to read a landed table as a file stream.

    A dataset directory is streamed directly; a single Parquet file is streamed
    from its folder with a file-name filter, so new files dropped beside it
    under the same name pattern are not picked up by mistake.
    """
    path = table_path(folder, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, {}
    return folder.rstrip("/"), {"pathGlobFilter": f"{name}.parquet"}
