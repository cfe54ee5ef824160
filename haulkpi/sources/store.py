"""Parquet table store: versioned overwrite, append and per-partition upsert.

Layout under one warehouse root (any Hadoop file system path):

* Replaced tables (silver, gold, state) are written to a new version folder
  ``<root>/<table>/v=<sortable-stamp>``. Spark writes ``_SUCCESS`` only after the
  job commits, and readers open the newest committed version, so a reader never
  sees a half-written table and a table is never overwritten while it is read.
  Earlier versions stay readable.
* Appended tables (bronze, alert log) live in ``<root>/<table>/data``, one folder
  for each append, so what a run added can be read back alone.
* Date-partitioned marts can be upserted in place with dynamic partition
  overwrite: only the partitions present in the new rows are replaced.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system -------------------------------------------------------
    def _fs_and_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, hpath

    def _exists(self, path: str) -> bool:
        fs, hpath = self._fs_and_path(path)
        return bool(fs.exists(hpath))

    def versions(self, name: str) -> list[str]:
        """Committed version folders of a replaced table, oldest first."""
        base = f"{self.root}/{name}"
        fs, hpath = self._fs_and_path(base)
        if not fs.exists(hpath):
            return []
        found = []
        for status in fs.listStatus(hpath):
            child = status.getPath().getName()
            if status.isDirectory() and child.startswith("v="):
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                        f"{base}/{child}/_SUCCESS")):
                    found.append(f"{base}/{child}")
        return sorted(found)

    def table_path(self, name: str) -> str | None:
        found = self.versions(name)
        return found[-1] if found else None

    # -- replaced tables ---------------------------------------------------
    def overwrite(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write a new committed version of ``name``; returns its folder.

        Partitioned tables are marts, small for each partition: one task writes each folder, as one file.
        """
        stamp = f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/{stamp}"
        if partition_by:
            df.repartition(*partition_by).write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        return path

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        path = self.table_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self._read_path(path, schema)

    def _read_path(self, path: str, schema: StructType | None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df

    def upsert_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> str:
        """Replace only the partitions present in ``df`` in the current version (in place)."""
        path = self.table_path(name)
        if path is None:
            return self.overwrite(name, df, partition_by)
        (df.repartition(*partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(path))
        return path

    def extend(self, name: str, df: DataFrame) -> str:
        """Add rows to the current version of a replaced table (in place)."""
        path = self.table_path(name)
        if path is None:
            return self.overwrite(name, df)
        df.write.mode("append").parquet(path)
        return path

    # -- appended tables ---------------------------------------------------
    def append_path(self, name: str) -> str:
        return f"{self.root}/{name}/data"

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write rows to a folder of their own in the appended table; returns that folder."""
        path = f"{self.append_path(name)}/run={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def append_once(self, name: str, df: DataFrame, key: str, partition_by: list[str] | None = None) -> str:
        """Append rows unless an earlier try with this ``key`` has committed; returns the folder that holds them."""
        base = self.append_path(name)
        fs, hpath = self._fs_and_path(base)
        for status in fs.listStatus(hpath) if fs.exists(hpath) else []:
            child = status.getPath().getName()
            if child.startswith(f"run={key}-") and self._exists(f"{base}/{child}/_SUCCESS"):
                return f"{base}/{child}"
        path = f"{base}/run={key}-{uuid.uuid4().hex[:8]}"
        writer = df.write.mode("errorifexists")
        (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)
        return path

    def read_appended(self, name: str, schema: StructType) -> DataFrame | None:
        path = self.append_path(name)
        if not self._exists(path):
            return None
        return self._read_path(path, schema)
