"""The warehouse a job runs against: landed inputs plus a table store for outputs.

``inputs`` is the folder of landed tables (bronze, page files, state, config,
snapshots, dimensions). ``store`` receives everything a job writes. Bronze is
the landed bronze table plus anything appended to the store; the sync state is
the newest state version in the store, else the landed one.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from haulkpi.session import new_run_folder, prepare
from haulkpi.sources.store import TableStore
from haulkpi.sources.tables import BRONZE_SCHEMA, SYNC_STATE_SCHEMA, read_table


@dataclasses.dataclass
class Warehouse:
    spark: SparkSession
    inputs: str
    store: TableStore

    @classmethod
    def open(cls, spark: SparkSession, inputs: str, root: str | None = None,
             purpose: str = "warehouse") -> "Warehouse":
        """Open a warehouse over ``inputs``; outputs go to ``root`` or a fresh run folder."""
        prepare(spark)
        return cls(spark, inputs, TableStore(spark, root or new_run_folder(spark, purpose)))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.inputs, name)

    def bronze(self) -> DataFrame:
        landed = self.table("bronze_events")
        appended = self.bronze_appended()
        return landed if appended is None else landed.unionByName(appended)

    def bronze_appended(self) -> DataFrame | None:
        """Rows that syncs on this warehouse have landed; None before the first one."""
        return self.store.read_appended("bronze_events", BRONZE_SCHEMA)

    def pages(self) -> DataFrame:
        """Landed API page files."""
        return self.table("api_pages")

    def sync_state(self) -> DataFrame:
        if self.store.table_path("sync_state") is not None:
            return self.store.read("sync_state", SYNC_STATE_SCHEMA)
        return self.table("sync_state")
