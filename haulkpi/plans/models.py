"""Model graph: bronze -> six silver tables -> four gold marts.

``Models`` wires the operators together lazily over one bronze frame;
``build_models`` materialises the graph: the six silver tables are written
first, then the marts are computed **from the written silver** (so the JSON is
parsed once per run and the marts' lineage starts at columnar silver), each
table as a new committed version.
"""

from __future__ import annotations

import datetime as dt
import functools
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.operators import billing, dispatch, hauler, plant, silver, versions
from haulkpi.plans.warehouse import Warehouse
from haulkpi.settings import RunSettings

GOLD_TABLES = ("gold_plant_ops_daily", "gold_dispatch_daily", "gold_billing_ar_daily",
               "gold_hauler_productivity_daily")
# Date column of each mart (the grain's first key).
GOLD_DATES = {"gold_plant_ops_daily": "service_date", "gold_dispatch_daily": "service_date",
              "gold_billing_ar_daily": "as_of_date", "gold_hauler_productivity_daily": "service_date"}


class Models:
    """Silver and gold frames over ``bronze`` (or over already-written silver tables)."""

    def __init__(self, bronze: DataFrame | None, settings: RunSettings = RunSettings(),
                 silver_tables: dict[str, DataFrame] | None = None, latest: bool = False):
        self.bronze = bronze
        self.settings = settings
        self._silver = dict(silver_tables or {})
        self.latest = latest

    # -- silver ------------------------------------------------------------
    def silver(self, entity: str) -> DataFrame:
        table, _, _ = silver.ENTITY_SPECS[entity]
        if table not in self._silver:
            if self.latest:
                self._silver[table] = versions.latest_silver(self.bronze, entity)
            else:
                self._silver[table] = silver.normalise(self.bronze, entity)
        return self._silver[table]

    def tickets(self) -> DataFrame:
        return self.silver("tickets")

    def invoices(self) -> DataFrame:
        return self.silver("invoices")

    def hauler_pay(self) -> DataFrame:
        return self.silver("hauler_pay")

    # -- gold --------------------------------------------------------------
    @functools.cached_property
    def ticket_metrics(self) -> DataFrame:
        return plant.ticket_metrics(self.tickets())

    def lane_hours(self) -> DataFrame:
        return plant.lane_hours(self.ticket_metrics)

    def plant_ops_daily(self, **options) -> DataFrame:
        return plant.plant_ops_daily(self.ticket_metrics, high_variance_pct=self.settings.high_variance_pct,
                                     **options)

    def delivery_metrics(self) -> DataFrame:
        return dispatch.delivery_metrics(self.tickets(), self.settings.late_sla_minutes)

    def dispatch_daily(self, **options) -> DataFrame:
        return dispatch.dispatch_daily(self.delivery_metrics(), **options)

    def invoice_aging(self, as_of_date: dt.date | None = None) -> DataFrame:
        return billing.invoice_aging(self.invoices(), as_of_date or self.settings.resolved_as_of_date())

    def billing_ar_daily(self, as_of_date: dt.date | None = None) -> DataFrame:
        return billing.billing_ar_daily(self.invoice_aging(as_of_date))

    def hauler_pay_daily(self) -> DataFrame:
        return hauler.hauler_pay_daily(self.hauler_pay())

    def hauler_productivity_daily(self, **options) -> DataFrame:
        return hauler.hauler_productivity_daily(self.tickets(), self.hauler_pay_daily(), **options)

    def gold(self) -> dict[str, DataFrame]:
        return {
            "gold_plant_ops_daily": self.plant_ops_daily(),
            "gold_dispatch_daily": self.dispatch_daily(),
            "gold_billing_ar_daily": self.billing_ar_daily(),
            "gold_hauler_productivity_daily": self.hauler_productivity_daily(),
        }


def silver_schema(entity: str):
    """Spark schema of a silver table (derived from its field specification)."""
    from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampNTZType
    kinds = {"string": StringType(), "double": DoubleType(), "timestamp": TimestampNTZType(), "date": DateType()}
    _, fields, _ = silver.ENTITY_SPECS[entity]
    return StructType([StructField(f.name, kinds[f.kind]) for f in fields])


def run_concurrently(tasks, max_workers: int = 6) -> list:
    """Run independent Spark actions from a thread pool and return their results in order.

    Each action is its own Spark job; submitting them together lets the
    scheduler fill the cluster instead of running one small job at a time.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        return list(pool.map(lambda task: task(), tasks))


def build_models(wh: Warehouse, settings: RunSettings) -> DataFrame:
    """Replace the six silver tables, then the four marts; returns (table_name, row_count).

    The silver tables are written concurrently, then the marts are computed
    from the committed silver files (the JSON is parsed once per run) and
    written concurrently, in a folder for each month, so that a later refresh
    rewrites few of them. Row counts are read back from the committed versions.
    """
    bronze = wh.bronze()
    specs = list(silver.ENTITY_SPECS.items())
    run_concurrently([functools.partial(wh.store.overwrite, table, silver.normalise(bronze, entity))
                      for entity, (table, _, _) in specs])
    written = {table: wh.store.read(table, silver_schema(entity)) for entity, (table, _, _) in specs}
    marts = Models(None, settings, silver_tables=written).gold()
    run_concurrently([functools.partial(wh.store.overwrite, table, by_month(table, frame), ["month"])
                      for table, frame in marts.items()])
    opened = run_concurrently([functools.partial(wh.store.read, table) for table in GOLD_TABLES])
    counts = []
    for table, frame in (written | dict(zip(GOLD_TABLES, opened))).items():
        counts.append(frame.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(table).alias("table_name"), "row_count"))
    result = counts[0]
    for frame in counts[1:]:
        result = result.unionByName(frame)
    return result


def month_number(date: str) -> Column:
    """Year and month of a date as one number, such as 202601."""
    return (100 * F.year(date) + F.month(date)).alias("month")


def by_month(table: str, frame: DataFrame) -> DataFrame:
    """A mart's columns and the ``month`` that names its folder."""
    return frame.select(*MART_COLUMNS[table], month_number(GOLD_DATES[table]))


def read_gold(wh: Warehouse, table: str) -> DataFrame:
    """A mart read back with its columns in mart order."""
    frame = wh.store.read(table)
    order = MART_COLUMNS[table]
    return frame.select(*order)


MART_COLUMNS = {
    "gold_plant_ops_daily": ["service_date", "location_id", "tickets_count", "avg_time_in_yard_minutes",
                             "avg_time_to_ticket_minutes", "avg_load_variance_pct", "high_variance_rate",
                             "active_lanes", "total_lane_hours", "tickets_per_lane_hour"],
    "gold_dispatch_daily": ["service_date", "location_id", "deliveries", "avg_delivery_minutes",
                            "on_time_delivery_rate", "active_trucks", "active_haulers"],
    "gold_billing_ar_daily": ["as_of_date", "total_open_ar", "ar_current", "ar_1_30", "ar_31_60",
                              "ar_61_90", "ar_90_plus", "customers_with_open_ar"],
    "gold_hauler_productivity_daily": ["service_date", "hauler_id", "loads_completed", "trucks_used",
                                       "active_delivery_minutes", "expected_pay", "paid_pay",
                                       "pay_variance_pct"],
}
