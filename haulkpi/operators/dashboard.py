"""Dashboard datasets over the marts: headline tiles, trends and scorecards.

Only the datasets are built here; any charting front end can read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.operators.billing import ar_buckets_long  # re-exported for callers

__all__ = ["latest_kpis", "kpi_trends", "ar_buckets_long", "hauler_scorecard"]

# Tile metrics per mart: (output metric name, source column, scale factor).
PLANT_TILES = (("tickets_count", "tickets_count", 1.0),
               ("avg_time_in_yard_minutes", "avg_time_in_yard_minutes", 1.0),
               ("tickets_per_lane_hour", "tickets_per_lane_hour", 1.0))
DISPATCH_TILES = (("deliveries", "deliveries", 1.0),
                  ("on_time_pct", "on_time_delivery_rate", 100.0),
                  ("avg_delivery_minutes", "avg_delivery_minutes", 1.0))
AR_TILES = (("total_open_ar", "total_open_ar", 1.0),
            ("ar_90_plus", "ar_90_plus", 1.0),
            ("customers_with_open_ar", "customers_with_open_ar", 1.0))


def _tiles(mart: DataFrame, name: str, date_col: str, by_location: bool, tiles) -> DataFrame:
    order = [F.col(date_col).desc()] + ([F.col("location_id").asc()] if by_location else [])
    newest = mart.orderBy(*order).limit(1)
    location = F.col("location_id") if by_location else F.lit(None).cast("string")
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"),
                                 (F.col(c).cast("double") * F.lit(s)).alias("value"))
                        for m, c, s in tiles])
    return newest.select(F.lit(name).alias("mart"), F.col(date_col).alias("as_of"),
                         location.alias("location_id"), F.inline(metrics)).select(
        "mart", "metric", "as_of", "location_id", "value")


def latest_kpis(plant: DataFrame, dispatch: DataFrame, ar: DataFrame) -> DataFrame:
    """Nine headline values: the newest row of each mart (one site, not a total)."""
    return (_tiles(plant, "plant", "service_date", True, PLANT_TILES)
            .unionByName(_tiles(dispatch, "dispatch", "service_date", True, DISPATCH_TILES))
            .unionByName(_tiles(ar, "ar", "as_of_date", False, AR_TILES)))


def kpi_trends(plant: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Yard time and on-time rate per (date, site), newest first."""
    yard = plant.select("service_date", "location_id", F.lit("avg_time_in_yard_minutes").alias("metric"),
                        F.col("avg_time_in_yard_minutes").alias("value"))
    on_time = dispatch.select("service_date", "location_id", F.lit("on_time_delivery_rate").alias("metric"),
                              F.col("on_time_delivery_rate").alias("value"))
    return yard.unionByName(on_time).orderBy(F.col("service_date").desc(), "location_id", "metric")


def hauler_scorecard(productivity: DataFrame) -> DataFrame:
    """Scorecard rows, newest first, hauler ascending with NULL last."""
    return (productivity.select("service_date", "hauler_id", "loads_completed",
                                "active_delivery_minutes", "pay_variance_pct")
            .orderBy(F.col("service_date").desc(), F.col("hauler_id").asc_nulls_last()))
