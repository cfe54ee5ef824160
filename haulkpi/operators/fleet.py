"""Trucks and customers that sites share, from small stored summaries.

Distinct trucks of two sites or of a year cannot be added up from daily counts. A theta
sketch per site and month can: sketches of any sites and months can be united and
intersected, and stay at most a few hundred kilobytes each, however many rows went in. Below
``2 ** SKETCH_BITS`` distinct ids the counts are exact; beyond, they are off by about
one percent of the ids that the sites have together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14


def site_summaries(tickets: DataFrame) -> DataFrame:
    """One row per site and month with a sketch of its ``trucks`` and of its ``customers``, from silver tickets."""
    day = F.to_date(F.coalesce("pod_ts", "dispatch_assigned_ts", "ticket_ts"))
    return (tickets.select(F.to_date(F.trunc(day, "month")).alias("month"), F.coalesce("location_id", F.lit("Unknown")).alias("location_id"),
                           "truck_id", "customer_id")
            .where("month IS NOT NULL").groupBy("month", "location_id")
            .agg(F.theta_sketch_agg("truck_id", SKETCH_BITS).alias("trucks"), F.theta_sketch_agg("customer_id", SKETCH_BITS).alias("customers")))


def united(summaries: DataFrame, *by: str) -> DataFrame:
    """Summaries of longer periods or groups of sites: one row for each value of ``by``."""
    return summaries.groupBy(*by).agg(*(F.theta_union_agg(name, SKETCH_BITS).alias(name) for name in ("trucks", "customers")))


def _count(sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch).cast("long")


def site_fleet_overlap(summaries: DataFrame) -> DataFrame:
    """Trucks of each, and trucks and customers of both, for every pair of sites with tickets in the same month."""
    a, b = (summaries.select("month", *(F.col(name).alias(f"{name}_{side}") for name in ("location_id", "trucks", "customers"))) for side in "ab")
    shared = [_count(F.theta_intersection(f"{name}_a", f"{name}_b")).alias(f"shared_{name}") for name in ("trucks", "customers")]
    return (a.join(b, "month").where("location_id_a < location_id_b")
            .select("month", F.col("location_id_a").alias("location_a"), F.col("location_id_b").alias("location_b"),
                    _count(F.col("trucks_a")).alias("trucks_a"), _count(F.col("trucks_b")).alias("trucks_b"), *shared))
