"""Dispatch KPIs: per-ticket delivery metrics and the daily dispatch mart.

* Service date is the date of the first non-null of proof of delivery (POD),
  dispatch assignment and ticket time; rows with none are dropped.
* ``delivery_minutes`` counts minute boundaries from assignment to POD.
* ``on_time_flag`` is 1 when that is at most the SLA (negative counts as on
  time), else 0; a ticket without POD is late and repeats count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.functions.sketches import approximate_distinct
from haulkpi.functions.durations import minutes_between

SITE_KEYS = ["service_date", "location_id"]


def delivery_metrics(tickets: DataFrame, late_sla_minutes: int = 90, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ticket row with a service date; columns named by ``keep`` stay."""
    service = F.coalesce("pod_ts", "dispatch_assigned_ts", "ticket_ts")
    minutes = minutes_between(F.col("dispatch_assigned_ts"), F.col("pod_ts"))
    return (tickets.where(service.isNotNull())
            .select(F.to_date(service).alias("service_date"),
                    F.coalesce(F.col("location_id"), F.lit("Unknown")).alias("location_id"),
                    "ticket_id", "truck_id", "hauler_id", "dispatch_assigned_ts", "pod_ts",
                    minutes.alias("delivery_minutes"),
                    F.when(minutes.isNotNull() & (minutes <= late_sla_minutes), 1)
                    .otherwise(0).cast("int").alias("on_time_flag"), *keep))


def dispatch_daily(deliveries: DataFrame, *, approximate: bool = False) -> DataFrame:
    """Daily dispatch KPIs per (service_date, location_id)."""
    if approximate:
        distinct = approximate_distinct
    else:
        distinct = F.count_distinct
    return (deliveries.groupBy(*SITE_KEYS)
            .agg(distinct("ticket_id").alias("deliveries"),
                 F.avg("delivery_minutes").alias("avg_delivery_minutes"),
                 (F.sum("on_time_flag").cast("double") / F.count(F.lit(1))).alias("on_time_delivery_rate"),
                 distinct("truck_id").alias("active_trucks"),
                 distinct("hauler_id").alias("active_haulers")))


def kpi_restatements(deliveries: DataFrame) -> DataFrame:
    """Delivery figures of each site-day as first reported, beside what they are now.

    ``deliveries`` are :func:`delivery_metrics` rows with ``landed_on``, the day each row landed. A site-day is first
    reported on the earliest of these days, from the rows of that day alone. Rows are summed by ticket and landing day
    before they meet by site, so a busy site does not meet in one task.
    """
    sums = ("minutes", "timed", "on_time", "rows")
    ticket = [*SITE_KEYS, "ticket_id"]
    landings = (deliveries.groupBy(*ticket, "landed_on")
                .agg(F.sum("delivery_minutes").alias("minutes"), F.count("delivery_minutes").alias("timed"),
                     F.sum("on_time_flag").alias("on_time"), F.count(F.lit(1)).alias("rows")))
    tickets = (landings.groupBy(*ticket)
               .agg(F.min(F.struct("landed_on", *sums)).alias("first"), *(F.sum(c).alias(c) for c in sums)))
    days = (tickets.groupBy(*SITE_KEYS, F.col("first.landed_on").alias("landed_on"))
            .agg(F.count("ticket_id").alias("tickets"), *(F.sum(c).alias(c) for c in sums),
                 *(F.sum(f"first.{c}").alias(f"first_{c}") for c in sums)))
    first = F.struct("landed_on", "tickets", *(F.col(f"first_{c}").alias(c) for c in sums))
    sites = days.groupBy(*SITE_KEYS).agg(F.min(first).alias("first"), *(F.sum(c).alias(c) for c in ("tickets", *sums)))
    return sites.select(
        *SITE_KEYS, F.col("first.landed_on").alias("first_reported_on"),
        F.col("first.tickets").alias("first_deliveries"), F.col("tickets").alias("deliveries"),
        F.try_divide("first.minutes", "first.timed").alias("first_avg_delivery_minutes"),
        F.try_divide("minutes", "timed").alias("avg_delivery_minutes"),
        F.try_divide("first.on_time", "first.rows").alias("first_on_time_rate"),
        F.try_divide("on_time", "rows").alias("on_time_rate"))


def site_daily_overview(plant: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Full outer match of the plant and dispatch marts on (service_date, location_id)."""
    left = plant.select(*SITE_KEYS, "tickets_count", "avg_time_in_yard_minutes", "tickets_per_lane_hour")
    right = dispatch.select(*SITE_KEYS, "deliveries", "on_time_delivery_rate", "avg_delivery_minutes")
    return left.join(right, SITE_KEYS, "full_outer")


def truck_daily_activity(tickets: DataFrame) -> DataFrame:
    """Loads, haulers and delivery minutes per (service_date, truck_id)."""
    service = F.coalesce("pod_ts", "ticket_ts", "loaded_ts")
    rows = (tickets.where(service.isNotNull())
            .select(F.to_date(service).alias("service_date"), "truck_id", "ticket_id", "hauler_id",
                    minutes_between(F.col("dispatch_assigned_ts"), F.col("pod_ts")).alias("_minutes")))
    return (rows.groupBy("service_date", "truck_id")
            .agg(F.count_distinct("ticket_id").alias("loads"),
                 F.count_distinct("hauler_id").alias("haulers"),
                 F.sum("_minutes").cast("bigint").alias("active_delivery_minutes")))
