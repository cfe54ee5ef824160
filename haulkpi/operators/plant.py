"""Plant (yard) KPIs: per-ticket metrics, lane hours and the daily plant mart.

Semantics kept from the source application:

* Service date is the date of the first non-null of ticket, loaded, check-in
  time; rows with none are dropped. A NULL site becomes ``'Unknown'``.
* Durations count clock boundaries (``functions.durations``).
* Rates divide by all rows of the group; averages skip NULL.
* Lane-hours fan out: every ticket row of a lane adds that lane's hours, so a
  lane with r rows adds r x hours. A NULL lane matches no lane group.

Plan: the lane branch aggregates (date, site, lane) with map-side combining and
is reduced to (date, site) before it meets the site aggregate, so the only join
is between two per-site-day aggregates; no row-level join and no hot-key
exchange of raw rows (distinct counts shuffle on the distinct key as well).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.functions.sketches import approximate_distinct
from haulkpi.functions.durations import hours_between, minutes_between

SITE_KEYS = ["service_date", "location_id"]
LANE_KEYS = ["service_date", "location_id", "lane_id"]


def load_variance_pct(net: Column, target: Column) -> Column:
    """|net - target| / target x 100; NULL when either is NULL or target is 0."""
    return F.when(net.isNotNull() & target.isNotNull() & (target != 0),
                  F.abs((net - target) / target) * 100)


def ticket_metrics(tickets: DataFrame) -> DataFrame:
    """One row per silver ticket row with a plant service date."""
    first_seen = F.coalesce("ticket_ts", "loaded_ts", "check_in_ts")
    return (tickets.where(first_seen.isNotNull())
            .select(F.to_date(first_seen).alias("service_date"),
                    F.coalesce(F.col("location_id"), F.lit("Unknown")).alias("location_id"),
                    "lane_id", "ticket_id", "check_in_ts", "loaded_ts", "ticket_ts",
                    "target_weight", "net_weight",
                    minutes_between(F.col("check_in_ts"), F.col("loaded_ts")).alias("time_in_yard_minutes"),
                    minutes_between(F.col("loaded_ts"), F.col("ticket_ts")).alias("time_to_ticket_minutes"),
                    load_variance_pct(F.col("net_weight"), F.col("target_weight")).alias("load_variance_pct")))


def lane_hours(metrics: DataFrame) -> DataFrame:
    """Active hours and ticket rows per (service_date, location_id, lane_id)."""
    return (metrics.groupBy(*LANE_KEYS)
            .agg(F.min(F.coalesce("check_in_ts", "loaded_ts", "ticket_ts")).alias("_first"),
                 F.max(F.coalesce("ticket_ts", "loaded_ts", "check_in_ts")).alias("_last"),
                 F.count(F.lit(1)).alias("lane_tickets"))
            .select(*LANE_KEYS,
                    F.greatest(F.lit(1).cast("bigint"),
                               hours_between(F.col("_first"), F.col("_last"))).alias("active_hours"),
                    "lane_tickets"))


def _site_measures(metrics: DataFrame, high_variance_pct: float, approximate: bool) -> DataFrame:
    if approximate:
        tickets = approximate_distinct("ticket_id")
        lanes = approximate_distinct("lane_id")
    else:
        tickets = F.count_distinct("ticket_id")
        lanes = F.count_distinct("lane_id")
    return (metrics.groupBy(*SITE_KEYS)
            .agg(tickets.alias("tickets_count"),
                 F.avg("time_in_yard_minutes").alias("avg_time_in_yard_minutes"),
                 F.avg("time_to_ticket_minutes").alias("avg_time_to_ticket_minutes"),
                 F.avg("load_variance_pct").alias("avg_load_variance_pct"),
                 (F.count_if(F.col("load_variance_pct") > high_variance_pct).cast("double")
                  / F.count(F.lit(1))).alias("high_variance_rate"),
                 lanes.alias("active_lanes")))


def _lane_totals(lanes: DataFrame, once_per_lane: bool) -> DataFrame:
    weight = F.lit(1) if once_per_lane else F.col("lane_tickets")
    return (lanes.where(F.col("lane_id").isNotNull())
            .groupBy(*SITE_KEYS)
            .agg(F.sum(F.col("active_hours") * weight).cast("bigint").alias("total_lane_hours")))


def plant_ops_daily(metrics: DataFrame, *, high_variance_pct: float = 5.0,
                    once_per_lane: bool = False, approximate: bool = False) -> DataFrame:
    """Daily plant KPIs per (service_date, location_id).

    ``once_per_lane`` sums each lane's hours once (the documented formula)
    instead of once per ticket row; ``approximate`` uses HyperLogLog++ distinct
    counts (about 1% relative standard error).
    """
    site = _site_measures(metrics, high_variance_pct, approximate)
    totals = _lane_totals(lane_hours(metrics), once_per_lane)
    joined = site.join(totals, SITE_KEYS, "left")
    return joined.select(
        *SITE_KEYS, "tickets_count", "avg_time_in_yard_minutes", "avg_time_to_ticket_minutes",
        "avg_load_variance_pct", "high_variance_rate", "active_lanes", "total_lane_hours",
        F.try_divide(F.col("tickets_count").cast("double"),
                     F.when(F.col("total_lane_hours") != 0, F.col("total_lane_hours"))
                     ).alias("tickets_per_lane_hour"))


def plant_ops_by_product(tickets: DataFrame) -> DataFrame:
    """Tickets, rows, load variance and net weight per (date, site, product)."""
    first_seen = F.coalesce("ticket_ts", "loaded_ts", "check_in_ts")
    rows = (tickets.where(first_seen.isNotNull())
            .select(F.to_date(first_seen).alias("service_date"),
                    F.coalesce(F.col("location_id"), F.lit("Unknown")).alias("location_id"),
                    "product_id", "ticket_id", "net_weight",
                    load_variance_pct(F.col("net_weight"), F.col("target_weight")).alias("load_variance_pct")))
    return (rows.groupBy("service_date", "location_id", "product_id")
            .agg(F.count_distinct("ticket_id").alias("tickets_count"),
                 F.count(F.lit(1)).alias("ticket_rows"),
                 F.avg("load_variance_pct").alias("avg_load_variance_pct"),
                 F.sum("net_weight").alias("total_net_weight")))


def missing_timestamp_counts(tickets: DataFrame) -> DataFrame:
    """Rows with each lifecycle time missing, per (service_date, location_id).

    Rows with no plant service date form the NULL-date group.
    """
    rows = tickets.select(
        F.to_date(F.coalesce("ticket_ts", "loaded_ts", "check_in_ts")).alias("service_date"),
        F.coalesce(F.col("location_id"), F.lit("Unknown")).alias("location_id"),
        "check_in_ts", "loaded_ts", "ticket_ts", "dispatch_assigned_ts", "pod_ts")
    return (rows.groupBy("service_date", "location_id")
            .agg(F.count(F.lit(1)).alias("ticket_rows"),
                 F.count_if(F.col("check_in_ts").isNull()).alias("missing_check_in"),
                 F.count_if(F.col("loaded_ts").isNull()).alias("missing_loaded"),
                 F.count_if(F.col("ticket_ts").isNull()).alias("missing_ticket"),
                 F.count_if(F.col("dispatch_assigned_ts").isNull()).alias("missing_assigned"),
                 F.count_if(F.col("pod_ts").isNull()).alias("missing_pod")))


def standardised_tonnage(rows: DataFrame, unit_factors: DataFrame) -> DataFrame:
    """Net weight in short tons per (date, site, product) through the unit table.

    ``rows`` is ticket rows with service_date, location_id, product_id,
    unit_of_measure and net_weight. A unit matches a code after trimming white
    space and upper-casing; nothing else is aliased.
    """
    units = unit_factors.select(F.col("unit_code").alias("_code"), "tons_per_unit")
    unit = F.regexp_replace("unit_of_measure", r"^\s+|\s+$", "")
    keyed = rows.withColumn("_code", F.upper(unit))
    joined = keyed.join(units, "_code", "left")
    matched = F.col("tons_per_unit").isNotNull()
    return (joined.groupBy("service_date", "location_id", "product_id")
            .agg(F.count(F.lit(1)).alias("ticket_rows"),
                 F.sum(F.when(matched & F.col("net_weight").isNotNull(),
                              F.col("net_weight") * F.col("tons_per_unit"))).alias("net_tons"),
                 F.count_if(~matched).alias("unmatched_rows")))


def yard_time_percentiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th-percentile time in yard per (service_date, location_id).

    Averages hide the long tail of trucks waiting in a congested yard; the
    percentiles show it. ``percentile_approx`` keeps a bounded sketch per group
    (rank error at most 1/accuracy of the group's rows), so a hot site-day
    never needs all its values in one task's memory.
    """
    quantiles = F.percentile_approx("time_in_yard_minutes", [0.5, 0.9], accuracy)
    return (metrics.where(F.col("time_in_yard_minutes").isNotNull())
            .groupBy(*SITE_KEYS)
            .agg(F.count(F.lit(1)).alias("timed_rows"), quantiles.alias("_q"),
                 F.max("time_in_yard_minutes").alias("max_time_in_yard_minutes"))
            .select(*SITE_KEYS, "timed_rows",
                    F.col("_q")[0].alias("p50_time_in_yard_minutes"),
                    F.col("_q")[1].alias("p90_time_in_yard_minutes"),
                    "max_time_in_yard_minutes"))
