"""Hauler KPIs: daily pay, productivity with pay attached, and pay reconciliation.

Pay is attached to loads by **pay date = service date** and hauler, not by
ticket: pay on a day without loads is lost from the productivity mart (see
``unmatched_hauler_pay``), a NULL hauler forms a group but never gets pay, and
``paid_pay`` stays NULL while the variance treats it as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.functions.sketches import approximate_distinct
from haulkpi.functions.durations import minutes_between

KEYS = ["service_date", "hauler_id"]


def hauler_pay_daily(pay: DataFrame) -> DataFrame:
    """Expected and paid pay summed per (pay date, hauler); NULLs form groups."""
    return (pay.groupBy(F.col("pay_date").alias("service_date"), "hauler_id")
            .agg(F.sum("expected_amount").alias("expected_pay"),
                 F.sum("paid_amount").alias("paid_pay")))


def hauler_loads(tickets: DataFrame, *, approximate: bool = False) -> DataFrame:
    service = F.coalesce("pod_ts", "ticket_ts", "loaded_ts")
    rows = (tickets.where(service.isNotNull())
            .select(F.to_date(service).alias("service_date"), "hauler_id", "truck_id", "ticket_id",
                    minutes_between(F.col("dispatch_assigned_ts"), F.col("pod_ts")).alias("_minutes")))
    if approximate:
        loads = approximate_distinct("ticket_id")
        trucks = approximate_distinct("truck_id")
    else:
        loads = F.count_distinct("ticket_id")
        trucks = F.count_distinct("truck_id")
    return (rows.groupBy(*KEYS)
            .agg(loads.alias("loads_completed"), trucks.alias("trucks_used"),
                 F.sum("_minutes").cast("bigint").alias("active_delivery_minutes")))


def hauler_productivity_daily(tickets: DataFrame, pay_daily: DataFrame, *,
                              approximate: bool = False) -> DataFrame:
    """Loads, trucks and delivery minutes per (service_date, hauler) with pay attached.

    Both sides are aggregated to the (date, hauler) grain first; ``pay_daily``
    is unique on that key, so the left join never multiplies rows.
    """
    loads = hauler_loads(tickets, approximate=approximate)
    pay = pay_daily.select(*KEYS, "expected_pay", "paid_pay")
    joined = loads.join(pay, [loads.service_date == pay.service_date, loads.hauler_id == pay.hauler_id],
                        "left")
    expected = pay.expected_pay
    variance = F.when(expected.isNotNull() & (expected != 0),
                      F.abs((F.coalesce(pay.paid_pay, F.lit(0.0)) - expected) / expected) * 100)
    return joined.select(loads.service_date, loads.hauler_id, "loads_completed", "trucks_used",
                         "active_delivery_minutes", expected.alias("expected_pay"),
                         pay.paid_pay.alias("paid_pay"), variance.alias("pay_variance_pct"))


def unmatched_hauler_pay(pay_daily: DataFrame, productivity: DataFrame) -> DataFrame:
    """Pay groups with no productivity row of equal date and hauler (NULLs never match)."""
    keys = productivity.select(*KEYS).where(F.col("service_date").isNotNull()
                                            & F.col("hauler_id").isNotNull())
    return pay_daily.join(keys, KEYS, "left_anti").select(*KEYS, "expected_pay", "paid_pay")


def pay_to_work_reconciliation(pay: DataFrame, tickets: DataFrame, latest_tickets: DataFrame) -> DataFrame:
    """One row per pay row: ``no_ticket``, ``hauler_mismatch`` or ``matched``.

    Ticket facts are reduced to one row per ticket id (exists, latest hauler)
    and per (ticket, hauler) pair before the joins, so pay rows are never
    multiplied. Pay rows with a NULL ticket or hauler bypass the joins that
    cannot match them, so NULL keys never pile up on one task.
    """
    # Latest versions hold exactly one row per ticket id that occurs in ``tickets``.
    known = (latest_tickets.where(F.col("ticket_id").isNotNull())
             .select("ticket_id", F.col("hauler_id").alias("_latest_hauler"))
             .withColumn("_known", F.lit(True)))
    pairs = (tickets.where(F.col("ticket_id").isNotNull() & F.col("hauler_id").isNotNull())
             .select("ticket_id", "hauler_id").distinct().withColumn("_pair", F.lit(True)))
    rows = pay.select("pay_item_id", "ticket_id", "hauler_id")
    with_ticket = rows.where(F.col("ticket_id").isNotNull()).join(known, "ticket_id", "left")
    checked = (with_ticket.where(F.col("hauler_id").isNotNull()).join(pairs, ["ticket_id", "hauler_id"], "left")
               .unionByName(with_ticket.where(F.col("hauler_id").isNull()).withColumn("_pair", F.lit(None).cast("boolean")))
               .unionByName(rows.where(F.col("ticket_id").isNull())
                            .withColumn("_latest_hauler", F.lit(None).cast("string"))
                            .withColumn("_known", F.lit(None).cast("boolean"))
                            .withColumn("_pair", F.lit(None).cast("boolean"))))
    status = (F.when(F.col("_known").isNull(), "no_ticket")
              .when(F.col("_pair").isNull(), "hauler_mismatch")
              .otherwise("matched"))
    return checked.select("pay_item_id", "ticket_id", "hauler_id",
                          F.when(F.col("_known").isNotNull(), F.col("_latest_hauler")).alias("ticket_hauler_id"),
                          status.alias("status"))
