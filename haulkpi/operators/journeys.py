"""Where loads and trucks are over time: load stages, distances driven, last positions, trucks in a yard at once.

All of these read the latest version of each record, so corrections replace what
they correct. Runs over time are cut by day: a day hands only its last state to
the next, so a yard or truck with a large share of all rows is still spread
over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.operators.quality import valid_position
from haulkpi.operators.versions import latest_silver

EARTH_RADIUS_KM = 6371.0


def load_lifecycle(tickets: DataFrame, orders: DataFrame, customers: DataFrame, events: DataFrame,
                   pay: DataFrame) -> DataFrame:
    """One row per ticket: its order, customer, dispatch and delivery times, pay, and the last stage reached.

    Inputs are latest silver rows; rows without an id are left out. Events fill in dispatch and delivery times that
    the ticket itself lacks.
    """
    def moment(kind: str, pick) -> Column:
        return pick(F.when(F.col("event_type") == kind, F.col("event_ts")))

    trail = (events.where("dispatch_event_id IS NOT NULL AND ticket_id IS NOT NULL").groupBy("ticket_id")
             .agg(moment("ASSIGNED", F.min).alias("_assigned"), moment("DELIVERED", F.max).alias("_delivered")))
    paid = (pay.where("pay_item_id IS NOT NULL AND ticket_id IS NOT NULL").groupBy("ticket_id")
            .agg(F.sum("expected_amount").alias("expected_pay"), F.sum("paid_amount").alias("paid_pay")))
    ordered = (orders.where("order_id IS NOT NULL")
               .select("order_id", F.col("status").alias("order_status"), "scheduled_date"))
    named = customers.where("customer_id IS NOT NULL").select("customer_id", "customer_name")
    loads = (tickets.where("ticket_id IS NOT NULL").join(trail, "ticket_id", "left").join(paid, "ticket_id", "left")
             .join(ordered, "order_id", "left").join(named, "customer_id", "left")
             .withColumns({"assigned_ts": F.coalesce("dispatch_assigned_ts", "_assigned"),
                           "delivered_ts": F.coalesce("pod_ts", "_delivered")}))
    stage = F.lit("ordered")
    for name, reached in (("dispatched", "assigned_ts"), ("checked_in", "check_in_ts"), ("loaded", "loaded_ts"),
                          ("ticketed", "ticket_ts"), ("delivered", "delivered_ts"), ("settled", "paid_pay")):
        stage = F.when(F.col(reached).isNotNull(), name).otherwise(stage)
    return loads.select("ticket_id", "order_id", "order_status", "scheduled_date", "customer_name", "assigned_ts",
                        "delivered_ts", "expected_pay", "paid_pay", stage.alias("stage"))


def kilometres(a: Column, b: Column) -> Column:
    """Great-circle distance between two positions (haversine)."""
    lat_a, lat_b = F.radians(a["latitude"]), F.radians(b["latitude"])
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(
        F.sin(F.radians(b["longitude"] - a["longitude"]) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))  # rounding may exceed 1


def truck_fixes(bronze: DataFrame) -> DataFrame:
    """Dispatch events, latest versions only, that tell when a truck was where."""
    return (latest_silver(bronze, "dispatch_events", instants=["event_ts"])
            .where(F.col("dispatch_event_id").isNotNull() & F.col("truck_id").isNotNull()
                   & F.col("event_ts_utc").isNotNull() & valid_position()))


FIX = ("event_ts_utc", "dispatch_event_id", "latitude", "longitude")


def truck_position_at_ticket(bronze: DataFrame) -> DataFrame:
    """One row per ticket with a truck and a time: where the truck last reported from by then, and when.

    Tickets and fixes of a truck and day are read in the order of time. A ticket without a fix on its day takes the
    last one of the days before.
    """
    fixes = truck_fixes(bronze).select("truck_id", F.col("event_ts_utc").alias("at"), F.lit(None).cast("string").alias("ticket_id"),
                                       F.struct(*FIX).alias("fix"))
    tickets = (latest_silver(bronze, "tickets", instants=["ticket_ts"])
               .where("ticket_id IS NOT NULL AND truck_id IS NOT NULL AND ticket_ts_utc IS NOT NULL")
               .select("truck_id", F.col("ticket_ts_utc").alias("at"), "ticket_id", F.lit(None).cast(fixes.schema["fix"].dataType).alias("fix")))
    both = fixes.union(tickets).withColumn("day", F.to_date("at"))
    # At one time, fixes come before tickets, and the one with the greatest id last.
    so_far = Window.partitionBy("truck_id", "day").orderBy("at", F.col("ticket_id").isNotNull(), "fix")
    days = both.groupBy("truck_id", "day").agg(F.max("fix").alias("last"))
    earlier = Window.partitionBy("truck_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    overnight = days.select("truck_id", "day", F.last("last", ignorenulls=True).over(earlier).alias("overnight"))
    return (both.withColumn("seen", F.last("fix", ignorenulls=True).over(so_far)).where("ticket_id IS NOT NULL")
            .join(overnight, ["truck_id", "day"]).withColumn("seen", F.coalesce("seen", "overnight"))
            .select("ticket_id", "truck_id", F.col("at").alias("ticket_ts"), F.col("seen.event_ts_utc").alias("fix_ts"),
                    "seen.latitude", "seen.longitude"))


def truck_distance_daily(bronze: DataFrame) -> DataFrame:
    """Position fixes and kilometres per truck and UTC day, from its dispatch events.

    The way from one fix to the next counts for the day of the later one, even when the truck was silent for days.
    """
    fixes = truck_fixes(bronze).select("truck_id", F.to_date("event_ts_utc").alias("drive_date"), F.struct(*FIX).alias("fix"))
    before = F.lag("fix").over(Window.partitionBy("truck_id", "drive_date").orderBy("fix"))
    days = (fixes.withColumn("before", before).groupBy("truck_id", "drive_date")
            .agg(F.count("*").alias("fixes"), F.sum(kilometres(F.col("before"), F.col("fix"))).alias("within"),
                 F.min("fix").alias("first"), F.max("fix").alias("last")))
    arrived_from = F.lag("last").over(Window.partitionBy("truck_id").orderBy("drive_date"))
    return (days.withColumn("arrived_from", arrived_from)
            .select("truck_id", "drive_date", "fixes",
                    (F.coalesce("within", F.lit(0.0))
                     + F.coalesce(kilometres(F.col("arrived_from"), F.col("first")), F.lit(0.0))).alias("distance_km")))


def yard_peak_occupancy(bronze: DataFrame) -> DataFrame:
    """Per yard and UTC day: check-ins, the most trucks in the yard at any check-in, and when that was first so.

    A truck is in the yard from check-in until, but not at, the moment it is loaded. Trucks from earlier days count.
    """
    visits = (latest_silver(bronze, "tickets", instants=["check_in_ts", "loaded_ts"])
              .where("location_id IS NOT NULL AND loaded_ts_utc > check_in_ts_utc"))
    steps = F.array(F.struct(F.col("check_in_ts_utc").alias("at"), F.lit(1).alias("came"), F.lit(0).alias("left")),
                    F.struct(F.col("loaded_ts_utc").alias("at"), F.lit(0).alias("came"), F.lit(1).alias("left")))
    moments = (visits.select("location_id", F.inline(steps)).groupBy("location_id", "at")
               .agg(F.sum("came").alias("came"), F.sum("left").alias("left"))
               .withColumn("yard_date", F.to_date("at")))
    so_far = Window.partitionBy("location_id", "yard_date").orderBy("at")
    running = moments.withColumn("net", F.sum(F.col("came") - F.col("left")).over(so_far))
    fullest = F.min(F.when(F.col("came") > 0, F.struct((-F.col("net")).alias("minus"), "at")))
    days = (running.groupBy("location_id", "yard_date")
            .agg(F.sum("came").alias("visits"), fullest.alias("fullest"),
                 F.sum(F.col("came") - F.col("left")).alias("change")))
    earlier = Window.partitionBy("location_id").orderBy("yard_date").rowsBetween(Window.unboundedPreceding, -1)
    return (days.withColumn("overnight", F.coalesce(F.sum("change").over(earlier), F.lit(0)))
            .where("visits > 0")
            .select("location_id", "yard_date", "visits",
                    (F.col("overnight") - F.col("fullest.minus")).alias("peak_trucks"), F.col("fullest.at").alias("peak_at")))
