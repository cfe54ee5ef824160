"""Match pay items that lost their ticket to the loads they pay for, one to one.

Of all pairs of the same hauler, the one with the fewest days between load and pay
comes first, then the lowest ids. Within two given days, items and loads are therefore
always taken in the order of their ids, and what is left of a day is always its end. So
the days of a hauler can be settled from their row counts alone; the result, ranges of
places within a day, is then joined back to items and loads. A hauler's rows never
meet in one task, only its days do.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = "hauler_id string, pay_date date, service_date date, item_from long, load_from long, n long"


def _settled(days: pd.DataFrame) -> pd.DataFrame:
    """Which places of each pay day go to which places of each service day, for one hauler."""
    day = pd.to_datetime(days["day"]).to_numpy("datetime64[D]")
    first, span = day.min(), int((day.max() - day.min()).astype(int)) + 1
    at = (day - first).astype(int)
    count = {kind: np.bincount(at, days[kind], span).astype(np.int64) for kind in ("items", "loads")}
    items, loads, found = count["items"].copy(), count["loads"].copy(), []
    for apart in range(span):
        if not items.any() or not loads.any():
            break
        n = np.minimum(items[apart:], loads[: span - apart])
        for k in np.flatnonzero(n):
            found.append((first + k + apart, first + k, count["items"][k + apart] - items[k + apart], count["loads"][k] - loads[k], n[k]))
        items[apart:] -= n
        loads[: span - apart] -= n
    out = pd.DataFrame(found, columns=["pay_date", "service_date", "item_from", "load_from", "n"])
    out.insert(0, "hauler_id", days["hauler_id"].iloc[0])
    return out.assign(**{name: pd.to_datetime(out[name]).dt.date for name in ("pay_date", "service_date")})


def match_pay_to_loads(pay: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per pay item: the ``ticket_id`` of its load and the ``days_apart``, both NULL if it gets none.

    Inputs are latest silver rows; rows without an id are left out. A load is paid on its service day or later.
    """
    items = pay.where("pay_item_id IS NOT NULL").select("pay_item_id", "hauler_id", "pay_date")
    service_date = F.to_date(F.coalesce("pod_ts", "ticket_ts", "loaded_ts"))
    loads = (tickets.where("ticket_id IS NOT NULL AND hauler_id IS NOT NULL")
             .select("ticket_id", "hauler_id", service_date.alias("service_date")).where("service_date IS NOT NULL"))
    payable = items.where("hauler_id IS NOT NULL AND pay_date IS NOT NULL")
    days = (payable.select("hauler_id", F.col("pay_date").alias("day"), F.lit(1).alias("items"), F.lit(0).alias("loads"))
            .union(loads.select("hauler_id", "service_date", F.lit(0), F.lit(1)))
            .groupBy("hauler_id", "day").agg(F.sum("items").alias("items"), F.sum("loads").alias("loads")))
    ranges = days.groupBy("hauler_id").applyInPandas(_settled, RANGES)
    item_place = F.row_number().over(Window.partitionBy("hauler_id", "pay_date").orderBy("pay_item_id")) - 1
    load_place = F.row_number().over(Window.partitionBy("hauler_id", "service_date").orderBy("ticket_id")) - 1
    paid = (payable.withColumn("place", item_place).join(ranges, ["hauler_id", "pay_date"])
            .where("place >= item_from AND place < item_from + n")
            .select("pay_item_id", "hauler_id", "service_date", (F.col("place") - F.col("item_from") + F.col("load_from")).alias("place"),
                    F.datediff("pay_date", "service_date").alias("days_apart"))
            .join(loads.withColumn("place", load_place), ["hauler_id", "service_date", "place"])
            .select("pay_item_id", "ticket_id", "days_apart"))
    return items.select("pay_item_id").join(paid, "pay_item_id", "left")
