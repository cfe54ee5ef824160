"""Accounts receivable: invoice aging, the AR snapshot and per-customer aging.

Open invoice rows are those with ``open_balance > 0`` (NULL, zero and credits
are dropped); status is ignored and nothing is deduplicated unless the caller
passes latest versions. Days past due ``d = as_of - due``: NULL due date is
``unknown``, ``d <= 0`` is ``current``, then 1-30, 31-60, 61-90 and 91+.
The ``unknown`` bucket counts in the total but has no column of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.operators.groups import written

BUCKETS = ("current", "1_30", "31_60", "61_90", "90_plus")
BUCKET_COLUMNS = tuple(f"ar_{b}" for b in BUCKETS)


def aging_bucket(days: Column) -> Column:
    return (F.when(days.isNull(), "unknown")
            .when(days <= 0, "current")
            .when(days <= 30, "1_30")
            .when(days <= 60, "31_60")
            .when(days <= 90, "61_90")
            .otherwise("90_plus"))


def invoice_aging(invoices: DataFrame, as_of_date: dt.date | Column) -> DataFrame:
    """One row per open invoice row with its aging bucket on ``as_of_date``."""
    as_of = as_of_date if isinstance(as_of_date, Column) else F.lit(as_of_date)
    return (invoices.where(F.col("open_balance") > 0)
            .select(as_of.alias("as_of_date"), "invoice_id", "customer_id", "due_date", "open_balance",
                    aging_bucket(F.datediff(as_of, F.col("due_date"))).alias("aging_bucket")))


def _bucket_sums() -> list[Column]:
    return [F.sum(F.when(F.col("aging_bucket") == b, F.col("open_balance")).otherwise(F.lit(0.0)))
            .alias(f"ar_{b}") for b in BUCKETS]


def billing_ar_daily(aged: DataFrame) -> DataFrame:
    """The AR snapshot per as-of date; no open rows gives no row."""
    return (aged.groupBy("as_of_date")
            .agg(F.sum("open_balance").alias("total_open_ar"), *_bucket_sums(),
                 F.count_distinct("customer_id").alias("customers_with_open_ar")))


def ar_aging_by_customer(aged: DataFrame, latest_customers: DataFrame) -> DataFrame:
    """AR aging per customer (NULL customer a group) with name, segment and region.

    ``latest_customers`` holds one row per customer id (latest version), so the
    left join cannot multiply rows.
    """
    per_customer = (aged.groupBy("customer_id")
                    .agg(F.sum("open_balance").alias("total_open_ar"), *_bucket_sums()))
    names = latest_customers.select("customer_id", "customer_name", "customer_segment", "region")
    return (per_customer.join(names, "customer_id", "left")
            .select("customer_id", "customer_name", "customer_segment", "region",
                    "total_open_ar", *BUCKET_COLUMNS))


def ar_buckets_long(ar: DataFrame) -> DataFrame:
    """One row per AR snapshot and named bucket: (as_of_date, bucket, amount)."""
    return ar.unpivot("as_of_date", list(BUCKET_COLUMNS), "bucket", "amount")


def ar_history(invoices_with_landing: DataFrame, first_date: dt.date, last_date: dt.date) -> DataFrame:
    """The AR snapshot each as-of date in [first_date, last_date] would have shown.

    ``invoices_with_landing`` is silver invoice rows plus ``landed_on``, the
    date the row was landed; a row counts from that date on. Nothing is
    deduplicated.

    Instead of pairing every invoice row with every date, each open row emits
    at most six change events: it enters the total on its landing day, and it
    enters and leaves each aging bucket on fixed days relative to its due date
    (clipped to its landing day). Events are summed per (day, measure) with
    map-side combining, then a running sum over the (small) date spine gives
    every day's snapshot. Work grows with invoice rows, not rows x days.
    Customers count from the first landing day of any of their open rows.
    """
    spark = invoices_with_landing.sparkSession
    open_rows = invoices_with_landing.where(F.col("open_balance") > 0)
    landed = F.col("landed_on")
    due = F.col("due_date")
    bal = F.col("open_balance").cast("decimal(30,9)")  # exact sums: what is added and taken off again leaves nothing
    # Bucket day ranges relative to the due date: (bucket, first offset, last offset or None).
    ranges = (("current", None, 0), ("1_30", 1, 30), ("31_60", 31, 60), ("61_90", 61, 90), ("90_plus", 91, None))
    events = [F.struct(F.lit("total").alias("measure"), landed.alias("day"), bal.alias("delta"))]
    for bucket, lo, hi in ranges:
        start = landed if lo is None else F.greatest(landed, F.date_add(due, lo))
        live = due.isNotNull() if hi is None else due.isNotNull() & (F.date_add(due, hi) >= start)
        events.append(F.when(live, F.struct(F.lit(bucket).alias("measure"), start.alias("day"),
                                            bal.alias("delta"))))
        if hi is not None:
            events.append(F.when(live, F.struct(F.lit(bucket).alias("measure"),
                                                F.date_add(due, hi + 1).alias("day"), (-bal).alias("delta"))))
    deltas = (open_rows.select(F.explode(F.filter(F.array(*events), lambda e: e.isNotNull())).alias("e"))
              .select("e.measure", F.greatest(F.col("e.day"), F.lit(first_date)).alias("day"), "e.delta")
              .where(F.col("day") <= F.lit(last_date))
              .groupBy("day").pivot("measure", ["total", *BUCKETS]).agg(F.sum("delta")))
    firsts = (open_rows.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id").agg(F.min(landed).alias("day"))
              .select(F.greatest(F.col("day"), F.lit(first_date)).alias("day"))
              .where(F.col("day") <= F.lit(last_date))
              .groupBy("day").agg(F.count(F.lit(1)).alias("new_customers")))
    rows_seen = (open_rows.select(F.greatest(landed, F.lit(first_date)).alias("day"))
                 .where(F.col("day") <= F.lit(last_date))
                 .groupBy("day").agg(F.count(F.lit(1)).alias("new_rows")))
    spine = spark.range(1).select(F.explode(F.sequence(F.lit(first_date), F.lit(last_date))).alias("day"))
    daily = (spine.join(deltas, "day", "left").join(firsts, "day", "left").join(rows_seen, "day", "left"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = [F.sum(F.coalesce(F.col(m), F.lit(0))).over(running).cast("double").alias(m) for m in ("total", *BUCKETS)]
    snap = daily.select(
        "day", *totals,
        F.sum(F.coalesce(F.col("new_customers"), F.lit(0))).over(running).alias("customers"),
        F.sum(F.coalesce(F.col("new_rows"), F.lit(0))).over(running).alias("rows_so_far"))
    return (snap.where(F.col("rows_so_far") > 0)
            .select(F.col("day").alias("as_of_date"), F.col("total").alias("total_open_ar"),
                    *[F.col(b).alias(f"ar_{b}") for b in BUCKETS],
                    F.col("customers").cast("bigint").alias("customers_with_open_ar")))


def ar_movements_daily(invoices_with_landing: DataFrame) -> DataFrame:
    """How open receivables changed from one landing day to the next.

    ``invoices_with_landing`` is silver invoice rows with the pulled time and record text they landed with. An
    invoice's balance on a day is that of its latest version landed by then; it can only change on days on which
    the invoice lands. Versions are reduced to one per invoice and landing day before anything runs over time.
    """
    balance = F.greatest(F.coalesce("open_balance", F.lit(0.0)), F.lit(0.0)).cast("decimal(30,9)")
    version = F.struct("updated_at", "bronze_pulled_at", "bronze_record_json", balance.alias("balance"))
    landed = (invoices_with_landing.where("invoice_id IS NOT NULL")
              .groupBy("invoice_id", F.to_date("bronze_pulled_at").alias("landed_date")).agg(F.max(version).alias("version")))
    by_day = Window.partitionBy("invoice_id").orderBy("landed_date")
    known = landed.select("invoice_id", "landed_date", F.max("version").over(by_day)["balance"].alias("balance"))
    change = F.col("balance") - F.col("before")
    zero = F.lit(0).cast("decimal(30,9)")
    days = (known.withColumn("before", F.lag("balance").over(by_day)).groupBy("landed_date")
            .agg(*(F.coalesce(F.sum(amount), zero).alias(name) for name, amount in (
                ("invoiced", F.when(F.col("before").isNull(), F.col("balance"))),
                ("increases", F.when(change > 0, change)), ("reductions", F.when(change < 0, -change))))))
    net = F.col("invoiced") + F.col("increases") - F.col("reductions")
    closing = F.sum(net).over(Window.orderBy("landed_date"))  # one row per landing day
    return (days.withColumn("closing_ar", closing)
            .select("landed_date", (F.col("closing_ar") - net).cast("double").alias("opening_ar"),
                    *(F.col(c).cast("double").alias(c) for c in ("invoiced", "increases", "reductions", "closing_ar"))))


def monthly_balances(invoices_with_landing: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """What each invoice owed at the start of each month from ``first`` to ``last``, and in which aging bucket.

    The version that counts is the latest one landed before that day. An invoice has a row for every month since it was
    first seen; ``aging_bucket`` is NULL while nothing is open.
    """
    version = F.struct("updated_at", "bronze_pulled_at", "bronze_record_json", "due_date", "open_balance")
    seen = F.greatest(F.to_date(F.add_months(F.trunc("bronze_pulled_at", "month"), 1)), F.lit(first))
    versions = (invoices_with_landing.where("invoice_id IS NOT NULL").withColumn("month", seen)
                .where(F.col("month") <= F.lit(last)).groupBy("invoice_id", "month").agg(F.max(version).alias("version")))
    by_month = Window.partitionBy("invoice_id").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), F.lit(last))
    months = F.explode(F.sequence("month", "until", F.expr("INTERVAL 1 MONTH")))
    open_now = F.col("version.open_balance") > 0
    return (versions.select("invoice_id", "month", until.alias("until"), F.max("version").over(by_month).alias("version"))
            .select("invoice_id", "version", months.alias("month"))
            .select("invoice_id", "month",
                    F.when(open_now, F.col("version.open_balance")).otherwise(F.lit(0.0)).alias("balance"),
                    F.when(open_now, aging_bucket(F.datediff("month", "version.due_date"))).alias("aging_bucket")))


def ar_forecast(invoices_with_landing: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Open receivables expected at the start of each month by aging bucket, beside what they came to.

    ``first`` and ``last`` are the first days of the months whose balances are known. Each forecast uses only the months
    before it: of what was in a bucket, the share that was in each bucket a month later moves on; what newly appeared is
    expected at its average. A bucket that never held anything before the last known month keeps its balance. The first
    forecast is for two months after ``first``, the last one for the month after ``last``, with no actual amount yet.

    Invoices are reduced to amounts per month and pair of buckets; everything after that is that small.
    """
    by_month = Window.partitionBy("invoice_id").orderBy("month")
    moves = (monthly_balances(invoices_with_landing, first, last)
             .select("month", "aging_bucket", "balance", F.lag("aging_bucket").over(by_month).alias("origin"),
                     F.lag("balance").over(by_month).alias("before"))
             .groupBy("month", "origin", "aging_bucket").agg(F.sum("balance").alias("after"), F.sum("before").alias("before")))
    moves = written(moves)
    amounts = moves.where("aging_bucket IS NOT NULL").groupBy("month", "aging_bucket").agg(F.sum("after").alias("amount"))
    dates = F.explode(F.sequence(F.add_months(F.lit(first), 2), F.add_months(F.lit(last), 1), F.expr("INTERVAL 1 MONTH")))
    forecasts = moves.sparkSession.range(1).select(dates.alias("forecast_date"))
    known = forecasts.join(moves, (F.col("month") < F.col("forecast_date")) & (F.col("month") > F.lit(first)))
    starts = known.where("origin IS NOT NULL").groupBy("forecast_date", "origin").agg(F.sum("before").alias("started"))
    flows = (known.where("aging_bucket IS NOT NULL").groupBy("forecast_date", "origin", "aging_bucket")
             .agg(F.sum("after").alias("after")))
    held = (forecasts.join(amounts, F.col("month") == F.add_months("forecast_date", -1))
            .select("forecast_date", F.col("aging_bucket").alias("origin"), "amount")
            .join(starts, ["forecast_date", "origin"], "left"))
    steps = F.months_between("forecast_date", F.lit(first)) - 1
    expected = (held.where("started IS NULL").select("forecast_date", F.col("origin").alias("aging_bucket"), "amount")
                .unionByName(held.join(flows, ["forecast_date", "origin"])
                             .select("forecast_date", "aging_bucket", (F.col("amount") * F.col("after") / F.col("started")).alias("amount")))
                .unionByName(flows.where("origin IS NULL").select("forecast_date", "aging_bucket", (F.col("after") / steps).alias("amount")))
                .groupBy("forecast_date", "aging_bucket").agg(F.sum("amount").alias("expected")))
    nothing = F.lit(0.0)
    return (forecasts.select("forecast_date", F.explode(F.array(*map(F.lit, (*BUCKETS, "unknown")))).alias("aging_bucket"))
            .join(expected, ["forecast_date", "aging_bucket"], "left")
            .join(amounts.withColumnRenamed("month", "forecast_date"), ["forecast_date", "aging_bucket"], "left")
            .select("forecast_date", "aging_bucket", F.coalesce("expected", nothing).alias("expected_amount"),
                    F.when(F.col("forecast_date") <= F.lit(last), F.coalesce("amount", nothing)).alias("actual_amount")))
