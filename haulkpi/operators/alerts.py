"""Threshold alerts over the KPI marts.

Each rule keeps the **most recent** breaches (not the worst): rows whose
metric is strictly above the threshold (NULL never fires), ordered by date
descending then site ascending, at most ``limit``. The top-k is a
``TakeOrderedAndProject``: every task keeps only its best k rows, so the
driver-side merge is bounded by k x tasks rows whatever the mart size.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.functions.text import fixed_decimal, iso_date
from haulkpi.settings import AlertThresholds

ALERT_COLUMNS = ["alert_name", "severity", "details"]


@dataclasses.dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    date_col: str
    metric: str
    label: str
    places: int
    suffix: str
    limit: int
    by_location: bool = True


# The four rules: finding name, severity, mart date column, metric, detail label, decimals, unit suffix, limit.
YARD_CONGESTION = Rule("yard_congestion", "high", "service_date", "avg_time_in_yard_minutes",
                       "avg_time_in_yard", 1, "m", 20)
LOAD_VARIANCE = Rule("load_variance", "medium", "service_date", "avg_load_variance_pct",
                     "avg_load_variance_pct", 2, "", 20)
LATE_DELIVERIES = Rule("late_deliveries", "high", "service_date", "avg_delivery_minutes",
                       "avg_delivery_minutes", 1, "", 20)
AR_AGING_RISK = Rule("ar_aging_risk", "high", "as_of_date", "ar_90_plus", "ar_90_plus", 2, "", 5,
                     by_location=False)


def _details(rule: Rule) -> Column:
    parts = [iso_date(F.col(rule.date_col))]
    if rule.by_location:
        parts += [F.lit(" location="), F.col("location_id")]
    parts += [F.lit(f" {rule.label}="), fixed_decimal(F.col(rule.metric), rule.places), F.lit(rule.suffix)]
    return F.concat(*parts)


def evaluate_rule(mart: DataFrame, rule: Rule, threshold: float) -> DataFrame:
    """Findings of one rule: alert_name, severity, details, rank (1 = most recent)."""
    order = [F.col(rule.date_col).desc()]
    if rule.by_location:
        order.append(F.col("location_id").asc())
    breaches = mart.where(F.col(rule.metric) > F.lit(threshold)).orderBy(*order).limit(rule.limit)
    ranked = breaches.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(F.lit(rule.name).alias("alert_name"), F.lit(rule.severity).alias("severity"),
                         _details(rule).alias("details"), "rank")


def alert_yard_congestion(plant: DataFrame, threshold: float = 75.0) -> DataFrame:
    return evaluate_rule(plant, YARD_CONGESTION, threshold)


def alert_load_variance(plant: DataFrame, threshold: float = 5.0) -> DataFrame:
    return evaluate_rule(plant, LOAD_VARIANCE, threshold)


def alert_late_deliveries(dispatch: DataFrame, threshold: float = 30.0) -> DataFrame:
    return evaluate_rule(dispatch, LATE_DELIVERIES, threshold)


def alert_ar_aging_risk(ar: DataFrame, threshold: float = 10000.0) -> DataFrame:
    return evaluate_rule(ar, AR_AGING_RISK, threshold)


def evaluate_alerts(plant: DataFrame, dispatch: DataFrame, ar: DataFrame,
                    thresholds: AlertThresholds = AlertThresholds()) -> DataFrame:
    """All four rules concatenated in rule order; ``finding_no`` numbers the result."""
    parts = [
        alert_yard_congestion(plant, thresholds.yard_time_minutes),
        alert_load_variance(plant, thresholds.load_variance_percent),
        alert_late_deliveries(dispatch, thresholds.late_delivery_minutes),
        alert_ar_aging_risk(ar, thresholds.ar_overdue_amount),
    ]
    tagged = [p.withColumn("_rule", F.lit(i)) for i, p in enumerate(parts)]
    findings = tagged[0]
    for p in tagged[1:]:
        findings = findings.unionByName(p)
    numbered = findings.withColumn(
        "finding_no", F.row_number().over(Window.orderBy("_rule", "rank")).cast("int"))
    return numbered.select("finding_no", *ALERT_COLUMNS)
