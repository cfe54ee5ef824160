"""Clock-boundary durations.

KPI durations count the unit boundaries crossed between two times, not the
elapsed time: 10:00:59 to 10:01:00 is one minute, 08:59 to 10:01 is two hours.
Each side is mapped to an integer unit index - days since the epoch times the
units per day plus the hour (and minute) of the wall clock - and the indices
are subtracted. This is exact integer arithmetic on the TIMESTAMP_NTZ fields,
independent of the session time zone, and stays inside whole-stage code
generation. NULL on either side gives NULL; negative results are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_DAY = "1970-01-01"


def unit_index(ts: Column, unit: str) -> Column:
    days = F.datediff(F.to_date(ts), F.lit(EPOCH_DAY).cast("date")).cast("bigint")
    if unit == "hour":
        return days * 24 + F.hour(ts)
    if unit == "minute":
        return (days * 24 + F.hour(ts)) * 60 + F.minute(ts)
    raise ValueError(f"unsupported unit {unit!r}")


def boundary_diff(unit: str, start: Column, end: Column) -> Column:
    """Number of ``unit`` boundaries between ``start`` and ``end`` (bigint)."""
    return (unit_index(end, unit) - unit_index(start, unit)).cast("bigint")


def minutes_between(start: Column, end: Column) -> Column:
    return boundary_diff("minute", start, end)


def hours_between(start: Column, end: Column) -> Column:
    return boundary_diff("hour", start, end)
