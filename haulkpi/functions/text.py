"""Text formatting for alert details and report strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed_decimal(value: Column, places: int) -> Column:
    """Fixed-point text with ``places`` decimals and no thousands separator.

    Rounds correctly from the exact binary value of the double, exact ties to
    even, so 75.25 prints as 75.2 and 2.675 as 2.67.
    """
    return F.regexp_replace(F.format_number(value, places), ",", "")


def iso_date(value: Column) -> Column:
    """A DATE as ``yyyy-MM-dd``."""
    return F.date_format(value, "yyyy-MM-dd")
