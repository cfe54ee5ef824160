"""Approximate aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOG_SIZE = 13  # 8,192 registers: a standard error near 1 %; small groups are counted exactly


def approximate_distinct(column: str) -> Column:
    """Distinct non-null values of ``column``, in memory that does not grow with them."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, LOG_SIZE))
