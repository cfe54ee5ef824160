"""Usual and unusual orders of dispatch events, by sequential pattern mining."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulkpi.operators.groups import written


def event_orders(events: DataFrame, least_share: float = 0.02) -> DataFrame:
    """One row per order of two or more event types that at least ``least_share`` of all loads keep to.

    ``events`` are latest silver rows with ``event_ts_utc``. Other events may lie between those of a ``pattern``; a load
    that follows it several times counts once. An event without a type is part of no pattern.
    """
    steps = F.array_sort(F.collect_list(F.struct("event_ts_utc", "dispatch_event_id", "event_type")))
    types = F.filter(F.transform(steps, lambda step: step["event_type"]), lambda kind: kind.isNotNull())
    trails = written(events.where("dispatch_event_id IS NOT NULL AND ticket_id IS NOT NULL AND event_ts_utc IS NOT NULL")
                     .groupBy("ticket_id").agg(F.transform(types, lambda kind: F.array(kind)).alias("sequence")).select("sequence"))
    total, longest = trails.agg(F.count("*"), F.max(F.size("sequence"))).first()
    # The miner rounds the least count, so it gets a little less and the exact share is tested here.
    miner = PrefixSpan(minSupport=least_share * (1 - 1e-9), maxPatternLength=max(longest or 0, 1), sequenceCol="sequence")
    share = F.col("freq") / F.lit(max(total, 1))
    return (miner.findFrequentSequentialPatterns(trails).where((F.size("sequence") > 1) & (share >= least_share))
            .select(F.array_join(F.flatten("sequence"), " > ").alias("pattern"), F.col("freq").alias("loads"), share.alias("share")))
