"""Customers held under several ids, found by names that differ in a few characters.

Names are compared in lower case with single spaces for everything but letters and digits. Two names are alike if
at most a tenth of the longer one's characters have to be inserted, removed or replaced.

Names are not compared with each other one by one. Each name is cut into one part more than it could have edits, so
one part at least must stand unchanged in any name like it. If that is the first part with as many edits before it as
parts, it has moved by no more than their number; only those places of the other name are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.operators.groups import linked_groups, written


def plain_name(name: Column) -> Column:
    """``name`` as it is compared; NULL if it has no letter or digit."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " ")), F.lit(""))


def _part(name: Column, length: Column, k: Column, moved: Column) -> Column:
    """A number for what ``name`` holds where part ``k`` of a name of ``length`` characters stands, ``moved`` characters on."""
    parts = F.floor(length / 9) + 1
    start = F.floor(k * length / parts)
    size = F.floor((k + 1) * length / parts) - start
    text = F.substring(name, (start + moved + 1).cast("int"), size.cast("int"))
    return F.xxhash64(length.cast("int"), k.cast("int"), text)


def similar_names(names: DataFrame) -> DataFrame:
    """``a`` and ``b``, the nodes of each two alike names among distinct ``name`` with their ``node``.

    A long name is looked up in thousands of places. Each takes just a number and the node; the names follow for the pairs found.
    """
    length = F.length("name")
    parts = names.select(F.col("node").alias("a"), F.explode(F.transform(
        F.sequence(F.lit(0), F.floor(length / 9).cast("int")), lambda k: _part(F.col("name"), length, k, F.lit(0)))).alias("part"))
    most = F.floor(length / 10).cast("int")

    def places(longer_by: Column, k: Column) -> Column:
        low = F.greatest(-k, longer_by - (most - k))
        high = F.least(k, longer_by + (most - k))
        return F.transform(F.sequence(low, high), lambda moved: _part(F.col("name"), length - longer_by, k, moved))

    # A part can only have moved by between low and high characters; where low exceeds high, it cannot be the one.
    def fits(longer_by: Column, k: Column) -> Column:
        return F.greatest(-k, longer_by - (most - k)) <= F.least(k, longer_by + (most - k))

    upto = F.sequence(F.lit(0), most)
    looked_up = F.flatten(F.transform(upto, lambda longer_by: F.flatten(F.transform(
        F.filter(upto, lambda k: fits(longer_by, k)), lambda k: places(longer_by, k)))))
    # A small table of names may have very many places: they are spread over tasks, and never sent to each of them.
    spread = names.repartition(int(names.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node")
    probes = spread.select(F.col("node").alias("b"), F.explode(looked_up).alias("part"))
    found = parts.hint("shuffle_hash").join(probes, "part").where("a != b").select("a", "b").distinct()
    # An edit changes the counts of two letters at most. Few names with a part in common pass that, which is quick to tell.
    letters = F.array(*(F.length("name") - F.length(F.replace("name", F.lit(letter))) for letter in "abcdefghijklmnopqrstuvwxyz "))
    known = written(names.select("node", "name", letters.alias("letters")))
    edits = F.floor(F.length("other") / 10)
    changed = F.aggregate(F.zip_with("letters", "others", lambda x, y: F.abs(x - y)), F.lit(0), lambda total, x: total + x)
    alike = F.when(changed <= 2 * edits, F.levenshtein("name", "other") <= edits)
    return (found.join(known.withColumnRenamed("node", "a"), "a")
            .join(known.select(F.col("node").alias("b"), F.col("name").alias("other"), F.col("letters").alias("others")), "b")
            .where(alike).select("a", "b"))


def combined_customer_exposure(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Groups of two or more customer ids with alike names, directly or through others, and what they owe together.

    Inputs are latest silver rows; customers without an id or name belong to no group. ``group_id`` is the lowest id.
    """
    named = written(customers.where("customer_id IS NOT NULL").select("customer_id", plain_name(F.col("customer_name")).alias("name"))
                    .where("name IS NOT NULL"))
    names = written(named.groupBy("name").agg(F.min("customer_id").alias("node")))
    groups = linked_groups(written(similar_names(names)))
    owed = (invoices.where("invoice_id IS NOT NULL AND open_balance > 0").groupBy("customer_id").agg(F.sum("open_balance").alias("owed")))
    return (named.join(names, "name").join(groups, "node", "left")
            .select("customer_id", F.coalesce("group", "node").alias("group_id")).join(owed, "customer_id", "left")
            .groupBy("group_id").agg(F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
                                     F.coalesce(F.sum("owed"), F.lit(0.0)).alias("open_ar"))
            .where(F.size("customer_ids") > 1))
