"""API schema drift: flatten snapshots and report removed types and fields.

A snapshot is introspection JSON with a root ``types`` list. A type counts when
its ``name`` is non-empty text and its ``fields`` is a list (scalars with
``fields: null`` are skipped; ``fields: []`` still counts). A repeated type name
takes its last counted entry, while its order for reporting is that of its
first counted entry. Additions and field type changes are not breaking.

Issue order per compared snapshot: ``Type removed: T`` for each removed type
sorted by name (code-point order), then ``Field removed: T.f`` for each baseline
type in its order, fields sorted (every field of a removed type is reported).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.functions import json_fields as jf
from haulkpi.operators.groups import written

UNREADABLE = "Unreadable snapshot"


def _nonempty_text(value: Column) -> Column:
    """The text of a JSON string value that is not empty; NULL otherwise."""
    text = F.try_variant_get(value, "$", "string")
    return F.when((F.schema_of_variant(value) == "STRING") & (text != ""), text)


def parsed_types(snapshots: DataFrame) -> DataFrame:
    """Each entry of each snapshot's type list: its place, name and field names, parsed once and written.

    A type that does not count has NULL ``fields``. A snapshot without types gives one row of NULLs; ``readable`` tells
    an empty list from a snapshot that cannot be read.
    """
    types = F.try_variant_get(jf.parse_document(F.col("snapshot_json")), "$.types", "array<variant>")
    entry = (snapshots.select("snapshot_id", types.alias("_types"))
             .select("snapshot_id", F.col("_types").isNotNull().alias("readable"), F.posexplode_outer("_types").alias("position", "_t"))
             .select("snapshot_id", "readable", "position",
                     _nonempty_text(F.variant_get("_t", "$.name", "variant")).alias("type_name"),
                     F.try_variant_get("_t", "$.fields", "array<variant>").alias("_fields")))
    names = F.transform("_fields", lambda f: _nonempty_text(F.variant_get(f, "$.name", "variant")))
    return written(entry.select("snapshot_id", "readable", "position", "type_name",
                                F.when(F.col("type_name").isNotNull(), F.array_distinct(F.array_compact(names))).alias("fields")))


def counted_types(parsed: DataFrame) -> DataFrame:
    """Per snapshot and counted type: the place of its first entry and the field names of its last."""
    return (parsed.where("fields IS NOT NULL").groupBy("snapshot_id", "type_name")
            .agg(F.min("position").alias("type_order"), F.max_by("fields", "position").alias("fields")))


def snapshot_fields(counted: DataFrame) -> DataFrame:
    """(snapshot_id, type_name, type_order, field_name); NULL field when a type has no named field."""
    return counted.select("snapshot_id", "type_name", "type_order", F.explode_outer("fields").alias("field_name"))


def schema_fields(snapshots: DataFrame) -> DataFrame:
    """One row per distinct (snapshot, type, field) each snapshot defines."""
    fields = snapshot_fields(counted_types(parsed_types(snapshots)))
    return (fields.join(snapshots.select("snapshot_id", "tenant"), "snapshot_id")
            .select("snapshot_id", "tenant", "type_name", "field_name"))


def compare_snapshots(pairs: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Removal issues for each (snapshot_id, base_id) pair, numbered per snapshot.

    ``pairs`` has snapshot_id (the newer snapshot) and base_id (what it is
    compared against). Unreadable newer snapshots give one 'Unreadable snapshot'
    issue; an unreadable base has no types. Base fields
    join the pair list (one row per snapshot) by the base snapshot.
    """
    parsed = parsed_types(snapshots)
    fields = snapshot_fields(counted_types(parsed))
    flags = parsed.select("snapshot_id", "readable").distinct()
    pairs = pairs.join(flags, "snapshot_id", "left")
    readable_pairs = pairs.where(F.col("readable")).select("snapshot_id", "base_id")
    base = fields.select(F.col("snapshot_id").alias("base_id"), "type_name", "type_order", "field_name")
    expected = base.join(readable_pairs, "base_id")
    newer_types = fields.select("snapshot_id", "type_name").distinct()
    newer_fields = fields.where(F.col("field_name").isNotNull()).select("snapshot_id", "type_name", "field_name")
    removed_types = (expected.select("snapshot_id", "type_name").distinct()
                     .join(newer_types, ["snapshot_id", "type_name"], "left_anti")
                     .select("snapshot_id", F.lit(0).alias("_k1"), F.col("type_name").alias("_k2"),
                             F.lit("").alias("_k3"),
                             F.concat(F.lit("Type removed: "), F.col("type_name")).alias("issue")))
    removed_fields = (expected.where(F.col("field_name").isNotNull())
                      .join(newer_fields, ["snapshot_id", "type_name", "field_name"], "left_anti")
                      .select("snapshot_id", F.lit(1).alias("_k1"),
                              F.lpad(F.col("type_order").cast("string"), 12, "0").alias("_k2"),
                              F.col("field_name").alias("_k3"),
                              F.concat(F.lit("Field removed: "), F.col("type_name"), F.lit("."),
                                       F.col("field_name")).alias("issue")))
    unreadable = (pairs.where(~F.coalesce(F.col("readable"), F.lit(False)))
                  .select("snapshot_id", F.lit(0).alias("_k1"), F.lit("").alias("_k2"), F.lit("").alias("_k3"),
                          F.lit(UNREADABLE).alias("issue")))
    issues = removed_types.unionByName(removed_fields).unionByName(unreadable)
    order = Window.partitionBy("snapshot_id").orderBy("_k1", "_k2", "_k3")
    return issues.select("snapshot_id", F.row_number().over(order).cast("int").alias("issue_no"), "issue")


def baseline_pairs(snapshots: DataFrame) -> DataFrame:
    """(snapshot_id, base_id, tenant) for every candidate whose tenant has a baseline."""
    latest = Window.partitionBy("tenant").orderBy(F.col("taken_at").desc(), F.col("snapshot_id").desc())
    baselines = (snapshots.where(F.col("kind") == "baseline")
                 .select("tenant", "snapshot_id", F.row_number().over(latest).alias("_rn"))
                 .where("_rn = 1").select("tenant", F.col("snapshot_id").alias("base_id")))
    return (snapshots.where(F.col("kind") == "candidate").select("snapshot_id", "tenant")
            .join(baselines, "tenant"))


def schema_breaking_changes(snapshots: DataFrame) -> DataFrame:
    pairs = baseline_pairs(snapshots)
    issues = compare_snapshots(pairs.select("snapshot_id", "base_id"), snapshots)
    return (issues.join(pairs.select("snapshot_id", "tenant"), "snapshot_id")
            .select("snapshot_id", "tenant", "issue_no", "issue"))


def schema_check(snapshots: DataFrame) -> DataFrame:
    """Pass/fail per candidate with a baseline: issues counted, passed when none."""
    pairs = baseline_pairs(snapshots)
    issues = schema_breaking_changes(snapshots).groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("_n"))
    return (pairs.join(issues, "snapshot_id", "left")
            .select("snapshot_id", "tenant", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("issues"),
                    (F.coalesce(F.col("_n"), F.lit(0)) == 0).alias("passed")))


def schema_drift_between_versions(snapshots: DataFrame) -> DataFrame:
    """Removals of each snapshot relative to the same tenant's previous snapshot."""
    order = Window.partitionBy("tenant").orderBy("taken_at", "snapshot_id")
    pairs = (snapshots.select("snapshot_id", "tenant", F.lag("snapshot_id").over(order).alias("base_id"))
             .where(F.col("base_id").isNotNull()))
    issues = compare_snapshots(pairs.select("snapshot_id", "base_id"), snapshots)
    return (issues.join(pairs, "snapshot_id")
            .select("snapshot_id", F.col("base_id").alias("previous_snapshot_id"), "tenant", "issue_no", "issue"))


def renamed_schema_fields(snapshots: DataFrame) -> DataFrame:
    """Fields that a candidate lacks, each with the new field it was most likely renamed to.

    Both versions of a type must exist. Old and new names pair up when at most half of the longer one has to be edited,
    ignoring case; the pair with the fewest edits goes first, then the lowest names, and a name is used once. A removed
    field without a partner has NULL ``new_field`` and ``edits``. All of this happens within the row of one type.
    """
    types = counted_types(parsed_types(snapshots)).drop("type_order")
    before = types.select(F.col("snapshot_id").alias("base_id"), "type_name", F.col("fields").alias("old_fields"))
    changed = (baseline_pairs(snapshots).distinct().join(types, "snapshot_id").join(before, ["base_id", "type_name"])
               .select("snapshot_id", "tenant", "type_name", F.array_except("old_fields", "fields").alias("removed"),
                       F.array_except("fields", "old_fields").alias("added"))
               .where(F.size("removed") > 0))

    def candidate(old: Column, new: Column) -> Column:
        edits = F.levenshtein(F.lower(old), F.lower(new))
        return F.when(edits * 2 <= F.greatest(F.length(old), F.length(new)),
                      F.struct(edits.alias("edits"), old.alias("old_field"), new.alias("new_field")))

    possible = F.array_sort(F.array_compact(F.flatten(
        F.transform("removed", lambda old: F.transform("added", lambda new: candidate(old, new))))))
    no_pair = F.filter(possible, lambda pair: F.lit(False))
    renames = F.aggregate(possible, no_pair, lambda chosen, pair: F.when(
        F.exists(chosen, lambda c: (c["old_field"] == pair["old_field"]) | (c["new_field"] == pair["new_field"])), chosen)
        .otherwise(F.concat(chosen, F.array(pair))))
    return (changed.withColumn("renames", renames)
            .select("snapshot_id", "tenant", "type_name", "renames", F.explode("removed").alias("old_field"))
            .withColumn("rename", F.get(F.filter("renames", lambda r: r["old_field"] == F.col("old_field")), F.lit(0)))
            .select("snapshot_id", "tenant", "type_name", "old_field", "rename.new_field", "rename.edits"))
