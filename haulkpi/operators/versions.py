"""Latest-version selection for landed records.

Bronze keeps every revision, re-sync and duplicate landing. The latest version
of a record (per entity and id) is the row with the greatest ``updated_at``
(NULL lowest), then the greatest ``pulled_at``, then the greatest record JSON in
code-point order; fully identical rows collapse to one. Rows whose id is NULL
cannot be matched to anything and are all kept.

Selection is an aggregate, ``max(struct(updated_at, pulled_at, record_json, ...))``
per id, rather than a window: it combines map-side, so a record id that is
landed very many times never sends all its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.functions import json_fields as jf
from haulkpi.operators.silver import ALL_PATHS, ENTITY_SPECS, field_parts, normalise


def _field(entity: str, name: str):
    _, fields, _ = ENTITY_SPECS[entity]
    return next(f for f in fields if f.name == name)


def record_identity(bronze: DataFrame) -> DataFrame:
    """Bronze rows with ``record_id`` and ``updated_at`` by the silver rules (one parse per row); both NULL for other entities."""
    record_id: Column | None = None
    updated: Column | None = None
    for entity, (_, _, id_col) in ENTITY_SPECS.items():
        is_entity = F.col("entity") == F.lit(entity)
        rid = field_parts(_field(entity, id_col))[2]
        upd = field_parts(_field(entity, "updated_at"))[2]
        record_id = F.when(is_entity, rid) if record_id is None else record_id.when(is_entity, rid)
        updated = F.when(is_entity, upd) if updated is None else updated.when(is_entity, upd)
    return (bronze.select("*", jf.parse_record(F.col("record_json"), ALL_PATHS).alias("_rec"))
            .select("entity", record_id.alias("record_id"), updated.alias("updated_at"),
                    "pulled_at", "record_json", "window_start", "window_end", "record_updated_at"))


def _version_group(record_id: Column) -> Column:
    """Group key: the id, or a per-row key for rows without one (so each is kept).

    ``monotonically_increasing_id`` is stable for a given input partitioning,
    so a retried task regroups the same rows the same way.
    """
    return F.when(record_id.isNull(), F.monotonically_increasing_id())


def latest_record_versions(bronze: DataFrame) -> DataFrame:
    """(entity, record_id, updated_at, pulled_at, record_json) of each latest version.

    One pass: rows without an id get a group of their own, so the same
    aggregate keeps all of them.
    """
    known = bronze.where(F.col("entity").isin(list(ENTITY_SPECS)))
    ids = record_identity(known).select("entity", "record_id", "updated_at", "pulled_at", "record_json")
    return (ids.groupBy("entity", "record_id", _version_group(F.col("record_id")).alias("_solo"))
            .agg(F.max(F.struct("updated_at", "pulled_at", "record_json")).alias("v"))
            .select("entity", "record_id", "v.updated_at", "v.pulled_at", "v.record_json"))


def latest_silver(bronze: DataFrame, entity: str, instants: list[str] | None = None) -> DataFrame:
    """Silver rows of ``entity`` restricted to the latest version of each record.

    The silver projection carries the bronze pulled time and JSON, and the
    winning row is chosen with one aggregate over the full silver row, so each
    record is parsed once; rows without an id each form their own group.
    ``instants`` as in :func:`normalise`.
    """
    _, fields, id_col = ENTITY_SPECS[entity]
    names = [f.name for f in fields] + [f.name + "_utc" for f in fields if f.name in (instants or [])]
    rows = normalise(bronze, entity, keep=["pulled_at", "record_json"], instants=instants)
    order = F.struct(F.col("updated_at").alias("_u"), F.col("bronze_pulled_at").alias("_p"),
                     F.col("bronze_record_json").alias("_j"), *[F.col(n) for n in names])
    return (rows.groupBy(id_col, _version_group(F.col(id_col)).alias("_solo"))
            .agg(F.max(order).alias("v"))
            .select(*[F.col(f"v.{n}").alias(n) for n in names]))
