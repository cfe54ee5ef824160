"""Silver normalisation: landed JSON records -> six typed tables.

One specification drives all six tables. Each bronze row of an entity gives
exactly one silver row (nothing is deduplicated here; see ``versions`` for the
latest-version view). The record is parsed once per row with ``from_json`` into
a struct of string leaves (one per path in the specification); every column is
then a primary/fallback choice on the raw text and a strict conversion (see
``haulkpi.functions.json_fields``).

Plan shape: bronze scan with ``entity = e`` pushed down, one projection, no
shuffle.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.functions import json_fields as jf


@dataclasses.dataclass(frozen=True)
class Field:
    """One silver column: output name, type kind, primary path, fallback.

    ``fallback`` is a dotted JSON path, or ``None``; ``default`` is a constant
    used instead of a fallback path (constants are never converted).
    """

    name: str
    kind: str
    primary: str
    fallback: str | None = None
    default: str | None = None


# Silver field map: column, type, primary path, fallback path or constant default.
TICKET_FIELDS = (
    Field("ticket_id", "string", "id", "ticketId"),
    Field("order_id", "string", "orderId", "order.id"),
    Field("customer_id", "string", "customerId", "customer.id"),
    Field("location_id", "string", "locationId", "yardId"),
    Field("lane_id", "string", "laneId", "scaleLaneId"),
    Field("product_id", "string", "productId", "product.id"),
    Field("product_name", "string", "productName", "product.name"),
    Field("unit_of_measure", "string", "unitOfMeasure", "uom"),
    Field("target_weight", "double", "targetWeight", "targetNetWeight"),
    Field("net_weight", "double", "netWeight", "actualNetWeight"),
    Field("check_in_ts", "timestamp", "checkInTimestamp", "inYard.checkInAt"),
    Field("loaded_ts", "timestamp", "loadedTimestamp", "loadedAt"),
    Field("ticket_ts", "timestamp", "ticketTimestamp", "issuedAt"),
    Field("dispatch_assigned_ts", "timestamp", "dispatchAssignedTimestamp", "dispatch.assignedAt"),
    Field("pod_ts", "timestamp", "podTimestamp", "proofOfDelivery.deliveredAt"),
    Field("status", "string", "status", default="UNKNOWN"),
    Field("truck_id", "string", "truckId", "truck.id"),
    Field("hauler_id", "string", "haulerId", "hauler.id"),
    Field("updated_at", "timestamp", "lastUpdatedAt", "updatedAt"),
)

ORDER_FIELDS = (
    Field("order_id", "string", "id", "orderId"),
    Field("job_id", "string", "jobId", "job.id"),
    Field("phase_id", "string", "phaseId", "phase.id"),
    Field("customer_id", "string", "customerId", "customer.id"),
    Field("status", "string", "status", default="UNKNOWN"),
    Field("scheduled_date", "date", "scheduledDate", "dispatchDate"),
    Field("updated_at", "timestamp", "lastUpdatedAt", "updatedAt"),
)

DISPATCH_EVENT_FIELDS = (
    Field("dispatch_event_id", "string", "id", "eventId"),
    Field("ticket_id", "string", "ticketId", "ticket.id"),
    Field("truck_id", "string", "truckId", "truck.id"),
    Field("hauler_id", "string", "haulerId", "hauler.id"),
    Field("event_type", "string", "eventType", default="UNKNOWN"),
    Field("event_ts", "timestamp", "eventTimestamp", "createdAt"),
    Field("latitude", "double", "latitude", "position.latitude"),
    Field("longitude", "double", "longitude", "position.longitude"),
    Field("updated_at", "timestamp", "lastUpdatedAt", "updatedAt"),
)

CUSTOMER_FIELDS = (
    Field("customer_id", "string", "id", "customerId"),
    Field("customer_name", "string", "name", "customerName"),
    Field("customer_segment", "string", "segment", default="Unclassified"),
    Field("region", "string", "region", default="Unknown"),
    Field("updated_at", "timestamp", "lastUpdatedAt", "updatedAt"),
)

INVOICE_FIELDS = (
    Field("invoice_id", "string", "id", "invoiceId"),
    Field("customer_id", "string", "customerId", "customer.id"),
    Field("invoice_date", "date", "invoiceDate", "issuedDate"),
    Field("due_date", "date", "dueDate", "paymentDueDate"),
    Field("invoice_amount", "double", "amount", "invoiceAmount"),
    Field("open_balance", "double", "openBalance", "balanceDue"),
    Field("status", "string", "status", default="UNKNOWN"),
    Field("updated_at", "timestamp", "lastUpdatedAt", "updatedAt"),
)

HAULER_PAY_FIELDS = (
    Field("pay_item_id", "string", "id", "payItemId"),
    Field("hauler_id", "string", "haulerId", "hauler.id"),
    Field("ticket_id", "string", "ticketId", "ticket.id"),
    Field("expected_amount", "double", "expectedAmount", "calculatedFreight"),
    Field("paid_amount", "double", "paidAmount", "actualPaidAmount"),
    Field("pay_date", "date", "payDate", "paidAt"),
    Field("updated_at", "timestamp", "lastUpdatedAt", "updatedAt"),
)

# Entity name in bronze -> (silver table, field specification, id column).
ENTITY_SPECS = {
    "tickets": ("silver_tickets", TICKET_FIELDS, "ticket_id"),
    "orders": ("silver_orders", ORDER_FIELDS, "order_id"),
    "dispatch_events": ("silver_dispatch_events", DISPATCH_EVENT_FIELDS, "dispatch_event_id"),
    "customers": ("silver_customers", CUSTOMER_FIELDS, "customer_id"),
    "invoices": ("silver_invoices", INVOICE_FIELDS, "invoice_id"),
    "hauler_pay": ("silver_hauler_pay", HAULER_PAY_FIELDS, "pay_item_id"),
}

SILVER_TABLES = {table: entity for entity, (table, _, _) in ENTITY_SPECS.items()}

_SPARK_TYPES = {"string": "string", "double": "double", "timestamp": "timestamp_ntz", "date": "date"}


def record_paths(fields) -> set[str]:
    """Every primary and fallback path of a field specification."""
    return {p for f in fields for p in (f.primary, f.fallback) if p}


ALL_PATHS = sorted(set().union(*(record_paths(fields) for _, fields, _ in ENTITY_SPECS.values())))


def field_sql(field: Field, doc: str = "_rec") -> tuple[str, str | None, str]:
    """SQL for (primary raw text, fallback raw text or None, converted value) of a field.

    Raw text is NULL exactly when the path is absent or JSON null. Each column
    is one SQL expression, parsed once on the JVM side.
    """
    primary = jf.raw_text_sql(doc, field.primary)
    spark_type = _SPARK_TYPES[field.kind].upper()
    if field.default is not None:
        converted = jf.convert_sql(doc, primary, field.kind, field.primary, None)
        default = field.default.replace("'", "''")
        value = f"CAST(CASE WHEN {primary} IS NOT NULL THEN {converted} ELSE '{default}' END AS {spark_type})"
        return primary, None, value
    fallback = jf.raw_text_sql(doc, field.fallback) if field.fallback else None
    chosen = primary if fallback is None else f"coalesce({primary}, {fallback})"
    value = f"CAST({jf.convert_sql(doc, chosen, field.kind, field.primary, field.fallback)} AS {spark_type})"
    return primary, fallback, value


def field_parts(field: Field) -> tuple[Column, Column | None, Column]:
    """Column forms of ``field_sql`` over a parsed-record column ``_rec`` (and ``record_json``)."""
    primary, fallback, value = field_sql(field)
    return F.expr(primary), (F.expr(fallback) if fallback else None), F.expr(value)


def chosen_value_sql(field: Field) -> str:
    """SQL for the converted value of a field whose chosen text is in the column ``_<name>``."""
    text = f"_{field.name}"
    if field.kind != "string":
        return jf.convert_sql("_rec", text, field.kind, field.primary, field.fallback)
    value = f"CASE WHEN _typed IS NULL THEN {text} ELSE _typed.{field.name} END"
    if field.default is None:
        return value
    default = field.default.replace("'", "''")
    return f"CASE WHEN {text} IS NULL THEN '{default}' ELSE {value} END"


def normalise(bronze: DataFrame, entity: str, keep: list[str] | None = None,
              instants: list[str] | None = None) -> DataFrame:
    """Typed silver rows for one entity, one per bronze row.

    ``keep`` names bronze columns to carry along (prefixed ``bronze_``), e.g.
    ``pulled_at`` for history or version selection. ``instants`` names timestamp
    columns to add once more as ``<name>_utc``, with their offsets applied.

    Each field's text is chosen in a step of its own, where the few records whose
    texts need a typed look get it (``_typed``, else NULL). The step that makes the
    typed row then stays short enough for Java to compile it.

    The typed row is emitted by one generator (``inline`` of a one-element
    array). Filters that downstream operators place on typed columns (such as
    "has a service date") then stay above the parse instead of being pushed
    into the scan, where they would parse every record a second time.
    """
    _, fields, _ = ENTITY_SPECS[entity]
    carried = [F.col(c).alias(f"bronze_{c}") for c in (keep or [])]
    utc = [jf.text_to_utc_timestamp(F.col(f"_{f.name}")).alias(f"{f.name}_utc") for f in fields if f.name in (instants or [])]
    typed = F.struct(*carried, *[F.expr(chosen_value_sql(f)).alias(f.name) for f in fields], *utc)
    chosen = {f: jf.choose_text_sql("_rec", f.primary, f.fallback) for f in fields}
    texts = [f for f in fields if f.kind == "string"]
    looked_at = ", ".join(f"'{f.name}', {jf.text_sql('_rec', chosen[f], f.primary, f.fallback)}" for f in texts)
    return (bronze.where(F.col("entity") == F.lit(entity))
            .select(jf.parse_record(F.col("record_json"), record_paths(fields)).alias("_rec"), "record_json",
                    *(keep or []))
            .selectExpr(*[f"{text} AS _{f.name}" for f, text in chosen.items()],
                        f"CASE WHEN {jf.any_ambiguous_sql([chosen[f] for f in texts])} THEN named_struct({looked_at}) END AS _typed",
                        *(keep or []))
            .select(F.inline(F.array(typed))))


def silver_tickets(bronze: DataFrame) -> DataFrame:
    return normalise(bronze, "tickets")


def silver_orders(bronze: DataFrame) -> DataFrame:
    return normalise(bronze, "orders")


def silver_dispatch_events(bronze: DataFrame) -> DataFrame:
    return normalise(bronze, "dispatch_events")


def silver_customers(bronze: DataFrame) -> DataFrame:
    return normalise(bronze, "customers")


def silver_invoices(bronze: DataFrame) -> DataFrame:
    return normalise(bronze, "invoices")


def silver_hauler_pay(bronze: DataFrame) -> DataFrame:
    return normalise(bronze, "hauler_pay")


def normalisation_quality(bronze: DataFrame) -> DataFrame:
    """Per entity and silver column: records, nulls, fallback use, failed conversions.

    For each entity the raw primary text, raw fallback text and converted value
    of every column are projected once; one global aggregate then sums simple
    0/1 conditions over those columns (map-side partial sums, a single-row
    shuffle), and the per-entity row is unpivoted to (entity, column).
    """
    parts = []
    for entity, (_, fields, _) in ENTITY_SPECS.items():
        projected = []
        for i, f in enumerate(fields):
            primary, fallback, value = field_sql(f)
            projected += [f"{primary} AS p{i}", f"{fallback or 'CAST(NULL AS STRING)'} AS f{i}", f"{value} AS v{i}"]
        sums = ["count(1) AS records"]
        for i, _ in enumerate(fields):
            sums += [f"count_if(v{i} IS NULL) AS n{i}",
                     f"count_if(p{i} IS NULL AND f{i} IS NOT NULL) AS b{i}",
                     f"count_if(coalesce(p{i}, f{i}) IS NOT NULL AND v{i} IS NULL) AS x{i}"]
        totals = (bronze.where(F.col("entity") == F.lit(entity))
                  .select(jf.parse_record(F.col("record_json"), record_paths(fields)).alias("_rec"), "record_json")
                  .selectExpr(*projected)
                  .agg(*[F.expr(x) for x in sums]))
        rows = ", ".join(f"named_struct('column_name', '{f.name}', 'nulls', n{i}, 'from_fallback', b{i}, "
                         f"'failed_conversion', x{i})" for i, f in enumerate(fields))
        parts.append(totals.selectExpr(f"'{entity}' AS entity", "records", f"inline(array({rows}))"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("entity", "column_name", "records", "nulls", "from_fallback", "failed_conversion")
