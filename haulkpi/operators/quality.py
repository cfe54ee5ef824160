"""Data-quality and operational views over bronze and silver.

All are aggregates planned by Spark with map-side combining; where a view
needs several facts per record it derives them in one pass over bronze (one
JSON parse per row) and reduces before any join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulkpi.functions import json_fields as jf
from haulkpi.functions.instants import utc_to_local_date
from haulkpi.operators.silver import ALL_PATHS, ENTITY_SPECS, TICKET_FIELDS, field_parts
from haulkpi.operators.versions import record_identity


# -- bronze -------------------------------------------------------------------

def duplicate_records_report(bronze: DataFrame) -> DataFrame:
    """Per entity: rows, distinct payloads, repeats, NULL ids, ids and multi-version ids.

    Payloads are compared through their SHA-256 digest, so the shuffle carries
    32 bytes instead of the record text; identical rows collapse map-side.
    """
    ids = record_identity(bronze).select("entity", "record_id",
                                         F.sha2(F.col("record_json"), 256).alias("_digest"))
    payloads = (ids.groupBy("entity", "record_id", "_digest")
                .agg(F.count(F.lit(1)).alias("_rows")))
    per_entity = payloads.groupBy("entity").agg(
        F.sum("_rows").cast("bigint").alias("bronze_rows"),
        F.count(F.lit(1)).alias("distinct_payloads"),
        F.sum(F.when(F.col("record_id").isNull(), F.col("_rows")).otherwise(0)).cast("bigint").alias("null_id_rows"))
    per_id = (payloads.where(F.col("record_id").isNotNull())
              .groupBy("entity", "record_id").agg(F.count(F.lit(1)).alias("_versions"))
              .groupBy("entity").agg(F.count(F.lit(1)).alias("distinct_ids"),
                                     F.count_if(F.col("_versions") >= 2).alias("multi_version_ids")))
    return (per_entity.join(per_id, "entity", "left")
            .select("entity", "bronze_rows", "distinct_payloads",
                    (F.col("bronze_rows") - F.col("distinct_payloads")).alias("repeated_rows"),
                    "null_id_rows",
                    F.coalesce(F.col("distinct_ids"), F.lit(0)).cast("bigint").alias("distinct_ids"),
                    F.coalesce(F.col("multi_version_ids"), F.lit(0)).cast("bigint").alias("multi_version_ids")))


def landing_volume_daily(bronze: DataFrame) -> DataFrame:
    """Rows, landing days and missing update times per (entity, window_start)."""
    return (bronze.groupBy("entity", "window_start")
            .agg(F.max("window_end").alias("window_end"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.to_date("pulled_at")).alias("landings"),
                 F.count_if(F.col("record_updated_at").isNull()).alias("null_update_times"))
            .select("entity", "window_start", "window_end", "rows", "landings", "null_update_times"))


def bronze_validation(bronze: DataFrame, entity_config: DataFrame) -> DataFrame:
    """Rejected bronze rows with a reason; accepted rows are all others.

    Reasons in order: ``unknown_entity``, ``not_json_object``, ``window_reversed``.
    """
    entities = entity_config.select("entity").distinct().withColumn("_configured", F.lit(True))
    rows = bronze.join(entities, "entity", "left")
    is_object = jf.parse_record(F.col("record_json"), ["id"]).isNotNull()
    reason = (F.when(F.col("_configured").isNull(), "unknown_entity")
              .when(~is_object, "not_json_object")
              .when(F.col("window_end") <= F.col("window_start"), "window_reversed"))
    return (rows.select("entity", "pulled_at", "window_start", "record_json", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# -- silver -------------------------------------------------------------------

def late_revisions(tickets: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Ticket rows whose update arrived more than ``max_lag_days`` after the service day."""
    service = F.to_date(F.coalesce("ticket_ts", "loaded_ts", "check_in_ts"))
    lag = F.datediff(F.to_date("updated_at"), service)
    return (tickets.select("ticket_id", service.alias("service_date"), "updated_at",
                           lag.cast("int").alias("lag_days"))
            .where(F.col("service_date").isNotNull() & F.col("updated_at").isNotNull()
                   & (F.col("lag_days") > max_lag_days)))


def orders_by_schedule(orders: DataFrame) -> DataFrame:
    return (orders.groupBy("scheduled_date", "status")
            .agg(F.count(F.lit(1)).alias("order_rows"),
                 F.count_distinct("order_id").alias("distinct_orders")))


def order_ticket_rollup(latest_tickets: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order referenced by a latest ticket version: tickets, weight, first/last ticket time."""
    known = (orders.where(F.col("order_id").isNotNull()).select("order_id").distinct()
             .withColumn("_known", F.lit(True)))
    rolled = (latest_tickets.where(F.col("order_id").isNotNull())
              .groupBy("order_id")
              .agg(F.count_distinct("ticket_id").alias("tickets"),
                   F.sum("net_weight").alias("total_net_weight"),
                   F.min("ticket_ts").alias("first_ticket_ts"),
                   F.max("ticket_ts").alias("last_ticket_ts")))
    return (rolled.join(known, "order_id", "left")
            .select("order_id", F.coalesce(F.col("_known"), F.lit(False)).alias("known_order"),
                    "tickets", "total_net_weight", "first_ticket_ts", "last_ticket_ts"))


def valid_position() -> Column:
    """Whether ``latitude`` and ``longitude`` are on the globe and not the 0, 0 of a missing fix."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return (lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
            & ~((lat == 0) & (lon == 0)))


def dispatch_event_summary(events: DataFrame) -> DataFrame:
    """Per ticket: event rows, types, time span, deliveries and usable GPS fixes."""
    return (events.where(F.col("ticket_id").isNotNull())
            .groupBy("ticket_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("event_type").alias("event_types"),
                 F.min("event_ts").alias("first_event_ts"),
                 F.max("event_ts").alias("last_event_ts"),
                 F.count_if(F.col("event_type") == "DELIVERED").alias("delivered_events"),
                 F.count_if(valid_position()).alias("valid_positions")))


# Documented relationships: (name, child entity, child reference field, parent entity).
RELATIONSHIPS = (
    ("tickets.order_id -> orders.order_id", "tickets", "order_id", "orders"),
    ("tickets.customer_id -> customers.customer_id", "tickets", "customer_id", "customers"),
    ("dispatch_events.ticket_id -> tickets.ticket_id", "dispatch_events", "ticket_id", "tickets"),
    ("invoices.customer_id -> customers.customer_id", "invoices", "customer_id", "customers"),
    ("hauler_pay.ticket_id -> tickets.ticket_id", "hauler_pay", "ticket_id", "tickets"),
)


def orphan_references(bronze: DataFrame) -> DataFrame:
    """Child rows whose reference matches no parent id, per documented relationship.

    One pass over bronze: every row emits its own id as a parent key and each of
    its references as a child key, both keyed by (parent entity, value). One
    aggregate per key (combined map-side, so a hot reference never skews a
    task) tells whether a parent exists and how many child rows of each
    relationship point at it; a final one-row aggregate sums the orphans.
    """
    own_id: Column | None = None
    for entity, (_, fields, id_col) in ENTITY_SPECS.items():
        spec = next(f for f in fields if f.name == id_col)
        value = F.when(F.col("entity") == entity, field_parts(spec)[2])
        own_id = value if own_id is None else F.coalesce(own_id, value)
    keys = [F.when(own_id.isNotNull(), F.struct(F.col("entity").alias("parent"), own_id.alias("value"),
                                                 F.lit(-1).alias("rel")))]
    for i, (_, child, ref_col, parent) in enumerate(RELATIONSHIPS):
        _, fields, _ = ENTITY_SPECS[child]
        spec = next(f for f in fields if f.name == ref_col)
        keys.append(F.when(F.col("entity") == child,
                           F.struct(F.lit(parent).alias("parent"), field_parts(spec)[2].alias("value"),
                                    F.lit(i).alias("rel"))))
    facts = (bronze.where(F.col("entity").isin(list(ENTITY_SPECS)))
             .select("entity", "record_json", jf.parse_record(F.col("record_json"), ALL_PATHS).alias("_rec"))
             .select(F.explode(F.filter(F.array(*keys), lambda k: k.isNotNull())).alias("k"))
             .select("k.parent", "k.value", "k.rel"))
    per_key = facts.groupBy("parent", "value").agg(
        F.max(F.col("rel") == -1).alias("_has_parent"),
        *[F.count_if(F.col("rel") == i).alias(f"c{i}") for i in range(len(RELATIONSHIPS))])
    orphan_key = F.col("value").isNotNull() & ~F.col("_has_parent")
    sums = []
    for i in range(len(RELATIONSHIPS)):
        c = F.col(f"c{i}")
        sums += [F.sum(c).alias(f"rows{i}"),
                 F.sum(F.when(F.col("value").isNull(), c).otherwise(0)).alias(f"null{i}"),
                 F.sum(F.when(orphan_key, c).otherwise(0)).alias(f"orph{i}"),
                 F.count_if(orphan_key & (c > 0)).alias(f"oid{i}")]
    totals = per_key.agg(*sums)
    rows = F.array(*[F.struct(F.lit(name).alias("relationship"),
                              *[F.coalesce(F.col(f"{k}{i}"), F.lit(0)).cast("bigint").alias(alias)
                                for k, alias in (("rows", "child_rows"), ("null", "null_refs"),
                                                 ("orph", "orphan_rows"), ("oid", "orphan_ids"))])
                     for i, (name, _, _, _) in enumerate(RELATIONSHIPS)])
    return totals.select(F.inline(rows))


def tickets_utc(bronze: DataFrame, zone: str = "America/Chicago") -> DataFrame:
    """Ticket lifecycle times as UTC instants (offsets honoured) and a local service date."""
    rec = F.col("_rec")
    names = ("check_in_ts", "loaded_ts", "ticket_ts", "dispatch_assigned_ts", "pod_ts")
    cols = []
    for f in TICKET_FIELDS:
        if f.name == "ticket_id":
            cols.append(field_parts(f)[2].alias("ticket_id"))
        elif f.name in names:
            chosen = jf.choose_text(rec, f.primary, f.fallback)
            cols.append(jf.text_to_utc_timestamp(chosen).alias(f.name))
    rows = (bronze.where(F.col("entity") == "tickets")
            .select("record_json", jf.parse_record(F.col("record_json"), ALL_PATHS).alias("_rec"))
            .select(*cols))
    first = F.coalesce("ticket_ts", "loaded_ts", "check_in_ts")
    return rows.select("ticket_id", *names, utc_to_local_date(first, zone).alias("service_date_local"))


# -- marts --------------------------------------------------------------------

def kpi_target_compare(plant: DataFrame, dispatch: DataFrame, productivity: DataFrame, ar: DataFrame,
                       targets: DataFrame) -> DataFrame:
    """Mart KPI values against configured targets; ``met`` per comparator, NULL for NULL values.

    A site row of the target table overrides the default (NULL site) row for
    that KPI.
    """
    values = (plant.select(F.lit("avg_time_in_yard_minutes").alias("kpi"), "service_date",
                           F.col("location_id").alias("subject"),
                           F.col("avg_time_in_yard_minutes").alias("value"), F.lit(True).alias("_site"))
              .unionByName(plant.select(F.lit("avg_load_variance_pct").alias("kpi"), "service_date",
                                        F.col("location_id").alias("subject"),
                                        F.col("avg_load_variance_pct").alias("value"), F.lit(True).alias("_site")))
              .unionByName(dispatch.select(F.lit("on_time_delivery_rate").alias("kpi"), "service_date",
                                           F.col("location_id").alias("subject"),
                                           F.col("on_time_delivery_rate").alias("value"),
                                           F.lit(True).alias("_site")))
              .unionByName(productivity.select(F.lit("pay_variance_pct").alias("kpi"), "service_date",
                                               F.col("hauler_id").alias("subject"),
                                               F.col("pay_variance_pct").alias("value"),
                                               F.lit(False).alias("_site")))
              .unionByName(ar.select(F.lit("ar_90_plus_share").alias("kpi"),
                                     F.col("as_of_date").alias("service_date"),
                                     F.lit(None).cast("string").alias("subject"),
                                     F.try_divide(F.col("ar_90_plus"),
                                                  F.when(F.col("total_open_ar") != 0, F.col("total_open_ar"))
                                                  ).alias("value"),
                                     F.lit(False).alias("_site"))))
    clean = targets.dropDuplicates(["kpi", "location_id"])
    site_targets = (
        clean.where(F.col("location_id").isNotNull())
        .select("kpi", F.col("location_id").alias("_loc"), F.col("comparator").alias("_site_cmp"),
                F.col("target").alias("_site_target")))
    default_targets = (
        clean.where(F.col("location_id").isNull())
        .select("kpi", F.col("comparator").alias("_def_cmp"), F.col("target").alias("_def_target")))
    joined = (values.join(site_targets, (values.kpi == site_targets.kpi) & values._site
                          & (values.subject == site_targets._loc), "left").drop(site_targets.kpi)
              .join(default_targets, "kpi", "left"))
    has_site = F.col("_site_target").isNotNull() | F.col("_site_cmp").isNotNull()
    target = F.when(has_site, F.col("_site_target")).otherwise(F.col("_def_target"))
    comparator = F.when(has_site, F.col("_site_cmp")).otherwise(F.col("_def_cmp"))
    met = (F.when(F.col("value").isNull(), F.lit(None).cast("boolean"))
           .when(comparator == "<=", F.col("value") <= target)
           .when(comparator == ">=", F.col("value") >= target))
    return (joined.where(comparator.isNotNull())
            .select("kpi", "service_date", "subject", "value", target.alias("target"), met.alias("met")))
