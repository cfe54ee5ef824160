"""API page files: page checks, fetch-chain validation and record unnesting.

A page is the raw JSON response of one paged API request:
``{"data": {KEY: {"nodes": [...], "pageInfo": {"hasNextPage": .., "endCursor": ..}}}}``
where the record list and page info sit at per-entity dotted paths taken from
the entity configuration. Pages are parsed on the executors; the configuration
(one row per entity) is joined in, so the paths are per-row values.

Page checks, in order: ``errors`` (a non-empty ``errors`` member), ``no_data``
(not JSON, or no ``data`` member), ``missing_path`` (record list or page info
absent or null), ``wrong_type`` (record list not a list, page info not an
object). A fetch (one paging run over a window) is additionally ``incomplete``
when page numbers skip, a cursor does not continue the previous page's
``endCursor``, a non-last page does not claim a next page, or the last page
still claims one; and ``too_many_pages`` beyond the page limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulkpi.functions import json_fields as jf
from haulkpi.functions.instants import iso_to_utc

PAGE_CHECKS = ("errors", "no_data", "missing_path", "wrong_type")


def _json_at(json_text: Column, path: Column) -> Column:
    """``get_json_object`` with a per-row path (the path comes from entity config)."""
    return F.call_function("get_json_object", json_text, path)


def _typed_at(document: Column, path: Column, kind: str) -> Column:
    return F.call_function("try_variant_get", document, _path(path), F.lit(kind))


def _path(base: Column, *suffix: str) -> Column:
    return F.concat(F.lit("$."), base, *[F.lit("." + s) for s in suffix])


def parse_pages(pages: DataFrame, entity_config: DataFrame) -> DataFrame:
    """Per page row: the page check result and the small facts chain checks need.

    Adds ``page_reason`` (first failing page check or NULL), ``nodes_json``
    (the record list as JSON text, valid pages only), ``n_records`` (length of
    the record list whenever it is a list), ``has_next`` and ``end_cursor``,
    plus ``updated_at_field`` for landing.
    """
    config = entity_config.select("entity", "root_path", "page_info_path", "updated_at_field")
    rows = pages.join(config, "entity", "left")
    doc = jf.parse_document(F.col("payload"))
    errors = F.try_variant_get(doc, "$.errors", "string")
    has_data = F.schema_of_variant(F.try_variant_get(doc, "$.data", "variant")).isNotNull()
    nodes = _json_at(F.col("payload"), _path(F.col("root_path")))
    info = _json_at(F.col("payload"), _path(F.col("page_info_path")))
    has_errors = errors.isNotNull() & ~errors.isin("[]", "{}", "", "false", "0")
    # Types are those of the JSON values: text that looks like a list is not one.
    is_list = _typed_at(doc, F.col("root_path"), "array<variant>").isNotNull()
    info_is_object = _typed_at(doc, F.col("page_info_path"), "map<string,variant>").isNotNull()
    n_records = F.when(is_list, F.json_array_length(nodes))
    reason = (F.when(has_errors, "errors")
              .when(~has_data | F.col("root_path").isNull(), "no_data")
              .when(nodes.isNull() | info.isNull(), "missing_path")
              .when(n_records.isNull() | ~info_is_object, "wrong_type"))
    has_next = _json_at(F.col("payload"), _path(F.col("page_info_path"), "hasNextPage"))
    end_cursor = _json_at(F.col("payload"), _path(F.col("page_info_path"), "endCursor"))
    return rows.select(*pages.columns, "updated_at_field",
                       reason.alias("page_reason"),
                       F.when(reason.isNull(), nodes).alias("nodes_json"),
                       n_records.alias("n_records"),
                       (has_next == "true").alias("has_next"),
                       end_cursor.alias("end_cursor"))


def fetch_validation(pages: DataFrame, entity_config: DataFrame, max_pages: int = 2000) -> DataFrame:
    """One row per fetch: pages, records, valid, reason.

    The payload is parsed before any shuffle; the chain check runs on a narrow
    projection (no payload) partitioned by fetch, whose size the page limit
    bounds. Pages received twice with the same number and payload are counted
    once for validity but twice for ``pages`` and ``records``.
    """
    return validate_parsed(parse_pages(pages, entity_config), max_pages)


def validate_parsed(parsed_pages: DataFrame, max_pages: int = 2000) -> DataFrame:
    """``fetch_validation`` over pages already parsed with ``parse_pages``."""
    parsed = parsed_pages.select(
        "fetch_id", "entity", "window_start", "window_end", "page_no", "after_cursor",
        "page_reason", "n_records", "has_next", "end_cursor",
        F.sha2(F.col("payload"), 256).alias("_digest"))
    totals = parsed.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.coalesce(F.col("n_records"), F.lit(0))).cast("bigint").alias("records"))
    distinct_pages = parsed.dropDuplicates(["fetch_id", "page_no", "_digest"])
    order = Window.partitionBy("fetch_id").orderBy("page_no", "_digest")
    prev_no = F.lag("page_no").over(order)
    prev_cursor = F.lag("end_cursor").over(order)
    is_last = F.lead("page_no").over(order).isNull()
    broken = (((F.coalesce(prev_no, F.lit(0)) + 1) != F.col("page_no"))
              | ~F.col("after_cursor").eqNullSafe(prev_cursor)
              | (~is_last & ~F.coalesce(F.col("has_next"), F.lit(False)))
              | (is_last & F.coalesce(F.col("has_next"), F.lit(False))))
    checked = distinct_pages.select(
        "fetch_id", "entity", "window_start", "window_end", "page_no",
        F.coalesce(F.col("page_reason"), F.when(broken, F.lit("incomplete"))).alias("_reason"))
    per_fetch = checked.groupBy("fetch_id").agg(
        F.first("entity").alias("entity"), F.first("window_start").alias("window_start"),
        F.first("window_end").alias("window_end"),
        F.min(F.when(F.col("_reason").isNotNull(), F.struct("page_no", "_reason"))).alias("_first_bad"),
        F.count(F.lit(1)).alias("_distinct_pages"))
    reason = F.coalesce(F.col("_first_bad._reason"),
                        F.when(F.col("_distinct_pages") > max_pages, F.lit("too_many_pages")))
    return (per_fetch.join(totals, "fetch_id")
            .select("fetch_id", "entity", "window_start", "window_end", "pages", "records",
                    reason.isNull().alias("valid"), reason.alias("reason")))


def page_records(parsed_pages: DataFrame) -> DataFrame:
    """One row per record of each page that passes the page checks.

    ``record_no`` is the 1-based position in the page; ``record_json`` keeps the
    record as JSON text. A page received twice yields its records twice.
    """
    valid = parsed_pages.where(F.col("page_reason").isNull())
    records = F.transform(F.from_json(F.col("nodes_json"), "array<string>"), lambda x: F.coalesce(x, F.lit("null")))
    return valid.select("page_id", "fetch_id", "entity", "window_start", "window_end",
                        "received_at", "updated_at_field",
                        F.posexplode(records).alias("_pos", "record_json")).select(
        "page_id", "fetch_id", "entity", "window_start", "window_end", "received_at",
        "updated_at_field", (F.col("_pos") + 1).cast("int").alias("record_no"), "record_json")


def bronze_rows(records: DataFrame, pulled_at: Column) -> DataFrame:
    """Records wrapped as bronze rows: entity, pull time, window, JSON, update time."""
    return records.select(
        "entity", pulled_at.cast("timestamp_ntz").alias("pulled_at"), "window_start", "window_end",
        "record_json",
        iso_to_utc(_json_at(F.col("record_json"),
                                     F.concat(F.lit("$."), F.col("updated_at_field")))).alias("record_updated_at"))
