"""Field extraction from JSON records with primary/fallback spellings.

A record is parsed once per row with ``from_json`` into a struct whose leaves
are all strings (one leaf per primary or fallback path), so the parser keeps
each raw value's text and later conversions decide what it means. The rules:

* A field takes its primary path when present and not JSON null, else its
  fallback path (or a constant default). The choice is made on the raw JSON
  value, *before* conversion, so an unconvertible primary value gives NULL even
  when the fallback would convert.
* Text: JSON strings exactly, numbers as decimal text, booleans as
  ``true``/``false``, objects and arrays NULL.
* Double: a JSON number or plain decimal text; anything else NULL.
* Timestamp: ``yyyy-mm-dd`` + ``T`` or space + ``hh:mm:ss`` + optional fraction +
  optional ``Z``/``+-hh:mm`` (the offset is dropped; wall time kept). Impossible
  dates or other forms are NULL.
* Date: ``yyyy-mm-dd`` only.
* A path through a non-object, or a record that is not a JSON object, gives NULL.

Presence is read from the text cast: a path is present and not null exactly
when its text is non-NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# No character follows. ``$`` would also match before a final line break.
END = "(?![^x]|x)"

# Accepted text forms for the strict conversions.
DECIMAL_TEXT = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?" + END
TIMESTAMP_TEXT = "^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?" + END
DATE_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2}" + END
# How the parser writes numbers that are very large or small.
EXPONENT_TEXT = "^-?[0-9][.][0-9]+E-?[0-9]+" + END
# Among texts that each follow a bar: one that may be an object, an array or a number with an exponent.
AMBIGUOUS_TEXT = r"[|]([{]|\[|-?[0-9][.][0-9]+E)"


def parse_document(json_text: Column) -> Column:
    """Parse JSON text into a VARIANT (for documents without a fixed field list)."""
    return F.try_parse_json(json_text)


def record_schema(paths: list[str] | set[str]) -> str:
    """DDL of a struct holding every dotted path as a string leaf.

    ``from_json`` with this schema reads strings exactly, numbers and booleans
    as their JSON text and objects or arrays as JSON text; a scalar where an
    object is expected nulls only that nested field.
    """
    top: dict[str, set[str]] = {}
    for path in paths:
        head, _, tail = path.partition(".")
        top.setdefault(head, set())
        if tail:
            top[head].add(tail)
    parts = []
    for head in sorted(top):
        if top[head]:
            inner = ",".join(f"`{t}`:string" for t in sorted(top[head]))
            parts.append(f"`{head}`:struct<{inner}>")
        else:
            parts.append(f"`{head}`:string")
    return "struct<" + ",".join(parts) + ">"


def parse_record(json_text: Column, paths) -> Column:
    """Parse JSON text once into the string-leaf struct of ``paths``; NULL unless the whole text is one JSON object.

    The text is read as a member of an object around it, where text before or after a record is an error.
    """
    whole = F.concat(F.lit('{"record":'), json_text, F.lit("}"))
    strict = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(whole, f"struct<record:{record_schema(paths)}>", strict)["record"]


def raw_text_sql(rec: str, path: str) -> str:
    """SQL for the text of the value at a dotted path of the parsed record.

    NULL exactly when the path is absent or JSON null (or runs through a
    non-object).
    """
    return rec + "".join(f".`{part}`" for part in path.split("."))


def raw_text(rec: Column, path: str) -> Column:
    return F.expr(raw_text_sql("_rec", path))


def _value_sql(rec: str, source: str, primary: str, fallback: str | None) -> str:
    """SQL for the chosen value as a VARIANT, which keeps its JSON type."""
    def value(path: str) -> str:
        return f"variant_get(try_parse_json({source}), '$.{path}', 'variant')"

    if fallback is None:
        return value(primary)
    return f"(CASE WHEN {raw_text_sql(rec, primary)} IS NOT NULL THEN {value(primary)} ELSE {value(fallback)} END)"


def choose_text_sql(rec: str, primary: str, fallback: str | None) -> str:
    """Text of the primary path when present and not null, else of the fallback path."""
    first = raw_text_sql(rec, primary)
    if fallback is None:
        return first
    return f"coalesce({first}, {raw_text_sql(rec, fallback)})"


def choose_text(rec: Column, primary: str, fallback: str | None) -> Column:
    return F.expr(choose_text_sql("_rec", primary, fallback))


def text_sql(rec: str, chosen: str, primary: str, fallback: str | None, source: str = "record_json") -> str:
    """Text conversion: strings exact, numbers as decimal text, objects/arrays NULL.

    Parsed text cannot tell a JSON object from a string that starts with a
    brace, nor a number written with an exponent from a string like one. Only
    text that may be either pays for a typed look at the source JSON.
    """
    value = _value_sql(rec, source, primary, fallback)
    return (f"CASE WHEN substr({chosen}, 1, 1) IN ('{{', '[') AND schema_of_variant({value}) RLIKE '^(OBJECT|ARRAY)' THEN CAST(NULL AS STRING) "
            f"WHEN instr({chosen}, '.') = 0 OR NOT {chosen} RLIKE '{EXPONENT_TEXT}' THEN {chosen} "
            f"ELSE CAST({value} AS STRING) END")


def any_ambiguous_sql(texts: list[str]) -> str:
    """SQL that is true if any of the texts may need the typed look of ``text_sql``; one search tells for all of them."""
    return f"concat_ws('|', '', {', '.join(texts)}) RLIKE r'{AMBIGUOUS_TEXT}'"


def double_sql(chosen: str) -> str:
    return f"CASE WHEN {chosen} RLIKE '{DECIMAL_TEXT}' THEN try_cast({chosen} AS DOUBLE) END"


def timestamp_sql(chosen: str) -> str:
    """Wall-clock TIMESTAMP_NTZ from strict ISO text; an offset is dropped.

    The strict pattern is checked first; the NTZ cast then accepts ``T`` or a
    space and drops any offset, keeping the wall time.
    """
    return f"CASE WHEN {chosen} RLIKE '{TIMESTAMP_TEXT}' THEN try_cast({chosen} AS TIMESTAMP_NTZ) END"


def date_sql(chosen: str) -> str:
    return f"CASE WHEN {chosen} RLIKE '{DATE_TEXT}' THEN try_cast({chosen} AS DATE) END"


def convert_sql(rec: str, chosen: str, kind: str, primary: str, fallback: str | None) -> str:
    """SQL converting the chosen raw text to the silver type ``kind``."""
    if kind == "string":
        return text_sql(rec, chosen, primary, fallback)
    if kind == "double":
        return double_sql(chosen)
    if kind == "timestamp":
        return timestamp_sql(chosen)
    if kind == "date":
        return date_sql(chosen)
    raise ValueError(f"unknown field kind {kind!r}")


def text_to_timestamp(text: Column) -> Column:
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast("timestamp_ntz"))


def text_to_utc_timestamp(text: Column) -> Column:
    """Strict ISO text (as ``text_to_timestamp``) with its offset applied: a UTC instant.

    Text without an offset is taken as UTC. Computed on NTZ values, so the
    result does not depend on the session time zone.
    """
    wall = text_to_timestamp(text)
    offset = F.regexp_extract(text, TIMESTAMP_TEXT, 4)
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    minutes = F.when(offset.rlike("^[+-]"),
                     sign * (offset.substr(2, 2).cast("int") * 60 + offset.substr(5, 2).cast("int"))
                     ).otherwise(F.lit(0))
    return F.timestamp_add("MINUTE", -minutes, wall)
