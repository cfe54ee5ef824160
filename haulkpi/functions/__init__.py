"""Column expressions used across the warehouse (all JVM-side built-ins)."""

from haulkpi.functions.durations import boundary_diff, hours_between, minutes_between
from haulkpi.functions.instants import iso_to_utc, utc_to_local_date
from haulkpi.functions.json_fields import choose_text, parse_document, raw_text
from haulkpi.functions.text import fixed_decimal, iso_date

__all__ = [
    "boundary_diff", "hours_between", "minutes_between", "iso_to_utc", "utc_to_local_date",
    "choose_text", "parse_document", "raw_text", "fixed_decimal", "iso_date",
]
