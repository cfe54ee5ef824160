"""Offset-aware ISO-8601 parsing to UTC instants.

Used where an update time or lifecycle time must honour its ``Z`` or ``+-hh:mm``
offset (bronze landing, UTC ticket views). Text without an offset is read as
UTC. The result is a TIMESTAMP_NTZ holding UTC wall time; the arithmetic is
done on the NTZ value so it does not depend on the session zone.

Accepted forms: ``yyyy-mm-dd``, optionally followed by ``T`` or a space and
``hh:mm``, ``hh:mm:ss`` or ``hh:mm:ss.f+`` (up to microseconds), optionally
followed by ``Z`` or ``+-hh:mm``. Anything else, or an impossible date, is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_INSTANT = (r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
               r"(?:[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]{1,6})?)?)?"
               r"(Z|[+-][0-9]{2}:[0-9]{2})?$")


def iso_to_utc(text: Column) -> Column:
    day = F.regexp_extract(text, ISO_INSTANT, 1)
    hhmm = F.regexp_extract(text, ISO_INSTANT, 2)
    secs = F.regexp_extract(text, ISO_INSTANT, 3)
    offset = F.regexp_extract(text, ISO_INSTANT, 4)
    clock = F.when(hhmm == "", F.lit("00:00:00")).otherwise(
        F.concat(hhmm, F.when(secs == "", F.lit(":00")).otherwise(secs)))
    wall = F.concat_ws(" ", day, clock).try_cast("timestamp_ntz")
    sign = F.when(offset.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        offset.rlike("^[+-]"),
        sign * (offset.substr(2, 2).cast("int") * 60 + offset.substr(5, 2).cast("int")),
    ).otherwise(F.lit(0))
    utc = F.timestamp_add("MINUTE", -offset_minutes, wall)
    return F.when(text.rlike(ISO_INSTANT), utc)


def utc_to_local_date(utc_wall: Column, zone: str) -> Column:
    """Calendar date in ``zone`` of a UTC wall-clock TIMESTAMP_NTZ value."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall))
