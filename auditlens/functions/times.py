"""Time-zone conversion and parsing of the server's log timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlens.config import LOG_ZONE_OFFSETS

# 'YYYY-MM-DD HH:MM:SS[.fraction] ZONE' as the server writes it.
LOG_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,6})? ([A-Z]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def ntz_literal(value: dt.datetime | str) -> Column:
    """A wall-clock timestamp literal without zone.

    Built from text, so neither the Python process's zone nor the session's zone shifts it.
    """
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")


def to_local(ts: Column | str, tz: str) -> Column:
    """UTC wall time (timestamp without zone) to the local wall time of an IANA zone.

    The offset is the one in force at each instant, so rows on both sides of a daylight-saving
    change are both right.
    """
    if tz in ("UTC", "Etc/UTC"):
        return _c(ts)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _c(ts))


def local_date(ts: Column | str, tz: str) -> Column:
    """Local calendar date of a UTC instant in the given zone."""
    return F.to_date(to_local(ts, tz))


def log_zone_offset(zone: Column) -> Column:
    """Offset in hours of a log zone abbreviation; null for an abbreviation not in the map."""
    expr = None
    for abbrev, hours in LOG_ZONE_OFFSETS.items():
        expr = (F.when(zone == abbrev, F.lit(hours)) if expr is None
                else expr.when(zone == abbrev, F.lit(hours)))
    return expr


def parse_log_time(text: Column | str) -> Column:
    """Parse a server log time such as '2024-03-11 09:15:02.250 EDT' into UTC, to the millisecond.

    Returns null when the text is not a valid date and time, or when its zone abbreviation is
    not one the log uses (EST, EDT, UTC).
    """
    t = _c(text)
    base = F.regexp_extract(t, LOG_TIME_PATTERN, 1)
    frac = F.regexp_extract(t, LOG_TIME_PATTERN, 2)
    zone = F.regexp_extract(t, LOG_TIME_PATTERN, 3)
    millis = F.rpad(F.substr(F.concat(F.substr(frac, F.lit(2)), F.lit("000")), F.lit(1), F.lit(3)), 3, "0")
    local = F.concat(base, F.lit("."), millis).try_cast("timestamp_ntz")
    offset = log_zone_offset(zone)
    valid = (base != "") & offset.isNotNull() & local.isNotNull()
    return F.when(valid, F.timestamp_add("HOUR", -offset, local))
