"""Date and time helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.text import strip

# Date-time text with an optional fraction, 'T' or space separator and an
# optional zone suffix ('Z', '+03:00', '-0500').
_LOCAL_PART = r"^(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(?: ?(?:Z|UTC|[+-]\d{2}(?::?\d{2})?))?$"


def strip_timezone(col: Column | str) -> Column:
    """Local wall-clock time of a date-time text; any offset or ``Z`` dropped.

    ``2026-08-01 23:30:00-05:00`` gives ``2026-08-01 23:30:00`` (no shift).
    Blank or unreadable text gives null.  Result type: timestamp_ntz.
    """
    s = strip(_c(col))
    day = F.regexp_extract(s, _LOCAL_PART, 1)
    clock = F.regexp_extract(s, _LOCAL_PART, 2)
    local = F.when(clock == "", day).otherwise(F.concat_ws(" ", day, clock))
    return F.when(day != "", local.try_cast("timestamp_ntz"))


def parse_day(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text (surrounding spaces allowed) as a date, else null."""
    s = strip(_c(col))
    return F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))


def truncate_to_seconds(col: Column | str) -> Column:
    """Drop the fraction of a second of a timestamp_ntz value (wall clock only,
    whatever the session time zone)."""
    c = _c(col)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                                F.floor(F.second(c)).cast("decimal(8,6)"))


def floor_hours(col: Column | str, hours: int) -> Column:
    """Start of the fixed ``hours``-long window (from midnight) holding a
    timestamp_ntz value, e.g. even hours for 2."""
    c = _c(col)
    start_hour = F.floor(F.hour(c) / hours) * hours
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), start_hour.cast("int"), F.lit(0),
                                F.lit(0).cast("decimal(8,6)"))


def wall_clock(moment: dt.datetime) -> Column:
    """A timestamp_ntz literal with exactly this wall-clock time."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(day: dt.date | str) -> Column:
    """Midnight of a date as a timestamp_ntz literal."""
    return F.lit(_as_date(day)).cast("timestamp_ntz")


def days_before(day: dt.date | str, n: int) -> dt.date:
    return _as_date(day) - dt.timedelta(days=n)


def _as_date(day: dt.date | str) -> dt.date:
    if isinstance(day, str):
        return dt.date.fromisoformat(day)
    if isinstance(day, dt.datetime):
        return day.date()
    return day


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
