"""Time helpers for Bangkok wall-clock (``timestamp_ntz``) data."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bangkok is UTC+7 all year (no daylight saving), so the shift to UTC is a fixed 7 hours.
BANGKOK_UTC_OFFSET_HOURS = 7
BANGKOK_ZONE = "+07:00"


def ntz(value: datetime | str) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on the session time zone."""
    text = value.strftime("%Y-%m-%d %H:%M:%S") if isinstance(value, datetime) else value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: date | str) -> Column:
    text = value.isoformat() if isinstance(value, date) else value
    return F.lit(text).cast("date")


def hours(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} HOURS")


def trunc_hour(c: Column | str) -> Column:
    """Floor a wall-clock time to the hour, staying ``timestamp_ntz``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_trunc("hour", col).cast("timestamp_ntz")


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock time, with no time-zone conversion."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", ntz("1970-01-01 00:00:00"), col.cast("timestamp_ntz"))


def floor_hour(value: datetime) -> datetime:
    return value.replace(minute=0, second=0, microsecond=0)


def to_bangkok_wall_clock_sql(x: str) -> str:
    """SQL form of :func:`to_bangkok_wall_clock` over a SQL expression ``x``."""
    return f"convert_timezone(current_timezone(), '{BANGKOK_ZONE}', CAST({x} AS TIMESTAMP_NTZ))"


def to_bangkok_wall_clock(instant: Column) -> Column:
    """A zoned instant as Bangkok wall-clock ``timestamp_ntz``, whatever the session zone."""
    return F.convert_timezone(F.current_timezone(), F.lit(BANGKOK_ZONE), instant.cast("timestamp_ntz"))


def bangkok_to_utc(c: Column) -> Column:
    """Bangkok wall-clock time as UTC wall-clock time (a fixed shift of 7 hours)."""
    return c - hours(BANGKOK_UTC_OFFSET_HOURS)
