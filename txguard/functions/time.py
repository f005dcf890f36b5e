"""Time expressions, computed from epoch seconds so they never depend on the
session time zone: every calendar part is the UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value, divisor: int) -> Column:
    """Integer division rounding toward minus infinity, exact for longs."""
    v = _col(value)
    return ((v - F.pmod(v, F.lit(divisor))) / F.lit(divisor)).cast("long")


def epoch_second(ts) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down (negative before)."""
    return F.unix_seconds(_col(ts))


def cut_to_second(ts) -> Column:
    """The timestamp with its fraction of a second removed, never rounded up."""
    return F.timestamp_seconds(epoch_second(ts))


def epoch_hour(seconds) -> Column:
    """floor(epoch seconds / 3600)."""
    return floor_div(seconds, SECONDS_PER_HOUR)


def utc_date(seconds) -> Column:
    """The UTC calendar date of an epoch second."""
    return F.date_from_unix_date(floor_div(seconds, SECONDS_PER_DAY).cast("int"))


def hour_of_day(seconds) -> Column:
    return (F.pmod(_col(seconds), F.lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def weekend_flag(seconds) -> Column:
    """1 on a UTC Saturday or Sunday, else 0."""
    return F.dayofweek(utc_date(seconds)).isin(1, 7).cast("int")


def night_flag(seconds, last_hour: int = 6) -> Column:
    """1 from 00:00:00 up to last_hour:59:59 UTC, else 0."""
    return (hour_of_day(seconds) <= last_hour).cast("int")


def calendar_columns(seconds) -> dict[str, Column]:
    """year, month and day of month of an epoch second, in UTC."""
    d = utc_date(seconds)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
    }


def parse_utc(text: str) -> Column:
    """A literal timestamp from 'yyyy-MM-dd[ HH:mm:ss]' text read as UTC."""
    if len(text) == 10:
        text = text + " 00:00:00"
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd HH:mm:ssX")
