"""Agent job dates and times are packed integers; durations are packed ``hhmmss``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: str | datetime) -> Column:
    """A zone-less timestamp literal (``as_of`` and friends)."""
    if isinstance(value, datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp_ntz")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def packed_datetime(date_int: Column | str, time_int: Column | str) -> Column:
    """``yyyymmdd`` and ``hhmmss`` integers to a timestamp; date 0 or an impossible date gives null."""
    d, t = _c(date_int), F.coalesce(_c(time_int), F.lit(0))
    return F.when(
        d != 0,
        F.try_make_timestamp_ntz(
            (d / 10000).cast("int"),
            ((d / 100).cast("int") % 100),
            d % 100,
            (t / 10000).cast("int"),
            ((t / 100).cast("int") % 100),
            (t % 100).cast("decimal(8,6)"),
        ),
    )


def hhmmss_seconds(packed: Column | str) -> Column:
    """Seconds in a packed ``hhmmss`` duration; the hours part may exceed 23."""
    p = _c(packed).cast("long")
    return (p / 10000).cast("long") * 3600 + ((p / 100).cast("long") % 100) * 60 + p % 100


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Elapsed seconds (fractional) from ``start`` to ``end``."""
    return (F.unix_micros(_c(end).cast("timestamp")) - F.unix_micros(_c(start).cast("timestamp"))) / 1e6


def boundary_diff(unit: str, start: Column | str, end: Column | str) -> Column:
    """Number of ``day``, ``hour`` or ``minute`` boundaries crossed from ``start`` to ``end``.

    23:59:59 to 00:00:00 next day is 1 day and 1 hour, as the server's date difference counts.
    """
    s, e = _c(start), _c(end)
    days = F.datediff(e.cast("date"), s.cast("date"))
    if unit == "day":
        return days
    hours = days * 24 + F.hour(e) - F.hour(s)
    if unit == "hour":
        return hours
    if unit == "minute":
        return hours * 60 + F.minute(e) - F.minute(s)
    raise ValueError("unit must be day, hour or minute")


def round_to_minute(ts: Column | str) -> Column:
    """Nearest whole minute (half a minute rounds up)."""
    c = _c(ts)
    return F.date_trunc("minute", (c + F.make_dt_interval(secs=F.lit(30))).cast("timestamp")).cast("timestamp_ntz")
