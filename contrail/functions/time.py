"""Time expressions for scheduled HHMM times, report instants and cutoffs.

Timestamps stay ``timestamp_ntz`` throughout: the name of the column says which
clock it is on (UTC report instant, local wall clock), and the session time
zone never shifts a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def block_hour(block: Column | str) -> Column:
    """Hour of a time block such as ``0600-0659``: its first two characters as an int."""
    return F.substring(_c(block), 1, 2).try_cast("int")


def hhmm_hour(hhmm: Column | str, mode: str = "round") -> Column:
    """Hour of an HHMM time.

    ``round`` gives HHMM/100 rounded half up, so 10:50 is hour 11 and 23:55 is
    hour 24 (the range is 0-24); ``floor`` gives the clock hour.  Integer
    arithmetic keeps it exact.
    """
    c = _c(hhmm)
    if mode == "round":
        return F.floor((c + F.lit(50)) / F.lit(100)).cast("int")
    if mode == "floor":
        return F.floor(c / F.lit(100)).cast("int")
    raise ValueError(f"unknown mode {mode!r}")


def hhmm_timestamp(date: Column | str, hhmm: Column | str) -> Column:
    """Wall-clock timestamp of a date plus an HHMM time.

    There is no day rollover: ``2400`` (and any other impossible time) gives NULL.
    """
    d, t = _c(date), _c(hhmm)
    return F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.floor(t / F.lit(100)).cast("int"), (t % F.lit(100)).cast("int"), F.lit(0),
    )


def minutes_to_hours(minutes: Column | str) -> Column:
    """Minutes as whole hours, rounded half up."""
    return F.round(_c(minutes) / F.lit(60.0)).cast("int")


def utc_to_local(ts: Column | str, zone: Column | str) -> Column:
    """A UTC instant as wall-clock time in a per-row IANA zone (NULL zone gives NULL)."""
    return F.convert_timezone(F.lit("UTC"), _c(zone), _c(ts))


def time_parts(ts: Column | str) -> tuple[Column, Column, Column]:
    """Date, hour and minute of a timestamp."""
    c = _c(ts)
    return F.to_date(c), F.hour(c), F.minute(c)


def prediction_cutoff(ts: Column | str, hours: int = 2) -> Column:
    """The moment a prediction is made: ``hours`` before the scheduled time."""
    return _c(ts) - F.make_dt_interval(hours=F.lit(hours))


def minute_timestamp(date: Column | str, hour: Column | str, minute: Column | str) -> Column:
    """Timestamp from date, hour and minute parts; seconds are dropped.

    Built from parts rather than with ``date_trunc``, which on ``timestamp_ntz``
    passes through the session time zone.
    """
    d = _c(date)
    return F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d), _c(hour), _c(minute), F.lit(0))


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a wall-clock value, read as if UTC."""
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), _c(ts))
