"""Instant parsing. Every instant is UTC; the session clock is pinned to UTC by each job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_RE = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\\z"
_TIME_RE = "^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\\z"


def log_instant(date: Column, time: Column) -> Column:
    """Access-log ``date`` + ``time`` (year-month-day hour:minute:second, unpadded parts allowed).

    Impossible dates, hours over 23, minutes or seconds over 59 and anything not in that shape give
    null, so the caller can drop (or quarantine) the line.
    """
    shaped = date.rlike(_DATE_RE) & time.rlike(_TIME_RE)
    parsed = F.try_to_timestamp(F.concat_ws(" ", date, time), F.lit("yyyy-M-d H:m:s"))
    return F.when(shaped, parsed)


def iso_instant(text: Column) -> Column:
    """ISO-8601 text ('T' or space, 'Z' or +hh:mm / -hh:mm) to its UTC instant; null if unreadable."""
    return text.try_cast("timestamp")


def minute_floor(ts: Column) -> Column:
    return F.date_trunc("minute", ts)


def hour_floor(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def minute_ceil(ts: Column) -> Column:
    """The first whole minute at or after ``ts``."""
    floor = F.date_trunc("minute", ts)
    return F.when(floor == ts, floor).otherwise(floor + F.expr("INTERVAL 1 MINUTE"))


def minutes_between(start: Column, end: Column) -> Column:
    """Every whole minute from ``start`` to ``end`` (both minute-aligned); empty when start > end."""
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MINUTE"))).otherwise(
        F.array().cast("array<timestamp>")
    )


def hours_between(start: Column, end: Column) -> Column:
    """Every hour that ``start`` to ``end`` touches; ``start`` must not be later."""
    return F.sequence(hour_floor(start), hour_floor(end), F.expr("INTERVAL 1 HOUR"))
