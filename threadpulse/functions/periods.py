"""Event-time periods, computed from epoch seconds.

All periods are UTC and half-open, and are named by their start.  The
arithmetic works on the ``create_date`` seconds directly, so results do not
depend on the session time zone, and every expression stays inside
whole-stage code generation.

=================  ==========================================================
period name        start of the period holding a time ``s``
=================  ==========================================================
``hour``           the UTC hour
``day``            the UTC day
``thursday_week``  7-day periods aligned to 1970-01-01 (a Thursday)
``monday_week``    7-day periods starting Monday 00:00 (1970-01-05 aligned);
                   ``<weekday>_week`` works for every weekday
``month``          the UTC calendar month
``days30``         30-day periods aligned to 1970-01-28 (epoch minus 3 days)
=================  ==========================================================
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400
WEEK = 7 * DAY

# Weeks may start on any weekday; 1970-01-01 was a Thursday, so a week
# starting on the n-th day after Thursday is offset by n days from the epoch.
WEEKDAYS = ("thursday", "friday", "saturday", "sunday", "monday", "tuesday", "wednesday")

# Length and offset from the epoch of the fixed-length periods, in seconds.
FIXED_PERIODS = {
    "hour": (HOUR, 0),
    "day": (DAY, 0),
    **{f"{name}_week": (WEEK, n * DAY) for n, name in enumerate(WEEKDAYS)},
    "days30": (30 * DAY, 27 * DAY),
}

PERIODS = (*FIXED_PERIODS, "month")

# Streaming window arguments (duration, start offset) for the fixed periods;
# ``window`` aligns windows to the epoch plus the offset.
WINDOW_ARGS = {
    "hour": ("1 hour", None),
    "day": ("1 day", None),
    **{f"{name}_week": ("7 days", f"{n} days" if n else None)
       for n, name in enumerate(WEEKDAYS)},
    "days30": ("30 days", "27 days"),
}


# Timestamps count microseconds in 64 bits.
LARGEST_SECONDS = 2 ** 63 // 10 ** 6 - 1


def _fixed_start(seconds: Column, length: int, offset: int) -> Column:
    return seconds - F.pmod(seconds - F.lit(offset), F.lit(length))


def month_start_seconds(seconds: Column) -> Column:
    """Epoch seconds of the first instant of the UTC calendar month."""
    day_number = F.floor(seconds / F.lit(DAY)).cast("int")
    first = F.trunc(F.date_from_unix_date(day_number), "month")
    return F.unix_date(first).cast("bigint") * F.lit(DAY)


def month_end_seconds(seconds: Column) -> Column:
    """Epoch seconds of the first instant of the following calendar month."""
    day_number = F.floor(seconds / F.lit(DAY)).cast("int")
    first = F.add_months(F.trunc(F.date_from_unix_date(day_number), "month"), 1)
    return F.unix_date(first).cast("bigint") * F.lit(DAY)


def period_start_seconds(seconds: Column, period: str) -> Column:
    """Epoch seconds of the start of the ``period`` holding ``seconds``."""
    if period == "month":
        return month_start_seconds(seconds)
    try:
        length, offset = FIXED_PERIODS[period]
    except KeyError:
        raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")
    return _fixed_start(seconds, length, offset)


def period_end_seconds(seconds: Column, period: str) -> Column:
    """Epoch seconds of the end (exclusive) of the ``period`` holding ``seconds``."""
    if period == "month":
        return month_end_seconds(seconds)
    length, _ = FIXED_PERIODS[period]
    return period_start_seconds(seconds, period) + F.lit(length)


def instant(seconds: Column) -> Column:
    """Epoch seconds as a timestamp; null where a timestamp cannot hold them."""
    return F.when(F.abs(seconds) <= LARGEST_SECONDS, F.timestamp_seconds(seconds))


def period_start(seconds: Column, period: str) -> Column:
    """Start of the ``period`` holding ``seconds``, as a timestamp."""
    return instant(period_start_seconds(seconds, period))


def slot_of_day(seconds: Column, slot_hours: int = 2) -> Column:
    """UTC hour of ``seconds`` rounded down to a multiple of ``slot_hours``."""
    hour = F.floor(F.pmod(seconds, F.lit(DAY)) / F.lit(HOUR))
    return (hour - F.pmod(hour, F.lit(slot_hours))).cast("int")
