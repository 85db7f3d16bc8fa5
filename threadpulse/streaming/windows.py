"""Event-time windows for streams, including calendar months.

Fixed periods use ``window`` on the event time.  Spark has no calendar-month
window, so months run on a padded clock on which every month lasts 31 days:
``v = months_since_1970 * 31 days + (ts - month start)``.  The watermark is
set on ``v`` and a 31-day window on ``v`` is exactly one calendar month.  A
month closes when the greatest ``v`` seen, minus the delay, passes its end,
which is the moment the real watermark passes the real month end for any
delay shorter than 28 days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.functions.periods import DAY, WINDOW_ARGS, month_start_seconds

MONTH_SLOT = 31 * DAY
CLOCK_COL = "_event_clock"


def padded_month_clock(seconds: Column) -> Column:
    """The padded month clock of epoch ``seconds``, as a timestamp."""
    start = month_start_seconds(seconds)
    day_number = (start / F.lit(DAY)).cast("int")
    months = F.months_between(F.date_from_unix_date(day_number),
                              F.lit("1970-01-01").cast("date")).cast("bigint")
    return F.timestamp_seconds(months * F.lit(MONTH_SLOT) + (seconds - start))


def with_event_clock(comments: DataFrame, period: str, delay: str) -> DataFrame:
    """Adds the event-time column of ``period`` and its watermark."""
    if period == "month":
        # A time beyond the timestamp range has no month.
        clock = F.when(F.col("ts").isNotNull(), padded_month_clock(F.col("create_date")))
    else:
        clock = F.col("ts")
    return comments.withColumn(CLOCK_COL, clock).withWatermark(CLOCK_COL, delay)


def period_window(period: str) -> Column:
    """The stream window of ``period`` over the event clock."""
    if period == "month":
        return F.window(CLOCK_COL, f"{MONTH_SLOT} seconds")
    duration, start = WINDOW_ARGS[period]
    if start is None:
        return F.window(CLOCK_COL, duration)
    return F.window(CLOCK_COL, duration, duration, start)


def window_start(window: Column, period: str) -> Column:
    """The real period start of a stream window."""
    if period != "month":
        return window.start
    months = (F.unix_seconds(window.start) / F.lit(MONTH_SLOT)).cast("int")
    first = F.add_months(F.lit("1970-01-01").cast("date"), months)
    return F.timestamp_seconds(F.unix_date(first).cast("bigint") * F.lit(DAY))
