"""Date and time arithmetic on timezone-naive timestamps.

Spark's `date_trunc` and `timestamp_diff` convert through the session time zone, which shifts
timestamps around DST transitions. These helpers avoid that conversion.
"""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_PERIOD_INTERVALS = {
    "day": "INTERVAL 1 DAY",
    "week": "INTERVAL 7 DAY",
    "month": "INTERVAL 1 MONTH",
}


def start_of_day(day: date | Column) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz`."""
    return F.lit(day.isoformat() if isinstance(day, date) else day).cast(
        "timestamp_ntz"
    )


def is_in_date_range(timestamp: Column, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is between `start_date` (inclusive) and `end_date` (exclusive)."""
    return (timestamp >= start_of_day(start_date)) & (
        timestamp < start_of_day(end_date)
    )


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to a Spark interval literal."""
    return F.expr(f"INTERVAL {duration.total_seconds():f} SECOND")


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to whole seconds, rounding down."""
    return F.floor(interval.cast("decimal(18,6)")).cast("bigint")


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate a timestamp to the start date of its 'day', 'week' (Monday) or 'month'."""
    if grain not in _PERIOD_INTERVALS:
        raise ValueError(
            f"grain must be one of {', '.join(_PERIOD_INTERVALS)}, not {grain!r}"
        )
    day = F.to_date(timestamp)
    return day if grain == "day" else F.trunc(day, grain)


def period_interval(grain: str) -> Column:
    """Return the interval between the start dates of consecutive periods."""
    return F.expr(_PERIOD_INTERVALS[grain])


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM'."""
    return F.substring(F.to_date(timestamp).cast("string"), 1, 7)


def age_in_years(birth_date: Column | str, as_of: Column | str) -> Column:
    """Return the age on `as_of`. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(value: Column | str) -> Column:
        return F.month(value) * 100 + F.dayofmonth(value)

    return (
        F.year(as_of)
        - F.year(birth_date)
        - (to_month_day(as_of) < to_month_day(birth_date)).cast("int")
    )
