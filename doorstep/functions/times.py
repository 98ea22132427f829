"""Arithmetic on ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``.

    Uses subtraction because ``timestamp_diff`` converts through the session time zone, which shifts
    timestamps that fall in a daylight-saving gap.
    """
    return F.call_function("div", end - start, F.expr("INTERVAL 1 MICROSECOND"))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``, negative if ``end`` is earlier."""
    return micros_between(start, end) / MICROS_PER_HOUR


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the 24-hour days from ``start`` to ``end``, floored: 23 hours gives 0 and minus one second gives -1."""
    return F.floor(micros_between(start, end) / MICROS_PER_DAY).cast("int")


def month_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the first day of its month."""
    return F.trunc(timestamp.cast("date"), "month")
