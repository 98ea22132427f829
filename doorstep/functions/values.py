"""Null handling, ratios and other small conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_as_null(name: str) -> Column:
    """Replace NaN with null in the named column, since NaN would be counted and would propagate through sums."""
    return F.nanvl(F.col(name), F.lit(None).cast("double"))


def total(value: Column | str) -> Column:
    """Sum a group's values, returning 0 instead of null if it has none."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 where it is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null ``value`` to the range from ``low`` to ``high``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def volume_cm3(length: Column, height: Column, width: Column) -> Column:
    """Return the volume of a box, or null if any dimension is null."""
    return length * height * width


def zip_category(zip_prefix: Column) -> Column:
    """Cast a numeric zip prefix to a categorical string, without leading zeros."""
    return zip_prefix.cast("string")


def format_two_decimals(fraction: Column) -> Column:
    """Format a fraction between 0 and 1 with two decimals, matching C and Python.

    Rounds the double's exact value half to even. Spark's own formatting instead rounds the
    shortest decimal representation half up.
    """
    hundredths = F.floor(fraction * 100)
    # 200 * fraction minus the midpoint, summed by powers of two so that no step loses precision.
    midpoint_diff = fraction * 128 - (2 * hundredths + 1) + fraction * 64 + fraction * 8
    rounds_up = (midpoint_diff > 0) | ((midpoint_diff == 0) & (hundredths % 2 == 1))
    return (
        ((hundredths + rounds_up.cast("int")) / 100)
        .cast("decimal(3, 2)")
        .cast("string")
    )
