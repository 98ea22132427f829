"""Features and labels derived from order timestamps. Each expression reads the standard order columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.times import hours_between, whole_days_between
from doorstep.schemas import APPROVED_AT, DELIVERED_AT, ESTIMATED_DELIVERY, PURCHASED_AT


def is_delivered() -> Column:
    """Check whether the order has a delivery timestamp. The status column is too unreliable to use."""
    return F.col(DELIVERED_AT).isNotNull()


def delivery_delay_days() -> Column:
    """Return the whole days from estimated to actual delivery, negative for early deliveries."""
    return whole_days_between(F.col(ESTIMATED_DELIVERY), F.col(DELIVERED_AT))


def on_time_label() -> Column:
    """Return 1 if delivered under 24 hours past the estimate, 0 if later or without an estimate, null if undelivered."""
    return F.when(delivery_delay_days() <= 0, 1).when(is_delivered(), 0)


def purchase_hour() -> Column:
    """Return the hour of the purchase, 0 to 23."""
    return F.hour(PURCHASED_AT)


def purchase_dayofweek() -> Column:
    """Return the weekday of the purchase, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(PURCHASED_AT)


def time_to_estimated_days() -> Column:
    """Return the whole days from purchase to estimated delivery."""
    return whole_days_between(F.col(PURCHASED_AT), F.col(ESTIMATED_DELIVERY))


def time_to_approved_hours() -> Column:
    """Return the fractional hours from purchase to approval."""
    return hours_between(F.col(PURCHASED_AT), F.col(APPROVED_AT))
