"""Order filters, delivery labels and time features."""

from pyspark.sql import DataFrame

from doorstep.functions import delivery
from doorstep.schemas import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
    LABEL,
    PURCHASED_AT,
)

LABEL_COLUMNS = (
    "order_id",
    "customer_id",
    PURCHASED_AT,
    APPROVED_AT,
    ESTIMATED_DELIVERY,
    DELIVERED_AT,
    "delivery_delay_days",
    LABEL,
)
TIME_FEATURES = (
    "purchase_hour",
    "purchase_dayofweek",
    "time_to_estimated_days",
    "time_to_approved_hours",
)


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Return the orders that have been delivered to the customer."""
    return orders.filter(delivery.is_delivered())


def open_orders(orders: DataFrame) -> DataFrame:
    """Return undelivered orders, regardless of order status."""
    return orders.filter(~delivery.is_delivered())


def with_label(orders: DataFrame) -> DataFrame:
    """Add ``delivery_delay_days`` and ``on_time``; both are null for an undelivered order."""
    return orders.withColumns(
        {
            "delivery_delay_days": delivery.delivery_delay_days(),
            LABEL: delivery.on_time_label(),
        }
    )


def delivery_labels(orders: DataFrame) -> DataFrame:
    """Return the keys, timestamps, delay and label of each delivered order."""
    return with_label(delivered_orders(orders)).select(*LABEL_COLUMNS)


def with_time_features(orders: DataFrame) -> DataFrame:
    """Add the purchase hour and day of week, the promised lead time and the time to approval."""
    return orders.withColumns(
        {
            "purchase_hour": delivery.purchase_hour(),
            "purchase_dayofweek": delivery.purchase_dayofweek(),
            "time_to_estimated_days": delivery.time_to_estimated_days(),
            "time_to_approved_hours": delivery.time_to_approved_hours(),
        }
    )
