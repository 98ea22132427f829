"""Features derived from each customer's order history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.delivery import is_delivered
from doorstep.operators.running import add_running_totals, assign_range_slices
from doorstep.schemas import DELIVERED_AT, PURCHASED_AT

HISTORY_FEATURES = ("customer_n_orders", "customer_avg_ticket")


def customer_history(paid_orders: DataFrame) -> DataFrame:
    """Return each customer's order count and mean non-null ``total_payment``.

    As an order feature this leaks future data, since it includes the order itself and later
    ones. :func:`customer_history_as_of` is the point-in-time alternative.
    """
    return (
        paid_orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("customer_n_orders"),
            F.avg("total_payment").alias("customer_avg_ticket"),
        )
    )


def customer_history_as_of(paid_orders: DataFrame) -> DataFrame:
    """For each order, return the count and mean payment of the customer's other orders delivered before its purchase.

    Purchase and delivery events form one timeline per customer, where each purchase takes the
    running totals of the preceding deliveries. This avoids a self-join on orders.
    """
    partition_cols = ["customer_id"]
    sort_cols = ["time", "is_delivery", "order_id"]
    payment = F.col("total_payment")
    amounts = {
        "orders": F.lit(1),
        "tickets": payment.isNotNull().cast("int"),
        "paid": payment,
    }
    timeline = add_running_totals(
        assign_range_slices(
            _build_order_events(paid_orders), partition_cols, sort_cols
        ),
        partition_cols,
        sort_cols,
        {
            name: F.when(F.col("is_delivery"), amount)
            for name, amount in amounts.items()
        },
    )
    prior_totals = {
        name: F.col(f"running_{name}")
        - F.zeroifnull(F.when(F.col("counts_itself"), amount))
        for name, amount in amounts.items()
    }
    return timeline.filter(~F.col("is_delivery")).select(
        "order_id",
        "customer_id",
        prior_totals["orders"].alias("prior_n_orders"),
        F.try_divide(prior_totals["paid"], prior_totals["tickets"]).alias(
            "prior_avg_ticket"
        ),
    )


def _build_order_events(paid_orders: DataFrame) -> DataFrame:
    """Emit a purchase event for every order and a delivery event for every delivered order with a customer.

    A purchase sorts before a delivery with the same timestamp, and first if its timestamp is null.
    ``counts_itself`` flags orders that are recorded as delivered before they were purchased.
    """
    purchase = F.struct(
        F.col(PURCHASED_AT).alias("time"), F.lit(False).alias("is_delivery")
    )
    delivery = F.struct(
        F.col(DELIVERED_AT).alias("time"), F.lit(True).alias("is_delivery")
    )
    has_delivery = is_delivered() & F.col("customer_id").isNotNull()
    return paid_orders.select(
        "order_id",
        "customer_id",
        "total_payment",
        (has_delivery & (F.col(DELIVERED_AT) < F.col(PURCHASED_AT))).alias(
            "counts_itself"
        ),
        F.inline(
            F.when(has_delivery, F.array(purchase, delivery)).otherwise(
                F.array(purchase)
            )
        ),
    )
