"""Order-level payment aggregations. Payment rows are not deduplicated."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doorstep.functions.values import nan_as_null, total

PAYMENT_FEATURES = ("total_payment", "n_payments", "payment_mean", "payment_type")


def payment_profile(payments: DataFrame) -> DataFrame:
    """Compute the sum, count and mean of non-missing amounts and the most frequent payment type per order.

    Ties go to the first type in code point order. This is a single aggregation with map-side partial
    aggregation and one counter per payment type, so it also supports streaming DataFrames.
    """
    amount = nan_as_null("payment_value")
    return payments.groupBy("order_id").agg(
        total(amount).alias("total_payment"),
        F.count(amount).alias("n_payments"),
        F.avg(amount).alias("payment_mean"),
        F.mode("payment_type", deterministic=True).alias("payment_type"),
    )


def payment_type_counts(payments: DataFrame) -> DataFrame:
    """Count payments per order and payment type, and rank each order's types by frequency."""
    payments_with_type = payments.filter(F.col("payment_type").isNotNull())
    counts = payments_with_type.groupBy("order_id", "payment_type").agg(
        F.count("*").alias("cnt")
    )
    rank_window = Window.partitionBy("order_id").orderBy(F.desc("cnt"), "payment_type")
    return counts.withColumn("type_rank", F.row_number().over(rank_window))


def orders_with_payment(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add each order's ``total_payment``: null if it has no payments, 0 if all amounts are missing."""
    return orders.join(
        payment_profile(payments).select("order_id", "total_payment"),
        "order_id",
        "left",
    )
