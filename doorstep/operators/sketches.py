"""Approximate aggregates using fixed-size, mergeable sketches, for when an exact result is not worth the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doorstep.operators.joins import join_dimension
from doorstep.operators.orders import delivered_orders
from doorstep.operators.preprocessing import (
    feature_name,
    feature_positions,
    numeric_values,
)

PERCENTILES = (1, 25, 50, 75, 99)
QUANTILE_ACCURACY = 10_000
# 2**12 HyperLogLog registers give a standard error of 1.6%; low cardinalities are almost exact.
DISTINCT_SKETCH_BITS = 12
FREQUENT_MIN_SUPPORT = 0.0015

_NUM_FREQUENCY_SKETCHES = 32


def approx_feature_quantiles(
    df: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Estimate the percentiles of each numeric feature, with a relative rank error of at most ``1 / accuracy``."""
    values = numeric_values(df).unionByName(
        feature_positions(df.sparkSession), allowMissingColumns=True
    )
    sketches = values.groupBy("position").agg(
        F.count("value").alias("n"),
        F.percentile_approx(
            "value", [pct / 100 for pct in percentiles], accuracy
        ).alias("quantiles"),
    )
    exploded = sketches.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "pct")
    )
    return exploded.select(
        feature_name(), "pct", "n", F.col("quantiles")[F.col("index")].alias("value")
    )


def approx_seller_reach(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each seller's exact delivered item count and approximate distinct customer, zip and product counts."""
    orders_with_customers = join_dimension(
        delivered_orders(orders), customers, "customer_id"
    )
    delivered_items = join_dimension(
        items.filter(F.col("seller_id").isNotNull()),
        orders_with_customers,
        "order_id",
        "inner",
    )
    return delivered_items.groupBy("seller_id").agg(
        F.count("*").alias("n_items"),
        _approx_distinct("customer_id").alias("est_customers"),
        _approx_distinct("customer_zip_code_prefix").alias("est_zips"),
        _approx_distinct("product_id").alias("est_products"),
    )


def approx_frequent_zips(
    geolocation: DataFrame, min_support: float = FREQUENT_MIN_SUPPORT
) -> DataFrame:
    """Find zip prefixes with an estimated relative frequency of at least ``min_support``, in a single pass.

    The sketches are sized to keep the estimation error below a quarter of ``min_support``. Prefixes
    are hash-partitioned across several sketches so that no single task has to merge them all.
    """
    prefix = F.col("geolocation_zip_code_prefix")
    top_k = int(2 / min_support)
    max_items_tracked = int(12 / min_support)
    sketches = (
        geolocation.filter(prefix.isNotNull())
        .groupBy(F.pmod(F.xxhash64(prefix), F.lit(_NUM_FREQUENCY_SKETCHES)))
        .agg(
            F.call_function(
                "approx_top_k", prefix, F.lit(top_k), F.lit(max_items_tracked)
            ).alias("frequent"),
            F.count("*").alias("n"),
        )
        .withColumn("n_total", F.sum("n").over(Window.partitionBy()))
    )
    estimates = sketches.select(
        F.inline("frequent").alias("zip_code_prefix", "est_points"), "n_total"
    )
    return estimates.filter(F.col("est_points") >= min_support * F.col("n_total"))


def _approx_distinct(col_name: str) -> Column:
    """Return an aggregate expression that estimates the column's number of distinct non-null values.

    Unlike ``approx_count_distinct``, this HyperLogLog sketch stays compact for the many small groups.
    Values are hashed first because the sketch ignores empty strings.
    """
    hashed = F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name))
    return F.hll_sketch_estimate(F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS))
