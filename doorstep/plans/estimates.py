"""Cheap approximations with known error bounds, for metrics that are expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.models.frames import build_split_frame
from doorstep.operators import roc, sketches
from doorstep.operators.sampling import get_train_orders
from doorstep.plans.evaluation import read_scored_orders
from doorstep.sources.parquet import read_feature_tables, read_table, read_tables


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each numeric feature in the training set, with at most 0.01% rank error."""
    return sketches.approx_feature_quantiles(
        get_train_orders(build_split_frame(read_feature_tables(spark, data_dir)))
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each logged model's monthly and overall ROC AUC to within 0.003."""
    return roc.approx_monthly_roc_auc(read_scored_orders(spark, data_dir))


def approx_seller_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers, zip prefixes and products per seller."""
    orders, items, customers = read_tables(
        spark, data_dir, "shop_orders", "order_items", "shop_customers"
    ).values()
    return sketches.approx_seller_reach(orders, items, customers)


def approx_frequent_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent zip prefixes, including all above 0.2% of the geolocation points and none below 0.1%."""
    return sketches.approx_frequent_zips(read_table(spark, data_dir, "geolocation"))
