"""Streaming jobs that process all available input files and then return their output table.

Checkpoints and tables are stored in ``out_dir``, which defaults to a new directory in the shared workspace.
Rerunning with the same directory processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from doorstep.plans.evaluation import SCORED_ORDERS_SQL
from doorstep.plans.features import (
    DELIVERY_LABELS_SQL,
    ITEM_ROLLUP_SQL,
    ORDER_DISTANCE_SQL,
    ZIP_CENTROIDS_SQL,
)
from doorstep.plans.loading import LATEST_UPDATES_SQL, MERGED_ORDERS_SQL
from doorstep.plans.training import fit_scoring_model
from doorstep.sources.parquet import (
    read_feature_tables,
    read_table,
    read_tables,
    stream_table,
)
from doorstep.streaming import features, monitor, orders, scoring
from doorstep.workspace import make_unique_path


def stream_order_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily on-time delivery counts from incoming order CSV files, skipping duplicate files."""
    files = stream_table(spark, data_dir, "export_files")
    return orders.maintain_daily_punctuality(
        files, _resolve_output_dir(spark, out_dir)
    ).when_done()


def stream_delivery_labels(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each order's label from the change feed, handling duplicates, late updates and corrections."""
    updates = stream_table(spark, data_dir, "order_updates")
    return orders.maintain_delivery_labels(
        updates, _resolve_output_dir(spark, out_dir)
    ).when_done()


CURRENT_LABELS_SQL = f"""
WITH shop_orders AS ({LATEST_UPDATES_SQL})
SELECT order_id, update_id AS last_update_id, n_updates, order_status, delivery_delay_days, on_time
FROM shop_orders
JOIN (SELECT order_id, count(DISTINCT update_id) AS n_updates FROM order_updates GROUP BY order_id) USING (order_id)
LEFT JOIN ({DELIVERY_LABELS_SQL}) USING (order_id)
"""


def stream_overdue_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track open orders that are overdue as of the latest event time in the change feed."""
    updates = stream_table(spark, data_dir, "order_updates")
    base_orders = read_table(spark, data_dir, "shop_orders")
    return orders.maintain_overdue_orders(
        updates, base_orders, _resolve_output_dir(spark, out_dir)
    ).when_done()


OVERDUE_ORDERS_SQL = f"""
SELECT order_id, customer_id, order_status, order_estimated_delivery_date,
       floor(((SELECT epoch_us(max(changed_at)) FROM order_updates) - epoch_us(order_estimated_delivery_date))
             / 86400e6)::INT AS overdue_days
FROM ({MERGED_ORDERS_SQL})
WHERE order_delivered_customer_date IS NULL AND order_status IS DISTINCT FROM 'canceled' AND overdue_days >= 1
"""


def stream_rolling_on_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the on-time rate over sliding seven-day windows of delivery time."""
    order_stream = stream_table(spark, data_dir, "shop_orders")
    return orders.maintain_rolling_on_time(
        order_stream, _resolve_output_dir(spark, out_dir)
    ).when_done()


ROLLING_ON_TIME_SQL = f"""
SELECT window_start, count(*) AS n_orders, sum(1 - on_time)::BIGINT AS n_late, avg(on_time) AS on_time_rate
FROM (
    SELECT order_delivered_customer_date::DATE - unnest(range(7))::INT AS window_start, on_time
    FROM ({DELIVERY_LABELS_SQL})
)
GROUP BY window_start
"""


def stream_payment_profile(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each order's payment features as payments arrive."""
    payments = stream_table(spark, data_dir, "order_payments")
    return features.maintain_payment_profile(
        payments, _resolve_output_dir(spark, out_dir)
    ).when_done()


def stream_zip_centroids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each zip prefix's centroid as geolocation points arrive."""
    points = stream_table(spark, data_dir, "geolocation")
    return features.maintain_zip_centroids(
        points, _resolve_output_dir(spark, out_dir)
    ).when_done()


ZIP_CENTROIDS_WITH_COUNTS_SQL = f"""
SELECT zip_code_prefix, n_points, avg_lat, avg_lng
FROM ({ZIP_CENTROIDS_SQL})
JOIN (SELECT geolocation_zip_code_prefix AS zip_code_prefix, count(*) AS n_points FROM geolocation GROUP BY ALL)
    USING (zip_code_prefix)
"""


def stream_basket_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update each order's basket and distance features as items arrive."""
    static_tables = read_tables(
        spark,
        data_dir,
        "products",
        "shop_orders",
        "sellers",
        "shop_customers",
        "geolocation",
    )
    items = stream_table(spark, data_dir, "order_items")
    return features.maintain_basket_features(
        items, static_tables, _resolve_output_dir(spark, out_dir)
    ).when_done()


BASKET_FEATURES_SQL = (
    f"SELECT * FROM ({ITEM_ROLLUP_SQL}) JOIN ({ORDER_DISTANCE_SQL}) USING (order_id)"
)


def stream_model_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain each model's monthly metrics from its logged scores and the labels that arrive weeks later."""
    scores = stream_table(spark, data_dir, "score_log")
    updates = stream_table(spark, data_dir, "order_updates")
    base_orders = read_table(spark, data_dir, "shop_orders")
    return monitor.maintain_model_quality(
        scores, updates, base_orders, _resolve_output_dir(spark, out_dir)
    ).when_done()


MONTHLY_QUALITY_SQL = f"""
WITH merged AS ({MERGED_ORDERS_SQL})
SELECT model, date_trunc('month', order_delivered_customer_date)::DATE AS delivery_month,
       count(*) FILTER (on_time = 1 AND prediction = 1) AS tp, count(*) FILTER (on_time = 0 AND prediction = 1) AS fp,
       count(*) FILTER (on_time = 1 AND prediction = 0) AS fn, count(*) FILTER (on_time = 0 AND prediction = 0) AS tn,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM (WITH shop_orders AS (SELECT * FROM merged) {SCORED_ORDERS_SQL}) JOIN merged USING (order_id)
GROUP BY model, delivery_month
"""


def stream_score_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each order's latest undelivered state in the change feed with the saved logistic model."""
    tables = read_feature_tables(spark, data_dir)
    updates = stream_table(spark, data_dir, "order_updates")
    out_path = _resolve_output_dir(spark, out_dir)
    return scoring.maintain_open_order_scores(
        updates, tables, lambda: fit_scoring_model(tables), out_path
    ).when_done()


def _resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or make_unique_path(spark, "stream")
