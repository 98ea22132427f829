"""On-time delivery reports."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import punctuality
from doorstep.plans.features import (
    DELIVERY_LABELS_SQL,
    ITEM_DISTANCES_SQL,
    ITEMS_WITH_PRODUCTS_SQL,
    ORDER_FEATURES_SQL,
    PAYMENT_PROFILE_SQL,
    read_locations,
)
from doorstep.sources.parquet import read_table, read_tables


def on_time_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the on-time rate of delivered orders by each order's most frequent payment type."""
    orders, payments = read_tables(
        spark, data_dir, "shop_orders", "order_payments"
    ).values()
    return punctuality.on_time_by_payment_type(orders, payments)


ON_TIME_BY_PAYMENT_TYPE_SQL = f"""
SELECT payment_type, count(*) AS n_orders, sum(on_time)::BIGINT AS n_on_time, avg(on_time) AS on_time_rate,
       avg(delivery_delay_days) AS avg_delay_days
FROM ({DELIVERY_LABELS_SQL}) LEFT JOIN ({PAYMENT_PROFILE_SQL}) USING (order_id)
GROUP BY payment_type
"""


def on_time_by_distance_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the on-time rate and promised lead time by 250 km shipping distance band."""
    orders, items = read_tables(spark, data_dir, "shop_orders", "order_items").values()
    return punctuality.on_time_by_distance_band(
        orders, items, read_locations(spark, data_dir)
    )


ON_TIME_BY_DISTANCE_BAND_SQL = f"""
SELECT (floor(avg_seller_customer_km / 250) * 250)::INT AS band_km, count(*) AS n_orders,
       sum(1 - on_time)::BIGINT AS n_late, avg(on_time) AS on_time_rate,
       avg(time_to_estimated_days) AS avg_promised_days, avg(delivery_delay_days) AS avg_delay_days
FROM ({ORDER_FEATURES_SQL})
GROUP BY band_km
"""


def on_time_by_state_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the on-time rate by customer state and purchase month, with subtotals and a grand total."""
    orders, customers = read_tables(
        spark, data_dir, "shop_orders", "shop_customers"
    ).values()
    return punctuality.on_time_by_state_month(orders, customers)


ON_TIME_BY_STATE_MONTH_SQL = f"""
SELECT ['state_month', 'state', 'month', 'all'][1 + grouping(customer_state, purchase_month)] AS level,
       customer_state, purchase_month, count(*) AS n_orders, sum(1 - on_time)::BIGINT AS n_late,
       avg(on_time) AS on_time_rate
FROM (
    SELECT customer_state, date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, on_time
    FROM ({DELIVERY_LABELS_SQL}) LEFT JOIN shop_customers USING (customer_id)
)
GROUP BY CUBE (customer_state, purchase_month)
HAVING count(*) > 0
"""


def state_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order volume, distance and late rate for each route from seller state to customer state."""
    orders, items = read_tables(spark, data_dir, "shop_orders", "order_items").values()
    return punctuality.state_route_report(
        orders, items, read_locations(spark, data_dir)
    )


STATE_ROUTE_REPORT_SQL = f"""
SELECT seller_state, customer_state, count(*) AS n_items, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT order_id) FILTER (on_time = 0) AS n_late, n_late / n_orders AS late_rate, avg(dist_km) AS avg_km
FROM ({ITEM_DISTANCES_SQL})
JOIN (SELECT order_id, on_time FROM ({DELIVERY_LABELS_SQL})) USING (order_id)
LEFT JOIN sellers USING (seller_id)
LEFT JOIN shop_customers USING (customer_id)
GROUP BY seller_state, customer_state
"""


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each seller's delivery metrics and rank by late order count within their state."""
    orders, items, sellers = read_tables(
        spark, data_dir, "shop_orders", "order_items", "sellers"
    ).values()
    return punctuality.seller_scorecard(orders, items, sellers)


SELLER_SCORECARD_SQL = f"""
SELECT *, rank() OVER (PARTITION BY seller_state ORDER BY n_late DESC) AS state_rank
FROM (
    SELECT seller_id, seller_state, count(on_time) AS n_orders, count(*) FILTER (on_time = 0) AS n_late,
           avg(1 - on_time) AS late_rate, median(delivery_delay_days::DOUBLE) AS median_delay_days
    FROM sellers
    LEFT JOIN (SELECT DISTINCT seller_id, order_id FROM order_items) USING (seller_id)
    LEFT JOIN ({DELIVERY_LABELS_SQL}) USING (order_id)
    GROUP BY seller_id, seller_state
)
"""


def category_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late rate, weight and volume by product category, using English names where available."""
    tables = read_tables(
        spark,
        data_dir,
        "shop_orders",
        "order_items",
        "products",
        "category_translation",
    )
    orders, items, products, translations = tables.values()
    return punctuality.category_delivery_report(orders, items, products, translations)


CATEGORY_DELIVERY_REPORT_SQL = f"""
SELECT coalesce(product_category_name_english, product_category_name) AS category, count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT order_id) FILTER (on_time = 0) AS n_late,
       n_late / n_orders AS late_rate, avg(product_weight_g) AS avg_weight_g, avg(volume_cm3) AS avg_volume_cm3
FROM ({ITEMS_WITH_PRODUCTS_SQL})
JOIN ({DELIVERY_LABELS_SQL}) USING (order_id)
LEFT JOIN category_translation USING (product_category_name)
GROUP BY category
"""


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by delivery delay in days."""
    orders, reviews = read_tables(
        spark, data_dir, "shop_orders", "order_reviews"
    ).values()
    return punctuality.review_score_by_delay(orders, reviews)


REVIEW_SCORE_BY_DELAY_SQL = f"""
SELECT delivery_delay_days, count(*) AS n_orders, count(review_score) AS n_reviewed,
       count(*) FILTER (review_score = 1) AS n_one_star, avg(review_score) AS avg_score
FROM ({DELIVERY_LABELS_SQL})
LEFT JOIN (
    SELECT order_id, review_score
    FROM order_reviews
    WHERE review_score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_score) = 1
) USING (order_id)
GROUP BY delivery_delay_days
"""


def delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize approval, seller handling and transit durations for late and on-time orders."""
    return punctuality.delivery_stage_times(read_table(spark, data_dir, "shop_orders"))


DELIVERY_STAGE_TIMES_SQL = f"""
SELECT on_time, stage, count(hours) AS n, count(*) FILTER (hours < 0) AS n_negative, avg(hours) AS mean_hours,
       quantile_cont(hours, 0.5) AS median_hours, quantile_cont(hours, 0.9) AS p90_hours
FROM (
    SELECT on_time, unnest(['approval', 'handling', 'transit']) AS stage,
           (epoch_us(unnest([order_approved_at, order_delivered_carrier_date, order_delivered_customer_date]))
            - epoch_us(unnest([order_purchase_timestamp, order_approved_at, order_delivered_carrier_date]))
           ) / 3600e6 AS hours
    FROM shop_orders JOIN (SELECT order_id, on_time FROM ({DELIVERY_LABELS_SQL})) USING (order_id)
)
GROUP BY on_time, stage
"""


def lead_time_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead time in days needed for a 95% on-time rate in each customer state."""
    orders, customers = read_tables(
        spark, data_dir, "shop_orders", "shop_customers"
    ).values()
    return punctuality.lead_time_by_state(orders, customers)


LEAD_TIME_BY_STATE_SQL = f"""
SELECT customer_state, count(*) AS n_orders, avg(on_time) AS on_time_rate, avg(promised) AS avg_promised_days,
       avg(taken) AS avg_taken_days, (min(taken) FILTER (kept_share >= 0.95))::INT AS advised_days
FROM (
    SELECT customer_state, on_time,
           order_estimated_delivery_date::DATE - order_purchase_timestamp::DATE AS promised,
           order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS taken,
           cume_dist() OVER (PARTITION BY customer_state ORDER BY taken) AS kept_share
    FROM ({DELIVERY_LABELS_SQL}) LEFT JOIN shop_customers USING (customer_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
GROUP BY customer_state
"""
