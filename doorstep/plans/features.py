"""Feature engineering steps from the source tables to the feature table, each exposed as a standalone job."""

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import customers, features, geography, items, orders, payments
from doorstep.schemas import FEATURES
from doorstep.sources.parquet import read_feature_tables, read_table, read_tables


def read_locations(spark: SparkSession, data_dir: str) -> geography.Locations:
    """Read and geocode the sellers and customers in ``data_dir``."""
    return geography.geocode_parties(
        read_tables(spark, data_dir, "sellers", "shop_customers", "geolocation")
    )


def delivery_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivered order's delay in days, and label it on time if it is less than a day late."""
    return orders.delivery_labels(read_table(spark, data_dir, "shop_orders"))


DELIVERY_LABELS_SQL = """
SELECT order_id, customer_id, order_purchase_timestamp, order_approved_at,
       order_estimated_delivery_date, order_delivered_customer_date,
       floor((epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)) / 86400e6)::INT
           AS delivery_delay_days,
       CASE WHEN delivery_delay_days <= 0 THEN 1 ELSE 0 END AS on_time
FROM shop_orders
WHERE order_delivered_customer_date IS NOT NULL
"""


def order_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivered order's purchase hour and weekday, estimated lead time and time to approval."""
    delivered = orders.delivered_orders(read_table(spark, data_dir, "shop_orders"))
    return orders.with_time_features(delivered).select(
        "order_id", *orders.TIME_FEATURES
    )


ORDER_TIME_FEATURES_SQL = """
SELECT order_id,
       hour(order_purchase_timestamp)::INT AS purchase_hour,
       (isodow(order_purchase_timestamp) - 1)::INT AS purchase_dayofweek,
       floor((epoch_us(order_estimated_delivery_date) - epoch_us(order_purchase_timestamp)) / 86400e6)::INT
           AS time_to_estimated_days,
       (epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp)) / 3600e6 AS time_to_approved_hours
FROM shop_orders
WHERE order_delivered_customer_date IS NOT NULL
"""


def payment_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by order and payment type, and rank the types by frequency within each order."""
    return payments.payment_type_counts(read_table(spark, data_dir, "order_payments"))


PAYMENT_TYPE_COUNTS_SQL = """
SELECT order_id, payment_type, count(*) AS cnt,
       (row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, payment_type))::INT AS type_rank
FROM order_payments
WHERE payment_type IS NOT NULL
GROUP BY order_id, payment_type
"""


def payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's payment total, count and mean, and its most frequent payment type."""
    return payments.payment_profile(read_table(spark, data_dir, "order_payments"))


PAYMENT_PROFILE_SQL = f"""
SELECT order_id, total_payment, n_payments, payment_mean, payment_type
FROM (
    SELECT order_id, coalesce(sum(amount), 0) AS total_payment, count(amount) AS n_payments, avg(amount) AS payment_mean
    FROM (SELECT order_id, if(isnan(payment_value), NULL, payment_value) AS amount FROM order_payments)
    GROUP BY order_id
)
LEFT JOIN (SELECT * FROM ({PAYMENT_TYPE_COUNTS_SQL}) WHERE type_rank = 1) USING (order_id)
"""


def items_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order item with its product's category, weight and volume."""
    tables = read_tables(spark, data_dir, "order_items", "products")
    return items.items_with_products(tables["order_items"], tables["products"])


ITEMS_WITH_PRODUCTS_SQL = """
SELECT order_id, order_item_id, product_id, seller_id, product_category_name,
       if(isnan(product_weight_g), NULL, product_weight_g) AS product_weight_g,
       if(isnan(volume), NULL, volume) AS volume_cm3
FROM order_items
LEFT JOIN (SELECT *, product_length_cm * product_height_cm * product_width_cm AS volume FROM products)
    USING (product_id)
"""


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each order's items into item, seller, product and category counts, plus weight and volume."""
    return items.item_rollup(items_with_products(spark, data_dir))


ITEM_ROLLUP_SQL = f"""
SELECT order_id, count(product_id) AS n_items,
       count(DISTINCT seller_id) AS n_sellers, count(DISTINCT product_id) AS distinct_products,
       avg(product_weight_g) AS avg_weight_g, coalesce(sum(product_weight_g), 0) AS total_weight_g,
       avg(volume_cm3) AS avg_volume_cm3, coalesce(sum(volume_cm3), 0) AS total_volume_cm3,
       count(DISTINCT product_category_name) AS n_distinct_categories
FROM ({ITEMS_WITH_PRODUCTS_SQL})
GROUP BY order_id
"""


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean latitude and longitude of each zip prefix."""
    return geography.zip_centroids(read_table(spark, data_dir, "geolocation")).drop(
        "n_points"
    )


ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix AS zip_code_prefix,
       avg(geolocation_lat) FILTER (NOT isnan(geolocation_lat)) AS avg_lat,
       avg(geolocation_lng) FILTER (NOT isnan(geolocation_lng)) AS avg_lng
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY geolocation_zip_code_prefix
"""


def geocode_sellers_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each seller and customer to the centroid of their zip prefix."""
    return geography.party_positions(read_locations(spark, data_dir))


GEOCODE_SELLERS_CUSTOMERS_SQL = f"""
SELECT role, party_id, zip_code_prefix, state, avg_lat AS lat, avg_lng AS lng
FROM (
    SELECT 'seller' AS role, seller_id AS party_id, seller_zip_code_prefix AS zip_code_prefix, seller_state AS state
    FROM sellers
    UNION ALL
    SELECT 'customer', customer_id, customer_zip_code_prefix, customer_state FROM shop_customers
)
LEFT JOIN ({ZIP_CENTROIDS_SQL}) USING (zip_code_prefix)
"""


def item_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's seller coordinates and, if delivered, its customer coordinates and the distance between."""
    delivered = orders.delivered_orders(read_table(spark, data_dir, "shop_orders"))
    order_items = read_table(spark, data_dir, "order_items")
    key_cols = ("order_id", "order_item_id", "seller_id", "customer_id")
    return geography.item_distances(
        order_items, delivered, read_locations(spark, data_dir)
    ).select(
        *key_cols, "seller_lat", "seller_lng", "customer_lat", "customer_lng", "dist_km"
    )


ITEM_DISTANCES_SQL = f"""
WITH parties AS ({GEOCODE_SELLERS_CUSTOMERS_SQL})
SELECT order_id, order_item_id, seller_id, customer_id,
       s.lat AS seller_lat, s.lng AS seller_lng, c.lat AS customer_lat, c.lng AS customer_lng,
       2 * 6371 * asin(sqrt(
           sin(radians(c.lat - s.lat) / 2) ** 2
           + cos(radians(s.lat)) * cos(radians(c.lat)) * sin(radians(c.lng - s.lng) / 2) ** 2
       )) AS dist_km
FROM order_items
LEFT JOIN ({DELIVERY_LABELS_SQL}) USING (order_id)
LEFT JOIN parties s ON s.role = 'seller' AND s.party_id = seller_id
LEFT JOIN parties c ON c.role = 'customer' AND c.party_id = customer_id
"""


def order_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean seller-to-customer distance of each order's items."""
    return geography.order_distance(item_distances(spark, data_dir))


ORDER_DISTANCE_SQL = f"""
SELECT order_id, avg(dist_km) AS avg_seller_customer_km FROM ({ITEM_DISTANCES_SQL}) GROUP BY order_id
"""


def orders_with_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered order with its customer and total payment, which is null if no payment is recorded."""
    delivered = delivery_labels(spark, data_dir).select("order_id", "customer_id")
    return payments.orders_with_payment(
        delivered, read_table(spark, data_dir, "order_payments")
    )


ORDERS_WITH_PAYMENT_SQL = f"""
SELECT order_id, customer_id, total_payment
FROM ({DELIVERY_LABELS_SQL}) LEFT JOIN ({PAYMENT_PROFILE_SQL}) USING (order_id)
"""


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's delivered order count and average order value."""
    return customers.customer_history(orders_with_payment(spark, data_dir))


CUSTOMER_HISTORY_SQL = f"""
SELECT customer_id, count(*) AS customer_n_orders, avg(total_payment) AS customer_avg_ticket
FROM ({ORDERS_WITH_PAYMENT_SQL})
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""


def customer_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its customer's point-in-time history as of the purchase timestamp."""
    tables = read_tables(spark, data_dir, "shop_orders", "order_payments")
    orders_with_totals = payments.orders_with_payment(
        tables["shop_orders"], tables["order_payments"]
    )
    return customers.customer_history_as_of(orders_with_totals)


CUSTOMER_HISTORY_AS_OF_SQL = f"""
SELECT o.order_id, o.customer_id, count(earlier.order_id) AS prior_n_orders, avg(paid.total_payment) AS prior_avg_ticket
FROM shop_orders o
LEFT JOIN shop_orders earlier
    ON earlier.customer_id = o.customer_id AND earlier.order_id <> o.order_id
    AND earlier.order_delivered_customer_date < o.order_purchase_timestamp
LEFT JOIN ({PAYMENT_PROFILE_SQL}) paid ON paid.order_id = earlier.order_id
GROUP BY o.order_id, o.customer_id
"""


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: label, payments, basket, distance, customer history and timing per delivered order."""
    return features.order_features(read_feature_tables(spark, data_dir))


ORDER_FEATURES_SQL = f"""
SELECT labelled.*, paid.* EXCLUDE (order_id), baskets.* EXCLUDE (order_id), avg_seller_customer_km,
       customer_zip_code_prefix, customer_n_orders, customer_avg_ticket, timing.* EXCLUDE (order_id)
FROM ({DELIVERY_LABELS_SQL}) labelled
LEFT JOIN ({PAYMENT_PROFILE_SQL}) paid USING (order_id)
LEFT JOIN ({ITEM_ROLLUP_SQL}) baskets USING (order_id)
LEFT JOIN ({ORDER_DISTANCE_SQL}) USING (order_id)
LEFT JOIN ({ORDER_TIME_FEATURES_SQL}) timing USING (order_id)
LEFT JOIN shop_customers USING (customer_id)
LEFT JOIN ({CUSTOMER_HISTORY_SQL}) USING (customer_id)
"""


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with the 19 model features and the label of each delivered order."""
    return features.model_frame(order_features(spark, data_dir))


MODEL_FRAME_SQL = f"""
SELECT order_id, {", ".join(FEATURES)}, on_time
FROM (SELECT * REPLACE (customer_zip_code_prefix::VARCHAR AS customer_zip_code_prefix) FROM ({ORDER_FEATURES_SQL}))
"""
