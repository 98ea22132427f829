"""Marketplace table schemas and the models' feature and label columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Tables = Mapping[str, DataFrame]
Schema = Mapping[str, str]

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"
ORDER_TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY,
)

_ORDER_SCHEMA = {
    "order_id": "string",
    "customer_id": "string",
    "order_status": "string",
    **dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, "timestamp_ntz"),
}

# Column names and Spark SQL types for the nine tables in the shop's export.
EXPORT_SCHEMAS: Mapping[str, Schema] = {
    "shop_orders": _ORDER_SCHEMA,
    "shop_customers": {
        "customer_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "timestamp_ntz",
        "price": "double",
        "freight_value": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "order_reviews": {
        "review_id": "string",
        "order_id": "string",
        "review_score": "int",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "timestamp_ntz",
        "review_answer_timestamp": "timestamp_ntz",
    },
    "products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_photos_qty": "int",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "sellers": {
        "seller_id": "string",
        "seller_zip_code_prefix": "bigint",
        "seller_city": "string",
        "seller_state": "string",
    },
    "geolocation": {
        "geolocation_zip_code_prefix": "bigint",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    "category_translation": {
        "product_category_name": "string",
        "product_category_name_english": "string",
    },
}

# Schemas for the export tables and the three feeds: order changes, logged scores and branch shop CSV files.
SCHEMAS: Mapping[str, Schema] = {
    **EXPORT_SCHEMAS,
    "order_updates": {
        "update_id": "bigint",
        "changed_at": "timestamp_ntz",
        **_ORDER_SCHEMA,
    },
    "score_log": {
        "order_id": "string",
        "model": "string",
        "score": "double",
        "scored_at": "timestamp_ntz",
    },
    "export_files": {
        "file_id": "bigint",
        "source_table": "string",
        "received_at": "timestamp_ntz",
        "content": "string",
    },
}

# Columns that must be present in each table's CSV files.
REQUIRED_COLUMNS: Mapping[str, tuple[str, ...]] = {
    "shop_orders": ("order_id", "customer_id", *ORDER_TIMESTAMP_COLUMNS),
    "shop_customers": ("customer_id", "customer_zip_code_prefix", "customer_state"),
    "order_items": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id", "payment_type", "payment_value"),
    "order_reviews": ("review_id", "order_id"),
    "products": tuple(
        name for name in EXPORT_SCHEMAS["products"] if name != "product_photos_qty"
    ),
    "sellers": ("seller_id", "seller_zip_code_prefix"),
    "geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_lat",
        "geolocation_lng",
    ),
    "category_translation": tuple(EXPORT_SCHEMAS["category_translation"]),
}

# Source tables for the order features.
FEATURE_TABLES = tuple(
    name
    for name in EXPORT_SCHEMAS
    if name not in ("order_reviews", "category_translation")
)

LABEL = "on_time"

# Model features, in the training table's column order.
FEATURES = (
    "total_payment",
    "n_payments",
    "payment_type",
    "n_items",
    "n_sellers",
    "distinct_products",
    "avg_weight_g",
    "total_weight_g",
    "avg_volume_cm3",
    "total_volume_cm3",
    "n_distinct_categories",
    "avg_seller_customer_km",
    "customer_n_orders",
    "customer_avg_ticket",
    "purchase_hour",
    "purchase_dayofweek",
    "time_to_estimated_days",
    "time_to_approved_hours",
    "customer_zip_code_prefix",
)
CATEGORICAL_FEATURES = ("payment_type", "customer_zip_code_prefix")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
