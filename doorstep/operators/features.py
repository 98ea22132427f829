"""Order-level feature table built from payments, items, locations and customer history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.values import zip_category
from doorstep.operators.customers import (
    HISTORY_FEATURES,
    customer_history,
    customer_history_as_of,
)
from doorstep.operators.geography import Locations, item_distances, geocode_parties
from doorstep.operators.items import BASKET_FEATURES, item_rollup, items_with_products
from doorstep.operators.joins import join_dimension, semi_join
from doorstep.operators.orders import (
    TIME_FEATURES,
    delivered_orders,
    delivery_labels,
    open_orders,
    with_time_features,
)
from doorstep.operators.payments import (
    PAYMENT_FEATURES,
    orders_with_payment,
    payment_profile,
)
from doorstep.schemas import FEATURES, LABEL, Tables
from doorstep.workspace import materialize

ZIP = "customer_zip_code_prefix"
DERIVED_COLUMNS = (
    *PAYMENT_FEATURES,
    *BASKET_FEATURES,
    "avg_seller_customer_km",
    ZIP,
    *HISTORY_FEATURES,
    *TIME_FEATURES,
)


def build_order_features(
    orders: DataFrame, tables: Tables, locations: Locations, history: DataFrame
) -> DataFrame:
    """Add the 20 derived feature columns to ``orders``, whether delivered or not.

    Payments and items are each aggregated to one row per order before joining to avoid fan-out.
    Orders without payments or items are kept, with nulls for those features.
    """
    return _build_paid_order_features(
        with_payment_features(orders, tables), orders, tables, locations, history
    )


def with_payment_features(orders: DataFrame, tables: Tables) -> DataFrame:
    """Add each order's payment total, count, mean and type."""
    return orders.join(payment_profile(tables["order_payments"]), "order_id", "left")


def delivered_history(tables: Tables) -> DataFrame:
    """Compute each customer's history features from all of their delivered orders."""
    return customer_history(
        orders_with_payment(
            delivered_orders(tables["shop_orders"]), tables["order_payments"]
        )
    )


def filter_tables_by_orders(tables: Tables, orders: DataFrame) -> Tables:
    """Filter ``tables`` to ``orders`` and their customers, items and payments, to make building features cheaper."""
    return {
        **tables,
        "shop_orders": orders,
        "shop_customers": semi_join(tables["shop_customers"], orders, "customer_id"),
        "order_items": semi_join(tables["order_items"], orders, "order_id"),
        "order_payments": semi_join(tables["order_payments"], orders, "order_id"),
    }


def build_order_subset_features(
    orders: DataFrame,
    tables: Tables,
    history: DataFrame,
    centroids: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`build_order_features` on a small subset of orders, dropping unrelated rows before any shuffle."""
    subset = filter_tables_by_orders(tables, orders)
    return build_order_features(
        orders,
        subset,
        geocode_parties(subset, centroids),
        semi_join(history, orders, "customer_id"),
    )


def order_features(tables: Tables) -> DataFrame:
    """Build the 28-column feature table for delivered orders.

    It holds the label and the payment, basket, distance, customer and time features. Orders are first
    materialized with their payment features. The history, item and final joins all reuse that result,
    so orders and payments are each read and aggregated only once.
    """
    paid = materialize(
        with_payment_features(delivery_labels(tables["shop_orders"]), tables)
    )
    return _build_paid_order_features(
        paid,
        paid.drop(*PAYMENT_FEATURES),
        tables,
        geocode_parties(tables),
        customer_history(paid),
    )


def order_categories(tables: Tables) -> DataFrame:
    """Return the label and the two categorical features of each delivered order, reading only three tables."""
    with_customers = join_dimension(
        delivery_labels(tables["shop_orders"]), tables["shop_customers"], "customer_id"
    )
    with_payments = with_payment_features(with_customers, tables)
    return with_payments.select(
        "order_id", LABEL, "payment_type", zip_category(F.col(ZIP)).alias(ZIP)
    )


def open_order_features(tables: Tables) -> DataFrame:
    """Build features for undelivered orders, using customer history from delivered orders only."""
    return build_order_subset_features(
        open_orders(tables["shop_orders"]), tables, delivered_history(tables)
    )


def point_in_time_features(
    tables: Tables, features: DataFrame | None = None
) -> DataFrame:
    """Build :func:`order_features` with customer history as of each order's purchase time.

    Pass the precomputed standard ``features``, or a DataFrame derived from them, to compute only the history.
    """
    as_of_history = customer_history_as_of(
        orders_with_payment(tables["shop_orders"], tables["order_payments"])
    )
    history = as_of_history.select(
        "order_id", "prior_n_orders", "prior_avg_ticket"
    ).toDF("order_id", *HISTORY_FEATURES)
    if features is None:
        features = order_features(tables)
    return (
        features.drop(*HISTORY_FEATURES)
        .join(history, "order_id")
        .select(*features.columns)
    )


def select_model_inputs(features: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the order ID, the 19 model features (zip prefix as a category) and any ``passthrough_cols``."""
    return features.withColumn(ZIP, zip_category(F.col(ZIP))).select(
        "order_id", *FEATURES, *passthrough_cols
    )


def model_frame(features: DataFrame) -> DataFrame:
    """Build the training table from the model inputs and label of every labelled order."""
    return select_model_inputs(features, LABEL).filter(F.col(LABEL).isNotNull())


def _build_paid_order_features(
    paid: DataFrame,
    orders: DataFrame,
    tables: Tables,
    locations: Locations,
    history: DataFrame,
) -> DataFrame:
    """Implement :func:`build_order_features`, where ``paid`` is ``orders`` with payment features already joined."""
    items = item_distances(
        items_with_products(tables["order_items"], tables["products"]),
        orders,
        locations,
    )
    baskets = item_rollup(items, avg_seller_customer_km=F.avg("dist_km"))
    customers = (
        tables["shop_customers"]
        .select("customer_id", ZIP)
        .join(history, "customer_id", "full")
    )
    enriched_orders = join_dimension(paid, customers, "customer_id").join(
        baskets, "order_id", "left"
    )
    return with_time_features(enriched_orders).select(*orders.columns, *DERIVED_COLUMNS)
