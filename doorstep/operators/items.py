"""Product enrichment for order items, and order-level basket features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doorstep.functions.values import nan_as_null, total, volume_cm3
from doorstep.operators.joins import join_dimension

ITEM_KEYS = ("order_id", "order_item_id", "product_id", "seller_id")
BASKET_FEATURES = (
    "n_items",
    "n_sellers",
    "distinct_products",
    "avg_weight_g",
    "total_weight_g",
    "avg_volume_cm3",
    "total_volume_cm3",
    "n_distinct_categories",
)

# Maps each distinct-count basket feature to the item column it counts.
DISTINCT_COUNTS = {
    "n_sellers": "seller_id",
    "distinct_products": "product_id",
    "n_distinct_categories": "product_category_name",
}


def items_with_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich items with product category, weight and volume; these are null for unmatched products."""
    size_cols = map(
        nan_as_null, ("product_length_cm", "product_height_cm", "product_width_cm")
    )
    product_attributes = products.select(
        "product_id",
        "product_category_name",
        nan_as_null("product_weight_g").alias("product_weight_g"),
        volume_cm3(*size_cols).alias("volume_cm3"),
    )
    return join_dimension(items.select(*ITEM_KEYS), product_attributes, "product_id")


def basket_aggregates() -> list[Column]:
    """Return the basket aggregates that need only running sums: item count, weight and volume."""
    return [
        F.count("product_id").alias("n_items"),
        F.avg("product_weight_g").alias("avg_weight_g"),
        total("product_weight_g").alias("total_weight_g"),
        F.avg("volume_cm3").alias("avg_volume_cm3"),
        total("volume_cm3").alias("total_volume_cm3"),
    ]


def item_rollup(described_items: DataFrame, **further: Column) -> DataFrame:
    """Aggregate the output of :func:`items_with_products` into basket features per order.

    ``further`` holds additional named aggregates to compute in the same pass. Distinct counts are
    exact and shuffle by order and value first, so even a very large order is spread across many tasks.
    """
    baskets = described_items.groupBy("order_id").agg(
        *basket_aggregates(),
        *(
            F.count_distinct(column).alias(name)
            for name, column in DISTINCT_COUNTS.items()
        ),
        *(aggregate.alias(name) for name, aggregate in further.items()),
    )
    return baskets.select("order_id", *BASKET_FEATURES, *further)
