"""Streaming jobs that update order and zip code features incrementally, without rereading earlier rows."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.operators.geography import item_distances, geocode_parties, zip_centroids
from doorstep.operators.items import (
    BASKET_FEATURES,
    DISTINCT_COUNTS,
    ITEM_KEYS,
    basket_aggregates,
    items_with_products,
)
from doorstep.operators.joins import semi_join
from doorstep.operators.orders import delivered_orders
from doorstep.operators.payments import payment_profile
from doorstep.schemas import Tables, to_ddl
from doorstep.sources.stored import BatchTable, scratch_table
from doorstep.streaming.live import LiveTable, start_upsert_stream, start_staging_stream
from doorstep.workspace import materialize

_ITEM_MEASURES_SCHEMA = {
    "order_id": "string",
    "product_id": "string",
    "product_weight_g": "double",
    "volume_cm3": "double",
    "dist_km": "double",
}
_BASKET_STAGING_SCHEMA = (
    f"{to_ddl(_ITEM_MEASURES_SCHEMA)}, counts_for string, value string"
)


def maintain_payment_profile(
    payments: DataFrame, job_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain per-order payment features from a stream of payments."""
    return start_upsert_stream(payment_profile(payments), "order_id", job_dir, interval)


def maintain_zip_centroids(
    points: DataFrame, job_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain each zip prefix's point count and centroid from a stream of geolocation points."""
    return start_upsert_stream(
        zip_centroids(points), "zip_code_prefix", job_dir, interval
    )


def maintain_basket_features(
    items: DataFrame, tables: Tables, job_dir: str, interval: str | None = None
) -> LiveTable:
    """Maintain per-order basket and distance features from a stream of items and the static ``tables``.

    Runs as two queries connected by a staging table. The first enriches each micro-batch of items in
    batch mode, the only mode in which Spark can prefilter the static tables and split skewed keys.
    The second performs the stateful aggregation.
    """
    spark = items.sparkSession
    centroids = materialize(zip_centroids(tables["geolocation"]))
    delivered = delivered_orders(tables["shop_orders"]).select(
        "order_id", "customer_id"
    )
    staging = BatchTable(spark, f"{job_dir}/parts", _BASKET_STAGING_SCHEMA)

    def enrich_batch(batch_df: DataFrame, version: int) -> None:
        with (
            scratch_table(spark, batch_df) as new_items,
            scratch_table(spark, semi_join(delivered, new_items, "order_id")) as orders,
        ):
            enriched = items_with_products(new_items, tables["products"])
            customers = semi_join(tables["shop_customers"], orders, "customer_id")
            locations = geocode_parties(
                {**tables, "shop_customers": customers}, centroids
            )
            measures = item_distances(enriched, orders, locations).select(
                *_ITEM_MEASURES_SCHEMA
            )
            staging.append(
                measures.unionByName(
                    _extract_distinct_values(enriched), allowMissingColumns=True
                ),
                version,
            )

    staged, enrich_query = start_staging_stream(
        items.select(*ITEM_KEYS),
        staging,
        f"{job_dir}/enrichment",
        enrich_batch,
        interval,
    )
    return replace(
        start_upsert_stream(_aggregate_baskets(staged), "order_id", job_dir, interval),
        upstream=enrich_query,
    )


def _extract_distinct_values(enriched_items: DataFrame) -> DataFrame:
    """Return each order's distinct sellers, products and categories, with the feature name in ``counts_for``."""
    feature_values = (
        F.struct(F.lit(feature).alias("counts_for"), F.col(column).alias("value"))
        for feature, column in DISTINCT_COUNTS.items()
    )
    return (
        enriched_items.select("order_id", F.inline(F.array(*feature_values)))
        .dropna()
        .distinct()
    )


def _aggregate_baskets(staged: DataFrame) -> DataFrame:
    """Aggregate a stream of item measures and distinct values into per-order basket features.

    Streaming does not support exact distinct counts, so values are deduplicated and then counted.
    This keeps one small state entry per value instead of a growing set.
    """
    is_value_row = F.col("counts_for").isNotNull()
    distinct_values = staged.filter(is_value_row).dropDuplicates(
        ["order_id", "counts_for", "value"]
    )
    baskets = (
        staged.filter(~is_value_row)
        .union(distinct_values)
        .groupBy("order_id")
        .agg(
            *basket_aggregates(),
            *(
                F.count_if(F.col("counts_for") == feature).alias(feature)
                for feature in DISTINCT_COUNTS
            ),
            F.avg("dist_km").alias("avg_seller_customer_km"),
        )
    )
    return baskets.select("order_id", *BASKET_FEATURES, "avg_seller_customer_km")
