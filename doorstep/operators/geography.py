"""Seller and customer geocoding, and shipping distances."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.functions.geo import haversine_km
from doorstep.functions.values import nan_as_null
from doorstep.operators.joins import join_dimension
from doorstep.schemas import Tables


@dataclass(frozen=True)
class Locations:
    """Sellers and customers with id, zip_code_prefix, state, lat and lng columns, each prefixed with ``<role>_``."""

    sellers: DataFrame
    customers: DataFrame


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Compute the point count and mean coordinates per zip prefix, including duplicates and outliers."""
    zip_prefix = F.col("geolocation_zip_code_prefix")
    return (
        geolocation.filter(zip_prefix.isNotNull())
        .groupBy(zip_prefix.alias("zip_code_prefix"))
        .agg(
            F.count("*").alias("n_points"),
            F.avg(nan_as_null("geolocation_lat")).alias("avg_lat"),
            F.avg(nan_as_null("geolocation_lng")).alias("avg_lng"),
        )
    )


def geocode(parties: DataFrame, centroids: DataFrame, role: str) -> DataFrame:
    """Look up the zip prefix centroid of each ``"seller"`` or ``"customer"``; null if there is no match."""
    join_key = f"{role}_zip_code_prefix"
    coordinates = centroids.select(
        F.col("zip_code_prefix").alias(join_key),
        F.col("avg_lat").alias(f"{role}_lat"),
        F.col("avg_lng").alias(f"{role}_lng"),
    )
    return join_dimension(
        parties.select(f"{role}_id", join_key, f"{role}_state"), coordinates, join_key
    )


def geocode_parties(tables: Tables, centroids: DataFrame | None = None) -> Locations:
    """Geocode sellers and customers. Pass materialized ``centroids`` to avoid recomputing them on repeated calls."""
    if centroids is None:
        centroids = zip_centroids(tables["geolocation"])
    return Locations(
        sellers=geocode(tables["sellers"], centroids, "seller"),
        customers=geocode(tables["shop_customers"], centroids, "customer"),
    )


def party_positions(locations: Locations) -> DataFrame:
    """Union seller and customer locations, with a ``role`` column to distinguish them."""
    columns = ("role", "party_id", "zip_code_prefix", "state", "lat", "lng")
    sellers = locations.sellers.select(F.lit("seller"), "*")
    customers = locations.customers.select(F.lit("customer"), "*")
    return sellers.union(customers).toDF(*columns)


def item_routes(items: DataFrame, orders: DataFrame, locations: Locations) -> DataFrame:
    """Join each item to its order and its seller and customer locations. Unmatched items are kept, with nulls."""
    destinations = join_dimension(orders, locations.customers, "customer_id")
    return join_dimension(
        join_dimension(items, locations.sellers, "seller_id"), destinations, "order_id"
    )


def item_distances(
    items: DataFrame, orders: DataFrame, locations: Locations
) -> DataFrame:
    """Return :func:`item_routes` with the great-circle distance of each route as ``dist_km``."""
    coordinates = map(
        F.col, ("seller_lng", "seller_lat", "customer_lng", "customer_lat")
    )
    return item_routes(items, orders, locations).withColumn(
        "dist_km", haversine_km(*coordinates)
    )


def order_distance(distances: DataFrame) -> DataFrame:
    """Average :func:`item_distances` per order, so each seller is weighted by its item count."""
    return distances.groupBy("order_id").agg(
        F.avg("dist_km").alias("avg_seller_customer_km")
    )
