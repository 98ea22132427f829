"""Geospatial distance expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from doorstep.functions.values import clamp

EARTH_RADIUS_KM = 6371


def haversine_km(lng1: Column, lat1: Column, lng2: Column, lat2: Column) -> Column:
    """Return the great-circle distance in km between two points given in degrees, or null if any coordinate is null."""
    cos_lat_product = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    hav_central_angle = _haversine(lat2 - lat1) + cos_lat_product * _haversine(
        lng2 - lng1
    )
    has_coordinates = (lng1 + lat1 + lng2 + lat2).isNotNull()
    # Floating-point error can leave the term just outside the domain of sqrt and asin.
    return F.when(
        has_coordinates,
        2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamp(hav_central_angle, 0.0, 1.0))),
    )


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)
