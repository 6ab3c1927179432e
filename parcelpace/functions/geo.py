"""Column expressions for geographic distances and shipping routes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelpace.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371.0
ROUTE_SEPARATOR = " -> "

Point = tuple[ColumnOrName, ColumnOrName]


def haversine_km(
    origin: Point, destination: Point, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Return the great-circle distance between two (latitude, longitude) points.

    The result is null if any coordinate is null.
    """
    from_lat, from_lng = (F.radians(degrees) for degrees in origin)
    to_lat, to_lng = (F.radians(degrees) for degrees in destination)
    lat_term = _haversine(to_lat - from_lat)
    lng_term = F.cos(from_lat) * F.cos(to_lat) * _haversine(to_lng - from_lng)
    half_chord = F.sqrt(F.abs(lat_term + lng_term))
    # For antipodal points, floating-point error can push half_chord above 1, where asin is NaN.
    return F.nanvl(F.asin(half_chord), F.pi() / 2) * (2 * radius_km)


def shipping_route(separator: str = ROUTE_SEPARATOR) -> Column:
    """Concatenate the seller and customer states into a route label; null if either is null."""
    return F.concat("seller_state", F.lit(separator), "customer_state")


def _haversine(angle: Column) -> Column:
    sin_half_angle = F.sin(angle / 2)
    return sin_half_angle * sin_half_angle
