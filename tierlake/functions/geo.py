"""Coordinate validation and distance calculations on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_latitude(degrees: Column) -> Column:
    return degrees.between(-90, 90)


def is_valid_longitude(degrees: Column) -> Column:
    return degrees.between(-180, 180)


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null, in range and not the placeholder (0, 0)."""
    is_valid = (
        is_valid_latitude(latitude)
        & is_valid_longitude(longitude)
        & ((latitude != 0) | (longitude != 0))
    )
    return F.coalesce(is_valid, F.lit(False))


def _haversine(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    sin_half_dlat = F.sin(F.radians(other_latitude - latitude) / 2)
    sin_half_dlon = F.sin(F.radians(other_longitude - longitude) / 2)
    cos_lat_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    return (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )


def distance_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    haversine = _haversine(latitude, longitude, other_latitude, other_longitude)
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def chord_distance_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Compute the chord length, i.e. the Euclidean distance between `to_cartesian_km` points."""
    haversine = _haversine(latitude, longitude, other_latitude, other_longitude)
    return 2 * EARTH_RADIUS_KM * F.sqrt(haversine)


def to_cartesian_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian coordinates `x`, `y` and `z`.

    Euclidean distances between these points preserve the ordering of great-circle distances,
    with no special handling needed at the antimeridian or the poles.
    """
    cos_lat = F.when(F.abs(latitude) == 90, 0.0).otherwise(F.cos(F.radians(latitude)))
    lon_radians = F.radians(F.when(longitude == -180, 180.0).otherwise(longitude))
    return {
        "x": EARTH_RADIUS_KM * cos_lat * F.cos(lon_radians),
        "y": EARTH_RADIUS_KM * cos_lat * F.sin(lon_radians),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(latitude)),
    }


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
