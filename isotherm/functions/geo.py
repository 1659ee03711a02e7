"""Positions and distances on a spherical Earth. Coordinates are in decimal degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spherical Earth radius used for all distance calculations.
EARTH_RADIUS_KM = 6367.0


def is_on_globe(latitude: Column, longitude: Column) -> Column:
    return latitude.between(-90.0, 90.0) & longitude.between(-180.0, 180.0)


def distance_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Return the great-circle distance using the haversine formula, or null if any coordinate is null."""
    cos_lat_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    half_chord_squared = _haversine(
        other_latitude - latitude
    ) + cos_lat_product * _haversine(other_longitude - longitude)
    # Floating-point error can push the term just outside [0, 1], where sqrt or asin would return NaN.
    half_chord = F.sqrt(F.least(F.abs(half_chord_squared), F.lit(1.0)))
    has_coordinates = (
        latitude + longitude + other_latitude + other_longitude
    ).isNotNull()
    return F.when(has_coordinates, 2 * EARTH_RADIUS_KM * F.asin(half_chord))


def _haversine(degrees: Column) -> Column:
    return F.pow(F.sin(F.radians(degrees) / 2), 2)


def position_km(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return Earth-centred Cartesian coordinates as columns ``x``, ``y`` and ``z``.

    A grid over these needs no special handling for the poles or the antimeridian.
    """
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = EARTH_RADIUS_KM * F.cos(lat_rad)
    return {
        "x": xy_radius * F.cos(lon_rad),
        "y": xy_radius * F.sin(lon_rad),
        "z": EARTH_RADIUS_KM * F.sin(lat_rad),
    }
