"""Distances and coordinates on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    isnotnull,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Return the great-circle distance in metres between two points given in degrees."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lng_term = F.pow(sin(radians(lng_b - lng_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term
    # Rounding can push the value just outside [0, 1]. `least` skips nulls, hence the null check.
    half_angle = asin(least(sqrt(F.abs(haversine)), lit(1.0)))
    return when(
        isnotnull(lat_a + lng_a + lat_b + lng_b), half_angle * (2 * EARTH_RADIUS_M)
    )


def cartesian_m(latitude: Column, longitude: Column) -> list[Column]:
    """Convert coordinates to Earth-centred Cartesian x, y and z in metres.

    A grid in this space needs no special handling at the antimeridian or the poles.
    """
    lat = radians(latitude)
    lng = radians(longitude)
    xy_radius = cos(lat) * EARTH_RADIUS_M
    return [xy_radius * cos(lng), xy_radius * sin(lng), sin(lat) * EARTH_RADIUS_M]


def chord_m(arc_length_m: Column) -> Column:
    """Convert a great-circle distance to the straight-line chord length, in metres."""
    half_angle = least(arc_length_m / (2 * EARTH_RADIUS_M), lit(math.pi / 2))
    return sin(half_angle) * (2 * EARTH_RADIUS_M)


def is_on_globe(latitude: Column, longitude: Column) -> Column:
    """Check whether both coordinates are in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def is_located(latitude: Column, longitude: Column) -> Column:
    """Check whether the coordinates are in range and not (0, 0), the sentinel for "unknown"."""
    return is_on_globe(latitude, longitude) & ((latitude != 0) | (longitude != 0))
