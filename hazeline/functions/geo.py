"""Geospatial expressions using a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    conv,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

EARTH_RADIUS_M = 6_371_008.8
AXES = ("x", "y", "z")


def has_position(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null and in range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the haversine distance in metres, or null if either position is invalid."""
    lat_term = F.pow(sin(radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(sin(radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term
    distance = 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))
    return when(has_position(lat_a, lon_a) & has_position(lat_b, lon_b), distance)


def to_point(latitude: Column, longitude: Column) -> Column:
    """Convert a position to Earth-centred Cartesian ``(x, y, z)`` coordinates in metres.

    A grid over these coordinates avoids the antimeridian discontinuity and polar distortion.
    """
    lat = radians(latitude)
    lon = radians(longitude)
    return struct(
        (EARTH_RADIUS_M * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_M * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_M * sin(lat)).alias("z"),
    )


def grid_cell(point: Column, cell_size: float) -> Column:
    """Return the ``(x, y, z)`` index of the cubic grid cell containing ``point``."""
    return struct(*(floor(point[axis] / cell_size).alias(axis) for axis in AXES))


def z_order_key(latitude: Column, longitude: Column) -> Column:
    """Return a position's Z-order (Morton) code at a resolution of a few centimetres."""

    def spread_bits(degrees: Column) -> Column:
        quantized = floor((degrees + 180) / 361 * 2**30)
        return conv(F.bin(quantized), 4, 10).cast("long")

    return 2 * spread_bits(latitude) + spread_bits(longitude)


def chord_m(arc_m: float) -> float:
    """Convert a great-circle distance to its chord length in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))
