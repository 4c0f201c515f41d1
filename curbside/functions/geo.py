"""Geospatial helpers for coordinates in degrees: validation, grid cells and distances."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, floor, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), which terminals send with no GPS fix."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


def grid_cell_index(degrees: Column, cells_per_degree: int) -> Column:
    """Return the index of the grid cell containing a valid latitude or longitude."""
    return floor(degrees * cells_per_degree).try_cast("int")


def great_circle_km(
    from_latitude: Column,
    from_longitude: Column,
    to_latitude: Column,
    to_longitude: Column,
) -> Column:
    """Return the haversine distance between two positions, in km."""
    sin_half_dlat = sin(radians(to_latitude - from_latitude) / 2)
    sin_half_dlon = sin(radians(to_longitude - from_longitude) / 2)
    cos_lat_product = cos(radians(from_latitude)) * cos(radians(to_latitude))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    # For antipodal points, rounding can push the value just above 1, where asin is undefined.
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )
