"""Geospatial distance and position expressions. Coordinates are in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockpulse.functions.numeric import column

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_MILES = 3958.8

type Position = tuple[Column | str, Column | str]


def haversine(origin: Position, destination: Position, radius: float) -> Column:
    """Return the great-circle distance between two (lat, lon) pairs; null if any value is null."""
    lat_a, lon_a, lat_b, lon_b = map(column, (*origin, *destination))
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    half_chord = F.sqrt(
        lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    )
    # For antipodal points, rounding can push the half chord above 1, where asin returns NaN.
    return 2 * radius * F.nanvl(F.asin(half_chord), F.pi() / 2)


def unit_vector(position: Position) -> dict[str, Column]:
    """Convert a position to unit-sphere x, y, z to avoid edge cases at the poles and date line."""
    lat, lon = map(F.radians, position)
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
