"""Coordinate conversions and distance calculations on a spherical Earth."""

import math
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, expr, least, lit, radians, sin, sqrt

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the great-circle distance using the haversine formula, which stays accurate for nearby points."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = F.pow(sin_half_dlat, 2) + cos(radians(lat1)) * cos(
        radians(lat2)
    ) * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def cartesian_km(lat: Column | str, lon: Column | str) -> dict[str, Column]:
    """Convert to geocentric x, y and z coordinates, which need no special handling at the poles or antimeridian."""
    axis_distance = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": axis_distance * cos(radians(lon)),
        "y": axis_distance * sin(radians(lon)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }


def explode_neighbour_offsets() -> Column:
    """Generate 27 rows of (dx, dy, dz) offsets, covering a 3D grid cell and its 26 neighbours."""
    offsets = ", ".join(f"struct{offset}" for offset in product((-1, 0, 1), repeat=3))
    return expr(f"inline(array({offsets})) AS (dx, dy, dz)")


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance between the same two points."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
