"""Spherical Earth geometry, with positions in degrees and distances in kilometres."""

import math

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wordfall.functions.numbers import rounded_sort_key

# The mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0

# Distances equal to this many decimals are tied, so floating-point error never decides a ranking.
RANKING_DECIMALS = 9

# Added to every search radius. Exceeds both the tie threshold and the rounding error of a chord.
DISTANCE_TOLERANCE_KM = 1e-8

AXES = ("x", "y", "z")

_Z_ORDER_BITS = 21


def haversine_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Return the great-circle distance between positions given as column names or SQL expressions.

    The result is exactly 0 for equal positions, null for null or non-finite input, and never NaN.
    """
    return F.expr(_haversine_sql(lat1, lon1, lat2, lon2))


def register_haversine(spark: SparkSession, name: str = "haversine") -> None:
    """Register the SQL function `name(lat1, lon1, lat2, lon2)`. Spark inlines it into the plan."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}"
        "(lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE) RETURNS DOUBLE "
        f"RETURN {_haversine_sql('lat1', 'lon1', 'lat2', 'lon2')}"
    )


def _haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    sin_half_dlat = f"sin(radians(({lat2}) / 2 - ({lat1}) / 2))"
    sin_half_dlon = f"sin(radians(({lon2}) / 2 - ({lon1}) / 2))"
    h = f"(pow({sin_half_dlat}, 2) + cos(radians({lat1})) * cos(radians({lat2})) * pow({sin_half_dlon}, 2))"
    # Rounding can push h just outside [0, 1], making a square root NaN where it should be 0.
    half_angle = f"atan2(nanvl(sqrt({h}), 0D), nanvl(sqrt(1 - {h}), 0D))"
    return f"if(isnan({h}), NULL, {2 * EARTH_RADIUS_KM}D * {half_angle})"


def distance_sort_key(distance_col: str = "distance") -> Column:
    """Return the sort key used to rank distances."""
    return rounded_sort_key(distance_col, RANKING_DECIMALS)


def is_placeholder(lat: Column, lon: Column) -> Column:
    """Check whether a position is (0, 0), which catalogs use for "unknown"."""
    return (lat == 0) & (lon == 0)


def is_usable(lat: Column, lon: Column) -> Column:
    """Check whether a position is complete, in range and not the placeholder. Never null."""
    in_range = lat.between(-90, 90) & lon.between(-180, 180)
    return lat.isNotNull() & lon.isNotNull() & in_range & ~is_placeholder(lat, lon)


def to_cartesian(
    lat: Column | str = "lat", lon: Column | str = "lon"
) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian coordinates x, y and z in kilometres.

    Euclidean (chord) distance in this space ranks pairs in the same order as great-circle
    distance, and needs no special handling at the poles or the antimeridian.
    """
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_KM
    return {
        "x": xy_radius * F.cos(lon_rad),
        "y": xy_radius * F.sin(lon_rad),
        "z": F.sin(lat_rad) * EARTH_RADIUS_KM,
    }


def mean_position() -> Column:
    """Aggregate the columns x, y and z into their spherical centroid (lat, lon)."""
    x, y, z = map(F.sum, AXES)
    lat = F.degrees(F.atan2(z, F.hypot(x, y)))
    lon = F.degrees(F.atan2(y, x))
    return F.struct(lat.alias("lat"), lon.alias("lon"))


def chord_km(arc: float) -> float:
    """Convert a great-circle distance to a chord length, both in kilometres."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc / EARTH_RADIUS_KM, math.pi) / 2)


def arc_km(chord: float) -> float:
    """Convert a chord length to a great-circle distance. Inverse of `chord_km`."""
    return 2 * EARTH_RADIUS_KM * math.asin(min(chord / (2 * EARTH_RADIUS_KM), 1))


def z_order() -> Column:
    """Return the Z-order (Morton) code of columns x, y and z, at about six-metre resolution."""
    cell_size_km = 2 * EARTH_RADIUS_KM / (2**_Z_ORDER_BITS - 1)
    # Parsing binary digits as octal leaves two free bits per digit to interleave the other axes.
    x, y, z = (
        F.conv(
            F.bin(F.floor((F.col(axis) + EARTH_RADIUS_KM) / cell_size_km)), 8, 10
        ).cast("bigint")
        for axis in AXES
    )
    return x * 4 + y * 2 + z
