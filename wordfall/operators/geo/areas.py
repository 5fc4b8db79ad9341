"""Coarse spatial grid for sorting stored sites, so small queries read only nearby areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    DISTANCE_TOLERANCE_KM,
    to_cartesian,
)

# Side length of each cubic area. Fewer than 250,000 are within this distance of Earth's surface.
AREA_KM = 100.0

_AREAS_PER_AXIS = int(2 * EARTH_RADIUS_KM / AREA_KM) + 5


def with_area(sites: DataFrame) -> DataFrame:
    """Add an `area` column with the ID of the grid cell containing each position (lat, lon)."""
    return sites.withColumn(
        "area", _area_id(*(_axis_index(coord) for coord in to_cartesian().values()))
    )


def prune_sites_by_area(
    stored: DataFrame, positions: DataFrame, radius_km: float
) -> DataFrame:
    """Return a superset of the `stored` sites within `radius_km` of any of the `positions`.

    Filtering on the areas in range enables Parquet data skipping when the table is sorted by
    `area`. If the radius is at least `AREA_KM`, all sites are read.
    """
    if radius_km < AREA_KM:
        search_km = radius_km + DISTANCE_TOLERANCE_KM
        cells = positions.withColumns(to_cartesian())
        for axis in AXES:
            index_range = F.sequence(
                _axis_index(F.col(axis) - search_km),
                _axis_index(F.col(axis) + search_km),
            )
            cells = cells.withColumn(axis, F.explode(index_range))
        areas = cells.select(_area_id(*map(F.col, AXES))).distinct().collect()
        # Build a SQL string so that thousands of values are sent to the JVM in a single call.
        stored = stored.filter(
            f"area IN ({', '.join(f'{area}L' for (area,) in areas) or 'NULL'})"
        )
    return stored.drop("area")


def _axis_index(coordinate: Column) -> Column:
    return F.floor(coordinate / AREA_KM)


def _area_id(x: Column, y: Column, z: Column) -> Column:
    return (x * _AREAS_PER_AXIS + y) * _AREAS_PER_AXIS + z
