"""Distance joins implemented as equi-joins on grid cells.

The grid partitions Earth-centred Cartesian space into cubic cells, so the poles and the
antimeridian need no special handling. Rows on one side are assigned to their containing cell, and
rows on the other are replicated to every cell within the search radius (`reach`). Each pair is
therefore produced exactly once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.sphere import (
    AXES,
    DISTANCE_TOLERANCE_KM,
    to_cartesian,
    chord_km,
    haversine_km,
)
from wordfall.operators.common.lineage import materialize, with_columns_evaluated_once
from wordfall.operators.common.skew import salted_join
from wordfall.operators.geo.points import add_column_suffix

CELL = tuple(f"cell_{axis}" for axis in AXES)

# With cells four search radii wide, a row is replicated to 3.4 cells on average and at most 8.
REACHES_PER_CELL = 4

# Work per cell is quadratic, so the salting threshold is much lower than for an ordinary join key.
POINTS_PER_TASK = 5000


class RadiusIndex:
    """Grid index for joining a large set of sites with other positions within `radius_km`.

    The sites should be a table or materialized. They are never replicated, and skewed cells are
    salted.
    """

    def __init__(self, sites: DataFrame, radius_km: float):
        self._radius_km = radius_km
        self._reach = _radius_to_chord(radius_km)
        self._settled = with_grid_cell(
            with_columns_evaluated_once(sites, **to_cartesian()), self._reach
        )

    def join(self, queries: DataFrame) -> DataFrame:
        """Join the sites (column suffix 1) with the `queries` (suffix 2) within the radius."""
        exploded = explode_to_nearby_cells(
            with_columns_evaluated_once(queries, **to_cartesian()), self._reach
        )
        pairs = salted_join(self._settled, exploded, CELL, POINTS_PER_TASK)
        return with_distance(pairs, self._reach).filter(
            F.col("distance") <= self._radius_km
        )


def find_pairs_within_radius(sites: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Return each pair of distinct sites within `radius_km` once, with the smaller site first."""
    pairs = find_pairs_within_chord(
        materialize(sites.withColumns(to_cartesian())), _radius_to_chord(radius_km)
    )
    return pairs.filter(F.col("distance") <= radius_km)


def find_pairs_within_chord(
    sites: DataFrame, reach: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Find site pairs within chord distance `reach` in each `by` group.

    Like `find_pairs_within_radius`, but expects materialized sites with x, y and z columns.
    """
    left = with_grid_cell(sites, reach, by)
    right = explode_to_nearby_cells(sites, reach, by)
    pairs = join_cells(left, right, by)
    return with_distance(
        pairs.filter("lat1 < lat2 OR (lat1 = lat2 AND lon1 < lon2)"), reach
    )


def with_grid_cell(rows: DataFrame, reach: Column, by: Sequence[str] = ()) -> DataFrame:
    """Build side 1 of a grid join by adding the `CELL` that contains each row's x, y and z."""
    cells = {
        cell: _cell_index(F.col(axis), reach)
        for cell, axis in zip(CELL, AXES, strict=True)
    }
    return add_column_suffix(rows.withColumns(cells), "1", [*by, *CELL])


def explode_to_nearby_cells(
    rows: DataFrame, reach: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Build side 2 of a grid join by exploding rows to every `CELL` within `reach` on all axes."""
    for cell, axis in zip(CELL, AXES, strict=True):
        first, last = (
            _cell_index(F.col(axis) + sign * reach, reach) for sign in (-1, 1)
        )
        rows = rows.withColumn(cell, F.explode(F.sequence(first, last)))
    return add_column_suffix(rows, "2", [*by, *CELL])


def join_cells(
    rows: DataFrame, other_rows: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join two large DataFrames on `by` and `CELL`, salting the cells that are skewed in `rows`."""
    return salted_join(rows, other_rows, [*by, *CELL], POINTS_PER_TASK, both_large=True)


def with_distance(pairs: DataFrame, reach: Column) -> DataFrame:
    """Filter to pairs within chord distance `reach` and add their great-circle `distance`."""
    squared_chord = F.expr(" + ".join(f"pow({axis}1 - {axis}2, 2)" for axis in AXES))
    nearby_pairs = pairs.filter(squared_chord <= reach * reach)
    result = with_columns_evaluated_once(
        nearby_pairs, distance=haversine_km("lat1", "lon1", "lat2", "lon2")
    )
    return result.drop(*CELL, *(axis + side for axis in AXES for side in "12"))


def _radius_to_chord(radius_km: float) -> Column:
    return F.lit(chord_km(radius_km) + DISTANCE_TOLERANCE_KM)


def _cell_index(coordinate: Column, reach: Column) -> Column:
    return F.floor(coordinate / (reach * REACHES_PER_CELL))
