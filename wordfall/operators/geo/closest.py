"""Find the exact closest pairs in a point set with work linear in the number of points.

Consecutive points on a space-filling curve are a subset of all pairs, so their k-th smallest
distance is an upper bound on the overall k-th smallest. The bound is tight: a grid cell of that
size holds only a few points, otherwise consecutive points in the cell would have lowered it. A grid
join with the bound as its search radius then finds every top-k candidate.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordfall.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    DISTANCE_TOLERANCE_KM,
    arc_km,
    to_cartesian,
    haversine_km,
    distance_sort_key,
    z_order,
)
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.ranking import top_per_group
from wordfall.operators.common.skew import SALT, detect_hot_keys, lookup_join, add_salt
from wordfall.operators.geo import grid
from wordfall.operators.geo.points import (
    POSITION_COLUMNS,
    add_column_suffix,
    limit_pole_duplicates,
)

# Number of pairs listed in the reports.
N_CLOSEST_PAIRS = 15

_POINT_PAIR_COLUMNS = ("id1", "name1", "id2", "name2", "distance")
_POINT_PAIR_ORDER = ("distance", "id1", "id2", "name1", "name2")


def closest_pairs(points: DataFrame, k: int = N_CLOSEST_PAIRS) -> DataFrame:
    """Return the `k` closest pairs of points (id, name, lat, lon) with id1 < id2, closest first.

    Ties are broken by ascending ids, then names. Duplicate rows produce duplicate pairs.
    """
    candidates = materialize(_top_k_per_position(points, k))
    left = add_column_suffix(candidates, "1", POSITION_COLUMNS)
    right = add_column_suffix(candidates.filter("id_rank > 1"), "2", POSITION_COLUMNS)
    coincident_pairs = left.join(right, list(POSITION_COLUMNS)).withColumn(
        "distance", F.lit(0.0)
    )
    pairs = materialize(_top_k_point_pairs(coincident_pairs, k))
    if pairs.count() < k:
        pairs = _find_candidate_point_pairs(candidates.withColumns(to_cartesian()), k)
    return _top_k_point_pairs(pairs, k)


def find_closest_site_pairs(sites: DataFrame, k: int = N_CLOSEST_PAIRS) -> DataFrame:
    """Return the `k` closest pairs of distinct sites, closest first, with both sites' columns."""
    candidates = limit_pole_duplicates(
        materialize(sites.withColumns(to_cartesian())), k + 1
    )
    search_radius = F.lit(_compute_global_search_radius(candidates, k))
    return _top_k_site_pairs(grid.find_pairs_within_chord(candidates, search_radius), k)


def find_closest_pair_per_group(sites: DataFrame, group_col: str) -> DataFrame:
    """Return each group's `n_sites` and closest site pair at any distance. Nulls form a group."""
    # Wrap the key in a struct to make the joins null-safe.
    keyed_sites = materialize(
        sites.select(F.struct(group_col).alias("key"), *POSITION_COLUMNS)
    )
    candidates = limit_pole_duplicates(keyed_sites, 2, ["key"]).withColumns(
        to_cartesian()
    )
    with_radii = materialize(
        lookup_join(candidates, _compute_search_radii(candidates, 1, ["key"]), ["key"])
    )
    pairs = grid.find_pairs_within_chord(with_radii, F.col("reach"), ["key", "reach"])
    closest = top_per_group(pairs, ["key"], _site_pair_order(), 1)
    group_sizes = keyed_sites.groupBy("key").agg(F.count("*").alias("n_sites"))
    return closest.join(group_sizes, "key").select(
        "key.*", "n_sites", "lat1", "lon1", "lat2", "lon2", "distance"
    )


def update_closest_site_pairs(
    current_pairs: DataFrame,
    get_nearby_sites: Callable[[float], DataFrame],
    new_sites: DataFrame,
    k: int = N_CLOSEST_PAIRS,
) -> DataFrame:
    """Incrementally update `current_pairs`, the `k` closest site pairs, with `new_sites`.

    The search radius is bounded by both the k-th current distance and the bound computed from
    `new_sites`. `get_nearby_sites` must return at least the existing sites within that radius of a
    new site. Both sets are sparse at that radius, so the join is linear. All inputs should be
    tables or materialized.
    """
    new_sites = limit_pole_duplicates(new_sites, k + 1)
    radius_km = arc_km(
        _compute_global_search_radius(new_sites.withColumns(to_cartesian()), k)
    )
    n_pairs, max_distance_km = current_pairs.agg(
        F.count("*"), F.max("distance")
    ).first()
    if n_pairs == k:
        radius_km = min(radius_km, max_distance_km)

    site1, site2 = (
        F.expr(f"struct(lat{side} AS lat, lon{side} AS lon)") for side in "12"
    )
    new_pairs = (
        grid.RadiusIndex(
            get_nearby_sites(radius_km + DISTANCE_TOLERANCE_KM).unionByName(new_sites),
            radius_km + DISTANCE_TOLERANCE_KM,
        )
        .join(new_sites)
        .filter(site1 != site2)
        .select(
            F.least(site1, site2).alias("first"),
            F.greatest(site1, site2).alias("second"),
        )
        .select("first.*", "second.*")
        .toDF("lat1", "lon1", "lat2", "lon2")
        .withColumn("distance", haversine_km("lat1", "lon1", "lat2", "lon2"))
    )
    return _top_k_site_pairs(current_pairs.unionByName(new_pairs).distinct(), k)


def _top_k_site_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return pairs.orderBy(*_site_pair_order()).limit(k)


def _site_pair_order() -> list[Column | str]:
    return [distance_sort_key(), "lat1", "lon1", "lat2", "lon2"]


def _top_k_per_position(points: DataFrame, k: int) -> DataFrame:
    """Keep the first `k` rows of each of the k + 1 smallest ids per position, adding `id_rank`.

    Any pair involving a dropped row ranks below k retained pairs at the same distance. Pruning
    therefore caps the rows per position without changing the result.
    """
    top_rows = top_per_group(
        points.dropna(subset="id"), [*POSITION_COLUMNS, "id"], ["name"], k
    )
    id_rank = F.dense_rank().over(Window.partitionBy(*POSITION_COLUMNS).orderBy("id"))
    return (
        top_rows.drop("pos")
        .withColumn("id_rank", id_rank)
        .filter(F.col("id_rank") <= k + 1)
    )


def _top_k_point_pairs(pairs: DataFrame, k: int) -> DataFrame:
    return (
        pairs.filter("id1 < id2")
        .select(*_POINT_PAIR_COLUMNS)
        .orderBy(*_POINT_PAIR_ORDER)
        .limit(k)
    )


def _find_candidate_point_pairs(points: DataFrame, k: int) -> DataFrame:
    """Return a superset of the `k` closest pairs with id1 < id2.

    A cell holds few distinct ids, but any number of points per id. Pairing the ids before joining
    their points back avoids comparing points that share an id.
    """
    radius = F.lit(_compute_global_search_radius(points, k, unlike="id"))
    left = grid.with_grid_cell(points, radius)
    right = grid.explode_to_nearby_cells(points, radius)
    right_ids = right.select(*grid.CELL, "id2").distinct()
    candidates = grid.join_cells(left, right_ids).filter("id1 < id2")
    return grid.with_distance(grid.join_cells(right, candidates, by=["id2"]), radius)


def _compute_global_search_radius(
    points: DataFrame, k: int, unlike: str | None = None
) -> float:
    row = _compute_search_radii(
        points.withColumn("key", F.lit(0)), k, ["key"], unlike
    ).first()
    return row["reach"] if row else DISTANCE_TOLERANCE_KM


def _compute_search_radii(
    points: DataFrame, k: int, by: Sequence[str], unlike: str | None = None
) -> DataFrame:
    """Compute `reach`, an upper bound on the chord length of each group's `k` closest pairs.

    If `unlike` is set, only pairs that differ in that column count. Large groups are salted, and
    each salt bucket is Z-ordered independently. Below the curve's resolution the order is random,
    which still leaves few pairs within the bound (Rabin, 1976).
    """
    z_window = Window.partitionBy(*by, SALT).orderBy(
        z_order(), F.xxhash64(*POSITION_COLUMNS)
    )
    dx, dy, dz = (F.lead(axis).over(z_window) - F.col(axis) for axis in AXES)
    distance = F.sqrt(dx * dx + dy * dy + dz * dz)
    if unlike:
        distance = F.when(F.lead(unlike).over(z_window) != F.col(unlike), distance)
    # Unpaired rows default to the Earth's diameter, so a group with few pairs keeps them all.
    distances = add_salt(
        points, by, detect_hot_keys(points, by, grid.POINTS_PER_TASK)
    ).select(*by, F.nvl(distance, F.lit(2 * EARTH_RADIUS_KM)).alias("step"))
    shortest = top_per_group(distances, by, ["step"], k)
    return shortest.groupBy(*by).agg(
        (F.max("step") + DISTANCE_TOLERANCE_KM).alias("reach")
    )
