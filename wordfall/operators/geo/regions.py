"""Spherical k-means clustering of sites into compact regions.

The iteration is implemented here because MLlib's k-means may return empty clusters or fewer than
requested, and tests convergence on centroid movement rather than cost reduction.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.sphere import AXES, EARTH_RADIUS_KM, to_cartesian, haversine_km
from wordfall.operators.common.lineage import materialize
from wordfall.operators.geo.points import POSITION_COLUMNS
from wordfall.operators.geo.tiles import index_by_position, to_position_matrix

SEED_CANDIDATES_PER_REGION = 100

# Mean squared distances (km^2) below this are rounding noise: sites coincide with their centroid.
_COST_EPSILON = 1e-20


def site_regions(
    sites: DataFrame, k: int = 20, min_gain: float = 0.005, max_iterations: int = 200
) -> DataFrame:
    """Return each site with its zero-based `region`, the region's centroid and `distance` to it.

    Produces min(k, number of sites) non-empty regions, with each site assigned to its nearest
    centroid. Iteration stops when another update would reduce the total squared Euclidean distance
    by less than the fraction `min_gain`. Each iteration takes one pass and collects k rows.
    """
    sites = materialize(sites.select(*POSITION_COLUMNS).withColumns(to_cartesian()))
    hash_ordered = sites.orderBy(F.xxhash64(*POSITION_COLUMNS), *POSITION_COLUMNS)
    centroids = _init_centroids(
        _collect_first_positions(hash_ordered, k * SEED_CANDIDATES_PER_REGION), k
    )
    for _ in range(max_iterations):
        assigned = _assign_to_centroids(sites, centroids)
        new_centroids = _update_centroids(assigned, centroids, min_gain)
        if new_centroids is None:
            return _with_centroid_columns(assigned, centroids)
        centroids = new_centroids
    raise RuntimeError(
        f"The centres have not settled after {max_iterations} iterations"
    )


def _collect_first_positions(ordered_sites: DataFrame, n: int) -> np.ndarray:
    return to_position_matrix(ordered_sites.limit(n).select(*AXES).toArrow()).T


def _init_centroids(candidates: np.ndarray, k: int) -> np.ndarray:
    """Initialize centroids with greedy k-means++.

    Each step samples several candidates weighted by squared distance and keeps the one that
    minimizes the total cost.
    """
    if not len(candidates):
        return np.array([[EARTH_RADIUS_KM, 0.0, 0.0]])
    rng = np.random.default_rng(0)
    selected = [0]
    cost = ((candidates - candidates[0]) ** 2).sum(axis=1)
    while len(selected) < k and cost.any():
        trials = rng.choice(len(candidates), size=32, p=cost / cost.sum())
        trial_costs = np.minimum(
            cost, ((candidates - candidates[trials, None]) ** 2).sum(axis=2)
        )
        best_trial = trial_costs.sum(axis=1).argmin()
        selected.append(trials[best_trial])
        cost = trial_costs[best_trial]
    return candidates[selected]


def _assign_to_centroids(sites: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid's index as `region`, and the squared distance to it as `cost`."""

    def find_nearest_centroid(points: np.ndarray) -> np.ndarray:
        return ((points - centroids[:, :, None]) ** 2).sum(axis=1).argmin(axis=0)

    dx, dy, dz = (
        F.col(axis) - _lookup_by_region(centroids[:, i]) for i, axis in enumerate(AXES)
    )
    assigned = sites.withColumn("region", index_by_position(find_nearest_centroid))
    return assigned.withColumn("cost", dx * dx + dy * dy + dz * dz)


def _update_centroids(
    assigned: DataFrame, centroids: np.ndarray, min_gain: float
) -> np.ndarray | None:
    """Return the updated centroids, or None if they have converged."""
    region_stats = assigned.groupBy("region").agg(
        F.count("*").alias("n"),
        F.sum("cost").alias("cost"),
        F.array(*map(F.sum, AXES)).alias("pull"),
    )
    new_centroids = centroids.copy()
    empty_regions = set(range(len(centroids)))
    n_sites = cost = gain = 0.0
    for row in region_stats.collect():
        empty_regions.remove(row.region)
        n_sites, cost = n_sites + row.n, cost + row.cost
        weight = np.linalg.norm(row.pull) / EARTH_RADIUS_KM
        if weight and row.cost > _COST_EPSILON * row.n:
            new_centroids[row.region] = np.array(row.pull) / weight
            gain += (
                weight
                * ((new_centroids[row.region] - centroids[row.region]) ** 2).sum()
            )
    if empty_regions and n_sites:
        new_centroids[sorted(empty_regions)] = _collect_first_positions(
            assigned.orderBy(F.desc("cost")), len(empty_regions)
        )
        return new_centroids
    return new_centroids if gain > min_gain * cost else None


def _with_centroid_columns(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    x, y, z = centroids.T
    lat = np.degrees(np.arctan2(z, np.hypot(x, y)))
    lon = np.degrees(np.arctan2(y, x))
    centroid_columns = {
        "centre_lat": _lookup_by_region(lat),
        "centre_lon": _lookup_by_region(lon),
    }
    with_centroids = assigned.select(*POSITION_COLUMNS, "region").withColumns(
        centroid_columns
    )
    return with_centroids.withColumn(
        "distance", haversine_km("lat", "lon", "centre_lat", "centre_lon")
    )


def _lookup_by_region(values: np.ndarray) -> Column:
    return F.lit(values.tolist())[F.col("region").cast("int")]
