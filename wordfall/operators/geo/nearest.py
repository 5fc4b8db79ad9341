"""Exact nearest-neighbour search on the sphere, with no distance limit."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordfall.functions.sphere import (
    AXES,
    DISTANCE_TOLERANCE_KM,
    to_cartesian,
    haversine_km,
    distance_sort_key,
)
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.ranking import top_per_group
from wordfall.operators.geo.kdtree import LEAF_SIZE, KdTree
from wordfall.operators.geo.points import (
    POSITION_COLUMNS,
    add_column_suffix,
    limit_pole_duplicates,
)
from wordfall.operators.geo.tiles import (
    TileSearch,
    as_table_function,
    iter_query_chunks,
    to_position_matrix,
    search_tiles,
    tile_sites,
    make_radius_router,
)

# Broadcast up to this many targets to avoid shuffling the queries.
BROADCAST_TARGETS = 2000


def nearest_other_sites(sites: DataFrame) -> DataFrame:
    """Return each site with its nearest other site (near_lat, near_lon), or nulls if none."""
    sites = materialize(sites.select(*POSITION_COLUMNS))
    is_self = F.expr("lat1 = lat2 AND lon1 = lon2")
    sort_keys = [is_self, distance_sort_key(), "lat2", "lon2"]
    nearest = top_per_group(
        _find_knn_candidates(sites, limit_pole_duplicates(sites, 2), 2),
        ["lat1", "lon1"],
        sort_keys,
        1,
    )
    return nearest.select(
        F.col("lat1").alias("lat"),
        F.col("lon1").alias("lon"),
        F.when(~is_self, F.col("lat2")).alias("near_lat"),
        F.when(~is_self, F.col("lon2")).alias("near_lon"),
        F.when(~is_self, F.col("distance")).alias("distance"),
    )


def nearest_sites(
    queries: DataFrame, key: str, sites: DataFrame, k: int = 3
) -> DataFrame:
    """Find the `k` nearest sites for each query (`key`, lat, lon).

    Return (`key`, pos, lat, lon, distance). Ties are broken by ascending site lat, then lon.
    """
    candidates = _find_knn_candidates(
        queries, limit_pole_duplicates(materialize(sites), k), k
    ).dropna(subset="distance")
    nearest = top_per_group(
        candidates, [f"{key}1"], [distance_sort_key(), "lat2", "lon2"], k
    )
    return nearest.selectExpr(
        f"{key}1 AS {key}", "pos", "lat2 AS lat", "lon2 AS lon", "distance"
    )


def assign_to_nearest(sites: DataFrame, targets: DataFrame, key: str) -> DataFrame:
    """Add the `key` and `distance` of the nearest target (`key`, lat, lon) to each site.

    Ties are broken by ascending key. Both columns are null if there are no targets.
    """
    # Deduplicate targets by position, since only the smallest key can be selected.
    # Longitude is ignored at the poles, where all longitudes are the same point.
    by_position = targets.groupBy("lat", F.when(F.abs("lat") < 90, F.col("lon")))
    unique_targets = by_position.agg(
        F.min(key).alias(key), F.min_by("lon", key).alias("lon")
    )
    candidates = _find_knn_candidates(
        sites, materialize(unique_targets.select(key, *POSITION_COLUMNS)), 1
    )
    nearest = top_per_group(
        candidates, ["lat1", "lon1"], [distance_sort_key(), f"{key}2"], 1
    )
    return nearest.selectExpr(
        *(f"{name}1 AS {name}" for name in sites.columns),
        f"{key}2 AS {key}",
        "distance",
    )


def _find_knn_candidates(queries: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """Pair each query with its `k` nearest targets, including ties, and add their `distance`.

    `targets` should be materialized. Query columns get suffix 1 and target columns suffix 2. The
    result may include a few extra candidates, so callers must rank it. If there are no targets,
    each query is returned once with null target columns.
    """
    queries = add_column_suffix(queries.withColumns(to_cartesian()), "1", AXES)
    targets = add_column_suffix(targets.withColumns(to_cartesian()), "2", AXES)
    n_targets = targets.count()
    target_schema = targets.drop(*AXES).schema
    search = partial(_find_nearest, k, target_schema.names)
    if not n_targets:
        pairs = queries.unionByName(targets, allowMissingColumns=True)
    elif n_targets <= BROADCAST_TARGETS:
        pairs = _broadcast_search(queries, targets.toArrow(), search, target_schema)
    else:
        tiling = tile_sites(targets, n_targets)
        # The sample is a subset of the targets, so its k-th nearest point bounds the search radius.
        compute_radius = partial(
            _compute_knn_radius, k, _build_kdtree(k, tiling.sample)
        )
        pairs = search_tiles(
            queries,
            tiling,
            make_radius_router(tiling.boxes, compute_radius),
            search,
            target_schema,
        )
    return pairs.drop(*AXES).withColumn(
        "distance", haversine_km("lat1", "lon1", "lat2", "lon2")
    )


def _broadcast_search(
    queries: DataFrame, targets: pa.Table, search: TileSearch, target_schema: StructType
) -> DataFrame:
    """Search all targets as a single tile that is sent to every query partition."""
    output_schema = StructType([*queries.schema, *target_schema])
    search_table = as_table_function(search, output_schema)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from search_table(pa.table(batch), targets).to_batches()

    return queries.withColumn("reach", F.lit(math.inf)).mapInArrow(
        search_batches, output_schema
    )


def _build_kdtree(k: int, points: np.ndarray) -> KdTree:
    return KdTree(points, max(k, LEAF_SIZE))


def _compute_knn_radius(k: int, tree: KdTree, origins: np.ndarray) -> np.ndarray:
    _, _, radius = tree.nearest(origins, k, DISTANCE_TOLERANCE_KM)
    return radius


def _find_nearest(
    k: int, names: list[str], visits: pa.Table, targets: pa.Table
) -> Iterator[tuple]:
    tree = _build_kdtree(k, to_position_matrix(targets))
    origins = to_position_matrix(visits)
    radii = visits["reach"].to_numpy()
    target_values = targets.select(names)
    for chunk in iter_query_chunks(visits.num_rows):
        query, point, _ = tree.nearest(
            origins[:, chunk], k, DISTANCE_TOLERANCE_KM, radii[chunk]
        )
        yield chunk[query], target_values.take(tree.order[point]).columns
