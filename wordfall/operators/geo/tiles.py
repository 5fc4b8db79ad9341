"""Spatial partitioning of sites into compact, balanced tiles, and distributed search over them.

A fixed grid does not support searches with an unknown radius, and it puts a dense area into a
single cell. Tiles adapt to the data instead: their boundaries are the median splits of a k-d tree
built on a small sample. Each query is routed to the few tiles within its search radius, and each
task searches one tile for a bounded number of queries. The sample only determines the boundaries;
every site is assigned to a tile.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordfall.functions.constants import nested_literal
from wordfall.functions.sphere import AXES
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import (
    SALT,
    detect_hot_keys,
    replicate_for_salts,
    add_salt,
)
from wordfall.operators.geo.kdtree import BoxTree, KdTree
from wordfall.sources.schemas import to_struct_type

SITES_PER_TILE = 200_000

# Tiles are hash-partitioned, so the load is only balanced with several tiles per partition.
TILES_PER_CORE = 8

QUERIES_PER_TASK = 600_000

# Together these cap the sample at about three million positions (75 MB). If the number of sites
# exceeds the tiles' target capacity, each tile is searched in several slices.
MAX_TILES = 2**16
SAMPLE_PER_TILE = 32

# This chunk size keeps a search's intermediate arrays in the CPU cache.
QUERIES_PER_CHUNK = 1024

# Takes a batch of queries. Returns the query index, tile and search radius of each query-tile pair.
TileRouter = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]

# Takes the queries routed to a tile, with their search radius in `reach`, and the tile's sites.
# Yields pairs of an array of query indexes and a list of result columns for those queries.
TileSearch = Callable[[pa.Table, pa.Table], Iterator[tuple[np.ndarray, list]]]


class Tiling(NamedTuple):
    """Sites with their `tile`, the sample used to build the tiles, and each tile's bounding box,
    site count and anchor (the position of one representative site)."""

    sites: DataFrame
    sample: np.ndarray
    boxes: BoxTree
    sizes: np.ndarray
    anchors: np.ndarray


def tile_sites(
    sites: DataFrame, n_sites: int, cube_size_km: float | None = None
) -> Tiling:
    """Partition `n_sites` materialized sites with the columns x, y and z into tiles.

    A grid cube of side `cube_size_km` is only split if it exceeds the target number of sites per
    tile. This prevents dense clusters from being split further just because there are more cores.
    """
    n_cores = sites.sparkSession.sparkContext.defaultParallelism
    target_tiles = max(n_sites / SITES_PER_TILE, TILES_PER_CORE * n_cores)
    n_tiles = min(2 ** math.ceil(math.log2(target_tiles)), MAX_TILES)
    tree = KdTree(_sample_positions(sites, n_sites, n_tiles), SAMPLE_PER_TILE)
    partitioner = (
        _make_cube_partitioner(tree, n_sites, cube_size_km)
        if cube_size_km
        else tree.leaf_of
    )
    tiled_sites = materialize(sites.withColumn("tile", index_by_position(partitioner)))
    return build_tiling(tiled_sites, tree.points, 2**tree.depth)


def build_tiling(tiled_sites: DataFrame, sample: np.ndarray, n_tiles: int) -> Tiling:
    """Build a `Tiling` from materialized sites that already have a `tile` column."""
    bounds = [F.array(*map(agg_fn, AXES)) for agg_fn in (F.min, F.max)]
    tile_stats = tiled_sites.groupBy("tile").agg(
        *bounds,
        F.count("*"),
        F.array(*(F.min_by(axis, F.xxhash64(*AXES)) for axis in AXES)),
    )
    low, high, anchors = np.full((3, len(AXES), n_tiles), np.inf)
    high, sizes = -high, np.zeros(n_tiles, np.int64)
    for tile, *stats in tile_stats.collect():
        low[:, tile], high[:, tile], sizes[tile], anchors[:, tile] = stats
    return Tiling(tiled_sites, sample, BoxTree(low, high), sizes, anchors)


def make_radius_router(
    boxes: BoxTree, radius_fn: Callable[[np.ndarray], np.ndarray]
) -> TileRouter:
    """Build a router that sends each query to every tile within its search radius.

    `radius_fn` maps query positions to radii, expressed as chord lengths.
    """

    def route(queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        radii = radius_fn(to_position_matrix(queries))
        query_idx, tile_ids = boxes.leaves_within(to_position_matrix(queries), radii)
        return query_idx, tile_ids, radii[query_idx]

    return route


def search_tiles(
    queries: DataFrame,
    tiling: Tiling,
    route: TileRouter,
    search: TileSearch,
    result_schema: StructType | str,
) -> DataFrame:
    """Return one row per `search` match: the query's columns (x, y, z, ...), then `result_schema`.

    To handle skew, oversized tiles are split into slices, all of which are searched. Tiles that
    receive too many queries are replicated, and the queries are salted across the replicas.
    """
    schema = StructType([*queries.schema, *to_struct_type(result_schema)])
    keys = ["tile", "slice"]
    slices = np.maximum(tiling.sizes // (2 * SITES_PER_TILE), 1)
    routed_queries = materialize(_visits(queries, route, slices))
    n_slices = nested_literal(slices.tolist(), "array<int>")[F.col("tile")]
    sites = tiling.sites.withColumn("slice", F.pmod(F.xxhash64(*AXES), n_slices))
    hot_keys = detect_hot_keys(routed_queries, keys, QUERIES_PER_TASK)
    salted_queries = add_salt(routed_queries, keys, hot_keys).groupBy(*keys, SALT)
    replicated_sites = replicate_for_salts(sites, keys, hot_keys).groupBy(*keys, SALT)
    return salted_queries.cogroup(replicated_sites).applyInArrow(
        as_table_function(search, schema), schema
    )


def as_table_function(
    search: TileSearch, schema: StructType
) -> Callable[..., pa.Table]:
    """Wrap `search` to return an Arrow table of the leading query columns and the result columns."""
    arrow_schema = to_arrow_schema(schema)

    def search_tile(queries: pa.Table, sites: pa.Table) -> pa.Table:
        if not queries.num_rows or not sites.num_rows:
            return arrow_schema.empty_table()
        queries, tables = queries.combine_chunks(), []
        for query_idx, result_columns in search(queries, sites.combine_chunks()):
            query_columns = queries.take(query_idx).columns[
                : len(arrow_schema) - len(result_columns)
            ]
            tables.append(
                pa.table([*query_columns, *result_columns], schema=arrow_schema)
            )
        return pa.concat_tables(tables)

    return search_tile


def iter_query_chunks(n_queries: int) -> Iterator[np.ndarray]:
    """Yield query indexes in chunks of at most `QUERIES_PER_CHUNK`."""
    for start in range(0, n_queries, QUERIES_PER_CHUNK):
        yield np.arange(start, min(start + QUERIES_PER_CHUNK, n_queries))


def to_position_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Stack the columns x, y and z into a matrix of shape (3, n)."""
    return np.stack([rows[axis].to_numpy() for axis in AXES])


def index_by_position(index_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Return a bigint column computed by applying `index_fn` to each batch's position matrix."""

    def compute_index(x: pa.Array, y: pa.Array, z: pa.Array) -> pa.Array:
        return pa.array(index_fn(np.stack([x, y, z])))

    return F.arrow_udf(compute_index, "bigint")(*AXES)


def _visits(queries: DataFrame, route: TileRouter, slices: np.ndarray) -> DataFrame:
    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_idx, tile_ids, radii = route(batch)
            for slice_id in range(slices[tile_ids].max(initial=0)):
                pair_idx = np.flatnonzero(slices[tile_ids] > slice_id)
                routing_columns = [
                    tile_ids[pair_idx],
                    np.full(len(pair_idx), slice_id),
                    radii[pair_idx],
                ]
                yield pa.record_batch(
                    [*batch.take(query_idx[pair_idx]).columns, *routing_columns],
                    schema.names,
                )

    schema = StructType(
        [*queries.schema, *to_struct_type("tile bigint, slice bigint, reach double")]
    )
    return queries.mapInArrow(route_batches, schema)


def _make_cube_partitioner(
    tree: KdTree, n_sites: int, cube_size_km: float
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a partitioner that assigns each position to the tile containing its cube's centre.

    If the sample shows that a cube is oversized, its positions are assigned individually.
    """

    def get_cube_ids(points: np.ndarray) -> np.ndarray:
        return np.array([2**42, 2**21, 1]) @ np.floor(points / cube_size_km).astype(
            np.int64
        )

    cube_ids, counts = np.unique(get_cube_ids(tree.points), return_counts=True)
    oversized_cubes = cube_ids[counts * n_sites > SITES_PER_TILE * tree.size]

    def assign_tiles(points: np.ndarray) -> np.ndarray:
        centres = (np.floor(points / cube_size_km) + 0.5) * cube_size_km
        return tree.leaf_of(
            np.where(np.isin(get_cube_ids(points), oversized_cubes), points, centres)
        )

    return assign_tiles


def _sample_positions(sites: DataFrame, n_sites: int, n_tiles: int) -> np.ndarray:
    """Sample one to two times `SAMPLE_PER_TILE` positions per tile, or all if there are fewer."""
    fraction = min(1.0, 1.5 * n_tiles * SAMPLE_PER_TILE / max(n_sites, 1))
    sample = sites.select(*AXES).sample(fraction, seed=0).toArrow()
    # For empty input, use a dummy point to produce a single empty tile.
    return to_position_matrix(sample) if sample.num_rows else np.zeros((len(AXES), 1))
