"""Grouping sites that chains of short steps connect.

The pairs within a step of each other are never listed, since a crowded field has quadratically
many. Each tile first merges its own sites into *pieces*. A site that comes within a step of
several pieces joins them, and only that much smaller graph is resolved across the cluster.

Nor does a site visit every tile of a crowd. Tiles that lie wholly within its step are counted
unseen, and linked narrow tiles make one piece, whose sites do not visit each other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordfall.functions.constants import nested_literal
from wordfall.functions.sphere import (
    to_cartesian,
    chord_km,
    haversine_km,
    mean_position,
)
from wordfall.operators.common.components import connected_components, label_components
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import lookup_join
from wordfall.operators.geo.kdtree import BoxTree, KdTree
from wordfall.operators.geo.points import POSITION_COLUMNS
from wordfall.operators.geo.tiles import (
    Tiling,
    iter_query_chunks,
    build_tiling,
    index_by_position,
    to_position_matrix,
    search_tiles,
    tile_sites,
)

# Tiles are made of whole cubes this many steps wide, as long as that does not overfill them.
GRAIN_STEPS = 4


def find_strewn_fields(sites: DataFrame, step_km: float = 1.0) -> DataFrame:
    """The field of each site (lat, lon, n): all sites that steps of at most `step_km` lead to.

    A field is named by its smallest site (field_lat, field_lon). `n_sites` is its size and
    `n_records` the sum of its `n`.
    """
    members = _assign_sites_to_fields(sites, step_km)
    fields = members.groupBy("chain").agg(
        F.min(F.struct(*POSITION_COLUMNS)).alias("field"),
        F.count("*").alias("n_sites"),
        F.sum("n").alias("n_records"),
    )
    return lookup_join(members, fields, ["chain"]).select(
        *POSITION_COLUMNS, *_flatten_position("field"), "n_sites", "n_records"
    )


def profile_strewn_fields(sites: DataFrame, step_km: float = 1.0) -> DataFrame:
    """One row per strewn field of two or more sites (lat, lon, n, mass).

    Besides its name and size it has the `total_mass`, the centre of its sites, and the `radius_km`
    from there to the furthest of them.
    """
    members = _assign_sites_to_fields(sites, step_km)
    centres = members.groupBy("chain").agg(mean_position().alias("centre"))
    fields = (
        lookup_join(members, centres, ["chain"])
        .groupBy("chain", "centre")
        .agg(
            F.min(F.struct(*POSITION_COLUMNS)).alias("field"),
            F.count("*").alias("n_sites"),
            F.sum("n").alias("n_records"),
            F.sum("mass").alias("total_mass"),
            F.max(haversine_km("lat", "lon", "centre.lat", "centre.lon")).alias(
                "radius_km"
            ),
        )
    )
    sizes = ["radius_km", "n_sites", "n_records", "total_mass"]
    return fields.filter("n_sites > 1").select(
        *_flatten_position("field"), *_flatten_position("centre"), *sizes
    )


def density_clusters(
    sites: DataFrame, step_km: float = 1.0, min_sites: int = 5
) -> DataFrame:
    """DBSCAN over sites, with a result that does not depend on the order of the rows.

    `n_near` counts the sites within `step_km`, the site itself included. Its `kind` is 'core' with
    `min_sites` of them, else 'border' if one of them is core, else 'noise'. Chains of core sites
    form a cluster, named by its smallest core site (cluster_lat, cluster_lon). A border site joins
    the cluster with the smallest name within its reach.
    """
    step = chord_km(step_km)
    tiling = _index_and_tile_sites(sites.select(*POSITION_COLUMNS), step)
    counted = _with_neighbour_counts(tiling, step).withColumn(
        "links", F.col("n_near") >= min_sites
    )
    cores = build_tiling(counted.filter("links"), tiling.sample, len(tiling.sizes))
    members = _find_components_in_radius(counted, cores, step)

    names = (
        members.filter("links")
        .groupBy("chain")
        .agg(F.min(F.struct(*POSITION_COLUMNS)).alias("name"))
    )
    named = (
        lookup_join(members, names, ["chain"])
        .unionByName(counted, allowMissingColumns=True)
        .groupBy(*POSITION_COLUMNS, "n_near", "links")
        .agg(F.min("name").alias("cluster"))
    )
    kind = F.expr(
        "CASE WHEN links THEN 'core' WHEN cluster IS NULL THEN 'noise' ELSE 'border' END"
    )
    return named.select(
        *POSITION_COLUMNS, "n_near", kind.alias("kind"), *_flatten_position("cluster")
    )


def _flatten_position(position: str) -> list[Column]:
    """A struct column (lat, lon) as two columns that start with its name."""
    return [
        F.col(position)[axis].alias(f"{position}_{axis}") for axis in POSITION_COLUMNS
    ]


def _assign_sites_to_fields(sites: DataFrame, step_km: float) -> DataFrame:
    tiling = _index_and_tile_sites(
        sites.withColumn("links", F.lit(True)), chord_km(step_km)
    )
    return _find_components_in_radius(tiling.sites, tiling, chord_km(step_km))


def _index_and_tile_sites(sites: DataFrame, step: float) -> Tiling:
    sites = materialize(
        sites.withColumns({"site": F.monotonically_increasing_id(), **to_cartesian()})
    )
    return tile_sites(sites, sites.count(), GRAIN_STEPS * step)


def _with_neighbour_counts(tiling: Tiling, step: float) -> DataFrame:
    """The tiled sites with the number `n_near` of sites within a step."""
    look_around = partial(
        _split_tiles_by_coverage,
        tiling.boxes,
        np.append(0, tiling.sizes.cumsum()),
        step,
    )

    def route(queries: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        _, query, tile = look_around(to_position_matrix(queries))
        return query, tile, np.full(len(query), step)

    queries = tiling.sites.withColumnRenamed("tile", "home")
    unseen = queries.withColumn(
        "n", index_by_position(lambda origins: look_around(origins)[0])
    )
    counts = search_tiles(
        queries, tiling, route, partial(_count_neighbours, step), "n bigint"
    )
    summed = (
        counts.union(unseen).groupBy(*queries.columns).agg(F.sum("n").alias("n_near"))
    )
    return materialize(summed.withColumnRenamed("home", "tile"))


def _split_tiles_by_coverage(
    boxes: BoxTree, sites_before: np.ndarray, step: float, origins: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each origin's number of sites in tiles wholly within a step, and the (query, tile) that are
    partly so."""
    counts = np.zeros(origins.shape[1], np.int64)

    def enter(depth, query, node, near, far):
        sizes = np.diff(sites_before[:: (len(sites_before) - 1) >> depth])
        np.add.at(counts, query[far <= step], sizes[node[far <= step]])
        return (near <= step) & (far > step)

    return counts, *boxes.descend(origins, enter)


def _label_compact_tiles(tiling: Tiling, step: float) -> np.ndarray:
    """For each tile no wider than a step, a negative piece that those with linked anchors share.
    For other tiles, 0."""
    low, high = tiling.boxes.levels[-1]
    narrow = np.flatnonzero(np.linalg.norm(high - low, axis=0) <= step)
    crowds = np.zeros(len(tiling.sizes), np.int64)
    if len(narrow):
        anchors = KdTree(tiling.anchors[:, narrow])
        crowds[narrow[anchors.order]] = -1 - _label_local_components(anchors, step)
    return crowds


def _route_outside_component(
    boxes: BoxTree, crowds: np.ndarray, step: float, queries: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The route to the tiles within a step, except those of the query's own `crowd`."""
    own = queries["crowd"].to_numpy()
    changes = np.cumsum(np.diff(crowds, prepend=0) != 0)

    def enter(depth, query, node, near, far):
        first = node * (len(crowds) >> depth)
        last = (node + 1) * (len(crowds) >> depth) - 1
        is_home = (
            (own[query] < 0)
            & (crowds[first] == own[query])
            & (changes[first] == changes[last])
        )
        return (near <= step) & ~is_home

    query, tile = boxes.descend(to_position_matrix(queries), enter)
    return query, tile, np.full(len(query), step)


def _find_components_in_radius(
    sites: DataFrame, linking: Tiling, step: float
) -> DataFrame:
    """The tiled sites with each `chain` that they are within a step of.

    Chains are made of the `linking` sites, those for which the column `links` is true. Such a site
    has exactly one row; any other has as many as the pieces that it touches.
    """
    crowds = _label_compact_tiles(linking, step)
    crowd = nested_literal(crowds.tolist(), "array<bigint>")[F.col("tile")]
    queries = sites.withColumn(
        "crowd", F.when(F.col("links"), crowd).otherwise(0)
    ).drop("tile")
    route = partial(_route_outside_component, linking.boxes, crowds, step)
    touches = search_tiles(
        queries,
        linking,
        route,
        partial(_find_adjacent_components, crowds, step),
        "piece long",
    )
    touches = touches.union(
        queries.filter("crowd < 0").withColumn("piece", F.col("crowd"))
    )
    # A site touches only a few pieces in each of the tiles that it reaches.
    first_piece = F.min("piece").over(Window.partitionBy("site"))
    touches = (
        touches.repartition("site").distinct().withColumn("first_piece", first_piece)
    )
    touches = materialize(touches.drop("crowd"))

    joins = touches.filter("links").selectExpr("first_piece AS a", "piece AS b")
    merged = connected_components(joins).withColumnRenamed("node", "piece")
    members = touches.filter("piece = first_piece OR NOT links")
    chained = lookup_join(members, merged, ["piece"], "left")
    return materialize(chained.withColumn("chain", F.nvl("component", "piece")))


def _count_neighbours(
    step: float, visits: pa.Table, sites: pa.Table
) -> Iterator[tuple]:
    tree = KdTree(to_position_matrix(sites))
    origins = to_position_matrix(visits)
    for chunk in iter_query_chunks(visits.num_rows):
        yield chunk, [tree.count_within(origins[:, chunk], step)]


def _find_adjacent_components(
    crowds: np.ndarray, step: float, visits: pa.Table, sites: pa.Table
) -> Iterator[tuple]:
    """The pieces of a tile that each visitor touches, named by their crowd or lowest `site`."""
    tree = KdTree(to_position_matrix(sites))
    origins = to_position_matrix(visits)
    pieces = _label_local_components(tree, step)
    names = np.full(
        tree.size, crowds[sites["tile"][0].as_py()] or np.iinfo(np.int64).max
    )
    np.minimum.at(names, pieces, sites["site"].to_numpy()[tree.order])
    for chunk in iter_query_chunks(visits.num_rows):
        query, piece = tree.labels_within(origins[:, chunk], step, pieces)
        yield chunk[query], [names[piece]]


def _label_local_components(tree: KdTree, step: float) -> np.ndarray:
    """A label per point of a tree that is the same for all points which steps connect."""
    huddles, links = tree.huddles(step), []
    for chunk in iter_query_chunks(tree.size):
        query, other = tree.labels_within(tree.points[:, chunk], step, huddles)
        links.append(np.stack([huddles[chunk[query]], other]))
    return label_components(tree.size, *np.concatenate(links, axis=1))[huddles]
