import random

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.tables import sites, table
from wordfall.operators.geo import tiles
from wordfall.operators.geo.clusters import (
    density_clusters,
    profile_strewn_fields,
    find_strewn_fields,
)


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize("step_km", [1.0, 1500.0])
def test_strewn_fields_match_brute_force_connected_components(spark, step_km):
    coords = brute_force.generate_edge_case_sites(1)
    result_df = find_strewn_fields(
        sites(spark, coords).withColumn("n", F.lit(2)), step_km
    )
    assert_rows_equal(
        result_df, brute_force.strewn_fields(dict.fromkeys(coords, 2), step_km)
    )


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize("step_km", [1.0, 2000.0])
def test_density_clusters_match_reference_dbscan(spark, step_km):
    coords = brute_force.generate_edge_case_sites(2)
    expected = brute_force.density_clusters(coords, step_km)
    assert {row[3] for row in expected} == {"core", "border", "noise"}
    assert_rows_equal(density_clusters(sites(spark, coords), step_km), expected)


@pytest.mark.usefixtures("any_limits")
def test_strewn_field_spanning_antimeridian_contains_its_centroid(spark):
    rows = [
        (0, 179.997, 2, 5.0),
        (0, -179.998, 1, None),
        (0, -179.993, 1, 1.5),
        (9, 9, 7, 1.0),
    ]
    profiles_df = profile_strewn_fields(
        table(spark, rows, "lat double, lon double, n bigint, mass double")
    )
    radius = brute_force.haversine_distance((0, 0), (0, 0.005))
    assert_rows_equal(profiles_df, [(0, -179.998, 0, -179.998, radius, 3, 4, 6.5)])


def test_border_site_does_not_merge_clusters(spark):
    west = [(0.0, 10 - 0.001 * i) for i in (8, 10, 11, 12, 13)]
    east = [(0.0, 10 + 0.001 * i) for i in (8, 10, 11, 12, 13)]
    result_df = density_clusters(sites(spark, [*west, (0.0, 10.0), *east]))
    assert_rows_equal(
        result_df.groupBy("kind", "cluster_lon").count(),
        [
            ("core", min(west)[1], 5),
            ("border", min(west)[1], 1),
            ("core", min(east)[1], 5),
        ],
    )


def test_clusters_dense_region_without_materializing_a_billion_pairs(spark):
    grid_exprs = ["10 + id % 250 * 1e-6 AS lat", "id div 250 * 1e-6 AS lon"]
    dense_sites_df = spark.range(50_000).selectExpr(*grid_exprs)
    result_df = (
        density_clusters(dense_sites_df)
        .groupBy("n_near", "kind", "cluster_lat", "cluster_lon")
        .count()
    )
    assert_rows_equal(result_df, [(50_000, "core", 10.0, 0.0, 50_000)])


@pytest.mark.usefixtures("tiny_limits")
def test_dense_regions_split_into_narrow_and_oversized_tiles_match_reference_dbscan(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "MAX_TILES", 16)
    monkeypatch.setattr(tiles, "SITES_PER_TILE", 5)
    rng = random.Random(0)
    cluster_lons = [0.0, 0.0105, 0.0225, 0.05]
    coords = [
        (5 + rng.random() / 500, lon + rng.random() / 500) for lon in cluster_lons * 100
    ]
    coords += [(5 + rng.random() / 20, rng.random() / 20) for _ in range(12)]
    assert_rows_equal(
        density_clusters(sites(spark, coords)), brute_force.density_clusters(coords)
    )


@pytest.mark.parametrize(
    ("limit", "values", "cluster"),
    [
        ("TILES_PER_CORE", [8, 64], density_clusters),
        ("SITES_PER_TILE", [160, 20], find_strewn_fields),
    ],
)
def test_more_tiles_do_not_increase_shuffled_rows_for_dense_region(
    spark, monkeypatch, limit, values, cluster
):
    grid_exprs = ["10 + id % 100 * 3e-4 AS lat", "id div 100 * 1.5e-4 AS lon", "1 AS n"]
    assignment_counts = []
    assign_tiles = tiles._visits

    def count_tile_assignments(*args):
        assignment_counts[-1] += assign_tiles(*args).count()
        return assign_tiles(*args)

    monkeypatch.setattr(tiles, "_visits", count_tile_assignments)
    for value in values:
        monkeypatch.setattr(tiles, limit, value)
        assignment_counts.append(0)
        cluster(spark.range(20_000).selectExpr(*grid_exprs))
    assert assignment_counts[1] <= assignment_counts[0] <= 8 * 20_000
