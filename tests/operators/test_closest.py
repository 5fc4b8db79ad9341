import random
from functools import partial

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.tables import sites, table
from wordfall.operators.geo import closest, grid
from wordfall.operators.geo.areas import prune_sites_by_area, with_area
from wordfall.operators.geo.distance_tables import pair_distances

pytestmark = pytest.mark.usefixtures("any_limits")

POINT_SCHEMA = "id string, name string, lat double, lon double"


def scattered_points():
    coords = [
        site for site in brute_force.generate_edge_case_sites(1) if abs(site[0]) < 90
    ]
    return [(str(i), f"n{i}", *site) for i, site in enumerate(coords)] + [
        (None, "no id", 45.0, 45.0),
        ("far", "out of range", 244.1, 400.0),
    ]


def skewed_placeholder_points():
    rng = random.Random(2)
    origin_points = [
        (str(rng.randrange(60)), rng.choice([None, "a", "b"]), 0.0, 0.0)
        for _ in range(200)
    ]
    return origin_points + [
        ("0", "camp", 5.0, 5.0),
        ("00", None, 5.0, 5.0),
        ("z", "alone", 1.0, 1.0),
    ]


def duplicate_id_points():
    same_id_points = [
        ("5", f"n{i % 3}", *site)
        for i, site in enumerate(brute_force.generate_edge_case_sites(3))
    ]
    return same_id_points + [("10", "a", 45.001, 45.0)] + [("9", "b", 10.001, 20.1)] * 2


def fewer_than_k_pairs():
    return [("1", "a", 0, 0), ("2", "b", 0, 180), ("3", "c", 0, 0), ("3", "d", 9, 9)]


def single_point():
    return [("1", "a", 0.0, 0.0)]


@pytest.mark.parametrize(
    "make",
    [
        scattered_points,
        skewed_placeholder_points,
        duplicate_id_points,
        fewer_than_k_pairs,
        single_point,
    ],
)
def test_closest_pairs_match_brute_force_top_k(spark, make):
    result_df = closest.closest_pairs(table(spark, make(), POINT_SCHEMA))
    assert_rows_equal(result_df, brute_force.point_pairs(make())[:15], ordered=True)


def test_numeric_ids_compare_as_numbers(spark):
    schema = "id int, name string, lat double, lon double"
    points_df = table(spark, [(10, "a", 1.0, 1.0), (9, "b", 1.0, 1.0)], schema)
    assert_rows_equal(closest.closest_pairs(points_df), [(9, "b", 10, "a", 0.0)])


@pytest.mark.parametrize(("n_sites", "k"), [(None, 2), (None, 40), (4, 15)])
def test_closest_site_pairs_match_brute_force_top_k(spark, n_sites, k):
    coords = brute_force.generate_edge_case_sites(4)[::-1][:n_sites]
    result_df = closest.find_closest_site_pairs(sites(spark, coords), k)
    assert_rows_equal(result_df, brute_force.site_pairs(coords)[:k], ordered=True)


@pytest.mark.parametrize("n_known", [0, 3, 200])
def test_incremental_update_matches_full_recompute(spark, n_known):
    coords = random.Random(8).sample(brute_force.generate_edge_case_sites(8), 300)
    existing_sites = coords[:n_known]
    new_sites = coords[n_known // 2 :]
    pairs_df = closest.find_closest_site_pairs(sites(spark, existing_sites))
    find_candidate_sites = partial(
        prune_sites_by_area,
        with_area(sites(spark, existing_sites)),
        sites(spark, new_sites),
    )
    updated_df = closest.update_closest_site_pairs(
        pairs_df, find_candidate_sites, sites(spark, new_sites)
    )
    assert_rows_equal(updated_df, brute_force.site_pairs(coords)[:15], ordered=True)


def test_finds_closest_pair_per_group_at_any_distance(spark):
    groups = {
        "all": brute_force.generate_edge_case_sites(5),
        None: brute_force.generate_edge_case_sites(6)[5::9],
        "antipodes": [(8.0, 0.0), (-8.0, 180.0)],
        "tied": [(0.0, 1.0), (0.0, 2.0), (0.0, 3.0)],
        "alone": [(1.0, 1.0)],
    }
    rows = [(group, *site) for group, members in groups.items() for site in members]
    result_df = closest.find_closest_pair_per_group(
        table(spark, rows, "g string, lat double, lon double"), "g"
    )
    expected = [
        (group, len(members), *brute_force.site_pairs(members)[0])
        for group, members in groups.items()
        if len(members) > 1
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("radius_km", [0.01, 1.0, 3000.0])
def test_grid_returns_each_pair_within_radius_exactly_once(spark, radius_km):
    coords = brute_force.generate_edge_case_sites(7)
    expected = [pair for pair in brute_force.site_pairs(coords) if pair[4] <= radius_km]
    assert_rows_equal(
        grid.find_pairs_within_radius(sites(spark, coords), radius_km), expected
    )


def test_pair_distances_preserve_pairs_from_duplicate_rows(spark):
    points = scattered_points()[-20:] + [("7", None, 1.0, 2.0)] * 25
    result_df = pair_distances(table(spark, points, POINT_SCHEMA))
    assert_rows_equal(
        result_df.select("id1", "name1", "id2", "name2", "distance"),
        brute_force.point_pairs(points),
    )


def test_pair_distances_join_on_non_null_blocking_key(spark):
    points = skewed_placeholder_points() + [("x", "a", 3.0, 4.0), ("y", "A", 3.0, 4.0)]
    result_df = pair_distances(table(spark, points, POINT_SCHEMA), block_by=["name"])
    expected = [
        (name1, id1, id2, distance)
        for id1, name1, id2, name2, distance in brute_force.point_pairs(points)
        if name1 == name2 and name1 is not None
    ]
    assert_rows_equal(result_df.select("name", "id1", "id2", "distance"), expected)
