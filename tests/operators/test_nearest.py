import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.tables import sites, table
from wordfall.operators.geo import nearest

pytestmark = pytest.mark.usefixtures("any_limits")

KEYED_POINT_SCHEMA = "key bigint, lat double, lon double"


def test_nearest_other_sites_match_brute_force(spark):
    positions = brute_force.generate_edge_case_sites(1)
    expected = [
        (*site, *brute_force.nearest(site, set(positions) - {site}, 1)[0])
        for site in positions
    ]
    assert_rows_equal(nearest.nearest_other_sites(sites(spark, positions)), expected)


def test_single_site_has_no_neighbour(spark):
    result_df = nearest.nearest_other_sites(sites(spark, [(1.0, 2.0)]))
    assert_rows_equal(result_df, [(1.0, 2.0, None, None, None)])


@pytest.mark.parametrize("n_sites", [None, 2, 0])
def test_returns_nearest_sites_per_query_regardless_of_distance(spark, n_sites):
    positions = brute_force.generate_edge_case_sites(2)[:n_sites]
    queries = (
        brute_force.generate_edge_case_sites(3)[::3]
        + positions[::20]
        + [(-45.0, -135.0)] * 80
    )
    queries_df = table(
        spark,
        [(key, *position) for key, position in enumerate(queries)],
        KEYED_POINT_SCHEMA,
    )
    expected = [
        (key, rank, *neighbour)
        for key, position in enumerate(queries)
        for rank, neighbour in enumerate(
            brute_force.nearest(position, positions, 3), start=1
        )
    ]
    assert_rows_equal(
        nearest.nearest_sites(queries_df, "key", sites(spark, positions)), expected
    )


def test_target_ties_are_broken_by_smallest_key(spark):
    positions = brute_force.generate_edge_case_sites(4)
    target_positions = brute_force.generate_edge_case_sites(5)[::7] + [
        (-90.0, 5.0),
        (10.0, 19.0),
        (10.0, 21.0),
    ]
    targets = list(enumerate((target_positions * 2)[::-1]))
    expected = []
    for site in positions:
        key, target = min(
            targets,
            key=lambda t: (round(brute_force.haversine_distance(site, t[1]), 9), t[0]),
        )
        expected.append((*site, key, brute_force.haversine_distance(site, target)))
    targets_df = table(
        spark, [(key, *target) for key, target in targets], KEYED_POINT_SCHEMA
    )
    assert_rows_equal(
        nearest.assign_to_nearest(sites(spark, positions), targets_df, "key"), expected
    )


def test_sites_are_unassigned_without_targets(spark):
    result_df = nearest.assign_to_nearest(
        sites(spark, [(1.0, 2.0)]), table(spark, [], KEYED_POINT_SCHEMA), "key"
    )
    assert_rows_equal(result_df, [(1.0, 2.0, None, None)])
