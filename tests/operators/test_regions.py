from collections import Counter

import numpy as np
import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import sites
from wordfall.operators.geo.density import distance_histogram
from wordfall.operators.geo.regions import site_regions


def unit_vectors(positions):
    lat, lon = np.radians(np.array(positions)).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


@pytest.mark.parametrize(
    "places",
    [
        brute_force.generate_edge_case_sites(1, scattered=3000),
        brute_force.generate_edge_case_sites(2, scattered=0),
        brute_force.generate_edge_case_sites(3)[::40],
        [(45 + i * 1e-6, 45 + i * i * 1e-7) for i in range(50)],
        [(90.0, float(lon)) for lon in range(30)] + [(0.0, 180.0), (0.0, -180.0)],
        [(1.0, 2.0)],
    ],
    ids=[
        "scattered",
        "clustered",
        "fewer than k",
        "within metres",
        "three points",
        "one",
    ],
)
def test_regions_are_non_empty_and_converged_with_nearest_centroid_assignment(
    spark, places
):
    rows = collect_rows(site_regions(sites(spark, places)))
    centroids = dict(sorted({(row[2], row[3:5]) for row in rows}))
    assert sorted(row[:2] for row in rows) == sorted(places)
    assert list(centroids) == list(range(min(20, len(places))))

    for *site, region, lat, lon, distance in rows:
        assert (lat, lon) == centroids[region]
        assert distance == pytest.approx(
            brute_force.haversine_distance(site, (lat, lon))
        )
        assert (
            distance
            <= min(brute_force.haversine_distance(site, c) for c in centroids.values())
            + 1e-6
        )

    cost = min_cost = 0.0
    for region, centroid in centroids.items():
        members = unit_vectors([row[:2] for row in rows if row[2] == region])
        mean = members.sum(axis=0) / np.linalg.norm(members.sum(axis=0))
        cost += ((members - unit_vectors([centroid])) ** 2).sum()
        min_cost += ((members - mean) ** 2).sum()
    assert cost - min_cost <= 0.01 * cost + 1e-28


def brute_force_histogram(positions):
    pairs = brute_force.site_pairs(positions)
    bins = Counter(int(pair[4] // 1000) for pair in pairs)
    return [(1000 * i, len(pairs), bins[i] / max(len(pairs), 1)) for i in range(21)]


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize("n_sites", [1, 2, 31, 40])
def test_distance_histogram_is_exact_for_small_input(spark, n_sites):
    positions = brute_force.generate_edge_case_sites(4)[::7][:n_sites]
    assert_rows_equal(
        distance_histogram(sites(spark, positions)), brute_force_histogram(positions)
    )


def test_distance_histogram_is_within_tolerance_for_large_input(spark):
    positions = brute_force.generate_edge_case_sites(5, scattered=4000)
    vectors = unit_vectors(positions)
    angles = np.arccos((vectors @ vectors.T).clip(-1, 1))[
        np.triu_indices(len(positions), 1)
    ]
    expected = np.bincount((angles * 6.371).astype(int), minlength=21) / len(angles)

    histogram = sorted(collect_rows(distance_histogram(sites(spark, positions))))
    assert {row[1] for row in histogram} == {len(angles)}
    assert [row[2] for row in histogram] == pytest.approx(expected, abs=0.003)
    assert sum(row[2] for row in histogram) == pytest.approx(1)
