import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from wordfall.operators.geo.kdtree import KdTree

# Sample coordinates at several scales to produce dense clusters, distance ties and coincident points.
COORDINATES = st.sampled_from(
    [n * scale for n in range(-4, 5) for scale in (0.25, 1.0, 64.0)]
)
POINT_CLOUDS = st.lists(st.tuples(*[COORDINATES] * 3), min_size=1, max_size=120).map(
    np.transpose
)
RADII = st.sampled_from([0.0, 1.1, 70.3, 1000.0])


def pairwise_distances(queries, tree):
    return np.linalg.norm(queries[:, :, None] - tree.points[:, None, :], axis=0)


def to_sorted_pairs(left, right):
    return sorted(zip(left.tolist(), right.tolist(), strict=True))


@settings(deadline=None, database=None)
@given(POINT_CLOUDS, POINT_CLOUDS, st.integers(1, 3), RADII)
def test_nearest_returns_k_nearest_within_max_distance_including_ties(
    points, queries, k, max_distance
):
    tree = KdTree(points, leaf_size=3)
    query_idx, point_idx, _ = tree.nearest(queries, k, 1e-9, max_distance)

    distances = pairwise_distances(queries, tree)
    radius = (np.sort(distances)[:, min(k, tree.size) - 1, None] + 1e-9).clip(
        max=max_distance
    )
    assert np.array_equal(tree.points, points[:, tree.order])
    assert to_sorted_pairs(query_idx, point_idx) == to_sorted_pairs(
        *np.nonzero(distances <= radius)
    )


@settings(deadline=None, database=None)
@given(POINT_CLOUDS, POINT_CLOUDS, RADII)
def test_counts_points_within_radius(points, queries, radius):
    tree = KdTree(points, leaf_size=2)
    expected = (pairwise_distances(queries, tree) <= radius).sum(axis=1)
    assert np.array_equal(tree.count_within(queries, radius), expected)


@settings(deadline=None, database=None)
@given(POINT_CLOUDS, POINT_CLOUDS, RADII)
def test_cluster_diameter_is_bounded_and_all_labels_within_radius_are_returned(
    points, queries, radius
):
    tree = KdTree(points, leaf_size=2)
    cluster_labels = tree.huddles(radius)
    assert (
        pairwise_distances(tree.points, tree)[
            cluster_labels == cluster_labels[:, None]
        ].max()
        <= radius
    )

    query_idx, point_idx = np.nonzero(pairwise_distances(queries, tree) <= radius)
    expected = sorted(set(to_sorted_pairs(query_idx, cluster_labels[point_idx])))
    assert (
        to_sorted_pairs(*tree.labels_within(queries, radius, cluster_labels))
        == expected
    )
