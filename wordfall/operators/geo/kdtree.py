"""A k-d tree with vectorized batch queries, used by tasks to search a single tile.

Points and queries are matrices with one row per axis. Nodes are numbered per level, so the children
of node i are 2i and 2i + 1. Searches return parallel arrays in which `query` indexes the queries.
"""

from collections.abc import Callable

import numpy as np

LEAF_SIZE = 8


class BoxTree:
    """Bounding box hierarchy built by pairwise merging. The leaf count must be a power of two."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.levels = [(low, high)]
        while low.shape[1] > 1:
            low = np.minimum(low[:, ::2], low[:, 1::2])
            high = np.maximum(high[:, ::2], high[:, 1::2])
            self.levels.insert(0, (low, high))

    def descend(
        self, queries: np.ndarray, visit: Callable[..., np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse the tree for all queries and return (query, leaf) for each leaf reached.

        `visit(depth, query, node, min_dist, max_dist)` returns a mask of the nodes to descend into,
        given the minimum and maximum distance between each query and the node's bounding box.
        """
        query = np.arange(queries.shape[1])
        node = np.zeros_like(query)
        for depth, (low, high) in enumerate(self.levels):
            if depth:
                query = np.tile(query, 2)
                node = np.concatenate([2 * node, 2 * node + 1])
            origin = queries.take(query, axis=1)
            below = low.take(node, axis=1) - origin
            above = origin - high.take(node, axis=1)
            min_dist = _norm(np.maximum(below, above).clip(min=0))
            max_dist = _norm(np.minimum(below, above))
            should_descend = visit(depth, query, node, min_dist, max_dist)
            query = query[should_descend]
            node = node[should_descend]
        return query, node

    def leaves_within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return (query, leaf) for every leaf whose bounding box intersects the query's radius."""
        return self.descend(
            queries,
            lambda depth, query, node, min_dist, max_dist: min_dist <= radii[query],
        )


class KdTree:
    """K-d tree split at the median of the widest axis while both halves keep `leaf_size` points.

    `points` is stored in tree order, so each node is a contiguous range. `order` maps back to the
    input indices.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        self.size = points.shape[1]
        self.depth = max(self.size // leaf_size, 1).bit_length() - 1
        self.points, self.order = points, np.arange(self.size)
        self._splits = []
        for depth in range(self.depth):
            low, high = self._node_boxes(depth)
            axis, (members, is_padding) = (high - low).argmax(axis=0), self._members(
                depth
            )
            values = np.where(is_padding, np.inf, self.points[axis[:, None], members])
            sort_order = np.take_along_axis(
                members, values.argsort(kind="stable"), axis=1
            )[~is_padding]
            self.points, self.order = (
                self.points.take(sort_order, axis=1),
                self.order[sort_order],
            )
            self._splits.append(
                (axis, self.points[axis, self._bounds(depth + 1)[1::2]])
            )
        self.boxes = BoxTree(*self._node_boxes(self.depth))
        self._leaf_members, is_padding = self._members(self.depth)
        self._leaf_points = np.where(
            is_padding, np.nan, self.points.take(self._leaf_members, 1)
        )

    def leaf_of(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf each query falls into by following the splits from the root."""
        query = np.arange(queries.shape[1])
        node = np.zeros_like(query)
        for axis, median in self._splits:
            node = 2 * node + (queries[axis[node], query] >= median[node])
        return node

    def nearest(
        self,
        queries: np.ndarray,
        k: int,
        tolerance: float,
        max_radius: np.ndarray | float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the `k` nearest points within `max_radius` of each query.

        Return the (query, point) indices and each query's final search radius. Points within
        `tolerance` of the k-th distance are included. `leaf_size` must be at least `k`.
        """
        initial_distances = self._leaf_distances(
            queries, np.arange(queries.shape[1]), self.leaf_of(queries)
        )
        radius = np.full(queries.shape[1], max_radius)
        if self.size >= k:
            radius = np.minimum(
                radius, np.partition(initial_distances, k - 1)[:, k - 1] + tolerance
            )

        def visit(depth, query, node, min_dist, max_dist):
            # Every node has at least k points, so its furthest corner bounds the search radius.
            np.minimum.at(radius, query, max_dist + tolerance)
            return min_dist <= radius[query]

        query, point, distance = self._scan(
            queries, *self.boxes.descend(queries, visit), radius
        )
        radius = np.minimum(
            _kth_smallest(query, distance, k, len(radius)) + tolerance, max_radius
        )
        in_radius = distance <= radius[query]
        return query[in_radius], point[in_radius], radius

    def count_within(self, queries: np.ndarray, radius: float) -> np.ndarray:
        """Count the points within `radius` of each query, without scanning fully covered nodes."""
        counts = np.zeros(queries.shape[1], np.int64)

        def visit(depth, query, node, min_dist, max_dist):
            is_covered = max_dist <= radius
            np.add.at(
                counts,
                query[is_covered],
                np.diff(self._bounds(depth))[node[is_covered]],
            )
            return ~is_covered & (min_dist <= radius)

        query, leaf = self.boxes.descend(queries, visit)
        np.add.at(
            counts,
            query,
            (self._leaf_distances(queries, query, leaf) <= radius).sum(axis=1),
        )
        return counts

    def labels_within(
        self, queries: np.ndarray, radius: float, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (query, label) pairs for the points within `radius`.

        Labels must be point indices. A node is pruned if all its points share a label that the
        query has already matched.
        """
        run_ids = np.cumsum(np.diff(labels, prepend=0) != 0)
        # Encode each (query, label) match as a single integer key: query * size + label.
        matched_keys = [np.empty(0, np.int64)]

        def visit(depth, query, node, min_dist, max_dist):
            bounds = self._bounds(depth)
            should_descend = min_dist <= radius
            has_one_label = run_ids[bounds[node]] == run_ids[bounds[node + 1] - 1]
            single_label_idx = np.flatnonzero(should_descend & has_one_label)
            query = query[single_label_idx]
            first = bounds[node[single_label_idx]]
            keys = query * self.size + labels[first]
            matched_keys.append(
                keys[_norm(self.points[:, first] - queries[:, query]) <= radius]
            )
            should_descend[single_label_idx] = ~np.isin(
                keys, np.concatenate(matched_keys)
            )
            return should_descend

        radii = np.full(queries.shape[1], radius)
        query, point, _ = self._scan(
            queries, *self.boxes.descend(queries, visit), radii
        )
        matched_keys.append(query * self.size + labels[point])
        return np.divmod(np.unique(np.concatenate(matched_keys)), self.size)

    def huddles(self, diameter: float) -> np.ndarray:
        """Label the points so that those in a node no wider than `diameter` share a label."""
        labels = np.arange(self.size)
        for depth, (low, high) in enumerate(self.boxes.levels):
            bounds = self._bounds(depth)
            node_labels = np.where(
                _norm(high - low) <= diameter, bounds[:-1], self.size
            )
            labels = np.minimum(labels, np.repeat(node_labels, np.diff(bounds)))
        return labels

    def _bounds(self, depth: int) -> np.ndarray:
        return (np.arange(2**depth + 1) * self.size) >> depth

    def _members(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a padded matrix of point indices, one row per node, and its padding mask."""
        bounds = self._bounds(depth)
        members = bounds[:-1, None] + np.arange(np.diff(bounds).max())
        return members.clip(max=self.size - 1), members >= bounds[1:, None]

    def _node_boxes(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        starts = self._bounds(depth)[:-1]
        return tuple(
            ufunc.reduceat(self.points, starts, 1) for ufunc in (np.minimum, np.maximum)
        )

    def _leaf_distances(
        self, queries: np.ndarray, query: np.ndarray, leaf: np.ndarray
    ) -> np.ndarray:
        """Return one row of distances per (query, leaf) pair, padded with NaN."""
        return _norm(
            self._leaf_points.take(leaf, axis=1)
            - queries.take(query, axis=1)[:, :, None]
        )

    def _scan(
        self,
        queries: np.ndarray,
        query: np.ndarray,
        leaf: np.ndarray,
        radius: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scan the given leaves and return (query, point, distance) within each query's radius."""
        distances = self._leaf_distances(queries, query, leaf)
        row, col = np.nonzero(distances <= radius[query, None])
        return query[row], self._leaf_members[leaf[row], col], distances[row, col]


def _kth_smallest(
    query: np.ndarray, values: np.ndarray, k: int, n_queries: int
) -> np.ndarray:
    """Return each query's `k`-th smallest value, or infinity if it has fewer than `k` values."""
    counts = np.bincount(query, minlength=n_queries)
    sorted_values = np.append(values[np.lexsort((values, query))], np.inf)
    starts = counts.cumsum() - counts
    return sorted_values[np.where(counts >= k, starts + k - 1, -1)]


def _norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("i...,i...->...", vectors, vectors))
