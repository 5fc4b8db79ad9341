"""Gradient-boosted trees and isotonic calibration for a bounded sample of dense features."""

from dataclasses import dataclass

import numpy as np

from wordfall.llm.arrays import sigmoid

_N_BINS = 64
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of complete binary trees, one per row, with nodes in breadth-first order."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """Predict the log odds for each input row."""
        margins = np.full(len(inputs), self.base)
        rows = np.arange(len(inputs))
        for feature, threshold, leaf_values in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            node = np.zeros(len(inputs), np.int64)
            for _ in range(len(feature).bit_length()):
                node = 2 * node + 1 + (inputs[rows, feature[node]] > threshold[node])
            margins += leaf_values[node - len(feature)]
        return margins


def fit_trees(
    inputs: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, using histogram-based splits."""
    edges = np.array([_compute_bin_edges(column) for column in inputs.T])
    bins = np.array(
        [np.searchsorted(edge, x) for edge, x in zip(edges, inputs.T, strict=True)]
    )
    base_margin = float(
        np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )
    margins = np.full(len(labels), base_margin)
    trees = []
    for _ in range(n_trees):
        probs = sigmoid(margins)
        gradient, hessian = probs - labels, probs * (1 - probs)
        node, splits = np.zeros(len(labels), np.int64), []
        for level in range(depth):
            feature, split_bin = _find_best_splits(
                bins, node, 2**level, gradient, hessian
            )
            splits.append((feature, edges[feature, split_bin]))
            node = 2 * node + (
                bins[feature[node], np.arange(len(node))] > split_bin[node]
            )
        leaf_sums = [
            np.bincount(node, weights, 2**depth) for weights in (gradient, hessian)
        ]
        leaf_values = -learning_rate * leaf_sums[0] / (leaf_sums[1] + _L2_PENALTY)
        margins += leaf_values[node]
        trees.append((*map(np.concatenate, zip(*splits, strict=True)), leaf_values))
    return BoostedTrees(base_margin, *map(np.array, zip(*trees, strict=True)))


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression of `labels` on `scores` and return its knots for `np.interp`."""
    values, inverse, counts = np.unique(scores, return_inverse=True, return_counts=True)
    pools = []
    for value, positives, count in zip(
        values, np.bincount(inverse, labels), counts, strict=True
    ):
        lower_bound = value
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            lower_bound, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((lower_bound, value, positives, count))
    knots = {
        bound: positives / count
        for *bounds, positives, count in pools
        for bound in bounds
    }
    return np.array(list(knots)), np.array(list(knots.values()))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return `_N_BINS` ascending edges midway between distinct values, padded with infinity."""
    distinct = np.unique(values)
    midpoints = (distinct[1:] + distinct[:-1]) / 2
    if len(midpoints) >= _N_BINS:
        midpoints = midpoints[
            np.linspace(0, len(midpoints) - 1, _N_BINS - 1).astype(int)
        ]
    return np.pad(midpoints, (0, _N_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain split (feature, last left-side bin) for each node in a level."""
    flat_bins = bins + node * _N_BINS

    def compute_left_sums(weights: np.ndarray) -> np.ndarray:
        histograms = np.array(
            [np.bincount(idx, weights, n_nodes * _N_BINS) for idx in flat_bins]
        )
        return (
            histograms.reshape(len(bins), n_nodes, _N_BINS)
            .transpose(1, 0, 2)
            .cumsum(axis=2)
        )

    g = compute_left_sums(gradient)
    h = compute_left_sums(hessian)
    gains = g**2 / (h + _L2_PENALTY) + (g[..., -1:] - g) ** 2 / (
        h[..., -1:] - h + _L2_PENALTY
    )
    return np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), _N_BINS)
