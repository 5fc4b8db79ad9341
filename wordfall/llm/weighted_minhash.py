"""Improved consistent weighted sampling (Ioffe, 2010), and exact weighted Jaccard similarity.

Two vectors draw the same sample with a probability equal to their weighted Jaccard similarity:
the sum of their element-wise minimum weights divided by the sum of the maximum weights.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from wordfall.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    reduce_rows,
)

_SHINGLES_PER_CHUNK = 256


def compute_weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Compute a vector's signature, with one hash per sampled (shingle, quantized weight) pair."""
    shingles = shingles[weights > 0]
    weights = weights[weights > 0]
    seeds = mix64(
        np.arange(1, 2 * n_samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ).reshape(2, -1, 1)
    sample_idx = np.arange(n_samples)
    min_log_a = np.full(n_samples, np.inf)
    samples = np.zeros(n_samples, np.uint64)
    for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
        chunk = slice(start, start + _SHINGLES_PER_CHUNK)
        # r and c follow Gamma(2, 1) and beta is uniform, all deterministic per shingle and sample.
        hash1, hash2 = mix64(seeds + shingles[chunk])
        r = -np.log(_hash_to_uniform(hash1, 0) * _hash_to_uniform(hash1, 21))
        c = -np.log(_hash_to_uniform(hash2, 0) * _hash_to_uniform(hash2, 21))
        beta = _hash_to_uniform(hash1, 42)
        level = np.floor(np.log(weights[chunk]) / r + beta)
        log_a = np.log(c) - r * (level - beta + 1)
        min_idx = log_a.argmin(axis=1)
        chunk_samples = (
            shingles[chunk][min_idx]
            + level[sample_idx, min_idx].astype(np.int64).view(np.uint64)
            * GOLDEN_RATIO_64
        )
        samples = np.where(
            log_a[sample_idx, min_idx] < min_log_a, chunk_samples, samples
        )
        min_log_a = np.minimum(min_log_a, log_a[sample_idx, min_idx])
    return mix64(samples + seeds[0, :, 0])


def compute_band_keys(signature: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one signed 64-bit key for each LSH band of a signature."""
    return signature.reshape(n_bands, -1).sum(axis=1).view(np.int64)


class WeightedVectors:
    """A batch of weighted vectors stored as ragged arrays, with their LSH band keys."""

    def __init__(
        self,
        shingles: np.ndarray,
        weights: np.ndarray,
        bounds: np.ndarray,
        bands: np.ndarray,
    ):
        self._which, unique_shingles = pd.factorize(shingles)
        self._weights = weights.astype(float)
        self._bounds = bounds
        self._bands = bands
        self._totals = reduce_rows(np.add, self._weights, bounds)
        self._spread_out = np.zeros(len(unique_shingles))

    def similarities(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Compute the exact weighted Jaccard similarity between `probe` and each candidate."""
        probe_slice = slice(*self._bounds[probe : probe + 2])
        lengths = self._bounds[candidates + 1] - self._bounds[candidates]
        candidate_positions = concat_ranges(self._bounds[candidates], lengths)
        self._spread_out[self._which[probe_slice]] = self._weights[probe_slice]
        min_weights = np.minimum(
            self._spread_out[self._which[candidate_positions]],
            self._weights[candidate_positions],
        )
        self._spread_out[self._which[probe_slice]] = 0
        intersection = reduce_rows(np.add, min_weights, lengths_to_bounds(lengths))
        return intersection / (
            self._totals[probe] + self._totals[candidates] - intersection
        )

    def links(
        self, probes: np.ndarray, labels: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int]]:
        """Yield enough edges to connect each probe to all similar vectors sharing a band with it.

        `labels` identifies connected components, which are merged as edges are found. Vectors in
        the same component are not compared, so there are fewer edges than vectors.
        """
        labels, unprobed = labels.copy(), np.ones(len(labels), bool)
        for probe in probes:
            unprobed[probe] = False
            candidates = np.flatnonzero(unprobed & (labels != labels[probe]))
            candidates = candidates[
                (self._bands[candidates] == self._bands[probe]).any(axis=1)
            ]
            if len(candidates):
                matches = candidates[self.similarities(probe, candidates) >= threshold]
                matched_labels, first_indices = np.unique(
                    labels[matches], return_index=True
                )
                labels[np.isin(labels, matched_labels)] = labels[probe]
                yield from ((probe, neighbor) for neighbor in matches[first_indices])


def _hash_to_uniform(hashes: np.ndarray, shift: int) -> np.ndarray:
    """Map 21 bits of each hash to a uniform value in the open interval (0, 1)."""
    bits = (hashes >> shift).astype(np.int32) & (2**21 - 1)
    return (bits.astype(np.float32) + 0.5) / 2**21
