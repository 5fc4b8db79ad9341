from collections import Counter

import numpy as np

from wordfall.operators.common import packed_counts


def test_pack_and_merge_preserves_counts_across_sort_batches(monkeypatch):
    monkeypatch.setattr(packed_counts, "KEYS_PER_SORT", 150)
    rng = np.random.default_rng(0)
    expected = Counter()
    partial_counts = [
        (rng.integers(0, 300, n) << 35, rng.integers(1, 2**40, n))
        for n in (0, 99, 400, 7)
    ]
    for keys, counts in partial_counts:
        for key, n in zip(keys, counts):
            expected[key] += n
    merged = packed_counts.merge_counts(
        packed_counts.pack_counts(partial_counts, 2**40)
    )
    assert list(zip(*merged)) == sorted(expected.items())
