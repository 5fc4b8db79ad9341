"""Hash-based filters that prune infrequent phrases before their text is shuffled.

Phrases of one length are hashed into slots, which are counted across the cluster. A slot's count is
an upper bound for each of its phrases, so an infrequent slot contains no frequent phrase. A longer
phrase is a candidate only if both its prefix and suffix passed (Apriori pruning). Hash collisions
can cause false positives, but never false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import total
from wordfall.operators.common.packed_counts import (
    PACKED_COUNTS,
    KeyCounts,
    merge_counts,
    pack_counts,
)

# A filter uses one bit per hash slot, so each broadcast is at most 32 MB.
MAX_CELLS = 2**28

_BUCKETS = 128
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def with_phrase_length_bounds(
    lines: DataFrame, more_than: int, max_length: int
) -> DataFrame:
    """Return (n, words, reach) for lines (text, n) of single-space-separated words with count `n`.

    `reach[i]` is an upper bound on the length of a frequent phrase starting at word i. If it
    equals `max_length`, longer phrases may also be frequent.
    """
    n_candidates = lines.agg(total(F.size(F.split("text", " ")))).first()[0]
    filters = []
    while n_candidates and len(filters) < max_length - 1:
        n_slots = min(max(1 << n_candidates.bit_length(), 8 * _BUCKETS), MAX_CELLS)
        bitmap, n_passed = _build_frequency_filter(lines, filters, n_slots, more_than)
        filters.append(lines.sparkSession.sparkContext.broadcast(bitmap))
        n_candidates = min(n_candidates, n_passed)

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pc.split_pattern(batch["text"], " ")
            bounds = pa.ListArray.from_arrays(
                words.offsets, _apply_frequency_filters(words, filters)[0]
            )
            yield pa.record_batch({"n": batch["n"], "words": words, "reach": bounds})

    return lines.mapInArrow(
        compute_bounds, "n bigint, words array<string>, reach array<tinyint>"
    )


def _build_frequency_filter(
    lines: DataFrame, filters: list[Broadcast], n_slots: int, more_than: int
) -> tuple[np.ndarray, int]:
    """Return the next filter as a bitmap of frequent slots, and how many occurrences pass it."""
    bucket_size = n_slots // _BUCKETS

    def hash_to_slots(batch: pa.RecordBatch) -> KeyCounts:
        words = pc.split_pattern(batch["text"], " ")
        _, starts, hashes = _apply_frequency_filters(words, filters)
        line_idx = words.value_parent_indices().to_numpy()[starts]
        return hashes.view(np.int64) & (n_slots - 1), batch["n"].to_numpy()[line_idx]

    def build_bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, n = merge_counts(batches)
        is_frequent = np.zeros(bucket_size, bool)
        is_frequent[slots % bucket_size] = n > more_than
        bits = np.packbits(is_frequent, bitorder="little").tobytes()
        n_frequent = n[n > more_than].sum()
        yield pa.record_batch(
            {"bucket": [slots[0] // bucket_size], "bits": [bits], "n": [n_frequent]}
        )

    counts = lines.mapInArrow(
        lambda batches: pack_counts(map(hash_to_slots, batches), bucket_size),
        PACKED_COUNTS,
    )
    bucket_bitmaps = counts.groupBy("bucket").applyInArrow(
        build_bitmap, "bucket bigint, bits binary, n bigint"
    )
    bitmap = np.zeros((_BUCKETS, bucket_size // 8), np.uint8)
    n_passed = 0
    for bucket, bits, n in bucket_bitmaps.collect():
        bitmap[bucket] = np.frombuffer(bits, np.uint8)
        n_passed += n
    return bitmap.ravel(), n_passed


def _apply_frequency_filters(
    words: pa.ListArray, filters: list[Broadcast]
) -> tuple[np.ndarray, ...]:
    """Return each word's phrase length bound, and the starts and hashes of the next candidates."""
    encoded = words.flatten().dictionary_encode()
    line_idx = words.value_parent_indices().to_numpy()
    distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = pd.util.hash_array(distinct_words, categorize=False)[
        encoded.indices.to_numpy()
    ]

    def extend_candidates(
        starts: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        idx = np.flatnonzero((np.diff(starts) == 1) & (np.diff(line_idx[starts]) == 0))
        return starts[idx], pd.util.hash_array(
            hashes[idx] * _MULTIPLIER + hashes[idx + 1]
        )

    bounds = np.ones(len(hashes), np.int8)
    starts, hashes = extend_candidates(np.arange(len(hashes)), hashes)
    for bitmap in filters:
        slots = hashes.view(np.int64) & (8 * len(bitmap.value) - 1)
        passed_idx = np.flatnonzero(bitmap.value[slots >> 3] >> (slots & 7) & 1)
        bounds[starts[passed_idx]] += 1
        starts, hashes = extend_candidates(starts[passed_idx], hashes[passed_idx])
    return bounds, starts, hashes
