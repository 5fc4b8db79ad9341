"""Count integer keys using a few shuffle bytes each, instead of dozens for one row per key.

Each task sorts its keys and emits one compressed row per `bucket` of consecutive keys. Grouping
those rows by `bucket` co-locates all partial counts for a key.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

PACKED_COUNTS = "bucket bigint, size bigint, counts binary"

# Approximate number of keys a task sorts at a time.
KEYS_PER_SORT = 2_000_000

KeyCounts = tuple[np.ndarray, np.ndarray]


def pack_counts(
    parts: Iterable[KeyCounts], keys_per_bucket: int
) -> Iterator[pa.RecordBatch]:
    """Encode arrays of non-negative keys and their counts as `PACKED_COUNTS` rows."""
    codec = pa.Codec("zstd")
    for keys, counts in map(_sum_by_key, _buffer_counts(parts)):
        buckets = keys // keys_per_bucket
        starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        deltas, offsets = np.diff(keys, prepend=0), np.append(starts, len(keys))
        deltas[starts] = keys[starts]
        # Byte-shuffle for better compression, since most bytes are zero.
        fields = np.stack([deltas, counts], axis=1, dtype="<i8").view("u1")
        rows = [
            codec.compress(fields[start:end].T.tobytes(), asbytes=True)
            for start, end in pairwise(offsets)
        ]
        yield pa.record_batch(
            {"bucket": buckets[starts], "size": np.diff(offsets), "counts": rows}
        )


def merge_counts(batches: Iterable[pa.RecordBatch]) -> KeyCounts:
    """Merge `PACKED_COUNTS` rows into ascending distinct keys and their total counts."""
    merged = np.empty(0, np.int64), np.empty(0, np.int64)
    for parts in _buffer_counts(_unpack_counts(batches)):
        merged = _sum_by_key([merged, *parts])
    return merged


def _unpack_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[KeyCounts]:
    codec = pa.Codec("zstd")
    for batch in batches:
        for size, row in zip(batch["size"].to_pylist(), batch["counts"], strict=True):
            byte_planes = np.frombuffer(
                codec.decompress(row.as_buffer(), 16 * size), "u1"
            )
            deltas, counts = (
                np.ascontiguousarray(byte_planes.reshape(16, size).T).view("<i8").T
            )
            yield deltas.cumsum(), counts


def _buffer_counts(parts: Iterable[KeyCounts]) -> Iterator[list[KeyCounts]]:
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        size += len(part[0])
        if size >= KEYS_PER_SORT:
            yield buffer
            buffer, size = [], 0
    if size:
        yield buffer


def _sum_by_key(parts: list[KeyCounts]) -> KeyCounts:
    keys, counts = map(np.concatenate, zip(*parts, strict=True))
    order = keys.argsort()
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)
