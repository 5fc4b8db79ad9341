"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Texts are read once and never shuffled. Their postings (shingle, text, count) are shuffled twice as
packed arrays: by bucket to count document frequencies, then by source block to build the vectors.
Most shingles occur in only one text, and those are dropped before the second shuffle.

Within a block, only a shingle's first posting goes to that shingle's bucket, carrying the block's
document frequency. The remaining postings are salted by block to avoid hot keys.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    from_binary,
    group_by_key,
    mix64,
    concat_ranges,
    reduce_rows,
    bounds_to_row_indices,
    to_binary,
)
from wordfall.llm.selection import text_digest
from wordfall.llm.text_blocks import DIGIT, TextBlock, hash_spans, iter_text_blocks

SHINGLE_TYPE, WEIGHT_TYPE = "<u8", "<f4"

# Weights are rounded to float32, so similarity comparisons need a tolerance.
TOLERANCE = 1e-6

TEXT_BYTES_PER_BUCKET = 4 << 20

# `df` is the document frequency on a shingle's first posting in a block, and 0 on the others.
_POSTING_DTYPES = {"shingle": SHINGLE_TYPE, "text": "<u2", "tf": "<u4", "df": "<u4"}
_POSTING_BATCH_SCHEMA = ", ".join(
    ["block bigint", *(f"{name} binary" for name in [*_POSTING_DTYPES, "roster"])]
)

# A text's `mass` is the sum of the sublinear term frequencies of all its shingles.
_TEXT_METADATA_DTYPE = np.dtype([("digest", "<u8", 4), ("mass", "<f8")])


def hash_shingles(
    block: TextBlock, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all shingles in a block and their per-text bounds.

    Words are lowercased runs of letters and digits. A text with fewer than `shingle_words` words
    yields a single shingle, or none if it has no words.
    """
    char_classes, lowered = block.characters()
    starts, ends, bounds = block.runs(char_classes >= DIGIT)
    word_hashes = hash_spans(lowered, starts, ends).view(np.uint64)
    n_words = np.diff(bounds)
    padded = np.insert(word_hashes, np.repeat(bounds[1:], shingle_words), 0)
    rolling_hashes = np.zeros(len(padded), np.uint64)
    for offset in range(shingle_words):
        rolling_hashes = rolling_hashes * GOLDEN_RATIO_64 + np.roll(padded, -offset)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    text_starts = bounds[:-1] + shingle_words * np.arange(len(block))
    return mix64(
        rolling_hashes[concat_ranges(text_starts, n_shingles)]
    ), lengths_to_bounds(n_shingles)


def build_shingle_vectors(
    texts: DataFrame, n_texts: int, n_bytes: int, shingle_words: int, min_shared: float
) -> DataFrame:
    """Return (text_sha256, shingles, weights, rarity) for `n_texts` distinct texts.

    `n_bytes` is the total size of the texts.

    A shingle's weight is TF times IDF. TF is 1 + ln(count), so a repeated phrase cannot dominate
    its text. IDF is 1 + ln((1 + n_texts) / (1 + document frequency)), capped at the text's
    `rarity`, which is its TF-weighted mean IDF. Without the cap, an edit's weight would grow with
    the number of near duplicates, and the largest clusters would be the ones to fragment.

    Shingles unique to a text are merged into one, which preserves weighted Jaccard similarity.
    A text whose shared shingles make up less than `min_shared` of its weight cannot reach that
    similarity with any other text, and is omitted.
    """
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(math.ceil(n_bytes / TEXT_BYTES_PER_BUCKET), n_partitions)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, (rows, block) in enumerate(
            iter_text_blocks(batches), first_block_id
        ):
            yield _partition_postings(
                block_id,
                rows["digest"],
                *hash_shingles(block, shingle_words),
                n_buckets,
            )

    def compute_vectors(parcels: pa.Table) -> pa.Table:
        return _compute_tfidf_vectors(parcels, n_texts, min_shared)

    # Sort deterministically so that a retried task rebuilds the same blocks.
    digest = F.unhex(text_digest(F.col("text"))).alias("digest")
    sorted_texts = texts.select(digest, "text").sortWithinPartitions("digest")
    postings = sorted_texts.mapInArrow(
        emit_postings, f"bucket int, {_POSTING_BATCH_SCHEMA}"
    )
    buckets = postings.repartitionById(n_buckets, "bucket").groupBy("bucket")
    counted_postings = buckets.applyInArrow(
        _count_document_frequencies, _POSTING_BATCH_SCHEMA
    )
    vectors = counted_postings.groupBy("block").applyInArrow(
        compute_vectors,
        "text_sha256 binary, shingles binary, weights binary, rarity double",
    )
    return vectors.withColumn("text_sha256", F.lower(F.hex("text_sha256")))


def _partition_postings(
    block_id: int,
    digests: pa.Array,
    shingles: np.ndarray,
    bounds: np.ndarray,
    n_buckets: int,
) -> pa.RecordBatch:
    """Pack a block's postings into one row per bucket, plus a final row of text metadata."""
    codes, unique_shingles = pd.factorize(shingles)
    pairs, tf = np.unique(
        bounds_to_row_indices(bounds) << 32 | codes, return_counts=True
    )
    text_indices = pairs >> 32
    codes = pairs & 0xFFFFFFFF
    # Codes follow order of appearance, so each shingle's first posting raises the running maximum.
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    postings = {
        "shingle": unique_shingles[codes],
        "text": text_indices,
        "tf": tf,
        "df": np.bincount(codes)[codes] * is_first,
    }

    salt = mix64(np.array([block_id + 1], np.uint64))
    order, buckets, bucket_bounds = group_by_key(
        (postings["shingle"] + salt * ~is_first) % n_buckets
    )
    bucket_bounds = np.append(bucket_bounds, bucket_bounds[-1])
    metadata = np.empty(len(digests), _TEXT_METADATA_DTYPE)
    metadata["digest"] = from_binary(digests, "<u8")[0].reshape(-1, 4)
    metadata["mass"] = np.bincount(
        text_indices, _sublinear_tf(tf), minlength=len(metadata)
    )
    return pa.record_batch(
        {
            "bucket": np.append(buckets, int(salt[0]) % n_buckets).astype(np.int32),
            "block": np.full(len(buckets) + 1, block_id),
            **{
                name: to_binary(postings[name].astype(dtype)[order], bucket_bounds)
                for name, dtype in _POSTING_DTYPES.items()
            },
            "roster": pa.array([b""] * len(buckets) + [metadata.tobytes()]),
        }
    )


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts, dtype=float)


def _count_document_frequencies(parcels: pa.Table) -> pa.Table:
    """Compute a bucket's global document frequencies and drop shingles unique to one text."""
    postings = {
        name: from_binary(parcels[name], dtype)[0]
        for name, dtype in _POSTING_DTYPES.items()
    }
    codes, _ = pd.factorize(postings["shingle"])
    doc_freq = np.minimum(np.bincount(codes, postings["df"]), 2**32 - 1).astype(
        _POSTING_DTYPES["df"]
    )
    postings["df"] = doc_freq[codes] * (postings["df"] > 0)
    shared_indices = np.flatnonzero(postings["df"] != 1)
    bounds = np.searchsorted(
        shared_indices, from_binary(parcels["text"], _POSTING_DTYPES["text"])[1]
    )
    packed = {
        name: to_binary(values[shared_indices], bounds)
        for name, values in postings.items()
    }
    return pa.table({"block": parcels["block"], **packed, "roster": parcels["roster"]})


def _compute_tfidf_vectors(
    parcels: pa.Table, n_texts: int, min_shared: float
) -> pa.Table:
    """Compute a block's TF-IDF vectors from its postings and their global document frequencies."""

    def idf(doc_freq: np.ndarray | int) -> np.ndarray:
        return 1 + np.log((1 + n_texts) / (1 + doc_freq))

    metadata = from_binary(parcels["roster"], "u1")[0].view(_TEXT_METADATA_DTYPE)
    shingles, text_indices, tf, doc_freq = (
        from_binary(parcels[name], dtype)[0] for name, dtype in _POSTING_DTYPES.items()
    )
    _, codes = np.unique(shingles, return_inverse=True)
    order = np.argsort(text_indices.astype(np.int64) << 32 | codes)
    shingles = shingles[order]
    tf = _sublinear_tf(tf[order])
    shared_idf = idf(np.bincount(codes, doc_freq))[codes[order]]
    bounds = lengths_to_bounds(np.bincount(text_indices, minlength=len(metadata)))

    unique_tf = np.maximum(metadata["mass"] - reduce_rows(np.add, tf, bounds), 0)
    uncapped_weight = reduce_rows(np.add, tf * shared_idf, bounds) + unique_tf * idf(1)
    mean_idf = uncapped_weight / np.maximum(metadata["mass"], 1)
    weights = tf * np.minimum(shared_idf, mean_idf[text_indices[order]])
    shared_weight = reduce_rows(np.add, weights, bounds)
    unique_weight = unique_tf * mean_idf
    vector_bounds = bounds + np.arange(len(bounds))
    vectors = {
        "text_sha256": to_binary(
            metadata["digest"].ravel(), 4 * np.arange(len(bounds))
        ),
        "shingles": to_binary(
            np.insert(shingles, bounds[1:], metadata["digest"][:, 0]), vector_bounds
        ),
        "weights": to_binary(
            np.insert(weights, bounds[1:], unique_weight).astype(WEIGHT_TYPE),
            vector_bounds,
        ),
        "rarity": mean_idf,
    }
    return pa.table(vectors).filter(
        shared_weight > (min_shared - TOLERANCE) * (shared_weight + unique_weight)
    )
