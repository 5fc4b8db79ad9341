"""Detection of short benchmark items inside long documents using size-partitioned MinHash.

MinHash estimates Jaccard similarity, which is very low even when a long document fully contains an
item. Following Zhu et al., "LSH Ensemble" (2016), texts are therefore partitioned by size, and the
number of bands for each (document partition, item partition) pair is chosen from the lowest
similarity a match could have. Only DataFrame functions are used.

Signatures use one permutation hashing (Li, Owen and Zhang, 2012): the leading bits of a shingle's
hash determine its band, and a band's MinHash is its smallest hash. A signature with fewer bands is
a subset of one with more, so each text is hashed and sorted once for all partitions.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.constants import nested_literal
from wordfall.llm.selection import broadcast_if_small, drop_documents, text_digest
from wordfall.operators.common.lineage import materialize, with_columns_evaluated_once

# Benchmarks with up to this many bytes of text are broadcast. Larger ones use a sort-merge join.
BROADCAST_BYTES = 4 << 20

# Partition p holds the texts with more than 2**(p - 1) and at most 2**p shingles.
_PARTITIONS = range(32)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Match documents (doc_id, text) to the benchmark items (item_id, text) they contain.

    Returns doc_id, item_id, shared_shingles, item_shingles, containment and the document's
    text_sha256. Containment is the fraction of the item's distinct shingles found in the document.
    It is computed exactly from the shingle text and is at least `threshold`. The false negative
    probability for a pair is at most `miss_rate`, regardless of document length.

    Words are lowercased runs of letters and digits. A text with fewer than `shingle_words` words is
    a single shingle, so such an item only matches documents with exactly the same word sequence.
    Null texts and texts without words never match. Rows with null or duplicate ids are matched
    independently by text, and duplicate rows produce each pair once. Other columns are ignored. If
    either input is empty, no pairs are returned.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "Shingles need a word, and the threshold and miss rate lie in (0, 1]"
        )
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    items = _with_shingles(
        benchmark.select("item_id", "text").distinct(), shingle_words
    )
    items = materialize(items.withColumn("item_key", F.monotonically_increasing_id()))
    n_bytes, item_partitions = items.agg(
        F.sum(F.octet_length("text") + 8),
        F.collect_set(_size_partition(F.col("shingles"))),
    ).first()
    join_hint = "broadcast" if (n_bytes or 0) <= BROADCAST_BYTES else "merge"

    bits = [
        [
            choose_band_bits(p, q, threshold, miss_rate) if q in item_partitions else 0
            for q in _PARTITIONS
        ]
        for p in _PARTITIONS
    ]
    candidates = _find_candidate_pairs(docs, items, shingle_words, bits, join_hint)
    candidate_docs = docs.join(
        broadcast_if_small(candidates.select("doc_key")), "doc_key", "left_semi"
    )
    candidate_docs = with_columns_evaluated_once(
        candidate_docs, text_sha256=text_digest(F.col("text"))
    )
    benchmark_shingles = items.select(
        "item_key", "item_id", F.col("shingles").alias("wanted")
    )
    pairs = (
        _with_shingles(candidate_docs, shingle_words)
        .join(broadcast_if_small(candidates), "doc_key")
        .join(benchmark_shingles.hint(join_hint), "item_key")
    )
    scored_pairs = with_columns_evaluated_once(
        pairs,
        shared_shingles=F.size(F.array_intersect("shingles", "wanted")).cast("bigint"),
        item_shingles=F.size("wanted").cast("bigint"),
    ).withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
    columns = (
        "doc_id",
        "item_id",
        "shared_shingles",
        "item_shingles",
        "containment",
        "text_sha256",
    )
    return (
        scored_pairs.filter(F.col("containment") >= threshold)
        .select(*columns)
        .distinct()
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, preserving all columns."""
    matches = find_contamination(docs, benchmark, **options)
    return drop_documents(docs, text_digest(docs["text"]), matches)


def choose_band_bits(
    doc_partition: int, item_partition: int, threshold: float, miss_rate: float
) -> int:
    """Return log2 of the band count for two partitions, or 0 if the items are too large to match.

    The lowest-similarity match pairs the largest document with the smallest item. It is missed only
    if every shared shingle falls in a band that contains a smaller hash from the union.
    """
    min_item_size = 2**item_partition // 2 + 1
    max_doc_size = 2**doc_partition
    min_overlap = max(1, math.ceil(threshold * min_item_size - 1e-9))
    if min_overlap > max_doc_size:
        return 0
    union_size = max_doc_size + (1 - threshold) * 2**item_partition
    for bits in range(1, 64):
        hashes_per_band = union_size / 2**bits
        shingle_miss_prob = 1 + math.expm1(-hashes_per_band) / hashes_per_band
        if shingle_miss_prob**min_overlap <= miss_rate:
            return bits
    return 64


def _find_candidate_pairs(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int,
    bits: list[list[int]],
    join_hint: str,
) -> DataFrame:
    """Return (doc_key, item_key) pairs whose signatures collide in any of their partitions' bands."""
    item_hashes = _explode_sorted_hashes(
        items, "item_key", F.transform("shingles", lambda s: F.xxhash64(s))
    )
    item_hashes = item_hashes.toDF("item_key", "item_partition", "hash", "item_gap")
    hashes = _map_shingles(shingle_words, F.xxhash64)
    doc_hashes = _explode_sorted_hashes(_with_words(docs), "doc_key", hashes)

    bits_lookup = nested_literal(bits, "array<array<int>>")
    max_bits = F.get(F.lit([max(row) for row in bits]), F.col("partition"))
    pair_bits = F.get(F.get(bits_lookup, F.col("partition")), F.col("item_partition"))
    collisions = (
        doc_hashes.filter(_is_minhash("gap", max_bits))
        .join(item_hashes.hint(join_hint), "hash")
        .filter(_is_minhash("gap", pair_bits) & _is_minhash("item_gap", pair_bits))
    )
    return materialize(collisions.select("doc_key", "item_key").distinct())


def _explode_sorted_hashes(texts: DataFrame, key: str, hashes: Column) -> DataFrame:
    """Return one row (key, partition, hash, gap) per shingle. `gap` is the XOR of the hash with
    the text's previous hash in sort order."""
    hashed = with_columns_evaluated_once(texts, hashes=F.sort_array(hashes))
    hashed = hashed.select(
        key, "hashes", _size_partition(F.col("hashes")).alias("partition")
    )
    exploded = hashed.select("*", F.posexplode("hashes").alias("nth", "hash"))
    gap = F.col("hash").bitwiseXOR(F.get("hashes", F.col("nth") - 1))
    return exploded.select(key, "partition", "hash", F.nvl(gap, F.lit(-1)).alias("gap"))


def _is_minhash(gap_col: str, bits: Column) -> Column:
    """Check whether a hash is the smallest in its band, given 2**bits bands."""
    return (bits > 0) & (
        F.call_function("shiftrightunsigned", F.col(gap_col), 64 - bits) != 0
    )


def _size_partition(shingles: Column) -> Column:
    n = F.size(shingles)
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0)


def _with_words(texts: DataFrame) -> DataFrame:
    words = F.array_remove(F.split(F.lower("text"), r"[^\p{L}\p{M}\p{N}]+"), "")
    return with_columns_evaluated_once(texts, words=words).filter(F.size("words") > 0)


def _with_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    shingles = F.array_distinct(_map_shingles(shingle_words, lambda shingle: shingle))
    return with_columns_evaluated_once(_with_words(texts), shingles=shingles).drop(
        "words"
    )


def _map_shingles(shingle_words: int, func: Callable[[Column], Column]) -> Column:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )
    return F.transform(
        starts, lambda i: func(F.concat_ws(" ", F.slice("words", i, shingle_words)))
    )
