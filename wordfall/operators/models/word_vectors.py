"""Word vectors from co-occurrence counts.

Each frequent word is represented by its positive pointwise mutual information (PPMI) with its
context words, then reduced with a truncated SVD (Levy, Goldberg and Dagan, 2015). Signed feature
hashing first maps contexts to a fixed number of columns, which preserves inner products
(Weinberger et al., 2009). Unlike word2vec, this only needs counts from the text, so it scales to
any number of executors and the vocabulary stays in a distributed DataFrame.

Pairs of frequent words are keyed by rank, counted, and shuffled once in packed form. Only pairs
that include an infrequent word become rows that are joined with the vocabulary.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import total
from wordfall.operators.common.lineage import materialize, scratch_tables
from wordfall.operators.common.packed_counts import (
    PACKED_COUNTS,
    KeyCounts,
    merge_counts,
    pack_counts,
)
from wordfall.operators.common.skew import detect_hot_keys, lookup_join
from wordfall.operators.text.bigrams import tokenize_lines
from wordfall.operators.text.words import word_counts

# Maximum number of frequent words to broadcast, at 17 bytes each.
BROADCAST_WORDS = 2_000_000

# Raising context counts to this power keeps rare contexts from dominating the PPMI.
CONTEXT_SMOOTHING = 0.75

HASHED_COLUMNS = 1024

# The columns' Gram matrix is reduced to this many 4 MB partial sums, regardless of cluster size.
GRAM_PARTS = 16

PAIRS_PER_BUCKET = 4_000_000

_ROWS = "term bigint, row array<struct<column: smallint, pmi: float>>"


def word_vectors(
    corpus: DataFrame, dimensions: int = 50, window: int = 4, min_count: int = 5
) -> DataFrame:
    """Return a unit `vector` for each `word` with at least `min_count` occurrences, or a zero
    vector if it has no context words."""
    vocabulary = word_counts(corpus).where(F.col("n") >= min_count)
    lines = tokenize_lines(corpus).select(
        F.transform("words", lambda w: F.xxhash64(w)).alias("terms")
    )
    with scratch_tables(corpus.sparkSession) as materialize_temp:
        words = materialize_temp(
            vocabulary.select("word", F.xxhash64("word").alias("term"))
        )
        totals = materialize_temp(_count_term_totals(lines, window))
        weight_agg = F.sum(F.col("n_term") ** CONTEXT_SMOOTHING)
        n_terms, n_pairs, total_weight = totals.agg(
            F.count("*"), total(F.col("n_term")), weight_agg
        ).first()
        frequent_terms = _broadcast_frequent_terms(
            totals.withColumn("wanted", F.col("n") >= min_count)
        )
        ppmi_rows = _build_frequent_ppmi_rows(
            lines, window, frequent_terms, n_pairs, total_weight
        )
        if n_terms > len(frequent_terms.value[0]):
            unordered_pairs = materialize_temp(
                _count_infrequent_pairs(lines, window, frequent_terms)
            )
            counts = unordered_pairs.unionByName(
                unordered_pairs.toDF("context", "term", "n")
            )
            target_terms = totals.where(F.col("n") >= min_count).drop("n")
            combined = ppmi_rows.union(_build_ppmi_rows(counts, totals, target_terms))
            ppmi_rows = combined.groupBy("term").agg(
                F.flatten(F.collect_list("row")).alias("row")
            )
        rows = materialize(words.join(ppmi_rows, "term", "left"))

    _, eigenvectors = np.linalg.eigh(_compute_gram_matrix(rows))
    project = partial(_project, eigenvectors[:, -dimensions:].astype(np.float32))
    return rows.mapInArrow(project, "word string, vector array<float>")


def _extract_context_pairs(
    batch: pa.RecordBatch, window: int
) -> tuple[np.ndarray, ...]:
    """Return a batch's distinct terms, their counts, and the left and right term indexes of every
    pair of different words at most `window` positions apart in the same line."""
    indexes, terms = pd.factorize(batch["terms"].flatten().to_numpy())
    line_ids = np.repeat(
        np.arange(len(batch)), batch["terms"].value_lengths().fill_null(0)
    )
    pairs = []
    for gap in range(1, window + 1):
        positions = np.flatnonzero(
            (line_ids[gap:] == line_ids[:-gap]) & (indexes[gap:] != indexes[:-gap])
        )
        pairs.append((indexes[positions], indexes[positions + gap]))
    return terms, np.bincount(indexes), *map(np.concatenate, zip(*pairs, strict=True))


def _count_term_totals(lines: DataFrame, window: int) -> DataFrame:
    """Return each `term` with its occurrence count `n` and its pair count `n_term`."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for terms, n, *pair_indexes in (
            _extract_context_pairs(batch, window) for batch in batches
        ):
            n_term = sum(
                np.bincount(indexes, minlength=len(terms)) for indexes in pair_indexes
            )
            yield pa.record_batch({"term": terms, "n": n, "n_term": n_term})

    counts = lines.mapInArrow(count_terms, "term bigint, n bigint, n_term bigint")
    return counts.groupBy("term").agg(
        F.sum("n").alias("n"), F.sum("n_term").alias("n_term")
    )


def _broadcast_frequent_terms(totals: DataFrame) -> Broadcast:
    """Broadcast the arrays (term, n_term, wanted), sorted by `n_term` descending, for as many of
    the top log-scale frequency bins (four per doubling) as fit within `BROADCAST_WORDS`.
    """
    frequency_bin = F.floor(4 * F.log2(F.col("n_term") + 1))
    histogram = sorted(totals.groupBy(frequency_bin).count().collect(), reverse=True)
    n_bins = np.searchsorted(
        np.cumsum([n for _, n in histogram]), BROADCAST_WORDS, "right"
    )
    frequent_terms = totals.where(
        frequency_bin.isin([row[0] for row in histogram[:n_bins]])
    )
    table = frequent_terms.select("term", "n_term", "wanted").toArrow()
    ranked = table.sort_by([("n_term", "descending"), ("term", "ascending")])
    return totals.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in ranked]
    )


def _build_frequent_ppmi_rows(
    lines: DataFrame,
    window: int,
    frequent_terms: Broadcast,
    n_pairs: int,
    total_weight: float,
) -> DataFrame:
    """Build the same rows as `_build_ppmi_rows` for pairs where both words are frequent."""
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(math.ceil(n_pairs / PAIRS_PER_BUCKET), 4 * parallelism)
    n_ranks = max(len(frequent_terms.value[0]), 1)
    # Ranks are bucketed round-robin. A pair's key encodes (term bucket, slot in bucket, context).
    bucket_width = math.ceil(n_ranks / n_buckets) * n_ranks

    def count_pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyCounts]:
        index = pd.Index(frequent_terms.value[0])
        is_target = np.append(frequent_terms.value[2], False)
        for terms, _, left, right in (
            _extract_context_pairs(batch, window) for batch in batches
        ):
            ranks = index.get_indexer(terms)
            base_key = ranks % n_buckets * bucket_width + ranks // n_buckets * n_ranks
            term = np.concatenate([left, right])
            context = np.concatenate([right, left])
            is_counted = is_target[ranks][term] & (ranks >= 0)[context]
            yield np.unique(
                (base_key[term] + ranks[context])[is_counted], return_counts=True
            )

    def compute_bucket_ppmi(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (terms, n_term, _), (pair_keys, counts) = frequent_terms.value, merge_counts(
            batches
        )
        ranks = np.arange(pair_keys[0] // bucket_width, n_ranks, n_buckets)
        slot, context = np.divmod(pair_keys % bucket_width, n_ranks)
        expected = (
            n_term[ranks][slot] * n_term[context] ** CONTEXT_SMOOTHING / total_weight
        )
        positive = np.flatnonzero(counts > expected)
        hashes = terms[context[positive]]
        cells = slot[positive] * HASHED_COLUMNS + hashes % HASHED_COLUMNS
        cells, inverse = np.unique(cells, return_inverse=True)
        pmi = np.bincount(
            inverse, np.sign(hashes) * np.log(counts[positive] / expected[positive])
        )
        fields = (cells % HASHED_COLUMNS).astype(np.int16), pmi.astype(np.float32)
        row_slots, row_offsets = np.unique(cells // HASHED_COLUMNS, return_index=True)
        entries = pa.StructArray.from_arrays(fields, ["column", "pmi"])
        rows = pa.ListArray.from_arrays(np.append(row_offsets, len(cells)), entries)
        yield pa.record_batch({"term": terms[ranks[row_slots]], "row": rows})

    packed = lines.mapInArrow(
        lambda batches: pack_counts(count_pair_keys(batches), bucket_width),
        PACKED_COUNTS,
    )
    partitioned = packed.repartition(max(n_buckets // 4, parallelism), "bucket")
    return partitioned.groupBy("bucket").applyInArrow(compute_bucket_ppmi, _ROWS)


def _count_infrequent_pairs(
    lines: DataFrame, window: int, frequent_terms: Broadcast
) -> DataFrame:
    """Count co-occurrences `n` of pairs that include an infrequent word, with `term` > `context`."""

    def extract_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = pd.Index(frequent_terms.value[0])
        for terms, _, left, right in (
            _extract_context_pairs(batch, window) for batch in batches
        ):
            is_infrequent = index.get_indexer(terms) < 0
            selected = np.flatnonzero(is_infrequent[left] | is_infrequent[right])
            pair_terms = terms[left[selected]], terms[right[selected]]
            yield pa.record_batch(
                {"term": np.maximum(*pair_terms), "context": np.minimum(*pair_terms)}
            )

    pairs = lines.mapInArrow(extract_pairs, "term bigint, context bigint")
    return pairs.groupBy("term", "context").agg(F.count("*").alias("n"))


def _build_ppmi_rows(
    counts: DataFrame, totals: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Build a sparse `row` of up to `HASHED_COLUMNS` (column, pmi) entries per term in `wanted`."""
    weights = totals.select("term", F.col("n_term") ** CONTEXT_SMOOTHING).toDF(
        "context", "weight"
    )
    # The counts are symmetric, so terms and contexts have the same hot keys.
    hot_keys = detect_hot_keys(counts, ["term"])
    pairs = lookup_join(counts, wanted, ["term"], hot=hot_keys)
    pairs = lookup_join(pairs, weights, ["context"], hot=hot_keys)

    expected = (
        F.col("n_term")
        * F.col("weight")
        / (weights.agg(F.sum("weight")).first()[0] or 1)
    )
    column = F.pmod("context", F.lit(HASHED_COLUMNS)).cast("smallint").alias("column")
    return (
        pairs.where(F.col("n") > expected)
        .groupBy("term", column)
        .agg(
            F.sum(F.signum("context") * F.log(F.col("n") / expected))
            .cast("float")
            .alias("pmi")
        )
        .groupBy("term")
        .agg(F.collect_list(F.struct("column", "pmi")).alias("row"))
    )


def _compute_gram_matrix(rows: DataFrame) -> np.ndarray:
    def compute_partition_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _sum_gram_matrices(
            matrix.T @ matrix for matrix in map(_to_normalized_matrix, batches)
        )

    def merge_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _sum_gram_matrices(
            _unpack_gram_matrix(gram)
            for batch in batches
            for gram in batch["gram"].to_pylist()
        )

    grams = rows.select("row").mapInArrow(compute_partition_gram, "gram binary")
    grouped = grams.withColumn("part", F.spark_partition_id() % GRAM_PARTS).groupBy(
        "part"
    )
    partial_sums = (
        _unpack_gram_matrix(gram)
        for (gram,) in grouped.applyInArrow(merge_grams, "gram binary").collect()
    )
    return sum(partial_sums, np.zeros((HASHED_COLUMNS, HASHED_COLUMNS)))


def _sum_gram_matrices(grams: Iterator[np.ndarray]) -> pa.RecordBatch:
    gram = sum(grams, np.zeros((HASHED_COLUMNS, HASHED_COLUMNS), np.float32))
    return pa.record_batch({"gram": [gram.tobytes()]})


def _unpack_gram_matrix(gram: bytes) -> np.ndarray:
    return np.frombuffer(gram, np.float32).reshape(HASHED_COLUMNS, HASHED_COLUMNS)


def _to_normalized_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return a dense matrix with L2-normalized rows, so frequent words do not dominate the SVD."""
    matrix = np.zeros((batch.num_rows, HASHED_COLUMNS), np.float32)
    entries = batch["row"].flatten()
    row_offsets = batch["row"].value_parent_indices().to_numpy() * HASHED_COLUMNS
    columns, pmi = (field.to_numpy() for field in entries.flatten())
    np.add.at(matrix.ravel(), row_offsets + columns, pmi)
    return _normalize_rows(matrix)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True).clip(min=1e-30)


def _project(
    basis: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # A small random projection avoids zero vectors for words whose contexts the SVD dropped.
    basis = basis + 1e-4 * np.random.default_rng(0).standard_normal(
        basis.shape, np.float32
    )
    for batch in batches:
        vectors = pa.array(
            list(_normalize_rows(_to_normalized_matrix(batch) @ basis)),
            pa.list_(pa.float32()),
        )
        yield pa.record_batch({"word": batch["word"], "vector": vectors})
