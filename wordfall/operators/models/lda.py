"""Latent Dirichlet allocation using variational Bayes (Hoffman, Blei and Bach, 2010).

Each file is a document, and each step is one pass over all documents: tasks infer topic
distributions in vectorized blocks, and Spark aggregates the sufficient statistics. Flat priors
prevent early steps from locking documents into topics that are still random.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordfall.operators.common.lineage import materialize

ENTRIES_PER_TASK = 2_000_000

# Documents of similar length are padded into a dense block (stack) of at most this many entries.
ENTRIES_PER_STACK = 100_000

# A document has converged once the mean absolute change in its topic weights is below this.
_TOLERANCE = 1e-3

# Maximum weight per topic at which float32 can still resolve the tolerance.
_SINGLE_PRECISION_WEIGHT = 1000

# Maximum Newton iterations before falling back to fixed-point updates, which always converge.
_NEWTON_TURNS = 50

_PRIOR, _LEARNING_DECAY = 1.0, 0.01


def fit_topic_distributions(
    pieces: DataFrame, n_entries: int, n_features: int, n_topics: int, steps: int
) -> DataFrame:
    """Fit LDA and return (file_id, mix), where `mix` is a topic distribution that sums to 1.

    `pieces` may have any number of rows per `file_id`. Its array columns `feature` and `weight`
    hold `n_entries` entries in total.
    """
    spark = pieces.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = n_cores * math.ceil(n_entries / ENTRIES_PER_TASK / n_cores)
    schema = f"file_ids array<{dict(pieces.dtypes)['file_id']}>, features binary, weights binary"
    blocks = materialize(
        pieces.repartition(n_tasks, "file_id").mapInArrow(_pack_documents, schema)
    )

    topics = _init_topics(spark, n_topics, n_features)
    for step in range(steps):
        learning_rate = (step + 2) ** -_LEARNING_DECAY
        topics = (1 - learning_rate) * topics + learning_rate * (
            _compute_sufficient_stats(blocks, topics) + _PRIOR
        )
    likelihoods = _exp_dirichlet_expectation(topics)

    def infer_distributions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_ids, features, weights in _unpack_documents(batches):
            gamma = _settled(
                _gather_likelihoods(likelihoods, features, weights), weights
            )
            distributions = pa.array(list(gamma / gamma.sum(axis=1, keepdims=True)))
            yield pa.record_batch({"file_id": file_ids, "mix": distributions})

    return blocks.mapInArrow(infer_distributions, "file_id bigint, mix array<double>")


def _init_topics(spark: SparkSession, n_topics: int, n_features: int) -> np.ndarray:
    """Return MLlib's initial topic matrix, so that topic numbering tends to match MLlib's."""
    zero_vector = array_to_vector(F.array_repeat(F.lit(0.0), n_features)).alias(
        "features"
    )
    untrained_model = LDA(k=n_topics, maxIter=0, seed=0).fit(
        spark.range(0, 1, 1, 1).select(zero_vector)
    )
    return untrained_model.topicsMatrix().toArray().T


def _compute_sufficient_stats(blocks: DataFrame, topics: np.ndarray) -> np.ndarray:
    """Compute the expected weight of each feature in each topic, summed over all documents."""
    likelihoods = _exp_dirichlet_expectation(topics)

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(likelihoods.shape[::-1])
        for _, features, weights in _unpack_documents(batches):
            expected_counts = _gather_likelihoods(likelihoods, features, weights)
            expected_counts *= _exp_digamma(_settled(expected_counts, weights))[
                :, :, None
            ]
            expected_counts *= (weights / expected_counts.sum(axis=1))[:, None]
            for topic, row in enumerate(sums):
                row += np.bincount(
                    features.ravel(), expected_counts[:, topic].ravel(), len(row)
                )
        yield pa.record_batch(
            {"topic": range(len(sums)), "sums": [row.tobytes() for row in sums]}
        )

    def merge_topic_stats(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = sum(
            np.frombuffer(row.as_py()) for batch in batches for row in batch["sums"]
        )
        yield pa.record_batch({"topic": [key[0].as_py()], "sums": [sums.tobytes()]})

    schema = "topic bigint, sums binary"
    topic_stats = (
        blocks.mapInArrow(compute_partition_stats, schema)
        .groupBy("topic")
        .applyInArrow(merge_topic_stats, schema)
    )
    return np.array([np.frombuffer(sums) for _, sums in sorted(topic_stats.collect())])


def _exp_dirichlet_expectation(topics: np.ndarray) -> np.ndarray:
    """Return exp(E[log p(feature | topic)]), indexed by feature and topic."""
    return (_exp_digamma(topics).T / _exp_digamma(topics.sum(axis=1))).astype(
        np.float32, order="C"
    )


def _gather_likelihoods(
    likelihoods: np.ndarray, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Gather likelihoods into an array indexed by document, topic and entry.

    Uses float32 unless the document with the largest total weight requires float64.
    """
    fits_float32 = (
        weights.sum(axis=1).max() <= _SINGLE_PRECISION_WEIGHT * likelihoods.shape[1]
    )
    by_topic = likelihoods.take(features, axis=0).transpose(0, 2, 1)
    return by_topic.astype(np.float32 if fits_float32 else np.float64, order="C")


def _settled(likelihoods: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Run the variational E-step to convergence and return each document's topic weights (gamma).

    Plain fixed-point updates take hundreds of iterations, whereas Newton's method takes a few.
    """
    result = np.empty(likelihoods.shape[:2])
    active_docs = np.arange(len(result))
    weights = weights[:, None]
    gamma = np.full_like(result, _PRIOR) + weights.sum(axis=2) / result.shape[1]
    for iteration in itertools.count():
        exp_digamma = _exp_digamma(gamma)
        normalizers = exp_digamma.astype(likelihoods.dtype)[:, None] @ likelihoods
        scaled_weights = weights / normalizers
        expected_counts = exp_digamma * (likelihoods @ scaled_weights.mT)[:, :, 0]
        result[active_docs] = gamma
        delta = expected_counts + _PRIOR - gamma
        unconverged = np.abs(delta).mean(axis=1) > _TOLERANCE
        if not unconverged.any():
            return result
        if iteration < _NEWTON_TURNS:
            gram_matrix = (
                likelihoods * (scaled_weights / normalizers)
            ) @ likelihoods.mT
            delta = _newton_step(gram_matrix, exp_digamma, expected_counts, delta)
        gamma = np.maximum(gamma + delta, _PRIOR)
        if unconverged.mean() < 0.75:
            state = active_docs, gamma, likelihoods, weights
            active_docs, gamma, likelihoods, weights = [
                array[unconverged] for array in state
            ]


def _newton_step(
    gram_matrix: np.ndarray,
    exp_digamma: np.ndarray,
    expected_counts: np.ndarray,
    delta: np.ndarray,
) -> np.ndarray:
    """Compute a Newton step, damped so that `exp_digamma` stays positive for every topic."""
    hessian = gram_matrix * exp_digamma[:, None] * exp_digamma[:, :, None]
    diagonal = np.arange(exp_digamma.shape[1])
    # The lower bound is inactive at the solution. Elsewhere it keeps the matrix positive definite.
    hessian[:, diagonal, diagonal] += np.maximum(
        exp_digamma - expected_counts, _PRIOR - 0.5
    )
    relative_step = np.linalg.solve(hessian, delta[:, :, None])[:, :, 0]
    return (
        exp_digamma
        * relative_step
        / np.maximum(-relative_step.min(axis=1, keepdims=True) / 0.95, 1)
    )


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) using the asymptotic series at x + 4."""
    y, product = x + 4, x * (x + 3)
    shift_correction = (2 * x + 3) * (1 / product + 1 / (product + 2))
    z = 1 / (y * y)
    return y * np.exp(
        z * (z * (1 / 120 - z / 252) - 1 / 12) - 0.5 / y - shift_correction
    )


def _pack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack a partition's documents into padded blocks, merging duplicate features per document."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    ids, features, weights = (
        table[c].combine_chunks() for c in ("file_id", "feature", "weight")
    )
    ids = ids.dictionary_encode(null_encoding="encode")
    doc_idx = ids.indices.to_numpy().astype(np.int64)[
        features.value_parent_indices().to_numpy()
    ]
    entries, inverse = np.unique(
        doc_idx << 32 | features.flatten().to_numpy(), return_inverse=True
    )
    weights = np.bincount(inverse, weights.flatten().to_numpy())
    lengths = np.bincount(entries >> 32)
    starts = lengths.cumsum() - lengths
    pending_docs = np.argsort(-lengths, kind="stable")
    while len(pending_docs):
        offsets = np.arange(lengths[pending_docs[0]])
        docs = pending_docs[: max(ENTRIES_PER_STACK // len(offsets), 1)]
        docs = docs[2 * lengths[docs] >= len(offsets)]
        pending_docs = pending_docs[len(docs) :]
        valid_mask = offsets < lengths[docs, None]
        entry_idx = starts[docs, None] + offsets * valid_mask
        yield pa.record_batch(
            {
                "file_ids": pa.ListArray.from_arrays(
                    [0, len(docs)], ids.dictionary.take(docs)
                ),
                "features": [entries[entry_idx].astype("<i4").tobytes()],
                "weights": [(weights[entry_idx] * valid_mask).astype("<f4").tobytes()],
            }
        )


def _unpack_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each block's file ids and its feature and weight matrices, one row per document."""
    for batch in batches:
        for ids, features, weights in zip(*batch.columns, strict=True):
            features = (
                np.frombuffer(features.as_py(), "<i4")
                .reshape(len(ids), -1)
                .astype(np.intp)
            )
            yield ids.values, features, np.frombuffer(weights.as_py(), "<f4").reshape(
                len(ids), -1
            )
