"""Text scoring with a class-based n-gram model (Brown et al., 1992).

A token's probability is P(class | preceding classes) * P(word | class). The vocabulary is kept as
a DataFrame, so it can be any size. The most frequent words are looked up in memory within each
task, and only the remaining tokens are joined with the vocabulary.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.llm.arrays import (
    count_per_row,
    from_binary,
    reduce_rows,
    bounds_to_row_indices,
    to_binary,
)
from wordfall.llm.text_blocks import iter_text_blocks
from wordfall.llm.word_classes import (
    END_CLASS,
    RARE_CLASS,
    learn_word_classes,
    sum_to_dense_array,
    tokenize_block,
)
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import lookup_join

# Maximum number of vocabulary words broadcast to tasks, at 17 bytes each.
BROADCAST_WORDS = 1_000_000
MAX_TRANSITIONS = 1 << 24

# Smoothing weight, in pseudo-tokens, of the next lower-order distribution for each context.
_PRIOR_TOKENS = 500

_SUMS = ("n_known", "log_counts", "log_counts_plus_one")


def score_with_class_ngrams(
    docs: DataFrame, training: Column | None = None, order: int = 2, n_classes: int = 64
) -> DataFrame:
    """Train on the rows of `docs` (doc_id, text) where `training` is true, then score all rows.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (log10
    probability under an add-one unigram baseline), score (log10 probability under the model) and
    perplexity. Texts are tokenized with `tokenize_block`. Transition probabilities are interpolated
    down to a uniform distribution. Out-of-vocabulary (OOV) words are treated as a single event in
    the rare class, with a count of one more than the number of words seen once. Every score is
    therefore finite.

    A null or empty text consists of only the end token. Every row is scored, including those with
    null or duplicate ids, and duplicate rows each count in training. A null `training` value is
    treated as false. Ties between words are broken by hash. Other columns are ignored. With no
    training rows every token is OOV, and empty input returns no rows.
    """
    if order < 1 or n_classes**order > MAX_TRANSITIONS:
        raise ValueError(
            f"The order must be positive, with at most {MAX_TRANSITIONS} class n-grams"
        )
    training = F.lit(True) if training is None else F.nvl(training, F.lit(False))
    texts = docs.select(
        F.col("doc_id").cast("bigint"), "text", training.alias("training")
    )
    vocabulary = learn_word_classes(texts.where("training"), n_classes)
    encoded = materialize(_encode(texts, vocabulary))

    counts = _count_transitions(encoded.where("training"), order, n_classes)
    class_counts = counts.reshape(-1, n_classes).sum(axis=0)
    n_tokens = int(class_counts.sum())
    vocab_size, oov_count = vocabulary.agg(
        F.count("*"), F.count_if(F.col("n") == 1) + 1
    ).first()
    class_counts[RARE_CLASS] += oov_count
    # P(word | class) = word count / class count. Log word counts were summed during encoding.
    weights = transition_probabilities(counts, class_counts > 0) / np.maximum(
        class_counts, 1
    )
    log_weights = np.log10(np.maximum(weights, 1e-300)).ravel()

    @F.arrow_udf("double")
    def score_transitions(classes: pa.Array) -> pa.Array:
        ngram_indices, bounds = _compute_ngram_indices(classes, order, n_classes)
        return pa.array(reduce_rows(np.add, log_weights[ngram_indices], bounds))

    length = F.length("classes").cast("bigint")
    oov_log_counts = (length - F.col("n_known")) * float(np.log10(oov_count))
    base_score = F.col("log_counts_plus_one") - length * float(
        np.log10(n_tokens + vocab_size + 1)
    )
    scored = encoded.select(
        "doc_id",
        length.alias("n_tokens"),
        "n_known",
        F.lit(n_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        (score_transitions("classes") + F.col("log_counts") + oov_log_counts).alias(
            "score"
        ),
    )
    return scored.withColumn(
        "perplexity", F.pow(F.lit(10), -F.col("score") / F.col("n_tokens"))
    )


def transition_probabilities(counts: np.ndarray, class_mask: np.ndarray) -> np.ndarray:
    """Estimate P(class | context) from n-gram counts, smoothed over the classes in `class_mask`."""
    prior = class_mask / class_mask.sum()
    if counts.ndim > 1:
        prior = transition_probabilities(counts.sum(axis=0), class_mask)
    weight = _PRIOR_TOKENS if counts.ndim > 1 else 1
    return (counts + weight * prior) / (counts.sum(axis=-1, keepdims=True) + weight)


def _encode(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode each text as `classes` (one byte per token) plus the count aggregates in `_SUMS`."""
    partially_encoded = materialize(
        _encode_common_words(texts, vocabulary).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    unresolved = partially_encoded.select(
        "row", F.posexplode("other_words").alias("nth", "word")
    )
    matched = lookup_join(unresolved, vocabulary, ["word"])
    class_update = F.when(
        F.col("word_class") != RARE_CLASS, F.struct("nth", "word_class")
    )
    row_updates = matched.groupBy("row").agg(
        F.count("*").alias("more_n_known"),
        F.sum(F.log10("n")).alias("more_log_counts"),
        F.sum(F.log10(F.col("n") + 1)).alias("more_log_counts_plus_one"),
        F.collect_list(class_update).alias("news"),
    )

    @F.arrow_udf("binary")
    def apply_class_updates(
        classes: pa.Array, positions: pa.Array, updates: pa.Array
    ) -> pa.Array:
        values, bounds = from_binary(classes, "u1")
        positions, position_bounds = from_binary(positions, "<i4")
        row_indices = np.repeat(
            np.arange(len(updates)), updates.value_lengths().fill_null(0)
        )
        nth, word_class = (field.to_numpy() for field in updates.flatten().flatten())
        values = values.copy()
        values[bounds[row_indices] + positions[position_bounds[row_indices] + nth]] = (
            word_class
        )
        return to_binary(values, bounds)

    return partially_encoded.join(row_updates, "row", "left").select(
        "doc_id",
        "training",
        apply_class_updates("classes", "other_places", "news").alias("classes"),
        *(
            (F.col(name) + F.nvl(f"more_{name}", F.lit(0))).alias(name)
            for name in _SUMS
        ),
    )


def _encode_common_words(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Encode the most frequent words and return the rest as `other_words` with their positions."""
    common = _select_frequent_words(vocabulary)
    word_index = pd.Index(common["word"].to_numpy())
    counts = np.append(common["n"].to_numpy(), 0)
    classes = np.append(common["word_class"].to_numpy(), RARE_CLASS).astype(np.uint8)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        log_counts = np.log10(np.maximum(counts, 1))
        log_counts_plus_one = np.log10(counts + 1)
        for rows, block in iter_text_blocks(batches):
            tokens, bounds = tokenize_block(block)
            word_ids = word_index.get_indexer(tokens)
            unresolved = np.flatnonzero(word_ids < 0)
            unresolved_bounds = np.searchsorted(unresolved, bounds)
            positions = (
                unresolved - bounds[bounds_to_row_indices(unresolved_bounds)]
            ).astype("<i4")
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "training": rows["training"],
                    "classes": to_binary(classes[word_ids], bounds),
                    "n_known": count_per_row(word_ids >= 0, bounds),
                    "log_counts": reduce_rows(np.add, log_counts[word_ids], bounds),
                    "log_counts_plus_one": reduce_rows(
                        np.add, log_counts_plus_one[word_ids], bounds
                    ),
                    "other_words": pa.ListArray.from_arrays(
                        unresolved_bounds, tokens[unresolved]
                    ),
                    "other_places": to_binary(positions, unresolved_bounds),
                }
            )

    return texts.mapInArrow(
        encode_batches,
        "doc_id bigint, training boolean, classes binary, n_known bigint, log_counts double, "
        "log_counts_plus_one double, other_words array<bigint>, other_places binary",
    )


def _select_frequent_words(vocabulary: DataFrame) -> pa.Table:
    """Collect up to `BROADCAST_WORDS` top words, in whole frequency bins (four per doubling)."""
    freq_bin = F.floor(4 * F.log2("n"))
    histogram = sorted(vocabulary.groupBy(freq_bin).count().collect(), reverse=True)
    n_bins = np.searchsorted(
        np.cumsum([n for _, n in histogram]), BROADCAST_WORDS, "right"
    )
    return vocabulary.where(
        freq_bin.isin([row[0] for row in histogram[:n_bins]])
    ).toArrow()


def _compute_ngram_indices(
    classes: pa.Array, order: int, n_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat index of the class n-gram ending at each token, and the text bounds."""
    values, bounds = from_binary(classes, "u1")
    ngram_indices = values.astype(np.int32)
    for lag in range(1, order):
        values = np.roll(values, 1)
        values[bounds[:-1]] = END_CLASS
        ngram_indices += values * np.int32(n_classes**lag)
    return ngram_indices, bounds


def _count_transitions(encoded: DataFrame, order: int, n_classes: int) -> np.ndarray:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.bincount(
                _compute_ngram_indices(batch["classes"], order, n_classes)[0]
            )
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    partial_counts = encoded.select("classes").mapInArrow(
        count_ngrams, "cell bigint, n bigint"
    )
    return sum_to_dense_array(partial_counts, (n_classes,) * order)
