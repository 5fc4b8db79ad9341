"""Text quality classifier trained with positive-unlabelled (PU) learning from trusted documents.

Web text is a mixture of high-quality (positive) and low-quality (negative) documents, and the
positive fraction is the class prior. The negative risk can therefore be estimated without negative
labels, as the loss on all documents minus the prior times the loss on trusted ones. Keeping this
estimate non-negative prevents overfitting (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator").
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.llm.arrays import (
    count_per_row,
    mix64,
    reduce_rows,
    bounds_to_row_indices,
    sigmoid,
)
from wordfall.llm.sampling import bounded_sample
from wordfall.llm.text_blocks import (
    CONTROL,
    DIGIT,
    LOWER,
    PUNCTUATION,
    SPACE,
    SYMBOL,
    UPPER,
    TextBlock,
    hash_spans,
    map_text_blocks,
)
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import lookup_join

# Each feature is a ratio of two per-text counts, given as (numerator, denominator).
FEATURES = (
    ("capitals", "letters"),
    ("digits", "bytes"),
    ("punctuation", "bytes"),
    ("symbols", "bytes"),
    ("controls", "bytes"),
    ("spaces", "bytes"),
    ("letters", "bytes"),
    ("line_ends", "words"),
    ("short_words", "words"),
    ("long_words", "words"),
    ("words_before_marks", "words"),
    ("words_without_letters", "words"),
    ("commonest_word", "words"),
    ("doubled_words", "words"),
    ("repeated_trigrams", "words"),
)

_STEPS = 300
_LEARNING_RATE = 0.1
_WEIGHT_DECAY = 1e-3
_PRIOR_BINS = 1000

# Maximum number of bins in the model input histogram. Bins are widened to stay within this limit.
INPUT_BINS = 200_000

# Inputs are summed in fixed point with this many fractional bits, so row order has no effect.
_PLACES = 20

# Repeated trigrams are counted within chunks of this many words to avoid penalizing long texts.
_STRETCH_WORDS = 512

# Pseudo-counts by denominator, used to smooth each ratio towards the median of trusted documents.
_PSEUDO_COUNTS = {"words": 40, "letters": 200, "bytes": 240}

# A ratio's spread is its 90th percentile absolute deviation in trusted texts, plus _LEAST_SPREAD.
# Deviations within _USUAL_SPREADS spreads are ignored as uninformative.
_USUAL_SPREADS, _LEAST_SPREAD = 2, 0.004


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression on the deviation of a text's ratios from those of trusted texts."""

    usual: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality, or 0 if null or blank."""

        @F.arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            counts = map_text_blocks(texts, count_features)
            scores = sigmoid(self.inputs(counts) @ self.weights)
            return pa.array(np.where(counts[:, -1, 1] > 0, scores, 0.0))

        return predict_quality(text)

    def inputs(self, counts: np.ndarray) -> np.ndarray:
        """Return an intercept term and each ratio's log-scaled positive and negative deviations."""
        deviation = (_smoothed_ratios(counts, self.usual) - self.usual) / self.spread
        excess = np.maximum(np.hstack([deviation, -deviation]) - _USUAL_SPREADS, 0)
        return np.hstack([np.ones((len(counts), 1)), np.log1p(excess / 2)])


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_examples: int = 50_000,
) -> QualityModel:
    """Fit a quality model on `docs` (doc_id, text), using the doc_ids in `trusted` as positives.

    Training uses at most `max_examples` trusted documents as the positive set and all documents as
    the unlabelled set. If `prior` is not given, it is also estimated from all documents.

    Null and blank texts are excluded. Texts are deduplicated so that a repeated text cannot
    dominate the fit. A null id is never trusted. Other columns are ignored. If there are no trusted
    documents, as with empty input, every text with at least one word scores 0.5.
    """
    examples = materialize(_build_examples(docs, trusted))
    n_all, n_trusted = examples.agg(F.count("*"), F.count_if("trusted")).first()
    if not n_trusted:
        ones = np.ones(len(FEATURES))
        return QualityModel(ones, ones, np.zeros(2 * len(FEATURES) + 1), 0.5)

    sample = bounded_sample(
        examples.filter("trusted").select("counts"), n_trusted, max_examples
    )
    pos = _to_count_array(sample.toArrow()["counts"].combine_chunks())
    median = np.median(pos[..., 0] / np.maximum(pos[..., 1], 1), axis=0)
    spread = (
        np.quantile(np.abs(_smoothed_ratios(pos, median) - median), 0.9, axis=0)
        + _LEAST_SPREAD
    )
    model = QualityModel(median, spread, np.empty(0), 0.5)
    pos, (unlabelled, sample_weights) = model.inputs(pos), _input_histogram(
        examples, model
    )
    if prior is None:
        ranker = replace(model, weights=_fit_ranker(pos, unlabelled, sample_weights))
        prior = _estimate_prior(_rank_histogram(examples, ranker))
    return replace(
        model,
        weights=minimize_risk(pos, unlabelled, prior, sample_weights),
        prior=prior,
    )


def minimize_risk(
    positives: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    sample_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return the linear weights that minimize the non-negative PU risk under logistic loss.

    The positive risk is prior * loss(positives, y=1), and the negative risk is
    loss(unlabelled, y=0) - prior * loss(positives, y=0). When the negative risk falls below zero,
    the step performs gradient ascent on it instead of descent on the total. `sample_weights` gives
    the fraction of all texts that each unlabelled row represents, and is uniform by default.
    """
    sample_weights = (
        np.full(len(unlabelled), 1 / len(unlabelled))
        if sample_weights is None
        else sample_weights
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        pos_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        pos_grad = -prior * sigmoid(-pos_logits) @ positives / len(positives)
        neg_grad = (sample_weights * sigmoid(unlabelled_logits)) @ unlabelled
        neg_grad -= prior * sigmoid(pos_logits) @ positives / len(positives)
        neg_risk = sample_weights @ np.logaddexp(0, unlabelled_logits)
        neg_risk -= prior * np.logaddexp(0, pos_logits).mean()
        return pos_grad + neg_grad if neg_risk >= 0 else -neg_grad

    return _optimize_with_adam(compute_gradient, positives.shape[1])


def count_features(block: TextBlock) -> np.ndarray:
    """Return each text's numerator and denominator counts for every entry in `FEATURES`."""
    char_classes, lowered = block.characters()
    words = block.runs(char_classes != SPACE)
    n_words = np.diff(words.bounds)
    lengths = words.ends - words.starts
    hashes = hash_spans(lowered, words.starts, words.ends).view(np.uint64)
    idx = np.arange(len(hashes)) - np.repeat(words.bounds[:-1], n_words)
    previous = np.roll(hashes, 1)
    trigrams = np.where(
        idx > 1, mix64(mix64(np.roll(previous, 1)) + previous), idx.view(np.uint64)
    )
    max_word_count, _ = _compute_repetition_stats(hashes, words.bounds)
    chunk_ids = (idx // _STRETCH_WORDS).view(np.uint64)
    _, n_trigrams = _compute_repetition_stats(
        mix64(trigrams + hashes + chunk_ids), words.bounds
    )

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return count_per_row(mask, block.bounds)

    def count_words(mask: np.ndarray) -> np.ndarray:
        return count_per_row(mask, words.bounds)

    first_class = char_classes[words.starts]
    last_class = char_classes[words.ends - 1]
    counts = {
        "bytes": np.diff(block.bounds),
        "words": n_words,
        "letters": np.diff(block.bounds) - count_bytes(char_classes < LOWER),
        "capitals": count_bytes(char_classes == UPPER),
        "digits": count_bytes(char_classes == DIGIT),
        "punctuation": count_bytes(char_classes == PUNCTUATION),
        "symbols": count_bytes(char_classes == SYMBOL),
        "controls": count_bytes(char_classes == CONTROL),
        "spaces": count_bytes(char_classes == SPACE),
        "line_ends": count_bytes(block.data == ord("\n")),
        "short_words": count_words(lengths <= 3),
        "long_words": count_words(lengths > 20),
        "words_before_marks": count_words(last_class == PUNCTUATION),
        "words_without_letters": count_words(
            (first_class < LOWER) & (last_class < LOWER)
        ),
        "commonest_word": np.maximum(max_word_count - 1, 0),
        "doubled_words": count_words((hashes == previous) & (idx > 0)),
        "repeated_trigrams": n_words - n_trigrams,
    }
    return np.array(
        [[counts[num], counts[denom]] for num, denom in FEATURES]
    ).transpose(2, 0, 1)


def _compute_repetition_stats(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count of the most frequent hash and the number of distinct hashes per row."""
    sorted_keys = np.sort(
        bounds_to_row_indices(bounds).view(np.uint64) << 48 | hashes >> 16
    )
    run_starts = np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]))
    run_bounds = np.searchsorted(run_starts, bounds)
    run_lengths = np.diff(run_starts, append=len(sorted_keys))
    return reduce_rows(np.maximum, run_lengths, run_bounds), np.diff(run_bounds)


def _smoothed_ratios(counts: np.ndarray, median: np.ndarray) -> np.ndarray:
    pseudo_counts = np.array([_PSEUDO_COUNTS[denom] for _, denom in FEATURES])
    return (counts[..., 0] + pseudo_counts * median) / (counts[..., 1] + pseudo_counts)


def _to_count_array(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, len(FEATURES), 2)


def _build_examples(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return feature `counts` per distinct text, flagged `trusted` if any of its documents is."""

    @F.arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        counts = map_text_blocks(texts, count_features).astype(np.int32).ravel()
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * 2 * len(FEATURES), counts
        )

    feature_cols = extract_features("text").alias("counts"), F.xxhash64("text").alias(
        "text_hash"
    )
    features = materialize(docs.select("doc_id", *feature_cols))
    labels = trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    joined = lookup_join(
        features.filter(F.element_at("counts", -1) > 0), labels, ["doc_id"], "left"
    )
    return joined.groupBy("text_hash", "counts").agg(
        (F.count("trusted") > 0).alias("trusted")
    )


def _input_histogram(
    examples: DataFrame, model: QualityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Bin examples by model inputs and return each bin's mean inputs and fraction of examples.

    Only identical inputs share a bin, unless that would exceed `INPUT_BINS`. The loss is smooth, so
    evaluating it at the mean of a wider bin introduces an error of only O(width**2).
    """
    names = [f"input{i}" for i in range(2 * len(FEATURES) + 1)]

    def quantize_inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scaled = np.rint(
                model.inputs(_to_count_array(batch["counts"])) * 2**_PLACES
            )
            yield pa.record_batch(list(scaled.T.astype(np.int32, order="C")), names)

    def build_bin_keys(shift: int) -> list[Column]:
        return [F.shiftright(name, shift) for name in names]

    schema = ", ".join(f"{name} int" for name in names)
    inputs = materialize(examples.select("counts").mapInArrow(quantize_inputs, schema))
    shift = 0
    while (
        inputs.select(F.xxhash64(*build_bin_keys(shift))).distinct().count()
        > INPUT_BINS
    ):
        shift = max(shift + 1, _PLACES - 6)
    means = (
        (F.sum(name) / F.count("*") / 2**_PLACES).cast("float").alias(name)
        for name in names
    )
    bins = inputs.groupBy(*build_bin_keys(shift)).agg(*means, F.count("*").alias("n"))
    table = (
        bins.select(*names, "n")
        .toArrow()
        .sort_by([(name, "ascending") for name in names])
    )
    n = table["n"].to_numpy()
    return np.array([table[name].to_numpy() for name in names], float).T, n / n.sum()


def _fit_ranker(
    positives: np.ndarray, unlabelled: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a trusted-vs-unlabelled classifier, whose scores rank texts by quality."""

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        trusted_term = sigmoid(-positives @ weights) @ positives / len(positives)
        return (
            sample_weights * sigmoid(unlabelled @ weights)
        ) @ unlabelled - trusted_term

    return _optimize_with_adam(compute_gradient, positives.shape[1])


def _rank_histogram(
    examples: DataFrame, ranker: QualityModel
) -> list[tuple[int, int, int]]:
    """Return (bin, total count, trusted count) for each bin of the ranker's score."""

    @F.arrow_udf("int")
    def bin_scores(counts: pa.Array) -> pa.Array:
        scores = sigmoid(ranker.inputs(_to_count_array(counts)) @ ranker.weights)
        return pa.array((scores * _PRIOR_BINS).astype(np.int32))

    return (
        examples.groupBy(bin_scores("counts"))
        .agg(F.count("*"), F.count_if("trusted"))
        .collect()
    )


def _estimate_prior(histogram: list[tuple[int, int, int]]) -> float:
    """Estimate the positive class prior with Best Bin Estimation (Garg et al., 2021).

    Nearly all documents above a high score threshold are positive, so the fraction of all documents
    above it is the prior times the fraction of trusted ones. Overestimating the prior makes the
    model accept low-quality text, while underestimating it only makes scores less confident, so two
    standard errors are subtracted.
    """
    _, n_all, n_trusted = np.cumsum(sorted(histogram, reverse=True), axis=0).T
    frac_all = n_all / n_all[-1]
    frac_trusted = np.maximum(n_trusted / n_trusted[-1], 1e-9)
    margin = 1.4 * (n_all[-1] ** -0.5 + n_trusted[-1] ** -0.5)
    best = np.argmin((frac_all + margin) / frac_trusted)
    prior = min(1.0, frac_all[best] / frac_trusted[best])
    variance = (1 - frac_all[best]) / n_all[best] + (
        1 - frac_trusted[best]
    ) / n_trusted[best]
    return float(prior * max(0.5, 1 - 2 * variance**0.5))


def _optimize_with_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray], n_weights: int
) -> np.ndarray:
    """Run full-batch Adam with linear learning rate decay and weight decay (intercept excluded)."""
    weights, moment1, moment2 = np.zeros((3, n_weights))
    decay = _WEIGHT_DECAY * (np.arange(n_weights) > 0)
    for step in range(1, _STEPS + 1):
        grad = grad_fn(weights) + decay * weights
        moment1 = 0.9 * moment1 + 0.1 * grad
        moment2 = 0.99 * moment2 + 0.01 * grad**2
        update = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _STEPS) * update
    return weights
