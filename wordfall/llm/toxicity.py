"""A toxicity classifier: boosted trees over a few dense features, with isotonic calibration.

The features use a lexicon learned from the labels, so it works for any language. The lexicon
contains whole words, plus stems to match inflected forms. Training features are computed
out-of-fold to prevent target leakage from an example's own label.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.llm.arrays import (
    count_per_row,
    reduce_rows,
    bounds_to_row_indices,
    sigmoid,
)
from wordfall.llm.boosting import BoostedTrees, fit_isotonic, fit_trees
from wordfall.llm.sampling import bounded_sample
from wordfall.llm.text_blocks import (
    DIGIT,
    LOWER,
    PUNCTUATION,
    SYMBOL,
    UPPER,
    Spans,
    TextBlock,
    hash_spans,
    iter_text_blocks,
    is_in_byte_set,
    map_text_blocks,
    translate,
)
from wordfall.operators.common.lineage import materialize

N_FOLDS = 4
STEM_BYTES = 6
NEARBY_WORDS = 5

# Minimum term strength for each severity tier of the lexicon.
SEVERITY_THRESHOLDS = {"mild": 0.5, "strong": 0.75, "severe": 0.9}

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you your yours yourself u ur "
    "du dich dir dein deine euch "
    "tu toi ton tes vous votre "
    "tú tus usted"
)

# Characters used to obfuscate words, and the letters they replace.
LEETSPEAK_SUBSTITUTIONS = b"013457@$!", b"oieastasi"


class Lexicon(NamedTuple):
    """Word and stem hashes, each with the smoothed toxicity rate of the texts containing it."""

    terms: pd.Index
    strengths: np.ndarray

    def strength_of(self, terms: np.ndarray) -> np.ndarray:
        return np.append(self.strengths, 0.0)[self.terms.get_indexer(terms)]


@dataclass(frozen=True)
class ToxicityModel:
    """One tree ensemble per fold, with a calibration fitted on their out-of-fold margins."""

    lexicon: Lexicon
    ensembles: list[BoostedTrees]
    calibration: tuple[np.ndarray, np.ndarray]

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic, or 0 if it is null or has no words."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            features = map_text_blocks(
                texts, lambda block: _build_feature_matrix(block, self.lexicon)
            )
            margins = np.mean(
                [trees.margins(features) for trees in self.ensembles], axis=0
            )
            # Blend in a little of the raw score to preserve ranking where the calibration is flat.
            scores = 0.999 * np.interp(margins, *self.calibration) + 0.001 * sigmoid(
                margins
            )
            return pa.array(np.where(features[:, -1] > 0, scores, 0.0))

        return toxicity(text) if self.ensembles else F.lit(0.0)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Train a model on `docs` (doc_id, text) using the 0/1 `labels` (doc_id, toxic).

    Training samples at most `max_examples` labelled documents and keeps their `max_terms`
    strongest terms.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Null text
    is treated as empty. Examples are deduplicated by text. Other columns are ignored.
    If there are no examples, as with an empty table, the model scores every text 0.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    )
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, valid_labels.count(), max_examples)
    )
    texts = docs.select("doc_id", F.nvl("text", F.lit("")).alias("text")).join(
        sampled_labels, "doc_id"
    )
    examples = texts.groupBy("text").agg(F.bool_or("toxic").alias("toxic"))
    examples = materialize(
        examples.withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(N_FOLDS)))
    )

    lexicon, *fold_lexicons = _learn_lexicons(examples, max_terms)
    features, targets, folds = _out_of_fold_features(
        examples, fold_lexicons, max_examples
    )
    if not len(targets):
        return ToxicityModel(lexicon, [], (np.zeros(1), np.zeros(1)))
    ensembles, margins = [], np.zeros(len(targets))
    for held_out in np.unique(folds):
        ensembles.append(
            fit_trees(features[folds != held_out], targets[folds != held_out])
        )
        margins[folds == held_out] = ensembles[-1].margins(features[folds == held_out])
    return ToxicityModel(lexicon, ensembles, fit_isotonic(margins, targets))


def dense_features(block: TextBlock, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute the features of each text. Most are per-word rates, and the last is `n_words`."""
    char_classes, lowered = block.characters()
    words, word_hashes, stem_hashes = _extract_terms(block, char_classes, lowered)
    n_words = np.diff(words.bounds)
    n_bytes = np.diff(block.bounds)
    row_indices = bounds_to_row_indices(words.bounds)

    def rate_per_word(
        flags: np.ndarray, bounds: np.ndarray = words.bounds
    ) -> np.ndarray:
        return count_per_row(flags, bounds) / np.maximum(n_words, 1)

    def rate_per_byte(flags: np.ndarray) -> np.ndarray:
        return count_per_row(flags, block.bounds) / n_bytes

    def flag_words_at(offsets: np.ndarray) -> np.ndarray:
        return (
            np.bincount(
                np.searchsorted(words.ends, offsets), minlength=len(word_hashes) + 1
            )[:-1]
            > 0
        )

    word_strengths = lexicon.strength_of(word_hashes)
    stem_strengths = lexicon.strength_of(stem_hashes)
    strengths = np.maximum(word_strengths, stem_strengths)
    is_toxic_term = strengths >= SEVERITY_THRESHOLDS["mild"]
    is_second_person = np.isin(word_hashes, _second_person_hashes())
    proximity = _pronoun_proximity(
        np.flatnonzero(is_toxic_term), np.flatnonzero(is_second_person), row_indices
    )

    is_letter = char_classes >= LOWER
    leet_offsets = np.flatnonzero(
        is_in_byte_set(lowered, LEETSPEAK_SUBSTITUTIONS[0] + b"*")
    )
    is_obfuscated = flag_words_at(leet_offsets[is_letter[leet_offsets + 1]])
    is_elongated = (
        is_letter[2:] & (lowered[2:] == lowered[1:-1]) & (lowered[2:] == lowered[:-2])
    )
    ends_in_caps = (char_classes[words.ends - 1] == UPPER) & (
        char_classes[words.ends - 2] == UPPER
    )
    return {
        **{
            f"{tier}_terms": rate_per_word(strengths >= threshold)
            for tier, threshold in SEVERITY_THRESHOLDS.items()
        },
        **{
            f"{tier}_words": rate_per_word(word_strengths >= threshold)
            for tier, threshold in SEVERITY_THRESHOLDS.items()
        },
        **{
            f"n_{tier}": count_per_row(strengths >= threshold, words.bounds)
            for tier, threshold in SEVERITY_THRESHOLDS.items()
        },
        "strongest_term": reduce_rows(np.maximum, strengths, words.bounds),
        "second_person": rate_per_word(is_second_person),
        "addressed_terms": rate_per_word(proximity >= 1 / (1 + NEARBY_WORDS)),
        "closest_address": reduce_rows(np.maximum, proximity, words.bounds),
        "capitals": rate_per_byte(char_classes == UPPER),
        "shouted_words": rate_per_word(ends_in_caps),
        "punctuation": rate_per_byte(char_classes == PUNCTUATION),
        "symbols": rate_per_byte(char_classes == SYMBOL),
        "exclamations": rate_per_word(is_in_byte_set(lowered, b"!?"), block.bounds),
        "disguised_words": rate_per_word(is_obfuscated),
        "disguised_terms": rate_per_word(is_obfuscated & is_toxic_term),
        "stretched_letters": rate_per_word(is_elongated, block.bounds),
        "n_words": n_words,
    }


def _build_feature_matrix(block: TextBlock, lexicon: Lexicon) -> np.ndarray:
    return np.column_stack(list(dense_features(block, lexicon).values()))


def _extract_terms(
    block: TextBlock, char_classes: np.ndarray, lowered: np.ndarray
) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return a block's word spans, word hashes and stem hashes, with leetspeak normalized."""
    is_word_char = char_classes >= DIGIT
    symbol_offsets = np.flatnonzero(is_in_byte_set(lowered, b"@$!*"))
    is_word_char[symbol_offsets] = (char_classes[symbol_offsets + 1] >= LOWER) & (
        is_word_char[symbol_offsets - 1] | (lowered[symbol_offsets] == ord("$"))
    )
    words = block.runs(is_word_char)
    normalized = translate(lowered, bytes.maketrans(*LEETSPEAK_SUBSTITUTIONS))
    stem_hashes = hash_spans(
        normalized, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES)
    )
    return words, hash_spans(normalized, words.starts, words.ends), ~stem_hashes


def _second_person_hashes() -> np.ndarray:
    block = TextBlock(pa.array([SECOND_PERSON_PRONOUNS]))
    return _extract_terms(block, *block.characters())[1]


def _pronoun_proximity(
    matches: np.ndarray, pronouns: np.ndarray, row_indices: np.ndarray
) -> np.ndarray:
    """Score `matches` as 1 / (1 + distance to the nearest pronoun in the same text), else 0."""
    proximity = np.zeros(len(row_indices))
    if len(pronouns):
        next_pronoun = np.searchsorted(pronouns, matches)
        nearest = pronouns[
            np.clip([next_pronoun - 1, next_pronoun], 0, len(pronouns) - 1)
        ]
        proximity[matches] = (
            (row_indices[nearest] == row_indices[matches])
            / (1 + np.abs(nearest - matches))
        ).max(axis=0)
    return proximity


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency by fold and label, one batch per text block."""
    for rows, block in iter_text_blocks(batches):
        words, word_hashes, stem_hashes = _extract_terms(block, *block.characters())
        term_ids, terms = pd.factorize(np.concatenate([word_hashes, stem_hashes]))
        term_row_pairs = np.sort(
            term_ids << 16 | np.tile(bounds_to_row_indices(words.bounds), 2)
        )
        term_row_pairs = term_row_pairs[np.diff(term_row_pairs, prepend=-1) > 0]
        column_indices = 2 * rows["fold"].to_numpy() + rows["toxic"].to_numpy(
            zero_copy_only=False
        )
        flat_indices = (term_row_pairs >> 16) * 2 * N_FOLDS + column_indices[
            term_row_pairs & 0xFFFF
        ]
        counts = np.bincount(flat_indices, minlength=len(terms) * 2 * N_FOLDS).reshape(
            -1, 2 * N_FOLDS
        )
        yield pa.record_batch([terms, *counts.T], ["term", *_count_column_names()])


def _count_column_names() -> list[str]:
    return [
        f"{label}_{fold}" for fold in range(N_FOLDS) for label in ("clean", "toxic")
    ]


def _learn_lexicons(examples: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return the lexicon learned from all examples, then one out-of-fold lexicon per fold."""
    schema = ", ".join(f"{name} bigint" for name in ["term", *_count_column_names()])
    partial_counts = examples.mapInArrow(_count_terms, schema)
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in _count_column_names())
    )

    def compute_strength(held_out: int | None) -> Column:
        n_toxic, n_clean = (
            sum(F.col(f"{label}_{fold}") for fold in range(N_FOLDS) if fold != held_out)
            for label in ("toxic", "clean")
        )
        return n_toxic / (n_toxic + n_clean + 2)

    strengths = F.array(*map(compute_strength, [None, *range(N_FOLDS)]))
    scored_terms = counts.select(
        "term", strengths.alias("strengths"), F.array_max(strengths).alias("best")
    )
    toxic_terms = scored_terms.where(F.col("best") >= SEVERITY_THRESHOLDS["mild"])
    table = toxic_terms.orderBy(F.desc("best"), "term").limit(max_terms).toArrow()
    terms = pd.Index(table["term"].to_numpy())
    values = (
        table["strengths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, N_FOLDS + 1)
    )
    return [
        Lexicon(terms, np.where(column >= SEVERITY_THRESHOLDS["mild"], column, 0))
        for column in values.T
    ]


def _out_of_fold_features(
    examples: DataFrame, lexicons: list[Lexicon], max_examples: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the out-of-fold features, label and fold of each example."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, lexicon in enumerate(lexicons):
                for rows, block in iter_text_blocks(
                    [batch.filter(batch["fold"].to_numpy() == fold)]
                ):
                    targets = rows["toxic"].to_numpy(zero_copy_only=False)
                    values = np.column_stack(
                        [_build_feature_matrix(block, lexicon), targets, rows["fold"]]
                    )
                    bounds = np.arange(len(values) + 1) * values.shape[1]
                    yield pa.record_batch(
                        {"row": pa.ListArray.from_arrays(bounds, values.ravel())}
                    )

    features_df = examples.mapInArrow(extract_features, "row array<double>")
    rows = bounded_sample(features_df, examples.count(), max_examples).toArrow()["row"]
    values = (
        rows.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1 if len(rows) else 2)
    )
    return values[:, :-2], values[:, -2], values[:, -1]
