"""Language identification from word frequencies, with character n-gram backoff for unseen words.

Based on Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method" (2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordfall.llm.arrays import concat_ranges, reduce_rows
from wordfall.llm.sampling import deterministic_uniform
from wordfall.llm.text_blocks import (
    LOWER,
    TextBlock,
    hash_spans,
    iter_text_blocks,
    map_text_blocks,
)
from wordfall.operators.common.lineage import materialize

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 5
MAX_LANGUAGES = 10_000

# Feature order reserved for whole words. Character n-grams use order n.
WORD_FEATURE_ORDER = 0


@dataclass(frozen=True)
class FeatureFrequencies:
    """Ragged array that maps sorted feature hashes to the languages they occur in.

    A gain is the feature's log relative frequency in a language, minus the log frequency assigned
    to unseen features.
    """

    features: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def add_mean_gains(
        self, hashes: np.ndarray, words: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Add the mean gain of each word's known features to its row of `scores`, in place.
        Return a mask of the rows with at least one known feature."""
        indices = np.minimum(
            np.searchsorted(self.features, hashes), len(self.features) - 1
        )
        is_known = self.features[indices] == hashes
        indices = indices[is_known]
        words = words[is_known]
        n_known = np.bincount(words, minlength=len(scores))
        sizes = self.bounds[indices + 1] - self.bounds[indices]
        entries = concat_ranges(self.bounds[indices], sizes)
        words = np.repeat(words, sizes)
        np.add.at(
            scores,
            (words, self.languages[entries]),
            self.gains[entries] / n_known[words],
        )
        return n_known > 0


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier holding sorted language labels and feature frequencies by order."""

    languages: list[str]
    orders: dict[int, FeatureFrequencies]

    def predict(self, text: Column | str) -> Column:
        """Predict the language of the full text as (lang_pred, score), with confidence in [0, 1].

        Returns `und` with score 0 if the text is null or has no letters, or if the model has no
        languages. Ties resolve to the first language alphabetically, including when all letters
        are unseen.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            logits = map_text_blocks(texts, self.evidence)
            score = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
            has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
            lang = pa.array(self.languages).take(logits.argmax(axis=1))
            cols = [
                pc.if_else(has_letter, lang, UNDETERMINED),
                pc.if_else(has_letter, score, 0.0),
            ]
            return pa.StructArray.from_arrays(cols, ["lang_pred", "score"])

        return predict_language(text)

    def evidence(self, block: TextBlock) -> np.ndarray:
        """Sum each text's word scores per language and divide by sqrt(word count)."""
        vocab = _BlockVocabulary(block)
        scores = np.zeros((len(vocab.hashes), len(self.languages)))
        unscored = np.arange(len(vocab.hashes))
        for order in [WORD_FEATURE_ORDER, *range(MAX_NGRAM_ORDER, 0, -1)]:
            if order in self.orders:
                scored = self.orders[order].add_mean_gains(
                    *vocab.features(order, unscored), scores
                )
                unscored = unscored[~scored[unscored]]
        sums = [
            reduce_rows(np.add, column[vocab.which], vocab.bounds)
            for column in scores.T
        ]
        return (
            np.column_stack(sums)
            / np.sqrt(np.maximum(np.diff(vocab.bounds), 1))[:, None]
        )


def fit_language_model(
    docs: DataFrame, max_training_bytes: int = 32 << 20
) -> LanguageModel:
    """Fit a language classifier on a sample of untruncated texts from `docs` (text, lang).

    `max_training_bytes` is split evenly across languages, and each may exceed its quota by at most
    one text. This limits the size of the model, which is sent to every task.

    Words are lowercased runs of letters. Rows with a null language or no letters are dropped, and
    duplicate rows count once. Other columns are ignored. Empty input produces a model with no
    languages.
    """
    sample = _balanced_sample(docs, max_training_bytes)
    counts = sample.mapInArrow(
        _count_features, "lang string, order int, feature bigint, n double"
    )
    table = (
        counts.groupBy("lang", "order", "feature").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(table["lang"].unique().to_pylist())
    lang_ids = pc.index_in(table["lang"], pa.array(languages, pa.string())).to_numpy()
    order, hashes, n = (table[name].to_numpy() for name in ("order", "feature", "n"))
    frequencies_by_order = {
        int(k): _build_frequencies(
            hashes[order == k], lang_ids[order == k], n[order == k]
        )
        for k in np.unique(order)
    }
    return LanguageModel(languages, frequencies_by_order)


class _BlockVocabulary:
    """The distinct words in a block. `which` maps each occurrence to its vocabulary index."""

    def __init__(self, block: TextBlock):
        char_classes, lowered = block.characters()
        starts, ends, self.bounds = block.runs(char_classes >= LOWER)
        self.which, self.hashes = pd.factorize(hash_spans(lowered, starts, ends))
        occurrence_idx = np.empty(len(self.hashes), np.int64)
        occurrence_idx[self.which] = np.arange(len(starts))

        # Store a space-delimited copy of each distinct word so n-grams capture word boundaries.
        n_bytes = ends[occurrence_idx] - starts[occurrence_idx] + 1
        space_offsets = np.append(0, np.cumsum(n_bytes))
        self._spelled = np.pad(
            lowered[concat_ranges(starts[occurrence_idx] - 1, n_bytes)], (0, 9)
        )
        self._spelled[space_offsets] = ord(" ")
        self._characters = np.flatnonzero(self._spelled & 0xC0 != 0x80)
        self._spaces = np.searchsorted(self._characters, space_offsets)

    def features(self, order: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the feature hashes of `words` and the vocabulary index each hash belongs to."""
        if order == WORD_FEATURE_ORDER:
            return self.hashes[words], words
        # Exclude spaces from unigrams, since they carry no information about the word.
        start = self._spaces[words] + (order == 1)
        end = self._spaces[words + 1] + (order > 1)
        counts = np.maximum(end - start + 1 - order, 0)
        pos = concat_ranges(start, counts)
        hashes = hash_spans(
            self._spelled, self._characters[pos], self._characters[pos + order]
        )
        return hashes, np.repeat(words, counts)


def _balanced_sample(docs: DataFrame, max_bytes: int) -> DataFrame:
    size = F.octet_length("text")
    labelled = docs.select("lang", "text").where(
        "lang IS NOT NULL AND text RLIKE r'\\p{L}'"
    )
    totals = labelled.select("lang", size.alias("size"), F.xxhash64("text")).distinct()
    totals = materialize(
        totals.groupBy("lang").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("texts")
        )
    )
    n_languages = totals.count()
    if n_languages > MAX_LANGUAGES:
        raise ValueError(f"{n_languages} languages are more than {MAX_LANGUAGES}")

    # Downsample to about twice the quota first to limit how much data the window has to sort.
    quota = max_bytes / max(n_languages, 1)
    rand = deterministic_uniform("text")
    rate = 2 * quota / F.col("bytes") + 30 / F.col("texts")
    sampled = (
        labelled.join(F.broadcast(totals), "lang")
        .where(rand < rate)
        .select("lang", "text")
    )
    bytes_before = F.sum(size).over(Window.partitionBy("lang").orderBy(rand)) - size
    capped = (
        sampled.distinct()
        .withColumn("before", bytes_before)
        .where(F.col("before") < quota)
    )
    return capped.drop("before").repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "text"
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    language_batches = (
        batch.filter(pc.equal(batch["lang"], lang))
        for batch in batches
        for lang in batch["lang"].unique()
    )
    for rows, block in iter_text_blocks(language_batches):
        vocab = _BlockVocabulary(block)
        word_counts = np.bincount(vocab.which)
        for order in range(MAX_NGRAM_ORDER + 1):
            hashes, word_ids = vocab.features(order, np.arange(len(vocab.hashes)))
            feature_ids, features = pd.factorize(hashes)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(rows["lang"][0], len(features)),
                    "order": np.full(len(features), order, np.int32),
                    "feature": features,
                    "n": np.bincount(feature_ids, word_counts[word_ids]).astype(float),
                }
            )


def _build_frequencies(
    hashes: np.ndarray, lang_ids: np.ndarray, counts: np.ndarray
) -> FeatureFrequencies:
    totals = np.bincount(lang_ids, counts)
    unseen_frequency = 0.1 / totals.max()
    order = np.lexsort([lang_ids, hashes])
    features, starts = np.unique(hashes[order], return_index=True)
    gains = np.log(counts / totals[lang_ids] / unseen_frequency).astype(np.float32)
    return FeatureFrequencies(
        features, np.append(starts, len(order)), lang_ids[order], gains[order]
    )
