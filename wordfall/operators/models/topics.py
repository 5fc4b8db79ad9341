"""Topic modeling with latent Dirichlet allocation (LDA).

Every iteration uses all words of all files. Words are hashed into a fixed number of features, so
the model size is independent of the vocabulary, which stays in a distributed DataFrame.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import total
from wordfall.functions.constants import nested_literal
from wordfall.functions.numbers import rounded_sort_key
from wordfall.operators.common.lineage import materialize, scratch_tables
from wordfall.operators.common.ranking import top_per_group
from wordfall.operators.common.skew import lookup_join
from wordfall.operators.models.lda import fit_topic_distributions
from wordfall.operators.text.by_file import count_by_file
from wordfall.operators.text.words import LIST_SEPARATOR, word_counts

# Maximum number of frequent words to broadcast. Above this, a shuffle join is used.
BROADCAST_WORDS = 200_000


class Topics(NamedTuple):
    """Topic model output: `words` (topic, leading_words) and `mixes` (file_id, topic, share)."""

    words: DataFrame
    mixes: DataFrame


def discover_topics(
    corpus: DataFrame,
    n_topics: int = 8,
    n_leading: int = 10,
    steps: int = 10,
    n_features: int = 2**15,
) -> Topics:
    """Return each topic's top words and each file's topic distribution, which sums to 1.

    Words are weighted by TF-IDF, so those found in more files count less. A file with no words
    gets a uniform distribution.
    """
    files = materialize(corpus.select("file_id").distinct())
    uniform = F.array_repeat(F.lit(1 / n_topics), n_topics)
    distributions = files.withColumn("mix", uniform)
    with scratch_tables(corpus.sparkSession) as materialize_temp:
        counts = materialize_temp(_count_words_per_file(corpus))
        doc_freqs = materialize_temp(
            counts.groupBy("word").agg(F.count("*").alias("n_files"))
        )
        weights = _compute_tfidf(counts, doc_freqs, files.count(), n_topics)
        if n_entries := doc_freqs.agg(total(F.col("n_files"))).first()[0]:
            feature, n_used = _hashed_feature(doc_freqs, n_features)
            packed = _pack_rows_by_file(weights.select("file_id", feature, "weight"))
            distributions = materialize(
                fit_topic_distributions(packed, n_entries, n_used, n_topics, steps)
            )
        top_words = materialize(
            _get_top_topic_words(weights, distributions, n_topics, n_leading)
        )

    shares = F.posexplode(F.nvl("mix", uniform)).alias("topic", "share")
    file_topics = files.join(distributions, "file_id", "left").select("file_id", shares)
    return Topics(
        top_words, file_topics.withColumn("topic", F.col("topic").cast("bigint"))
    )


def _count_words_per_file(corpus: DataFrame) -> DataFrame:
    lines = corpus.select("file_id", "line")
    merge_aggs = [F.sum("n").alias("n")]
    return count_by_file(lines, lambda df, keys: word_counts(df, by=keys), merge_aggs)


def _compute_tfidf(
    counts: DataFrame, doc_freqs: DataFrame, n_files: int, n_topics: int
) -> DataFrame:
    """Return TF-IDF as (file_id, word, weight), capping IDF for words far rarer than a topic."""
    idf = F.log((n_files + 1) / F.col("n_files"))
    max_idf = F.lit(math.log(4 * n_topics))
    frequent_words = doc_freqs.select("word", idf.alias("rarity")).filter(
        F.col("rarity") < max_idf
    )
    if frequent_words.count() <= BROADCAST_WORDS:
        with_idf = counts.join(F.broadcast(frequent_words), "word", "left")
    else:
        with_idf = lookup_join(counts, frequent_words, ["word"], "left")
    weight = (1 + F.log("n")) * F.nvl("rarity", max_idf)
    return with_idf.select("file_id", "word", weight.alias("weight"))


def _hashed_feature(words: DataFrame, n_features: int) -> tuple[Column, int]:
    """Return a word's `feature` index expression and the number of features in use."""
    hashed = F.pmod(F.xxhash64("word"), F.lit(n_features))
    # Skip unused features when indexing; otherwise their prior would dominate small topics.
    used_hashes = np.sort(words.select(hashed).distinct().toArrow()[0].to_numpy())
    feature_indexes = np.searchsorted(used_hashes, np.arange(n_features)).tolist()
    return nested_literal(feature_indexes, "array<int>")[hashed].alias("feature"), len(
        used_hashes
    )


def _pack_rows_by_file(df: DataFrame) -> DataFrame:
    """Pack each batch into one row of arrays per `file_id`, which is far cheaper to shuffle."""
    value_columns = df.drop("file_id").columns

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.sort_by("file_id") for batch in batches):
            file_ids = batch["file_id"].dictionary_encode(null_encoding="encode")
            offsets = np.searchsorted(
                file_ids.indices.to_numpy(), np.arange(len(file_ids.dictionary) + 1)
            )
            arrays = {
                name: pa.ListArray.from_arrays(offsets, batch[name])
                for name in value_columns
            }
            yield pa.record_batch({"file_id": file_ids.dictionary, **arrays})

    types = dict(df.dtypes)
    array_fields = ", ".join(f"{name} array<{types[name]}>" for name in value_columns)
    return df.mapInArrow(pack_batches, f"file_id {types['file_id']}, {array_fields}")


def _get_top_topic_words(
    weights: DataFrame, distributions: DataFrame, n_topics: int, n_leading: int
) -> DataFrame:
    """Return the words that contribute most to each topic's KL divergence from the corpus."""

    def sum_vectors(column: str, weight: Column | int = 1) -> Column:
        return F.array(
            *(F.sum(F.col(column)[topic] * weight) for topic in range(n_topics))
        )

    # A packed row holds up to a batch of input rows, so even the largest file has few to join.
    packed = _pack_rows_by_file(weights).join(distributions.hint("merge"), "file_id")
    by_word = packed.select("mix", F.inline(F.arrays_zip("word", "weight"))).groupBy(
        "word"
    )
    by_word = materialize(
        by_word.agg(sum_vectors("mix", F.col("weight")).alias("masses"))
    )
    topic_totals = [
        mass or 0.0 for mass in by_word.agg(sum_vectors("masses")).first()[0]
    ]
    corpus_prob = F.aggregate("masses", F.lit(0.0), lambda acc, x: acc + x) / sum(
        topic_totals
    )
    word_topics = by_word.select(
        "word",
        corpus_prob.alias("overall"),
        F.posexplode("masses").alias("topic", "mass"),
    )
    topic_prob = F.col("mass") / F.lit(topic_totals)[F.col("topic")]
    word_topics = word_topics.withColumn(
        "gain", topic_prob * F.log(topic_prob / F.col("overall"))
    )
    top_words = top_per_group(
        word_topics, ["topic"], [rounded_sort_key("gain", 12).desc(), "word"], n_leading
    )

    topics = weights.sparkSession.range(n_topics).toDF("topic")
    word_list = F.array_join(
        F.sort_array(F.collect_list(F.struct("pos", "word")))["word"], LIST_SEPARATOR
    )
    return (
        topics.join(top_words, "topic", "left")
        .groupBy("topic")
        .agg(word_list.alias("leading_words"))
    )
