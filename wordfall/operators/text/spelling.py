"""Spelling suggestions within edit distance two, found by an equi-join on blocking keys.

Each vocabulary word is split into `SEGMENTS` segments. Two edits affect at most two of them, so the
word is indexed under one key per pair of masked segments. An unknown word probes every key that
such masking could produce, for each possible length of the vocabulary word. The number of keys is
independent of word length, and no pair within two edits is missed.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.constants import nested_literal
from wordfall.operators.common.lineage import materialize, with_columns_evaluated_once
from wordfall.operators.common.skew import salted_join

MAX_EDITS = 2
SEGMENTS = 7


def spelling_suggestions(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return a `suggestion` for each word in `queries` (word, n) not in `vocabulary` (word, n).

    Candidates are vocabulary words within Levenshtein distance two, measured in code points. They
    are ranked by lowest `n_edits`, then highest corpus count `n_corpus`, then lexicographically.
    `suggestion`, `n_edits` and `n_corpus` are null if `n_candidates` is 0.
    """
    vocabulary = materialize(vocabulary.select("word", "n"))
    unknown = materialize(
        queries.select("word", "n").join(vocabulary, "word", "left_anti")
    )
    index = _with_blocking_keys(vocabulary, [0]).toDF("suggestion", "n_corpus", "key")
    probes = _with_blocking_keys(unknown.select("word"), [-1, 0, 1]).distinct()

    distance = F.levenshtein("word", "suggestion", MAX_EDITS).cast("bigint")
    pairs = salted_join(index, probes, ["key"], both_large=True).drop("key")
    matches = (
        with_columns_evaluated_once(pairs, n_edits=distance)
        .filter("n_edits >= 0")
        .distinct()
    )
    sort_key = F.struct("n_edits", -F.col("n_corpus"), "suggestion")
    best_matches = matches.groupBy("word").agg(
        F.count("*").alias("n_candidates"),
        F.min_by(F.struct("suggestion", "n_edits", "n_corpus"), sort_key).alias("best"),
    )
    suggestions = unknown.join(best_matches, "word", "left").fillna(0, ["n_candidates"])
    return suggestions.select("word", "n", "n_candidates", "best.*")


def _with_blocking_keys(words: DataFrame, length_deltas: list[int]) -> DataFrame:
    """Add a blocking `key` per pair of masked segments and combination of their `length_deltas`."""
    masks = [
        [*pair, *deltas]
        for pair in combinations(range(SEGMENTS), 2)
        for deltas in product(length_deltas, repeat=2)
    ]
    first, second, first_delta, second_delta = (F.col("way")[i] for i in range(4))
    length = F.length("word") - first_delta - second_delta

    def get_offset(segment: Column) -> Column:
        return F.floor(segment * length / SEGMENTS).cast("int")

    prefix = F.substring("word", 1, get_offset(first))
    middle = F.substring(
        "word",
        get_offset(first + 1) + first_delta + 1,
        get_offset(second) - get_offset(first + 1),
    )
    suffix = F.right("word", length - get_offset(second + 1))
    exploded_masks = F.explode(nested_literal(masks, "array<array<int>>"))
    # Repartition before exploding, since Spark sizes partitions by input words, not generated keys.
    n_tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_masks = words.repartition(n_tasks, "word").withColumn("way", exploded_masks)
    key = F.xxhash64(length, first, second, prefix, middle, suffix)
    return with_masks.withColumn("key", key).drop("way")
