"""Bigrams and word co-occurrences. Pairs can span sentence punctuation but not line breaks.

Functions that take `counts` expect the columns (word1, word2, n) of `bigram_counts`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.functions.text import (
    bigram,
    pair_with_next_word,
    split_into_lines,
    extract_word_pairs,
    split_into_words,
)
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.ranking import top_per_group
from wordfall.operators.common.skew import detect_hot_keys, lookup_join

# A pair or phrase is frequent if its count exceeds this threshold.
FREQUENCY_THRESHOLD = 10


def tokenize_lines(
    texts: DataFrame, text: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per line with the `keep` columns, a 1-based `line_no` and its `words`."""
    lines = texts.select(
        *keep, F.posexplode_outer(split_into_lines(text)).alias("_index", "_line")
    )
    line_no = F.col("_index").cast("bigint") + 1
    return lines.select(
        *keep, line_no.alias("line_no"), split_into_words("_line").alias("words")
    )


def bigrams(
    texts: DataFrame, text: str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per bigram occurrence, with its `line_no` and its first word's `pos`."""
    pairs = tokenize_lines(texts, text, keep).select(
        *keep, "line_no", F.posexplode(extract_word_pairs("words")).alias("pos", "pair")
    )
    return pairs.select(
        *keep,
        "line_no",
        (F.col("pos").cast("bigint") + 1).alias("pos"),
        bigram("pair.word1", "pair.word2").alias("bigram"),
    )


def word_pairs(texts: DataFrame, text: str = "line") -> DataFrame:
    """Return one row (word1, word2) per pair of adjacent words."""
    return tokenize_lines(texts, text).select(F.inline(extract_word_pairs("words")))


def bigram_counts(texts: DataFrame, text: str = "line") -> DataFrame:
    """Return the count `n` of each ordered pair of adjacent words. Supports streaming input."""
    return (
        word_pairs(texts, text).groupBy("word1", "word2").agg(F.count("*").alias("n"))
    )


def successor_counts(texts: DataFrame, text: str = "line") -> DataFrame:
    """Count bigrams, plus line ends as a null `word2` so that word counts can be derived too."""
    pairs = tokenize_lines(texts, text).select(F.inline(pair_with_next_word("words")))
    return pairs.groupBy("word1", "word2").agg(F.count("*").alias("n"))


def frequent_bigrams(
    counts: DataFrame, more_than: int = FREQUENCY_THRESHOLD
) -> DataFrame:
    """Return (bigram, n) for bigrams whose count exceeds `more_than`."""
    return counts.filter(F.col("n") > more_than).select(bigram().alias("bigram"), "n")


def collocations(counts: DataFrame, more_than: int = FREQUENCY_THRESHOLD) -> DataFrame:
    """Return the frequent bigrams with their pointwise mutual information `pmi`, in bits.

    Expected frequencies are computed from all bigrams, including infrequent ones.
    """
    counts = materialize(counts)
    total_count = counts.agg(F.sum("n").cast("double")).scalar()
    scored = frequent = counts.filter(F.col("n") > more_than)
    for word_col in ("word1", "word2"):
        marginals = counts.groupBy(word_col).agg(
            F.sum("n").cast("double").alias(f"n_{word_col}")
        )
        scored = lookup_join(
            scored, marginals, [word_col], hot=detect_hot_keys(frequent, [word_col])
        )
    lift = F.col("n") * total_count / (F.col("n_word1") * F.col("n_word2"))
    return scored.select("word1", "word2", "n", F.log2(lift).alias("pmi"))


def top_successors(counts: DataFrame, k: int = 3) -> DataFrame:
    """Return each word's `k` most frequent successors with their conditional probabilities."""
    successors = counts.selectExpr("word1 AS word", "word2 AS next_word", "n")
    top_k = top_per_group(successors, ["word"], [F.desc("n"), "next_word"], k)
    totals = successors.groupBy("word").agg(F.sum("n").alias("total"))
    probability = (F.col("n") / F.col("total")).alias("probability")
    return top_k.join(totals, "word").select(
        "word", "pos", "next_word", "n", probability
    )


def skip_bigrams(texts: DataFrame, text: str = "line", window: int = 4) -> DataFrame:
    """Return (word1, word2, gap) for each token pair in a line at most `window` positions apart."""
    gaps = F.explode(F.lit(list(range(1, window + 1)))).alias("gap")
    by_gap = tokenize_lines(texts, text).select("words", gaps)
    return by_gap.select(F.inline(extract_word_pairs("words", F.col("gap"))), "gap")


def cooccurrences(
    texts: DataFrame,
    text: str = "line",
    window: int = 4,
    more_than: int = FREQUENCY_THRESHOLD,
) -> DataFrame:
    """Return frequent unordered pairs of distinct words at most `window` positions apart."""
    return (
        skip_bigrams(texts, text, window)
        .filter("word1 != word2")
        .groupBy(
            F.least("word1", "word2").alias("word1"),
            F.greatest("word1", "word2").alias("word2"),
        )
        .agg(F.count("*").alias("n"), F.count_if(F.col("gap") == 1).alias("n_adjacent"))
        .filter(F.col("n") > more_than)
    )
