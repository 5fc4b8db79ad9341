"""Tokenization, vocabulary, and reports derived from word counts.

Functions that take `counts` expect the columns (word, n) of `word_counts` or `vocabulary`, so any
number of reports can share one pass over the text.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import max_by_score, total
from wordfall.functions.text import (
    code_point_length,
    anagram_signature,
    split_into_words,
)
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.ranking import top_per_group, with_running_totals

LIST_SEPARATOR = ", "


def tokens(texts: DataFrame, text: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per token with the `keep` columns, a 1-based `pos` and the `word`."""
    exploded = texts.select(
        *keep, F.posexplode(split_into_words(text)).alias("pos", "word")
    )
    return exploded.withColumn("pos", F.col("pos").cast("bigint") + 1)


def word_counts(
    texts: DataFrame, text: str = "line", by: Sequence[str] = ()
) -> DataFrame:
    """Return the count `n` of each `word`, grouped by columns `by`. Supports streaming input."""
    return tokens(texts, text, by).groupBy(*by, "word").agg(F.count("*").alias("n"))


def vocabulary(texts: DataFrame, text: str = "line") -> DataFrame:
    """Return each distinct word with its count, length and anagram signature."""
    return word_counts(texts, text).withColumns(
        {"length": code_point_length("word"), "signature": anagram_signature("word")}
    )


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` words by descending count, breaking ties lexicographically."""
    return counts.select("word", "n").orderBy(F.desc("n"), "word").limit(k)


def longest_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` distinct words by descending length, breaking ties lexicographically."""
    lengths = counts.select("word", code_point_length("word").alias("length"))
    return lengths.orderBy(F.desc("length"), "word").limit(k)


def average_word_length(words: DataFrame, weight: str | None = None) -> DataFrame:
    """Return one row with the mean length, count and total length of all tokens.

    Accepts tokens, or word counts with the name of their count column as `weight`.
    """
    n = F.col(weight) if weight else F.lit(1)
    sums = words.agg(
        total(n).alias("n_words"), total(n * code_point_length("word")).alias("n_chars")
    )
    return sums.select(F.try_divide("n_chars", "n_words").alias("avg_length"), "*")


def anagram_groups(counts: DataFrame) -> DataFrame:
    """Return anagram groups with at least two occurrences, even if all are of the same word.

    Each group lists its distinct words in `words` and their counts in `word_counts`, so row size
    does not depend on word frequency.
    """
    groups = counts.groupBy(anagram_signature("word").alias("signature")).agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_words"),
        F.sort_array(F.collect_list(F.struct("word", "n"))).alias("members"),
    )
    return groups.filter("n > 1").select(
        "signature",
        "n",
        "n_words",
        F.array_join("members.word", LIST_SEPARATOR).alias("words"),
        F.array_join(F.col("members.n").cast("array<string>"), LIST_SEPARATOR).alias(
            "word_counts"
        ),
    )


def distinct_anagram_groups(counts: DataFrame) -> DataFrame:
    """Return anagram groups with at least two distinct words."""
    return anagram_groups(counts).filter("n_words > 1").drop("word_counts")


def top_words_by(
    texts: DataFrame, group_col: str, text: str = "line", k: int = 10
) -> DataFrame:
    """Return the `k` most frequent words and their token `share` per group, including null."""
    counts = word_counts(texts, text, [group_col])
    top_k = top_per_group(counts, [group_col], [F.desc("n"), "word"], k)
    totals = counts.groupBy(F.col(group_col).alias("_group")).agg(
        F.sum("n").alias("_total")
    )
    return top_k.join(totals, F.col(group_col).eqNullSafe(F.col("_group"))).select(
        group_col, "pos", "word", "n", (F.col("n") / F.col("_total")).alias("share")
    )


def word_length_histogram(counts: DataFrame) -> DataFrame:
    """Return the token count, distinct word count, top word and cumulative share per length."""
    histogram = materialize(
        counts.groupBy(code_point_length("word").alias("length")).agg(
            F.sum("n").alias("n"),
            F.count("*").alias("n_words"),
            max_by_score("word", F.col("n")).alias("top_word"),
        )
    )
    cumulative = with_running_totals(histogram, ["length"], cumulative_share=F.col("n"))
    total_count = histogram.agg(F.sum("n")).scalar()
    return cumulative.withColumn(
        "cumulative_share", F.col("cumulative_share") / total_count
    )


def word_rank_coverage(counts: DataFrame) -> DataFrame:
    """Return each word's frequency rank `pos` and the cumulative token share up to that rank."""
    counts = materialize(counts.select("word", "n"))
    total_count = counts.agg(F.sum("n")).scalar()
    ranked = with_running_totals(
        counts, [F.desc("n"), "word"], pos=F.lit(1), coverage=F.col("n")
    )
    return ranked.withColumn("coverage", F.col("coverage") / total_count)
