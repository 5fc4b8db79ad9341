"""Approximate statistics from fixed-size sketches, built without shuffling words or bigrams."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import total
from wordfall.functions.text import bigram, pair_with_next_word
from wordfall.operators.common.lineage import materialize
from wordfall.operators.text.bigrams import bigrams, tokenize_lines
from wordfall.operators.text.words import tokens

# A HyperLogLog sketch with 2^14 registers takes 16 kB and has a standard error of 0.8%.
HLL_LOG_REGISTERS = 14

# One count-min row overcounts by more than total/10000 with probability at most 1/6.5. All four
# rows do so with probability below 1/1800.
COUNT_MIN_DEPTH = 4
COUNT_MIN_WIDTH = 2**16

# Number of partitions per frequent-item summary, which bounds how much a task has to merge.
PARTITIONS_PER_SUMMARY = 256


def vocabulary_sketches(
    texts: DataFrame, group_col: str, text: str = "line"
) -> DataFrame:
    """Return each group's exact `n_words` and mergeable HLL sketches of its words and bigrams."""
    pairs = tokenize_lines(texts, text, [group_col]).select(
        group_col, F.inline_outer(pair_with_next_word("words"))
    )
    return pairs.groupBy(group_col).agg(
        F.count("word1").alias("n_words"),
        F.hll_sketch_agg("word1", HLL_LOG_REGISTERS).alias("words"),
        F.hll_sketch_agg(bigram(), HLL_LOG_REGISTERS).alias("bigrams"),
    )


def vocabulary_sizes(sketches: DataFrame, group_col: str) -> DataFrame:
    """Estimate distinct words and bigrams per group and overall from `vocabulary_sketches`."""
    aggs = [total("n_words").alias("n_words")] + [
        F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(f"distinct_{sketch}")
        for sketch in ("words", "bigrams")
    ]
    per_group = sketches.groupBy(F.lit(False).alias("is_total"), group_col).agg(*aggs)
    overall = sketches.agg(F.lit(True).alias("is_total"), *aggs)
    return per_group.unionByName(overall, allowMissingColumns=True)


def heavy_hitter_bigrams(
    texts: DataFrame, text: str = "line", inverse_support: int = 2000
) -> DataFrame:
    """Return (bigram, n_estimate, total) for bigrams with a share of at least 1/`inverse_support`.

    The estimation error is less than a quarter of that threshold, so there are no false negatives
    and no bigram below half the threshold is reported.
    """
    # A summary overcounts by at most 2.7 / capacity of its rows, and omits only items whose count
    # is less than twice that.
    capacity = 22 * inverse_support
    summaries = materialize(
        bigrams(texts, text)
        .groupBy(F.floor(F.spark_partition_id() / PARTITIONS_PER_SUMMARY))
        .agg(
            F.expr(f"approx_top_k(bigram, {capacity}, {capacity})").alias("items"),
            F.count("*").alias("n"),
        )
    )
    return (
        summaries.select(F.inline("items").alias("bigram", "n"))
        .groupBy("bigram")
        .agg(F.sum("n").alias("n_estimate"))
        .withColumn("total", summaries.agg(F.sum("n")).scalar())
        .filter(F.col("n_estimate") >= 0.75 * F.col("total") / inverse_support)
    )


def count_min_sketch(texts: DataFrame, text: str = "line") -> DataFrame:
    """Build a count-min sketch of word occurrences and return its non-zero counters (cell, n)."""
    cells = tokens(texts, text).select(_explode_sketch_cells("word"))
    return cells.groupBy("cell").agg(F.count("*").alias("n"))


def estimate_word_counts(words: DataFrame, sketch: DataFrame) -> DataFrame:
    """Return (word, n_estimate, total) for each distinct `word`. Estimates never undercount."""
    total_count = (
        sketch.filter(F.col("cell") < COUNT_MIN_WIDTH).agg(total("n")).scalar()
    )
    cells = (
        words.select("word").distinct().select("word", _explode_sketch_cells("word"))
    )
    # Safe to broadcast: the sketch has at most depth * width counters, regardless of corpus size.
    counters = cells.join(F.broadcast(sketch), "cell", "left").fillna(0, ["n"])
    estimates = counters.groupBy("word").agg(F.min("n").alias("n_estimate"))
    return estimates.withColumn("total", total_count)


def _explode_sketch_cells(word: str) -> Column:
    cells = (
        row * COUNT_MIN_WIDTH
        + F.pmod(F.xxhash64(F.lit(row), word), F.lit(COUNT_MIN_WIDTH))
        for row in range(COUNT_MIN_DEPTH)
    )
    return F.explode(F.array(*cells)).alias("cell")
