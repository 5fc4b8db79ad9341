"""Next-word prediction from bigram counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import max_by_score, total
from wordfall.operators.common.lineage import materialize


def evaluate_next_word(training: DataFrame, test: DataFrame) -> DataFrame:
    """Evaluate a most-frequent-next-word predictor. Both inputs are bigrams (word1, word2).

    Returns one row per `word` that starts a test bigram: `n_test` counts those bigrams and
    `n_hits` counts the ones ending in the `predicted` word. Words not `seen` in training fall back
    to the most frequent next word overall. Ties go to the lexicographically smaller word.
    """
    is_test = F.col("is_test")
    n_training = F.col("n_training")
    n_test = F.col("n_test")
    bigram_counts = materialize(
        training.withColumn("is_test", F.lit(False))
        .unionByName(test.withColumn("is_test", F.lit(True)))
        .groupBy("word1", "word2")
        .agg(
            F.count_if(~is_test).alias("n_training"),
            F.count_if(is_test).alias("n_test"),
        )
    )
    next_word_counts = (
        bigram_counts.filter(n_training > 0)
        .groupBy("word2")
        .agg(F.sum(n_training).alias("n"))
    )
    fallback = F.lit(
        next_word_counts.agg(max_by_score("word2", F.col("n"))).first()[0]
    ).cast("string")

    # Include the test count in the struct so the top candidate can be scored without a join.
    candidate = F.when(n_training > 0, F.struct(-n_training, "word2", n_test))
    word_stats = bigram_counts.groupBy(F.col("word1").alias("word")).agg(
        F.min(candidate).alias("learned"),
        F.sum(n_test).alias("n_test"),
        total(F.when(F.col("word2") == fallback, n_test)).alias("n_fallback"),
    )
    return word_stats.filter(n_test > 0).select(
        "word",
        F.col("learned").isNotNull().alias("seen"),
        F.nvl("learned.word2", fallback).alias("predicted"),
        n_test,
        F.nvl("learned.n_test", "n_fallback").alias("n_hits"),
    )
