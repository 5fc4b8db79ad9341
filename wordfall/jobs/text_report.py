"""Text report job: build five tables of word statistics from a folder of text files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordfall.operators.common.lineage import materialize
from wordfall.operators.text import bigrams, words
from wordfall.sources.files import read_lines
from wordfall.sources.results import publish_results
from wordfall.sources.tables import ensure_min_partitions

# Select expressions that map each published table to the combined report schema.
_SECTIONS = {
    "top_words": ("word AS item", "n"),
    "longest_words": ("word AS item", "length AS n"),
    "average_word_length": ("'all' AS item", "n_words AS n", "avg_length"),
    "anagram_groups": ("signature AS item", "n", "words"),
    "frequent_bigrams": ("bigram AS item", "n"),
}


def run_text_report(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Publish top words, longest words, mean word length, anagram groups and frequent bigrams.

    Each result is written to its own Parquet folder in `output_folder`, overwriting previous runs.
    Returns the union of the published tables with columns
    (section, item, n, avg_length, words).
    """
    # Compute all five results from a single scan of the text.
    lines = ensure_min_partitions(read_lines(spark, input_folder).select("line"))
    pair_counts = materialize(bigrams.successor_counts(lines))
    word_counts = materialize(
        pair_counts.groupBy(F.col("word1").alias("word")).agg(F.sum("n").alias("n"))
    )

    results = {
        "top_words": words.top_words(word_counts),
        "longest_words": words.longest_words(word_counts),
        "average_word_length": words.average_word_length(word_counts, weight="n"),
        "anagram_groups": words.anagram_groups(word_counts),
        "frequent_bigrams": bigrams.frequent_bigrams(pair_counts.dropna()),
    }
    published = publish_results(spark, output_folder, results)
    sections = (
        published[section].selectExpr(f"'{section}' AS section", *columns)
        for section, columns in _SECTIONS.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sections
    )
