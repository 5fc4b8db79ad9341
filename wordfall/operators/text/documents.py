"""Per-file statistics for a corpus with the columns (file_id, line_no, line).

Counts are pre-aggregated by (file, word), so a file of any size is distributed across all tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import max_by_score
from wordfall.functions.numbers import rounded_sort_key
from wordfall.functions.text import code_point_length, split_into_words
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.ranking import top_per_group
from wordfall.operators.common.skew import lookup_join
from wordfall.operators.text.by_file import count_by_file
from wordfall.operators.text.words import word_counts

# Scores equal to this many decimals are tied, so floating-point error does not affect rankings.
SCORE_DECIMALS = 6


def file_profiles(corpus: DataFrame) -> DataFrame:
    """Return each file's line and word counts, mean word length, longest and most frequent word."""
    tokens = corpus.select(
        "file_id", F.posexplode_outer(split_into_words("line")).alias("i", "word")
    )
    is_line_start = F.nvl("i", F.lit(0)) == 0
    counts = tokens.groupBy("file_id", "word").agg(
        F.count("word").alias("n"), F.count_if(is_line_start).alias("n_lines")
    )
    return counts.groupBy("file_id").agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n").alias("n_words"),
        F.count("word").alias("n_distinct"),
        F.try_divide(F.sum(F.col("n") * code_point_length("word")), F.sum("n")).alias(
            "avg_length"
        ),
        max_by_score("word", code_point_length("word")).alias("longest_word"),
        max_by_score("word", F.col("n")).alias("top_word"),
    )


def postings(corpus: DataFrame) -> DataFrame:
    """Return the occurrence count, line count and first line number for each word and file."""
    merge_aggs = [F.sum(name).alias(name) for name in ("n", "n_lines")]
    merge_aggs.append(F.min("first_line_no").alias("first_line_no"))
    return count_by_file(
        corpus.select("file_id", "line_no", "line"), _postings_by, merge_aggs
    )


def _postings_by(corpus: DataFrame, keys: list[str]) -> DataFrame:
    lines = corpus.select(*keys, "line_no", split_into_words("line").alias("words"))
    # Append each line's distinct words to its tokens, so one aggregation yields both counts.
    exploded = lines.select(
        *keys,
        "line_no",
        F.size("words").alias("n_words"),
        F.posexplode(F.concat("words", F.array_distinct("words"))).alias("i", "word"),
    )
    is_occurrence = F.col("i") < F.col("n_words")
    return exploded.groupBy("word", *keys).agg(
        F.count_if(is_occurrence).alias("n"),
        F.count_if(~is_occurrence).alias("n_lines"),
        F.min("line_no").alias("first_line_no"),
    )


def file_keywords(corpus: DataFrame, k: int = 5) -> DataFrame:
    """Return each file's top `k` words by TF-IDF score."""
    counts = materialize(word_counts(corpus, by=["file_id"]))
    total_files = counts.agg(F.count_distinct("file_id")).scalar()
    doc_frequencies = counts.groupBy("word").agg(F.count("*").alias("n_files"))
    scored = lookup_join(counts, doc_frequencies, ["word"]).withColumn(
        "score", F.col("n") * F.log(total_files / F.col("n_files"))
    )
    order_by = [rounded_sort_key("score", SCORE_DECIMALS).desc(), "word"]
    top_k = top_per_group(scored, ["file_id"], order_by, k)
    return top_k.select("file_id", "pos", "word", "n", "n_files", "score")
