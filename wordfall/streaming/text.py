"""Word statistics over streaming text."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordfall.functions.text import (
    code_point_length,
    anagram_signature,
    split_into_words,
)
from wordfall.operators.text.bigrams import (
    FREQUENCY_THRESHOLD,
    bigram_counts,
    frequent_bigrams,
)
from wordfall.operators.text.words import LIST_SEPARATOR, word_counts
from wordfall.sources.store import TableStore
from wordfall.streaming.sink import start_upserts


def start_word_counts(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the `word_counts` table (word, n) from a stream with a `line` column."""
    return start_upserts(word_counts(lines), store, "word_counts", ["word"], every)


def start_frequent_bigrams(
    uploads: DataFrame,
    store: TableStore,
    every: str | None = None,
    more_than: int = FREQUENCY_THRESHOLD,
) -> StreamingQuery:
    """Maintain the `frequent_bigrams` table (bigram, n) from uploads (upload_id, content).

    Uploads are deduplicated by `upload_id`, no matter how late a duplicate arrives.
    """
    unique_uploads = uploads.select("upload_id", "content").dropDuplicates(
        ["upload_id"]
    )
    # Counts only increase, so a bigram never needs to be deleted from the table.
    frequent = frequent_bigrams(bigram_counts(unique_uploads, "content"), more_than)
    return start_upserts(frequent, store, "frequent_bigrams", ["bigram"], every)


def start_anagram_groups(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the `anagram_groups` table (signature, n, words) for groups of two or more words."""
    words = lines.select(split_into_words("line").alias("words"))
    partial_counts = words.mapInArrow(_count_words_per_batch, "word string, n bigint")
    groups = partial_counts.groupBy(anagram_signature("word").alias("signature"))
    anagrams = groups.agg(
        F.sum("n").alias("n"), F.collect_set("word").alias("words")
    ).filter(F.size("words") > 1)
    formatted = anagrams.withColumn(
        "words", F.array_join(F.sort_array("words"), LIST_SEPARATOR)
    )
    return start_upserts(formatted, store, "anagram_groups", ["signature"], every)


def start_daily_words(
    lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the `daily_words` table of line and word statistics per date written and genre.

    Late lines update the statistics for their event date. Lines without `written_at` are dropped.
    """
    occurrences = lines.dropna(subset="written_at").select(
        F.to_date("written_at").alias("written_on"),
        "genre",
        F.posexplode_outer(split_into_words("line")).alias("i", "word"),
    )
    daily_stats = occurrences.groupBy("written_on", "genre").agg(
        F.count_if(F.nvl("i", F.lit(0)) == 0).alias("n_lines"),
        F.count("word").alias("n_words"),
        F.avg(code_point_length("word")).alias("avg_length"),
        F.max(code_point_length("word")).alias("max_length"),
    )
    return start_upserts(
        daily_stats, store, "daily_words", ["written_on", "genre"], every
    )


def _count_words_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate word counts per Arrow batch, as update mode disallows chained aggregations."""
    for batch in batches:
        yield pa.record_batch(
            batch[0].flatten().value_counts().flatten(), ["word", "n"]
        )
