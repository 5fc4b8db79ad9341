"""A persisted inverted index that maps each word to the files containing it."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import total
from wordfall.operators.common.lineage import materialize, scratch_tables
from wordfall.operators.common.skew import lookup_join
from wordfall.operators.text.documents import postings
from wordfall.sources.store import TableStore

# Lookups with at most this many words are pushed down to Parquet as an IN filter.
WORDS_PER_FILTER = 1000

# Approximate maximum number of postings that one task sorts and writes.
POSTINGS_PER_TASK = 2_000_000


def build_index(store: TableStore, corpus: DataFrame, buckets: int = 16) -> DataFrame:
    """Write the `postings` and `index_sizes` tables and return the stored postings.

    Words are hashed into `buckets` partitions and sorted within each, so a lookup reads one
    partition and skips most of it using Parquet statistics. Postings for a frequent word are split
    across files by `file_id`.
    """
    sort_cols = ["bucket", "word", "file_id"]
    with scratch_tables(store.spark) as persist, store.commit(index_buckets=buckets):
        bucketed = persist(postings(corpus)).withColumn(
            "bucket", _bucket_id(F.col("word"), buckets)
        )
        parallelism = store.spark.sparkContext.defaultParallelism
        n_tasks = max(math.ceil(bucketed.count() / POSTINGS_PER_TASK), parallelism)
        clustered = bucketed.repartitionByRange(
            n_tasks, *sort_cols
        ).sortWithinPartitions(*sort_cols)
        written = store.replace("postings", clustered, partition_by=["bucket"])
        files = written.select(
            "bucket", "_metadata.file_path", "_metadata.file_size"
        ).distinct()
        store.replace(
            "index_sizes",
            files.groupBy("bucket").agg(F.sum("file_size").alias("bytes")),
        )
    return store.read("postings").drop("bucket")


def look_up(store: TableStore, word: str) -> DataFrame:
    """Return the postings for `word`, which must already be cleaned and lowercased as indexed."""
    bucket = _bucket_id(F.lit(word), store.note("index_buckets"))
    matches = store.read("postings").filter(
        (F.col("bucket") == bucket) & (F.col("word") == word)
    )
    return matches.drop("bucket")


def look_up_words(store: TableStore, words: DataFrame) -> DataFrame:
    """Return the postings for each distinct `word` in `words`, keeping the other input columns.

    A word missing from the index gets one row with a null file and zero counts. Only the bucket
    partitions for the requested words are read. A row comparing their size with the total index
    size is appended to the `lookups` table.
    """
    words = materialize(words)
    bucket = _bucket_id(F.col("word"), store.note("index_buckets"))
    n_words, buckets = words.agg(F.count("*"), F.collect_set(bucket)).first()
    bucket_filter = F.col("bucket").isin(buckets)
    pruned = store.read("postings").filter(bucket_filter).drop("bucket")
    if n_words <= WORDS_PER_FILTER:
        pruned = pruned.filter(
            F.col("word").isin([word for (word,) in words.select("word").collect()])
        )

    metrics = store.read("index_sizes").agg(
        F.lit(n_words).cast("bigint").alias("n_words"),
        F.count_if(bucket_filter).alias("buckets_read"),
        F.count("*").alias("index_buckets"),
        total(F.when(bucket_filter, F.col("bytes"))).alias("bytes_read"),
        total(F.col("bytes")).alias("index_bytes"),
    )
    with store.commit():
        store.append("lookups", metrics)
    unmatched = words.join(pruned.select("word").distinct(), "word", "left_anti")
    results = lookup_join(pruned, words, ["word"]).unionByName(
        unmatched, allowMissingColumns=True
    )
    return results.fillna(0, ["n", "n_lines"])


def _bucket_id(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")
