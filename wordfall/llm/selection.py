"""Row filtering and deduplication that avoid shuffling text, which is most of the data.

Key sets are counted before being broadcast. Those over the limit fall back to a shuffle join,
with the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.operators.common.lineage import materialize

BROADCAST_KEYS = 1_000_000


def text_digest(text: Column) -> Column:
    """Return the SHA-256 of `text` as lowercase hex, treating null as an empty string."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint if the narrow, materialized `keys` has at most `BROADCAST_KEYS` rows."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def deduplicate_by_column(rows: DataFrame, column: str, hashes: DataFrame) -> DataFrame:
    """Deduplicate on a wide `column`, keeping the row that sorts last by the other columns.

    `hashes` holds that column's `xxhash64` for every row, as `value_hash`. Only rows with a
    duplicate hash are shuffled, after map-side aggregation within each task.
    """
    other_columns = F.struct(*(name for name in rows.columns if name != column))

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(column)
            .agg(F.max(other_columns).alias("best"))
            .select(column, "best.*")
        )

    duplicate_hashes = materialize(
        hashes.groupBy("value_hash").count().filter("count > 1").drop("count")
    )
    if duplicate_hashes.count() > BROADCAST_KEYS:
        return deduplicate(rows)
    join_args = F.broadcast(duplicate_hashes), F.xxhash64(column) == F.col("value_hash")
    return rows.join(*join_args, "left_anti").unionByName(
        deduplicate(rows.join(*join_args, "left_semi"))
    )


def drop_documents(docs: DataFrame, digest: Column, excluded: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose id and `digest` match a (doc_id, text_sha256) in `excluded`."""
    keys = materialize(excluded.select("doc_id", "text_sha256").distinct())
    return _join_on_document_keys(docs, digest, keys, "left_anti")


def select_kept_documents(
    docs: DataFrame, digest: Column, keep_flags: DataFrame
) -> DataFrame:
    """Filter `docs` by `keep_flags` (doc_id, text_sha256, kept), which has one row per input row.

    Rows that share a kept id and digest are deduplicated to one, independently of input order.
    """
    key_stats = keep_flags.groupBy("doc_id", "text_sha256").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    dropped_or_duplicate_keys = materialize(key_stats.filter("NOT kept OR n_rows > 1"))
    unique_docs = _join_on_document_keys(
        docs, digest, dropped_or_duplicate_keys, "left_anti"
    )
    if dropped_or_duplicate_keys.filter("kept").isEmpty():
        return unique_docs
    duplicates = _join_on_document_keys(
        docs, digest, dropped_or_duplicate_keys.filter("kept"), "left_semi"
    )
    keyed = duplicates.select(
        docs["doc_id"], digest.alias("digest"), F.struct("*").alias("row")
    )
    deduped = keyed.groupBy("doc_id", "digest").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduped.select("row.*"))


def _join_on_document_keys(
    docs: DataFrame, digest: Column, keys: DataFrame, how: str
) -> DataFrame:
    keys = keys.select(
        F.col("doc_id").alias("id"), F.unhex("text_sha256").alias("digest")
    )
    condition = docs["doc_id"].eqNullSafe(keys["id"]) & F.unhex(digest).eqNullSafe(
        keys["digest"]
    )
    return docs.join(broadcast_if_small(keys), condition, how)
