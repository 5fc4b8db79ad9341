"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The index has one entry per distinct text. The leading bits of a text's key select a directory
slot, each slot points to a bucket, and each bucket is a folder of Parquet files. The index grows
with the corpus by splitting only the buckets that overflow, and an incremental batch of documents
reads and rewrites only the buckets that its keys map to.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wordfall.llm.selection import select_kept_documents, text_digest
from wordfall.operators.common.lineage import (
    materialize,
    temporary_dir,
    with_columns_evaluated_once,
)
from wordfall.operators.common.skew import lookup_join
from wordfall.sources.schemas import to_struct_type
from wordfall.sources.store import TableStore
from wordfall.sources.tables import create_literal_df

KEY_BITS = 48

# The directory is broadcast, so it is capped at 2**22 slots. Beyond that, buckets grow instead.
MAX_DEPTH = 22

ENTRY = "key bigint, text_sha256 string, text binary, batch int, keep_id bigint, group_size bigint"

_ENTRY_OVERHEAD = 100
_CHUNK_ROWS, _CHUNK_BYTES = 256, 8 << 20


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as empty."""
    # Nearly all runs are single spaces, which need no replacement, so the pattern skips them.
    return F.regexp_replace(F.nvl(text, F.lit("")), r"\s(?:\s+|(?<! ))", " ")


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run `TextIndex.insert` on a temporary index in the session's shared folder."""
    with temporary_dir(docs.sparkSession, "text-index") as folder:
        return materialize(TextIndex(docs.sparkSession, folder).insert(docs))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` using `find_exact_duplicates`, preserving all columns."""
    return select_kept_documents(
        docs,
        text_digest(normalize_whitespace(docs["text"])),
        find_exact_duplicates(docs),
    )


class BucketDirectory:
    """A mapping from key prefixes to buckets. A bucket id is a 1 bit followed by its prefix."""

    def __init__(self, buckets: Iterable[int]):
        buckets = list(buckets)
        self.depth = max(buckets).bit_length() - 1
        self.slots = np.zeros(2**self.depth, np.int64)
        for bucket in buckets:
            suffix_bits = self.depth + 1 - bucket.bit_length()
            self.slots[(bucket << suffix_bits) - 2**self.depth :][
                : 2**suffix_bits
            ] = bucket

    def split(self, buckets: list[int]) -> None:
        """Split buckets on the next key bit, doubling the directory if any has only one slot."""
        if max(buckets) >= 2**self.depth:
            self.slots, self.depth = np.repeat(self.slots, 2), self.depth + 1
        affected = np.flatnonzero(np.isin(self.slots, buckets))
        _, child_depth = np.frexp(self.slots[affected])
        self.slots[affected] = (2**self.depth + affected) >> (self.depth - child_depth)

    def route(self, df: DataFrame) -> DataFrame:
        """Add each key's `bucket` and `owner`, the bucket's index in key order."""
        owner = np.cumsum(
            np.diff(self.slots, prepend=self.slots[0]) != 0, dtype=np.int32
        )
        slots = pa.table(
            {"slot": np.arange(len(owner)), "bucket": self.slots, "owner": owner}
        )
        with_slot = df.withColumn("slot", F.shiftright("key", KEY_BITS - self.depth))
        directory = F.broadcast(df.sparkSession.createDataFrame(slots))
        return with_slot.join(directory, "slot").drop("slot")


class TextIndex:
    """An index of distinct texts, stored under `folder` in buckets of up to about `bucket_bytes`.

    An insert writes new bucket folders before committing the directory, so a failed insert leaves
    the index unchanged. The caller is responsible for removing unreferenced folders.
    """

    def __init__(self, spark: SparkSession, folder: str, bucket_bytes: int = 32 << 20):
        self._spark = spark
        self._store = TableStore(spark, folder)
        self._bucket_bytes = bucket_bytes

    def buckets(self) -> dict[int, str | None]:
        """Map each bucket to its folder relative to the index root, or None if it is empty."""
        if "buckets" in self._store:
            return dict(self._store.read("buckets").collect())
        depth = min(
            (self._spark.sparkContext.defaultParallelism - 1).bit_length(), KEY_BITS
        )
        return dict.fromkeys(range(2**depth, 2 ** (depth + 1)))

    def entries(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read the given buckets, or all buckets by default, with the `ENTRY` schema."""
        folders = self.buckets()
        selected_folders = (
            folders.values() if buckets is None else map(folders.get, buckets)
        )
        paths = [
            f"{self._store.folder}/{folder}" for folder in selected_folders if folder
        ]
        if not paths:
            return create_literal_df(self._spark, [], ENTRY)
        return self._spark.read.schema(ENTRY).parquet(*paths)

    def insert(self, docs: DataFrame) -> DataFrame:
        """Upsert `docs` (doc_id, text); return keep_id, group_size, kept and text_sha256 per row.

        Texts are duplicates if their bytes match after `normalize_whitespace`. The row kept for a
        text is the one with the smallest id in the first batch that contains it. `group_size` is
        the text's row count across all batches so far.

        Null and empty texts are equal, and null ids sort last. At most one of a set of identical
        rows is kept, and rows that share an id are deduplicated independently by text. Other
        columns are ignored, and empty input returns no rows.
        """
        batch_id = self._store.note("batches", 0)
        incoming = _to_index_entries(docs, batch_id)
        batch_rows = materialize(
            _sizes(incoming, F.col("keep_id").alias("doc_id")).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        folders = self.buckets()
        directory = BucketDirectory(folders)
        affected_buckets = [
            bucket
            for (bucket,) in directory.route(batch_rows)
            .select("bucket")
            .distinct()
            .collect()
        ]
        existing = self.entries(affected_buckets)
        sizes = batch_rows.drop("doc_id", "row").union(_sizes(existing)).distinct()
        output_buckets = self._make_room(
            directory, materialize(sizes.drop("text_sha256"))
        )

        output_dir = f"entries-{batch_id:06d}-{uuid.uuid4().hex[:12]}"
        _write_buckets(
            directory,
            _merge_duplicates(incoming).union(existing),
            f"{self._store.folder}/{output_dir}",
        )
        folders |= {
            bucket: f"{output_dir}/bucket={bucket}" for bucket in output_buckets
        }
        manifest = [
            (bucket, folders.get(bucket))
            for bucket in np.unique(directory.slots).tolist()
        ]
        with self._store.commit(batches=batch_id + 1):
            self._store.replace(
                "buckets",
                create_literal_df(
                    self._spark, manifest, "bucket bigint, folder string"
                ),
            )
        return _build_dedup_results(batch_rows, self.entries(output_buckets), batch_id)

    def _make_room(self, directory: BucketDirectory, sizes: DataFrame) -> list[int]:
        """Split buckets until the entries (key, bytes) fit, and return the buckets they map to."""
        bucket_id_limit = 2 ** min(MAX_DEPTH, KEY_BITS)
        can_split = (F.min("key") < F.max("key")) & (F.col("bucket") < bucket_id_limit)
        while True:
            by_bucket = directory.route(sizes).groupBy("bucket")
            split_flags = by_bucket.agg(
                (F.sum("bytes") > self._bucket_bytes) & can_split
            ).collect()
            buckets_to_split = [
                bucket for bucket, needs_split in split_flags if needs_split
            ]
            if not buckets_to_split:
                return [bucket for bucket, _ in split_flags]
            directory.split(buckets_to_split)


@dataclass
class _Entry:
    key: int
    text_sha256: str
    text: bytes
    batch: int
    keep_id: int | None
    group_size: int

    def absorb(self, other: "_Entry") -> None:
        canonical = min(
            self, other, key=lambda e: (e.batch, e.keep_id is None, e.keep_id or 0)
        )
        self.batch, self.keep_id = canonical.batch, canonical.keep_id
        self.group_size += other.group_size


def _to_index_entries(docs: DataFrame, batch_id: int) -> DataFrame:
    texts = docs.select("doc_id", F.col("text").alias("raw"))
    texts = with_columns_evaluated_once(texts, text=normalize_whitespace(F.col("raw")))
    hash_prefix = F.conv(F.substring("text_sha256", 1, 15), 16, 10).cast("bigint")
    return with_columns_evaluated_once(
        texts, text_sha256=text_digest(F.col("text"))
    ).select(
        F.shiftright(hash_prefix, 60 - KEY_BITS).alias("key"),
        "text_sha256",
        F.col("text").cast("binary"),
        F.lit(batch_id).alias("batch"),
        F.col("doc_id").cast("bigint").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
    )


def _sizes(entries: DataFrame, *extra_cols: Column) -> DataFrame:
    size = F.length("text").cast("bigint") + _ENTRY_OVERHEAD
    return entries.select("key", "text_sha256", size.alias("bytes"), *extra_cols)


def _write_buckets(directory: BucketDirectory, entries: DataFrame, folder: str) -> None:
    """Shuffle entries into one partition per bucket, then merge duplicates and write Parquet."""
    n_partitions = len(np.unique(directory.slots))
    partitioned = (
        directory.route(entries)
        .repartitionById(n_partitions, "owner")
        .select(*entries.columns)
    )
    merged = directory.route(_merge_duplicates(partitioned)).drop("owner")
    merged.write.partitionBy("bucket").parquet(folder, compression="zstd")


def _merge_duplicates(entries: DataFrame) -> DataFrame:
    """Merge duplicate texts within each partition, streaming through it in key order.

    This also runs before the shuffle as a map-side combine, so each task shuffles a text only once
    regardless of how many copies it has.
    """
    schema = to_arrow_schema(to_struct_type(ENTRY))

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[offset : offset + _CHUNK_ROWS]
            for batch in batches
            for offset in range(0, len(batch), _CHUNK_ROWS)
        )
        sorted_entries = (
            _Entry(**row) for chunk in chunks for row in chunk.to_pylist()
        )
        merged, n_bytes = [], 0
        for _, key_group in groupby(sorted_entries, lambda entry: entry.key):
            for entry in _build_collision_chain(key_group):
                merged.append(vars(entry))
                n_bytes += len(entry.text) + _ENTRY_OVERHEAD
            if n_bytes >= _CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(merged, schema)
                merged, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(merged, schema)

    return entries.sortWithinPartitions("key").mapInArrow(merge_partition, ENTRY)


def _build_collision_chain(key_group: Iterable[_Entry]) -> list[_Entry]:
    """Deduplicate entries that share a key, comparing text bytes to resolve hash collisions."""
    chain = []
    for entry in key_group:
        if existing := next(
            (other for other in chain if other.text == entry.text), None
        ):
            existing.absorb(entry)
        else:
            chain.append(entry)
    return chain


def _build_dedup_results(
    batch_rows: DataFrame, entries: DataFrame, batch_id: int
) -> DataFrame:
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row")
    first_rows = batch_rows.groupBy("text_sha256").agg(
        F.min_by("row", sort_key).alias("first_row")
    )
    groups = materialize(entries.drop("key", "text").join(first_rows, "text_sha256"))
    is_kept = (F.col("batch") == batch_id) & (F.col("row") == F.col("first_row"))
    return lookup_join(batch_rows, groups, ["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )
