"""Incremental merges of incoming feeds into stored tables.

Each job initializes its table from the base data on the first run and never reads that data again.
A merge and its progress marker are committed atomically, so jobs are idempotent and can be
restarted at any point.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import lookup_join
from wordfall.operators.geo.locations import (
    LOCATION_KEY,
    as_locations,
    record_locations,
)
from wordfall.operators.records.changes import (
    apply_changes,
    as_versioned,
    get_latest_changes,
    drop_tombstones,
)
from wordfall.operators.records.history import (
    EVENT_FIELDS,
    VERSION_KEY,
    build_initial_versions,
    build_version_upserts,
)
from wordfall.operators.text.words import tokens, word_counts
from wordfall.sources.store import TableStore

COMPACTION_RATIO = 0.1


def merge_catalog_updates(
    store: TableStore, records: DataFrame, updates: DataFrame
) -> DataFrame:
    """Apply a change feed to the stored catalog in monthly batches and return its current records.

    Each batch appends only the latest upsert or tombstone per record to `catalog_changes`. These
    are compacted into `catalog` once they exceed `COMPACTION_RATIO` of its row count.
    """
    if "catalog" not in store:
        with store.commit():
            store.declare(
                "catalog_changes",
                store.replace("catalog", as_versioned(records)).schema,
            )
    columns = store.read("catalog").columns
    for commit_metadata, changes in _iter_unmerged_months(store, updates, "update_id"):
        with store.commit(**commit_metadata):
            store.append(
                "catalog_changes", get_latest_changes(changes.select(*columns))
            )

    base = store.read("catalog")
    pending_changes = store.read("catalog_changes")
    if pending_changes.count() > COMPACTION_RATIO * base.count():
        with store.commit():
            store.replace("catalog", apply_changes(base, pending_changes))
            store.replace("catalog_changes", pending_changes.limit(0))
    return read_catalog(store)


def read_catalog(store: TableStore) -> DataFrame:
    """Return the current, non-deleted catalog records, each with its source `update_id` or null."""
    base = store.read("catalog")
    pending_changes = store.read("catalog_changes")
    return drop_tombstones(
        base if pending_changes.isEmpty() else apply_changes(base, pending_changes)
    )


def merge_history(
    store: TableStore, records: DataFrame, updates: DataFrame
) -> DataFrame:
    """Merge a change feed into the SCD Type 2 table `history` in monthly batches and return it.

    Each batch upserts its new versions and any versions whose end time changes, including past
    versions affected by late-arriving changes. `history_events` tracks the changes processed so
    far. See `as_of` for time travel.
    """
    if "history" not in store:
        with store.commit():
            store.upsert("history", build_initial_versions(records), VERSION_KEY)
            store.declare("history_events", updates.select(*EVENT_FIELDS).schema)

    for commit_metadata, batch in _iter_unmerged_months(
        store, updates, "update_id", "history's "
    ):
        events = store.read("history_events")
        changes = batch.dropna(subset="id")
        new_changes = materialize(
            changes.dropDuplicates(["update_id"]).join(events, "update_id", "left_anti")
        )
        changed_ids = materialize(new_changes.select("id").distinct())
        filter_affected = partial(
            lookup_join, lookup=changed_ids, keys=["id"], how="left_semi"
        )
        upserts = build_version_upserts(
            store.read("history", only=filter_affected),
            filter_affected(events),
            new_changes,
        )
        with store.commit(**commit_metadata):
            store.upsert("history", upserts, VERSION_KEY)
            store.append("history_events", new_changes.select(*EVENT_FIELDS))
    return store.read("history")


def merge_uploads(
    store: TableStore, corpus: DataFrame, uploads: DataFrame
) -> DataFrame:
    """Merge uploaded words into the `word_counts` table in monthly batches and return it.

    `n` is a word's total count, `n_added` is its count in uploads, and `is_new` flags words absent
    from the corpus. `merged_uploads` tracks processed uploads to prevent double counting.
    """
    if "word_counts" not in store:
        counts = word_counts(corpus).selectExpr("*", "0L AS n_added", "false AS is_new")
        with store.commit():
            store.replace("word_counts", counts)
            store.declare("merged_uploads", uploads.select("upload_id").schema)

    for commit_metadata, batch in _iter_unmerged_months(store, uploads, "upload_id"):
        new_uploads = batch.dropDuplicates(["upload_id"]).join(
            store.read("merged_uploads"), "upload_id", "left_anti"
        )
        increments = tokens(new_uploads, "content").selectExpr(
            "word", "1L AS n", "1L AS n_added"
        )
        merged = _merge_counts(
            store.read("word_counts").drop("is_new"), increments, ["word"]
        )
        with store.commit(**commit_metadata):
            store.replace(
                "word_counts", merged.withColumn("is_new", F.expr("n = n_added"))
            )
            store.append("merged_uploads", new_uploads.select("upload_id"))
    return store.read("word_counts")


def merge_locations(
    store: TableStore, records: DataFrame, entries: DataFrame
) -> DataFrame:
    """Merge user entries into the `locations` table (one row per distinct location) and return it.

    `n_catalog` and `n_extra` count the catalog records and user entries at each location.
    `merged_entries` tracks each processed `location_id` to prevent double counting.
    """
    if "locations" not in store:
        counts = record_locations(records).groupBy(*LOCATION_KEY).count()
        with store.commit():
            store.replace(
                "locations",
                counts.selectExpr(*LOCATION_KEY, "count AS n_catalog", "0L AS n_extra"),
            )
            store.declare("merged_entries", entries.select("location_id").schema)

    new_entries = entries.join(store.read("merged_entries"), "location_id", "left_anti")
    if not new_entries.isEmpty():
        increments = as_locations(new_entries).selectExpr(
            "*", "0L AS n_catalog", "1L AS n_extra"
        )
        with store.commit():
            store.replace(
                "locations",
                _merge_counts(store.read("locations"), increments, LOCATION_KEY),
            )
            store.append("merged_entries", new_entries.select("location_id"))
    return store.read("locations")


def _iter_unmerged_months(
    store: TableStore, feed: DataFrame, key_col: str, metadata_prefix: str = ""
) -> Iterator[tuple[dict, DataFrame]]:
    """Yield (commit metadata, rows) for each `arrived_at` month that still needs to be merged.

    The metadata holds a checksum of the month's keys, so a month is reprocessed if it gains rows.
    """
    checksum_expr = F.sum(F.xxhash64(key_col).cast("decimal(38, 0)")).cast("string")
    monthly_checksums = (
        feed.groupBy(F.trunc("arrived_at", "month")).agg(checksum_expr).collect()
    )
    for month, checksum in sorted(monthly_checksums):
        metadata_key = f"{metadata_prefix}{key_col}s of {month:%Y-%m}"
        if store.note(metadata_key) != checksum:
            arrived_at = F.col("arrived_at")
            month_start = F.lit(month)
            in_month = (arrived_at >= month_start) & (
                arrived_at < F.add_months(month_start, 1)
            )
            yield {metadata_key: checksum}, feed.filter(in_month)


def _merge_counts(
    existing: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in existing.columns if name not in keys
    ]
    return existing.unionByName(increments).groupBy(*keys).agg(*sum_exprs)
