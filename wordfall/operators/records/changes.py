"""Apply a change feed of upserts and deletes to the catalogue, handling late and duplicate events.

A *versioned* catalogue has the record fields plus the `update_id`, `op` and `changed_at` of the
change that produced each row. These are null for rows that have never changed. A deleted id is
kept as a tombstone so that a late-arriving older change cannot restore it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.operators.common.skew import lookup_join

DELETE = "delete"

_VERSION_COLUMNS = {
    "update_id": "bigint",
    "op": "string",
    "changed_at": "timestamp_ntz",
}


def as_versioned(records: DataFrame) -> DataFrame:
    """Convert records to a versioned catalogue by adding null version columns."""
    return records.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in _VERSION_COLUMNS.items()
        }
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per non-null id by (`changed_at`, `update_id`). Supports streams."""
    payload = F.struct(*(name for name in changes.columns if name != "id"))
    latest = F.max_by(payload, F.struct("changed_at", "update_id")).alias("winner")
    return (
        changes.filter(F.col("id").isNotNull())
        .groupBy("id")
        .agg(latest)
        .select("id", "winner.*")
    )


def apply_changes(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge `changes` into a versioned catalogue. The merge is idempotent and order-independent."""
    changes = changes.select(*catalog.columns)
    is_changed = F.col("update_id").isNotNull()
    latest_changes = get_latest_changes(catalog.filter(is_changed).union(changes))
    changed_ids = changes.select("id").distinct()
    unchanged = lookup_join(
        catalog.filter(~is_changed), changed_ids, ["id"], "left_anti"
    )
    return unchanged.unionByName(latest_changes)


def drop_tombstones(catalog: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the `op` and `changed_at` columns."""
    return catalog.filter(~F.col("op").eqNullSafe(DELETE)).drop("op", "changed_at")
