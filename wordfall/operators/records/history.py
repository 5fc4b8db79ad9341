"""Record version history with validity intervals (SCD Type 2).

A version is a row of the initial catalogue or an upsert. It is closed by the next change to its id,
ordered by `changed_at` and `update_id`, so the result does not depend on arrival order.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.ranking import with_row_numbers
from wordfall.operators.common.skew import lookup_join
from wordfall.operators.records.changes import DELETE
from wordfall.sources.schemas import RECORD_FIELDS

# `copy` distinguishes rows of the initial catalogue, which have no `update_id`.
VERSION_KEY = ("id", "update_id", "copy")
EVENT_FIELDS = ("id", "update_id", "changed_at", "op")


def build_initial_versions(records: DataFrame) -> DataFrame:
    """Convert records to initial versions with unbounded validity intervals."""
    initial_records = records.selectExpr(
        "*", "bigint(NULL) AS update_id", "NULL::timestamp_ntz AS changed_at"
    )
    return _to_current_versions(initial_records).withColumn(
        "copy", F.monotonically_increasing_id()
    )


def build_version_upserts(
    versions: DataFrame, events: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return new versions from `changes`, plus stored `versions` whose end or status changes.

    `events` holds the `EVENT_FIELDS` of earlier changes. It and `versions` need only cover the
    changed ids. Every row of `changes` must have a non-null id and a unique `update_id`.
    """
    version_ends = _compute_version_ends(
        events.unionByName(changes.select(*EVENT_FIELDS))
    )
    new_versions = _to_current_versions(
        changes.filter(F.col("op") != DELETE)
    ).withColumn("status", F.lit(None))
    affected = versions.unionByName(new_versions)
    # A struct makes the join key null-safe, since initial versions have a null `update_id`.
    keyed = materialize(affected.withColumn("ended", F.struct("id", "update_id")))
    status = F.nvl("ending", F.lit("current"))
    is_unchanged = F.col("valid_to").eqNullSafe(F.col("ended_at")) & F.col(
        "status"
    ).eqNullSafe(status)
    upserts = lookup_join(keyed, version_ends, ["ended"], "left").filter(~is_unchanged)
    upserts = upserts.withColumns({"valid_to": F.col("ended_at"), "status": status})
    return upserts.select(*versions.columns)


def as_of(versions: DataFrame, time: datetime) -> DataFrame:
    """Return the catalogue snapshot at a timezone-naive `time`, using [valid_from, valid_to)."""
    timestamp = F.lit(time.isoformat()).cast("timestamp_ntz")
    has_started = F.col("valid_from") <= timestamp
    has_ended = F.col("valid_to") <= timestamp
    is_valid = F.nvl(has_started, F.lit(True)) & ~F.nvl(has_ended, F.lit(False))
    return versions.filter(is_valid).select(*RECORD_FIELDS)


def _to_current_versions(changes: DataFrame) -> DataFrame:
    return changes.selectExpr(
        *RECORD_FIELDS,
        "update_id",
        "0L AS copy",
        "changed_at AS valid_from",
        "NULL::timestamp_ntz AS valid_to",
        "'current' AS status",
    )


def _compute_version_ends(events: DataFrame) -> DataFrame:
    """Return the key (`ended`), end time and status (`ending`) of the version each event closes.

    Consecutive events are joined on a global row number, so no task has to hold all of an id's events.
    """
    numbered = with_row_numbers(
        materialize(events), ["id", "changed_at", "update_id"], "row"
    )
    previous = numbered.selectExpr("id", "row + 1 AS row", "update_id")
    return (
        numbered.drop("update_id")
        .join(previous, ["id", "row"], "left")
        .select(
            F.struct("id", "update_id").alias("ended"),
            F.col("changed_at").alias("ended_at"),
            F.when(F.col("op") == DELETE, "deleted")
            .otherwise("replaced")
            .alias("ending"),
        )
    )
