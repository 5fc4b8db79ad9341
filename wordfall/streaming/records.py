"""Streaming ingestion, aggregates and alerts for catalogue data."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordfall.functions.numbers import parse_double
from wordfall.jobs.ingest import add_deliveries
from wordfall.operators.common.lineage import materialize
from wordfall.operators.records.changes import DELETE
from wordfall.operators.records.quality import with_coordinate_problem
from wordfall.operators.records.tallies import (
    MASS_AGGREGATE_SCHEMA,
    fall_mass,
    update_mass_aggregates,
)
from wordfall.sources.files import list_deliveries
from wordfall.sources.store import TableStore
from wordfall.streaming.sink import ensure_tables, start_foreach_batch
from wordfall.streaming.transitions import STATE_BUCKETS, compute_value_transitions

_FALL_MASS_SCHEMA = "fall string, n bigint, avg_mass double"
_DELIVERY_LOG_SCHEMA = "delivery_id bigint, status string, n_records bigint, n_missing bigint, n_mismatched bigint"

# Cap read tasks per core. Spark would otherwise launch a task for every 32 files, however small.
_READS_PER_CORE = 2


def start_record_ingest(
    deliveries: DataFrame,
    store: TableStore,
    every: str | None = None,
    *,
    folder: str | None = None,
) -> StreamingQuery:
    """Load JSON files (delivery_id, content) into `records`, `quarantine` and `deliveries`.

    A zero-byte file triggers a batch but produces no row. If the source `folder` is given, each
    batch therefore also ingests any empty files in it that have not been quarantined yet.
    """

    def write_batch(batch: DataFrame) -> None:
        batch = batch.coalesce(
            _READS_PER_CORE * store.spark.sparkContext.defaultParallelism
        )
        if folder:
            empty_files = list_deliveries(store.spark, folder).filter("size = 0")
            if "quarantine" in store:
                empty_files = empty_files.join(
                    store.read("quarantine"), "delivery_id", "left_anti"
                )
            batch = batch.unionByName(
                empty_files.select("delivery_id", F.lit("").alias("content"))
            )
        add_deliveries(store, batch)

    ensure_tables(store, deliveries=_DELIVERY_LOG_SCHEMA)
    return start_foreach_batch(deliveries, store, "deliveries", write_batch, every)


def start_fall_mass(
    changes: DataFrame,
    store: TableStore,
    every: str | None = None,
    *,
    buckets: int = STATE_BUCKETS,
) -> StreamingQuery:
    """Maintain the `fall_mass` table (fall, n, avg_mass) over a change feed's non-deleted ids.

    Each batch retracts its ids' previous values from the `tallies` table and adds the new ones.
    Both come from Spark's keyed state, reading only the buckets that hold those ids. About one
    bucket per thousand ids works best, and `buckets` must not change across restarts.
    """

    def write_batch(batch: DataFrame) -> None:
        deltas = materialize(batch)
        added = deltas.filter("sign > 0")
        removed = deltas.filter("sign < 0")
        aggregates = store.replace(
            "tallies", update_mass_aggregates(store.read("tallies"), added, removed)
        )
        store.replace("fall_mass", fall_mass(aggregates))

    parsed_changes = changes.withColumn("mass", parse_double("mass"))
    transitions = compute_value_transitions(parsed_changes, ["fall", "mass"], buckets)
    if store.note("state_buckets", buckets) != buckets:
        raise ValueError(
            f"This stream was started with {store.note('state_buckets')} buckets"
        )
    if "tallies" not in store:
        with store.commit(state_buckets=buckets):
            store.declare("tallies", MASS_AGGREGATE_SCHEMA)
            store.declare("fall_mass", _FALL_MASS_SCHEMA)
    return start_foreach_batch(transitions, store, "fall_mass", write_batch, every)


def start_coordinate_alerts(
    changes: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append a row to the `alerts` table for each upsert with missing or mismatched coordinates."""
    validated = with_coordinate_problem(changes.filter(F.col("op") != DELETE))
    # Deduplicate after filtering, so the state holds only the changes that raised an alert.
    alerts = (
        validated.dropna(subset="problem")
        .select("update_id", "id", "problem")
        .dropDuplicates(["update_id"])
    )
    ensure_tables(store, alerts=alerts.schema)
    return start_foreach_batch(
        alerts, store, "alerts", partial(store.append, "alerts"), every
    )
