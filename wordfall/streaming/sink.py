"""Exactly-once streaming sink that commits each micro-batch to a `TableStore`."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wordfall.sources.store import TableStore


def start_foreach_batch(
    stream: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch(batch)` inside one `store` commit per micro-batch.

    `every` is the trigger interval, such as "1 minute". Without it the query processes all
    available input and stops. The batch id is committed along with the tables, so writes stay
    idempotent when Spark replays a batch after a failure.
    """
    last_batch_key = f"last batch of {name}"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.note(last_batch_key, -1):
            # Already committed, but Spark's state store only advances if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with store.commit(**{last_batch_key: batch_id}):
            write_batch(batch)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{store.folder}/_checkpoints/{name}"
    ).start()


def start_upserts(
    aggregate: DataFrame,
    store: TableStore,
    table: str,
    keys: Sequence[str],
    every: str | None = None,
) -> StreamingQuery:
    """Upsert a streaming aggregate into a table. Each batch writes only the keys it changed."""
    ensure_tables(store, **{table: aggregate.schema})
    return start_foreach_batch(
        aggregate,
        store,
        table,
        lambda batch: store.upsert(table, batch, keys),
        every,
        "update",
    )


def ensure_tables(store: TableStore, **schemas: StructType | str) -> None:
    """Create any missing tables so they can be read before the first batch."""
    if not all(table in store for table in schemas):
        with store.commit():
            for table, schema in schemas.items():
                store.declare(table, schema)
