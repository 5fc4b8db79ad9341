"""Ingestion of delivered JSON files into the `records`, `quarantine` and `deliveries` tables."""

from pyspark.sql import DataFrame, SparkSession

from wordfall.operators.common.lineage import materialize
from wordfall.operators.records.deliveries import (
    validate_files,
    build_delivery_log,
    flatten_records,
    parse_delivered_records,
    get_rejected_files,
    explode_records,
)
from wordfall.sources.files import list_deliveries, with_contents
from wordfall.sources.store import TableStore


def load_json_folder(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Incrementally load new JSON files and return all stored records.

    The delivery id is the file name's numeric suffix. Files whose id is already in the delivery
    log are not read again.
    """
    store = TableStore(spark, output_folder)
    deliveries = list_deliveries(spark, input_folder)
    if "deliveries" in store:
        deliveries = deliveries.join(
            store.read("deliveries"), "delivery_id", "left_anti"
        )
    with store.commit():
        add_deliveries(store, with_contents(deliveries).drop("path"))
    return store.read("records")


def add_deliveries(store: TableStore, deliveries: DataFrame) -> None:
    """Load valid files, quarantine invalid ones in full and log both. Call within a commit."""
    # Rebalance to avoid writing one small Parquet file per small delivery.
    exploded = materialize(
        explode_records(validate_files(deliveries)).hint("rebalance")
    )
    store.append(
        "records", flatten_records(parse_delivered_records(exploded, ["delivery_id"]))
    )
    store.append("quarantine", get_rejected_files(exploded))
    store.append("deliveries", build_delivery_log(exploded))
