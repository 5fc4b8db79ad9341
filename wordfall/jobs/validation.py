"""Validation job that splits the catalog into clean and quarantine tables."""

from pyspark.sql import DataFrame

from wordfall.operators.records.quality import validate_records
from wordfall.sources.store import TableStore


def publish_validated(store: TableStore, records: DataFrame) -> DataFrame:
    """Split `records` into the `clean` and `quarantine` tables and publish both in one commit.

    Every record is stored unchanged. Returns the quarantine table, which adds a `reasons` column.
    """
    validated = validate_records(records)
    with store.commit():
        store.replace("clean", validated.filter("reasons IS NULL").drop("reasons"))
        store.replace("quarantine", validated.filter("reasons IS NOT NULL"))
    return store.read("quarantine")
