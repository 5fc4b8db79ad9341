"""Shared helpers for loading query inputs and opening output stores."""

from pyspark.sql import DataFrame, SparkSession

from wordfall.operators.common.lineage import new_scratch_path
from wordfall.sources.store import TableStore
from wordfall.sources.tables import ensure_min_partitions, read_table


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus lines, ensuring a minimum number of partitions."""
    return ensure_min_partitions(read_table(spark, data_dir, "corpus_lines"))


def load_distinct_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploads, deduplicating redeliveries by `upload_id`."""
    return read_table(spark, data_dir, "text_uploads").dropDuplicates(["upload_id"])


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the meteorite catalog."""
    return read_table(spark, data_dir, "meteorites")


def open_store(spark: SparkSession, output: str | None) -> TableStore:
    """Open the store at `output`, or a new one in the session's shared scratch directory."""
    return TableStore(spark, output or new_scratch_path(spark, "store"))
