"""Avoid recomputation by checkpointing to shared storage and evaluating expensive columns once."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordfall.sources.file_system import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the session's directory for intermediate data, which survives executor loss.

    It is located under `spark.checkpoint.dir`, which may only be left unset in local mode.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="wordfall-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_dir(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from `new_scratch_path` and delete the directory on exit."""
    path = new_scratch_path(spark, purpose)
    try:
        yield path
    finally:
        parent_dir, _, name = path.rpartition("/")
        Folder(spark, parent_dir).remove(name)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `materialize` that writes temporary Parquet tables, deleted on exit.

    Parquet suits large results that are read several times, and gives Spark accurate sizes for
    choosing a join strategy. Any result needed after the block must be materialized inside it.
    """

    def materialize_as_parquet(rows: DataFrame) -> DataFrame:
        path = f"{temp_dir}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    with temporary_dir(spark, "tables") as temp_dir:
        yield materialize_as_parquet


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, but evaluate each expression once, however many filters reference it.

    Predicate pushdown inlines a projected column's expression into every filter on that column.
    Spark does not do this for generator output.
    """
    passthrough_cols = [
        rows[f"`{name}`"] for name in rows.columns if name not in columns
    ]
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select(*passthrough_cols, F.inline(F.array(values)))
