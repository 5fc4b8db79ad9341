"""Input tables for the training-data queries."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordfall.sources.schemas import to_struct_type

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

# Spark's minimum file split is 4 MB, but far less text is enough to justify a separate task.
_SMALLEST_SPLIT = 4 << 20
_WORTH_A_TASK = 256 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `data_dir/name.parquet`, selecting and casting the columns in its declared schema."""
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return raw_df.select(
        *(raw_df[f.name].cast(f.dataType) for f in to_struct_type(TABLE_SCHEMAS[name]))
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small to use all cores. Larger tables are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    if not _WORTH_A_TASK < size_bytes < cores * _SMALLEST_SPLIT:
        return df
    return df.repartition(min(cores, math.ceil(size_bytes / _WORTH_A_TASK)))


def in_fold(fold: int, n_folds: int) -> Column:
    """Test whether CRC-32 of `doc_id` as a string, mod `n_folds`, is `fold`. Null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold
