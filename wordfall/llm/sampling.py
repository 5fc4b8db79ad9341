"""Bounded training samples that do not depend on partitioning or on retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def bounded_sample(df: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` of the `n_rows` input rows, taking the smallest hashes in order.

    A pre-filter keeps slightly more than `max_rows` rows to avoid sorting the whole table.
    """
    sample_key = deterministic_uniform(*df.columns)
    return (
        df.filter(sample_key * n_rows < 1.1 * max_rows + 100)
        .orderBy(sample_key)
        .limit(max_rows)
    )
