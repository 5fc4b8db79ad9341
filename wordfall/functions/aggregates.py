"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def max_by_score(value: str, score: Column) -> Column:
    """Return the non-null `value` with the highest score, breaking ties by the smaller value."""
    return F.min_by(value, F.when(F.col(value).isNotNull(), F.struct(-score, value)))
