"""Incremental counts and mean mass per fall category, supporting inserts and deletes.

Floating-point subtraction does not exactly undo addition. Each mass is therefore decomposed into an
integer times a power of two, and the integers are summed exactly per exponent. The aggregate table
has at most about 2100 rows per category and is independent of the order of inserts and deletes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MASS_AGGREGATE_SCHEMA = (
    "fall string, exponent bigint, n bigint, multiple decimal(38, 0)"
)

# A double has 53 significant bits; one extra bit compensates for rounding in the logarithm.
_SIGNIFICANT_BITS = 54
_MIN_EXPONENT = -1074


def update_mass_aggregates(
    current: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Update the aggregates with `added` and previously counted `removed` records (fall, mass)."""
    return (
        current.union(_to_aggregate_deltas(added, 1))
        .union(_to_aggregate_deltas(removed, -1))
        .groupBy("fall", "exponent")
        .agg(F.sum("n").alias("n"), F.sum("multiple").alias("multiple"))
        .filter("n > 0")
    )


def fall_mass(aggregates: DataFrame) -> DataFrame:
    """Return the record count `n` and mean mass `avg_mass` for each fall category."""
    mass = F.sum(F.col("multiple").cast("double") * F.pow(2.0, "exponent"))
    n_mass = F.sum(F.when(F.col("exponent").isNotNull(), F.col("n")))
    return aggregates.groupBy("fall").agg(
        F.sum("n").alias("n"), (mass / n_mass).alias("avg_mass")
    )


def _to_aggregate_deltas(records: DataFrame, sign: int) -> DataFrame:
    mass = F.col("mass")
    lsb_exponent = F.floor(F.log2(F.abs(mass))) - _SIGNIFICANT_BITS
    exponent = F.when(mass.isNotNull(), F.greatest(lsb_exponent, F.lit(_MIN_EXPONENT)))
    mantissa = (mass / F.pow(2.0, exponent)).cast("bigint")
    return records.select("fall", exponent, F.lit(sign), sign * mantissa)
