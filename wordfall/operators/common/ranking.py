"""Rankings and running totals that avoid shuffling a whole table or group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordfall.functions.aggregates import total
from wordfall.operators.common.lineage import materialize
from wordfall.sources.tables import create_literal_df

_RANGE, _BEFORE = "_range", "_before"


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1 in the `pos` column.

    Spark applies the limit before and after the shuffle, so each task shuffles at most `k` rows
    per group, regardless of group size.
    """
    pos = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = df.withColumn("pos", pos).filter(F.col("pos") <= k)
    return ranked.withColumn("pos", F.col("pos").cast("bigint"))


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global, 1-based row number ordered by `order_by`."""
    # The lower 33 bits of this ID hold the row index within the partition.
    local_row_number = F.monotonically_increasing_id().bitwiseAND(2**33 - 1) + 1
    partitioned = (
        _range_partition(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(name, local_row_number)
    )
    with_offsets = _with_partition_offsets(materialize(partitioned), [F.lit(1)])
    return with_offsets.withColumn(name, F.col(_BEFORE)[0] + F.col(name)).drop(
        _RANGE, _BEFORE
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a cumulative sum of each integer amount, up to and including the current row."""
    with_offsets = _with_partition_offsets(
        materialize(_range_partition(df, order_by)), list(amounts.values())
    )
    window = (
        Window.partitionBy(_RANGE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(_BEFORE)[index] + F.coalesce(F.sum(amount).over(window), F.lit(0))
        for index, (name, amount) in enumerate(amounts.items())
    }
    return with_offsets.withColumns(running_totals).drop(_RANGE, _BEFORE)


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order_by` for parallel processing, and add each row's partition ID."""
    return df.repartitionByRange(*order_by).withColumn(_RANGE, F.spark_partition_id())


def _with_partition_offsets(
    partitioned: DataFrame, amounts: Sequence[Column]
) -> DataFrame:
    """Add the sums of `amounts` over all preceding partitions. Collects one row per partition."""
    partition_totals = (
        partitioned.groupBy(_RANGE).agg(F.array(*map(total, amounts))).collect()
    )
    offsets, prefix_sums = [], [0] * len(amounts)
    for partition_id, sums in sorted(partition_totals):
        offsets.append((partition_id, prefix_sums))
        prefix_sums = [
            acc + subtotal for acc, subtotal in zip(prefix_sums, sums, strict=True)
        ]
    schema = f"{_RANGE} int, {_BEFORE} array<bigint>"
    return partitioned.join(
        F.broadcast(create_literal_df(partitioned.sparkSession, offsets, schema)),
        _RANGE,
    )
