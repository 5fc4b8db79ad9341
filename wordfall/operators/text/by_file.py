"""Per-file word counts, partitioned so that task size is independent of corpus size."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import total
from wordfall.operators.common import skew

# A task's aggregation table uses about 30 times as much memory as its input text.
TEXT_BYTES_PER_TASK = 16 << 20


def count_by_file(
    lines: DataFrame,
    count_fn: Callable[[DataFrame, list[str]], DataFrame],
    merge_aggs: Sequence[Column],
) -> DataFrame:
    """Return one row per `word` and `file_id`, equivalent to `count_fn(lines, ["file_id"])`.

    Lines are repartitioned by file, which shuffles far less data than their counts would. Files
    too large for one task are salted, and their partial results are combined with `merge_aggs`.
    """
    n_lines, n_bytes = lines.agg(F.count("*"), total(F.octet_length("line"))).first()
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(n_bytes / TEXT_BYTES_PER_TASK), parallelism)

    def repartition_and_count(df: DataFrame, keys: list[str]) -> DataFrame:
        return count_fn(
            df.repartition(n_tasks, *keys).sortWithinPartitions(*keys), keys
        )

    hot_keys = skew.detect_hot_keys(
        lines, ["file_id"], max(n_lines // (4 * n_tasks), skew.MIN_ROWS_PER_TASK)
    )
    if not hot_keys:
        return repartition_and_count(lines, ["file_id"])
    is_hot = skew.has_hot_key(["file_id"], hot_keys)
    partials = repartition_and_count(
        skew.add_salt(lines.filter(is_hot), ["file_id"], hot_keys),
        ["file_id", skew.SALT],
    )
    merged = (
        partials.repartition(n_tasks, "word", "file_id")
        .groupBy("word", "file_id")
        .agg(*merge_aggs)
    )
    return repartition_and_count(lines.filter(~is_hot), ["file_id"]).unionByName(merged)
