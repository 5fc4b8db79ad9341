"""Size-balanced sharding, where each shard is a leaf of a k-d tree over document metadata.

Only DataFrame functions are used. Texts are read once and never shuffled, and the tree is built
from histograms, so finding a median does not shuffle rows either.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from wordfall.functions.constants import nested_literal
from wordfall.llm.selection import text_digest
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import lookup_join

# Limits the size of each tree level's node metadata, which is serialized with the tasks.
MAX_SHARDS = 250_000

HISTOGRAM_BINS = 4096
ROWS_PER_STRIPE = 1_000_000

# A duplicate group may be split if it exceeds this fraction of a shard and the largest document.
DIVISIBLE_SHARE = 0.02

_LARGEST_COORDINATE = 1e300
_SEARCH = "axis int, wanted double, min_value double, max_value double, min_tie double, max_tie double"
_CUT = "axis int, cut struct<value: double, tie: double>"


def kd_tree_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    target_bytes: int = 1 << 30,
    n_shards: int | None = None,
) -> DataFrame:
    """Return (doc_id, size, text_crc32, shard, slot) for each row of `docs` (doc_id, text).

    A document's size is its UTF-8 byte length plus one. A node covering k shards is split along
    its widest dimension, leaving k // 2 shards' worth of bytes on the left (the weighted median
    for even k). Splitting continues until each leaf holds `target_bytes`, or 1 / `n_shards` of
    the total if that is given. Widths are normalized by the global range. Non-numeric dimensions
    are ordered by the hashes of their values. Slots number each shard's rows from 0, in a
    deterministic pseudo-random order.

    Identical texts form a group, which is placed at its minimum coordinates and stays in one shard
    unless it is oversized (see `DIVISIBLE_SHARE`) and a split falls inside it. A shard deviates
    from its target size by at most the largest unsplit group, so small inputs leave some empty.

    Null text is treated as empty. Null, NaN and infinite coordinates default to the dimension's
    minimum. Ties are broken by hashes of text and id. Null and duplicate ids need no special
    handling, and duplicate rows get the same shard but different slots. Other columns are
    ignored, and empty input returns no rows.
    """
    if not dimensions or target_bytes < 1 or (n_shards is not None and n_shards < 1):
        raise ValueError("Sharding needs a dimension and a positive target")
    rows = materialize(_measure_documents(docs, dimensions))
    axes = [name for name in rows.columns if name.startswith("x")]
    aggs = [
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("most"),
    ]
    stats = rows.agg(*aggs, *_min_max_aggregates(axes)).first()
    n_bytes = stats["bytes"] or 1
    n_shards = n_shards or math.ceil(n_bytes / target_bytes)
    if n_shards > MAX_SHARDS:
        raise ValueError(f"{n_shards} shards are more than {MAX_SHARDS}")

    shard_bytes = n_bytes / n_shards
    axis_mins = {axis: stats[f"min_{axis}"] or 0.0 for axis in axes}
    widths = {
        axis: (stats[f"max_{axis}"] or 0.0) - axis_mins[axis] or 1.0 for axis in axes
    }
    points = _assign_group_coordinates(
        rows, axis_mins, max(shard_bytes * DIVISIBLE_SHARE, stats["most"] or 0)
    )
    # A node is identified by its first shard, and `span` is the number of shards it covers.
    points = materialize(
        points.withColumns({"shard": F.lit(0), "span": F.lit(n_shards)})
    )
    for _ in range((n_shards - 1).bit_length()):
        points = materialize(_split_nodes(points, widths, shard_bytes))
    assignments = _with_slots(points, stats["rows"], n_shards)
    return assignments.select("doc_id", "size", "text_crc32", "shard", "slot")


def _measure_documents(
    docs: DataFrame, dimensions: Sequence[Column | str]
) -> DataFrame:
    axes = [f"x{index}" for index in range(len(dimensions))]
    projected = docs.select("doc_id", F.nvl("text", F.lit("")), *dimensions).toDF(
        "id", "text", *axes
    )
    return projected.select(
        F.col("id").alias("doc_id"),
        (F.octet_length("text").cast("bigint") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.unhex(text_digest(F.col("text"))).alias("group"),
        *(
            _to_coordinate(F.col(axis), projected.schema[axis].dataType).alias(axis)
            for axis in axes
        ),
    )


def _to_coordinate(value: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, NumericType):
        value = F.when(value.isNotNull(), F.xxhash64(value))
    return F.when(
        F.abs(value.cast("double")) < _LARGEST_COORDINATE, value.cast("double")
    )


def _min_max_aggregates(names: Sequence[str]) -> list[Column]:
    agg_funcs = {"min": F.min, "max": F.max}
    return [
        fn(name).alias(f"{prefix}_{name}")
        for name in names
        for prefix, fn in agg_funcs.items()
    ]


def _assign_group_coordinates(
    rows: DataFrame, axis_mins: dict[str, float], max_group_bytes: float
) -> DataFrame:
    """Give each row its group's coordinates and a tiebreaker that varies only in large groups."""
    min_coords = [
        F.nvl(F.min(axis), F.lit(axis_min)).alias(axis)
        for axis, axis_min in axis_mins.items()
    ]
    groups = rows.groupBy("group").agg(
        (F.sum("size") > max_group_bytes).alias("heavy"), *min_coords
    )
    # 52 bits fit exactly in a double: 32 for the group hash, then 20 to salt oversized groups.
    salt = F.when(
        F.col("heavy"), F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    ).otherwise(0)
    tiebreaker = F.shiftleft(F.shiftrightunsigned(F.xxhash64("group"), 32), 20) + salt
    points = lookup_join(rows.drop(*axis_mins), groups, ["group"])
    return points.withColumn("tie", tiebreaker.cast("double")).drop("group", "heavy")


def _split_nodes(
    points: DataFrame, widths: dict[str, float], shard_bytes: float
) -> DataFrame:
    """Split every node that covers multiple shards, assigning its points to two child nodes."""
    aggs = [F.sum("size").alias("bytes"), *_min_max_aggregates([*widths, "tie"])]
    searches, preceding_bytes = {}, 0
    for node in sorted(points.groupBy("shard", "span").agg(*aggs).collect()):
        relative_widths = {
            x: (node[f"max_{x}"] - node[f"min_{x}"]) / widths[x] for x in widths
        }
        split_axis = max(relative_widths, key=relative_widths.get)
        if node["span"] > 1:
            searches[node["shard"]] = {
                "axis": list(widths).index(split_axis),
                # Target the ideal global boundary so that errors do not accumulate.
                "wanted": (node["shard"] + node["span"] // 2) * shard_bytes
                - preceding_bytes,
                "min_value": node[f"min_{split_axis}"],
                "max_value": node[f"max_{split_axis}"],
                "min_tie": node["min_tie"],
                "max_tie": node["max_tie"],
            }
        preceding_bytes += node["bytes"]

    value = F.get(F.array(*widths), F.col("axis")).alias("value")
    left_span = F.shiftright("span", 1)
    splits = _weighted_medians(points, value, searches)
    is_right = F.struct(value, "tie") > F.col("cut")
    child_columns = {
        "shard": F.col("shard") + F.when(is_right, left_span).otherwise(0),
        "span": F.when(is_right, F.col("span") - left_span).otherwise(
            F.greatest(left_span, F.lit(1))
        ),
    }
    return (
        _with_node_fields(points, splits, _CUT)
        .withColumns(child_columns)
        .select(*points.columns)
    )


def _weighted_medians(
    points: DataFrame, value: Column, searches: dict[int, dict]
) -> dict[int, dict]:
    """Find each node's exact split (value, tie) whose cumulative size is closest to the target.

    Each pass builds a histogram of the remaining search range and narrows it to one bin: by value
    until only one value is left, then by tiebreaker.
    """

    def bin_index(name: str) -> Column:
        return F.width_bucket(name, f"min_{name}", f"max_{name}", F.lit(HISTOGRAM_BINS))

    bin_window = Window.partitionBy("shard").orderBy("bin")
    splits = {}
    cumulative_bytes = F.sum("bytes").over(bin_window)
    remaining_bytes = F.col("wanted") - (cumulative_bytes - F.col("bytes"))
    starts_before_target = (remaining_bytes > 0) | F.lag("bytes").over(
        bin_window
    ).isNull()
    reaches_target = (F.col("wanted") <= cumulative_bytes) | F.lead("bytes").over(
        bin_window
    ).isNull()
    while searches:
        median_bins = (
            _with_node_fields(points, searches, _SEARCH)
            .select("*", value)
            .filter(
                "value BETWEEN min_value AND max_value AND tie BETWEEN min_tie AND max_tie"
            )
            .groupBy(
                "shard",
                "axis",
                "wanted",
                F.nvl(bin_index("value"), bin_index("tie")).alias("bin"),
            )
            .agg(F.sum("size").alias("bytes"), *_min_max_aggregates(["value", "tie"]))
            .withColumns(
                {
                    "wanted": remaining_bytes,
                    "holds_median": starts_before_target & reaches_target,
                }
            )
            .filter("holds_median")
        )
        searches = {}
        for row in median_bins.collect():
            if row["min_value"] < row["max_value"] or row["min_tie"] < row["max_tie"]:
                searches[row["shard"]] = row.asDict()
            else:
                is_right = row["wanted"] < row["bytes"] / 2
                split = {"value": row["min_value"], "tie": row["min_tie"] - is_right}
                splits[row["shard"]] = {"axis": row["axis"], "cut": split}
    return splits


def _with_node_fields(
    points: DataFrame, nodes: dict[int, dict], fields: str
) -> DataFrame:
    """Add the `fields` of each point's node as columns, or nulls if it is not in `nodes`."""
    nodes_by_shard = [nodes.get(shard) for shard in range(max(nodes, default=0) + 1)]
    node = F.get(
        nested_literal(nodes_by_shard, f"array<struct<{fields}>>"), F.col("shard")
    )
    return points.select("*", F.inline(F.array(node)))


def _with_slots(points: DataFrame, n_rows: int, n_shards: int) -> DataFrame:
    """Number each shard's rows in hash-based stripes, so that no task has to sort a whole shard."""
    n_partitions = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_stripes = math.ceil(max(n_rows / ROWS_PER_STRIPE, 16 * n_partitions) / n_shards)
    row_hash = F.xxhash64("doc_id", "tie", "text_crc32")
    striped = points.withColumn(
        "stripe", F.shiftright(row_hash, 64 - n_stripes.bit_length())
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("stripe"))
    stripes = striped.groupBy("shard", "stripe").count()
    stripes = stripes.select(
        "shard", "stripe", (running_count - F.col("count")).alias("first_slot")
    )
    row_num = F.row_number().over(
        Window.partitionBy("shard", "stripe").orderBy(row_hash, "doc_id")
    )
    numbered = striped.withColumn("nth", row_num).join(stripes, ["shard", "stripe"])
    return numbered.withColumn("slot", F.col("first_slot") + F.col("nth") - 1)
