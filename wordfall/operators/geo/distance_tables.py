"""Pairwise distance tables with one row for every pair of points in a block.

Use these for small point sets or selective blocking keys. To find nearby pairs in large datasets,
use `grid`, `closest` or `nearest`, which do not enumerate all pairs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import max_by_score
from wordfall.functions.sphere import haversine_km
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import lookup_join
from wordfall.operators.geo.points import add_column_suffix

# Blocks are split into buckets (strips) of this size, so a join key yields about a million pairs.
POINTS_PER_STRIP = 1000


def pair_distances(points: DataFrame, block_by: Sequence[str] = ()) -> DataFrame:
    """Compute `distance` for all pairs of points (id, lat, lon, ...) in a block with id1 < id2.

    A block contains the points with equal, non-null `block_by` values. The other columns are
    returned for both points, with suffixes 1 and 2. Each pair of buckets in a block has its own
    join key, so the work is proportional to the output size and spread across tasks.
    """
    value_cols = [name for name in points.columns if name not in block_by]
    valid_points = points.dropna(subset=["id", *block_by])
    bucketed = _assign_strips(
        valid_points.select(F.struct(F.lit(0), *block_by).alias("block"), *value_cols)
    )

    join_keys = ["block", "row", "column"]
    bucket = F.col("strip")
    other_bucket = F.explode(F.sequence(F.lit(0), F.col("strips_met") - 1))
    left = bucketed.select(
        "block", bucket.alias("row"), other_bucket.alias("column"), *value_cols
    )
    right = bucketed.select(
        "block", other_bucket.alias("row"), bucket.alias("column"), *value_cols
    )
    pairs = add_column_suffix(left, "1", join_keys).join(
        add_column_suffix(right, "2", join_keys).hint("merge"), join_keys
    )
    return pairs.filter("id1 < id2").select(
        *(F.col("block")[name].alias(name) for name in block_by),
        *(name + side for side in "12" for name in value_cols),
        haversine_km("lat1", "lon1", "lat2", "lon2").alias("distance"),
    )


def _assign_strips(points: DataFrame) -> DataFrame:
    """Assign each point a hash bucket (`strip`), dropping blocks with only one distinct id.

    A point is joined with the first `strips_met` buckets. The last buckets are reserved for the
    block's most frequent id and are not joined with each other, since equal ids never form a pair.
    """
    points = materialize(points.withColumn("serial", F.monotonically_increasing_id()))
    n = F.col("count")
    id_counts = points.groupBy("block", "id").count()
    block_stats = id_counts.groupBy("block").agg(
        max_by_score("id", n).alias("top_id"),
        F.ceil(F.max(n) / POINTS_PER_STRIP).alias("top_strips"),
        F.ceil((F.sum(n) - F.max(n)) / POINTS_PER_STRIP).alias("other_strips"),
    )
    members = materialize(
        lookup_join(points, block_stats.filter("other_strips > 0"), ["block"])
    )

    is_top_id = F.col("id") == F.col("top_id")
    n_other_buckets = F.col("other_strips")
    row_hash = F.xxhash64("serial")
    bucket = F.when(
        is_top_id, n_other_buckets + F.pmod(row_hash, "top_strips")
    ).otherwise(F.pmod(row_hash, n_other_buckets))
    n_join_buckets = F.when(is_top_id, n_other_buckets).otherwise(
        n_other_buckets + F.col("top_strips")
    )
    return members.withColumns({"strip": bucket, "strips_met": n_join_buckets})
