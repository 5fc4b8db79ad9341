"""Entity resolution: reduce exact duplicates, id versions and near duplicates to a record per find.

Rows match if they share an id, or share a name and lie within `TOLERANCE_DEGREES` on both axes.
A find is a connected component of matching rows. Blocking avoids enumerating all matching pairs:
rows with the same name in one small grid cell all match and form a *block* (the `piece` column),
and only the skyline points of nearby blocks are compared.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordfall.functions.records import TOLERANCE_DEGREES, flat_position
from wordfall.functions.sphere import is_usable
from wordfall.operators.common.components import connected_components
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import (
    SALT,
    detect_hot_keys,
    lookup_join,
    add_salt,
    salted_join,
)
from wordfall.operators.geo.points import POSITION_COLUMNS, add_column_suffix
from wordfall.sources.schemas import RECORD_FIELDS, TEXT_FIELDS

# Powers of two keep cell boundaries exact. A blocking-key cell is narrower than the tolerance.
_CELLS_PER_DEGREE, _BLOCKS_PER_DEGREE = 16, 4
_BLOCKING_KEY = ["label", "cell_lat", "cell_lon"]


class ConsolidationResult(NamedTuple):
    """`finds` holds the surviving records with n_ids and n_rows. `ids` maps id to kept_id."""

    finds: DataFrame
    ids: DataFrame


def consolidate(records: DataFrame) -> ConsolidationResult:
    """Select one surviving record per find and map every id to its survivor's id.

    Names are trimmed and lowercased for comparison. Survivorship prefers records with an id, then
    those with the fewest null text fields, then sorts by those fields in order, with nulls last.
    """
    rows = materialize(_deduplicate_rows(records))
    located = rows.filter("label IS NOT NULL")
    blocks = located.groupBy(*_BLOCKING_KEY).agg(F.min("row").alias("piece"))
    located = materialize(
        lookup_join(
            located.select("row", *_BLOCKING_KEY, *POSITION_COLUMNS),
            blocks,
            _BLOCKING_KEY,
        )
    )
    with_id = rows.filter("id IS NOT NULL").select("id", "row")
    same_id = lookup_join(
        with_id, with_id.groupBy("id").agg(F.min("row").alias("first")), ["id"]
    )
    edges = same_id.select("row", "first").union(located.select("row", "piece"))
    components = connected_components(
        edges.union(_find_matching_blocks(located)).toDF("a", "b")
    )

    members = rows.join(components.withColumnRenamed("node", "row"), "row", "left")
    members = materialize(
        members.select(*RECORD_FIELDS, "n", F.nvl("component", "row").alias("find"))
    )
    finds = members.groupBy("find", "id").agg(
        F.min(_survivorship_sort_key()).alias("best"), F.sum("n").alias("n")
    )
    finds = finds.groupBy("find").agg(
        F.min("best")["record"].alias("kept"),
        F.count("id").alias("n_ids"),
        F.sum("n").alias("n_rows"),
    )
    finds = materialize(finds)
    ids = members.select("find", "id").dropna().distinct()
    survivor_ids = finds.select("find", F.col("kept.id").alias("kept_id"))
    return ConsolidationResult(
        finds=finds.select("kept.*", "n_ids", "n_rows"),
        ids=lookup_join(
            ids, survivor_ids, ["find"], hot=detect_hot_keys(members, ["find"])
        ).drop("find"),
    )


def _deduplicate_rows(records: DataFrame) -> DataFrame:
    """Deduplicate records, adding a `row` id, a count `n` and, if matchable by name, a `label`."""
    lat = F.col("lat")
    lon = F.col("lon")
    name = F.lower(F.trim("name"))
    has_position = is_usable(lat, lon)
    rows = records.select(*RECORD_FIELDS).withColumns(flat_position()._asdict())
    rows = rows.withColumns(
        {
            "label": F.when(has_position & (name != ""), name),
            "cell_lat": F.when(has_position, F.floor(lat * _CELLS_PER_DEGREE)),
            "cell_lon": F.when(has_position, F.floor(lon * _CELLS_PER_DEGREE)),
        }
    )
    # A row with neither an id nor a label matches nothing, not even its exact duplicates.
    unmatchable_key = F.when(F.nvl("id", "label").isNull(), F.col("apart")).alias(
        "apart"
    )
    grouped = rows.withColumn("apart", F.monotonically_increasing_id()).groupBy(
        *rows.columns, unmatchable_key
    )
    return grouped.agg(F.count("*").alias("n")).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _find_matching_blocks(located: DataFrame) -> DataFrame:
    """Return pairs of blocks that share a name and have a pair of points within the tolerance."""
    points = located.select("label", "piece", *POSITION_COLUMNS).distinct()
    skyline = _find_skyline_points(
        _find_skyline_points(
            add_salt(points, ["piece"], detect_hot_keys(located, ["piece"])), SALT
        )
    ).drop(SALT)
    join_keys = ["label", "block_lat", "block_lon"]
    left = right = materialize(skyline)
    for grid_column, axis in zip(join_keys[1:], POSITION_COLUMNS, strict=True):
        low, center, high = (
            F.floor((F.col(axis) + offset * TOLERANCE_DEGREES) * _BLOCKS_PER_DEGREE)
            for offset in (-1.01, 0, 1.01)
        )
        left = left.withColumn(grid_column, center)
        right = right.withColumn(grid_column, F.explode(F.sequence(low, high)))
    pairs = salted_join(
        add_column_suffix(left, "1", join_keys),
        add_column_suffix(right, "2", join_keys),
        join_keys,
    )
    distance = F.greatest(
        F.abs(F.col("lat1") - F.col("lat2")), F.abs(F.col("lon1") - F.col("lon2"))
    )
    return (
        pairs.filter("piece1 < piece2")
        .filter(distance <= TOLERANCE_DEGREES)
        .select("piece1", "piece2")
    )


def _find_skyline_points(points: DataFrame, *partition_by: str) -> DataFrame:
    """Return each block's skyline: points not dominated in at least one diagonal direction.

    If two blocks have any matching pair of points, they also have a matching pair of skyline points.
    """
    lon, is_skyline = F.col("lon"), F.lit(False)
    for sort_order in (F.asc("lat"), F.desc("lat")):
        window = Window.partitionBy("piece", *partition_by).orderBy(sort_order)
        is_skyline |= (lon == F.min(lon).over(window)) | (
            lon == F.max(lon).over(window)
        )
    return (
        points.withColumn("outermost", is_skyline).filter("outermost").drop("outermost")
    )


def _survivorship_sort_key() -> Column:
    n_nulls = sum(F.isnull(field).cast("int") for field in TEXT_FIELDS)
    tiebreakers = [F.struct(F.isnull(field), field) for field in TEXT_FIELDS]
    record = F.struct(*RECORD_FIELDS).alias("record")
    return F.struct(
        F.isnull("id"), n_nulls, *tiebreakers, F.isnull("geolocation"), record
    )
