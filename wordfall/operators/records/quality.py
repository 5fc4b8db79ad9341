"""Data quality checks, diagnostics and repairs for catalogue records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.functions.aggregates import max_by_score, total
from wordfall.functions.numbers import parse_double
from wordfall.functions.records import (
    FELL,
    FOUND,
    TOLERANCE_DEGREES,
    Position,
    positions_differ,
    flat_position,
    lacks_coordinates,
    nested_position,
)
from wordfall.functions.sphere import is_placeholder, is_usable
from wordfall.functions.text import code_point_length
from wordfall.operators.common.lineage import with_columns_evaluated_once
from wordfall.operators.common.skew import lookup_join
from wordfall.sources.schemas import TEXT_FIELDS
from wordfall.sources.tables import create_literal_df

_FLAT = ("_lat", "_lon")
_NESTED = ("_geo_lat", "_geo_lon")
_PAGE_ORDER = ("year", "id", "name", "fall")


def missing_coordinates(records: DataFrame) -> DataFrame:
    """Return records without nested coordinates, sorted by year and id as strings, nulls first."""
    missing = records.filter(lacks_coordinates()).select("id", "name", "fall", "year")
    return missing.orderBy(*_PAGE_ORDER)


def missing_coordinates_page(records: DataFrame, size: int = 20) -> DataFrame:
    """The first `size` rows of `missing_coordinates`, numbered from 1 in `pos`."""
    page = missing_coordinates(records).limit(size)
    sorted_rows = F.sort_array(F.collect_list(F.struct(*_PAGE_ORDER)))
    return page.select(F.posexplode(sorted_rows).alias("i", "row")).select(
        (F.col("i").cast("bigint") + 1).alias("pos"),
        "row.id",
        "row.name",
        "row.fall",
        "row.year",
    )


def coordinate_mismatches(
    records: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Return records whose flat and nested positions differ by over `tolerance` degrees on an axis."""
    parsed, flat, nested = _with_positions(records)
    return parsed.filter(positions_differ(flat, nested, tolerance)).select(
        "id",
        "name",
        flat.lat.alias("reclat"),
        flat.lon.alias("reclong"),
        nested.lat.alias("geo_lat"),
        nested.lon.alias("geo_lon"),
    )


def classify_mismatches(
    records: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Set each mismatch's `cause` to the first matching error pattern, defaulting to 'drift'."""
    flat = Position(F.col("reclat"), F.col("reclong"))
    lat, lon = F.col("geo_lat"), F.col("geo_lon")

    def matches_flat(other_lat: Column, other_lon: Column) -> Column:
        return ~positions_differ(flat, Position(other_lat, other_lon), tolerance)

    cause = (
        F.when(is_placeholder(*flat) | is_placeholder(lat, lon), "placeholder")
        .when(matches_flat(lat, lon + 360) | matches_flat(lat, lon - 360), "wrap")
        .when(matches_flat(lon, lat), "swapped")
        .when(matches_flat(-lat, lon), "lat_sign")
        .when(matches_flat(lat, -lon), "lon_sign")
        .otherwise("drift")
    )
    return coordinate_mismatches(records, tolerance).select(
        "id",
        "name",
        cause.alias("cause"),
        F.abs(flat.lat - lat).alias("lat_gap"),
        F.abs(flat.lon - lon).alias("lon_gap"),
    )


def with_coordinate_problem(
    records: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Add a `problem` column: 'missing', 'mismatch' or null. Supports streams."""
    parsed, flat, nested = _with_positions(records)
    problem = F.when(lacks_coordinates(), "missing").when(
        positions_differ(flat, nested, tolerance), "mismatch"
    )
    return parsed.withColumn("problem", problem).drop(*_FLAT, *_NESTED)


def repair_coordinates(
    records: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Add `lat`, `lon` and `status`, using the flat position if usable, else the nested one."""
    parsed, flat, nested = _with_positions(records)
    has_flat = is_usable(*flat)
    has_nested = is_usable(*nested)
    match_status = F.when(
        positions_differ(flat, nested, tolerance), "conflict"
    ).otherwise("agree")
    new_columns = {
        "lat": F.when(has_flat, flat.lat).when(has_nested, nested.lat),
        "lon": F.when(has_flat, flat.lon).when(has_nested, nested.lon),
        "status": F.when(has_flat & has_nested, match_status)
        .when(has_flat, "flat_only")
        .when(has_nested, "nested_only")
        .otherwise("none"),
    }
    return parsed.withColumns(new_columns).drop(*_FLAT, *_NESTED)


def validate_records(
    records: DataFrame, tolerance: float = TOLERANCE_DEGREES
) -> DataFrame:
    """Add `reasons`: a comma-separated list of failed validation rules, or null if all pass."""
    parsed, flat, nested = _with_positions(records)

    def is_present_but_invalid(field: str, is_valid: Column) -> Column:
        return F.col(field).isNotNull() & ~is_valid.eqNullSafe(True)

    violations = {
        "no_id": F.col("id").isNull(),
        "bad_mass": is_present_but_invalid("mass", parse_double("mass") >= 0),
        "bad_fall": is_present_but_invalid("fall", F.col("fall").isin(FELL, FOUND)),
        "bad_position": is_present_but_invalid("reclat", F.abs(flat.lat) <= 90)
        | is_present_but_invalid("reclong", F.abs(flat.lon) <= 180),
        "no_coordinates": lacks_coordinates(),
        "mismatch": positions_differ(flat, nested, tolerance),
    }
    reasons = F.concat_ws(
        ",", *(F.when(is_violated, rule) for rule, is_violated in violations.items())
    )
    return parsed.withColumn("reasons", F.nullif(reasons, F.lit(""))).drop(
        *_FLAT, *_NESTED
    )


def field_profile(records: DataFrame, fields: Sequence[str] = TEXT_FIELDS) -> DataFrame:
    """Profile each text field: null, empty, distinct and numeric counts, max length and mode."""
    value, n = F.col("value"), F.col("n")
    value_counts = (
        records.unpivot([], list(fields), "field", "value")
        .groupBy("field", "value")
        .count()
    )
    # Zero counts keep every field in the result when there are no records.
    zero_counts = create_literal_df(
        records.sparkSession, ((f, None, 0) for f in fields), value_counts.schema
    )
    return (
        value_counts.union(zero_counts)
        .withColumnRenamed("count", "n")
        .groupBy("field")
        .agg(
            total(F.when(value.isNull(), n)).alias("n_null"),
            total(F.when(value == "", n)).alias("n_empty"),
            F.count(value).alias("n_distinct"),
            total(F.when(parse_double(value).isNotNull(), n)).alias("n_numbers"),
            F.max(code_point_length(value)).alias("max_length"),
            max_by_score("value", n).alias("top_value"),
            F.max(F.when(value.isNotNull(), n).otherwise(0)).alias("top_n"),
        )
    )


def duplicate_ids(records: DataFrame) -> DataFrame:
    """Return each duplicated id with its row count, version count and differing columns."""
    # Find duplicated ids first to avoid comparing the contents of all other records.
    duplicates = records.groupBy("id").count().filter("count > 1")
    versions = (
        lookup_join(records, duplicates, ["id"], "left_semi")
        .groupBy(*records.columns)
        .count()
    )
    # Wrap values in a struct so that nulls are compared like any other value.
    differing_columns = (
        F.when(F.min(F.struct(name)) != F.max(F.struct(name)), name)
        for name in records.columns
        if name != "id"
    )
    return versions.groupBy("id").agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.concat_ws(",", *differing_columns).alias("differing"),
    )


def _with_positions(records: DataFrame) -> tuple[DataFrame, Position, Position]:
    """Parse both positions into helper columns and return (records, flat, nested)."""
    position_columns = dict(
        zip(_FLAT + _NESTED, (*flat_position(), *nested_position()), strict=True)
    )
    flat, nested = (Position(*map(F.col, names)) for names in (_FLAT, _NESTED))
    return with_columns_evaluated_once(records, **position_columns), flat, nested
