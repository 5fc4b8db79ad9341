"""Validate and parse delivered JSON files, stored one per row in the `content` column.

A file is *valid* if its content is exactly one well-formed array of objects.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.functions.json_text import is_record_array, parse_records
from wordfall.functions.numbers import parse_double
from wordfall.functions.records import nested_position
from wordfall.operators.records.quality import with_coordinate_problem


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Return only the valid files."""
    return files.filter(is_record_array("content"))


def validate_files(files: DataFrame) -> DataFrame:
    """Add an `is_valid` flag to each file."""
    return files.withColumn("is_valid", is_record_array("content"))


def explode_records(validated_files: DataFrame) -> DataFrame:
    """Explode validated files into one row per `record`, or one null record if a file has none.

    `content` is retained only for invalid files.
    """
    is_valid = F.col("is_valid")
    return validated_files.select(
        *(name for name in validated_files.columns if name != "content"),
        F.when(~is_valid, F.col("content")).alias("content"),
        F.explode_outer(F.when(is_valid, parse_records("content"))).alias("record"),
    )


def parse_delivered_records(
    exploded: DataFrame, file_columns: Sequence[str] = ()
) -> DataFrame:
    """Expand non-null records into the declared record schema, retaining `file_columns`."""
    return exploded.filter(F.col("record").isNotNull()).select(
        *file_columns, "record.*"
    )


def get_rejected_files(exploded: DataFrame) -> DataFrame:
    """Return the invalid files with their original columns."""
    return exploded.filter(~F.col("is_valid")).drop("is_valid", "record")


def build_delivery_log(exploded: DataFrame) -> DataFrame:
    """Return the `status`, record count and coordinate problem counts for each `delivery_id`."""
    has_record = F.col("record").isNotNull()
    status = F.when(F.col("is_valid"), "loaded").otherwise("rejected")
    flagged = with_coordinate_problem(exploded.select("*", "record.*"))
    return flagged.groupBy("delivery_id", status.alias("status")).agg(
        F.count_if(has_record).alias("n_records"),
        F.count_if(has_record & (F.col("problem") == "missing")).alias("n_missing"),
        F.count_if(F.col("problem") == "mismatch").alias("n_mismatched"),
    )


def flatten_records(records: DataFrame) -> DataFrame:
    """Parse `mass` as a double and flatten `geolocation` into geo_type, geo_lon and geo_lat."""
    nested = nested_position()
    typed_columns = {
        "mass": parse_double("mass"),
        "geo_type": F.col("geolocation.type"),
        "geo_lon": nested.lon,
        "geo_lat": nested.lat,
    }
    return records.withColumns(typed_columns).drop("geolocation")
