"""Record report jobs: build seven result tables from delivered files or a bulk export."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordfall.functions.json_text import with_numeric_coordinates
from wordfall.operators.common.lineage import materialize, new_scratch_path
from wordfall.operators.geo.closest import closest_pairs
from wordfall.operators.geo.locations import union_locations
from wordfall.operators.geo.points import points
from wordfall.operators.records.deliveries import (
    validate_files,
    parse_delivered_records,
    explode_records,
)
from wordfall.operators.records.json_fields import infer_schema, schema_leaves
from wordfall.operators.records.quality import (
    coordinate_mismatches,
    missing_coordinates,
)
from wordfall.operators.records.summaries import average_mass, category_counts
from wordfall.sources.files import read_json, read_whole_files
from wordfall.sources.json_arrays import read_json_array_records
from wordfall.sources.results import publish_results
from wordfall.sources.schemas import RECORD_TEXT_SCHEMA
from wordfall.sources.tables import create_literal_df

LAYOUTS = ("array", "lines")

# SQL expression for the summary metric of each published table.
_SUMMARY_METRICS = {
    "schema": "NULL",
    "average_mass": "max(avg_mass)",
    "fall_counts": "max(n)",
    "missing_coordinates": "NULL",
    "coordinate_mismatches": "NULL",
    "closest_pairs": "max(distance)",
    "locations": "avg(latitude)",
}

# Maps each bulk export metric to its source table and aggregate expression.
_BULK_SUMMARY_METRICS = {
    "n_records": ("fall_counts", "nvl(sum(n), 0)"),
    "n_fields": ("schema", "count(*)"),
    "n_falls": ("fall_counts", "count(*)"),
    "n_missing": ("missing_coordinates", "count(*)"),
    "n_mismatched": ("coordinate_mismatches", "count(*)"),
    "n_locations": ("locations", "count(*)"),
    "avg_mass": ("average_mass", "max(avg_mass)"),
    "max_distance": ("closest_pairs", "max(distance)"),
}


def run_record_report(
    spark: SparkSession, input_folder: str, output_folder: str
) -> DataFrame:
    """Publish the schema, mean mass, fall counts, coordinate issues, closest pairs and locations.

    Each result is written to its own Parquet folder in `output_folder`, overwriting previous runs.
    Files that are not a single well-formed array of objects are skipped and listed in
    `skipped_files`. Returns a summary of the output with columns (section, n_rows, figure).
    """
    files = materialize(validate_files(read_whole_files(spark, input_folder)))
    results = _build_report_tables(
        materialize(parse_delivered_records(explode_records(files))),
        infer_schema(files.filter("is_valid")),
    )
    results["skipped_files"] = files.filter("NOT is_valid").select("path")
    published = publish_results(spark, output_folder, results)
    summaries = (
        published[section].selectExpr(
            f"'{section}' AS section",
            "count(*) AS n_rows",
            f"double({metric_expr}) AS figure",
        )
        for section, metric_expr in _SUMMARY_METRICS.items()
    )
    return reduce(DataFrame.union, summaries)


def run_bulk_report(
    spark: SparkSession, export: str, layout: str, output_folder: str
) -> DataFrame:
    """Publish the seven record report tables for a trusted export of any size.

    `export` is a file or a folder of files, each containing one JSON array (layout 'array') or one
    record per line (layout 'lines'). Both layouts are split across tasks, and malformed JSON fails
    the job. Returns a single row of summary metrics for the output.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"The layout must be one of {LAYOUTS}")
    if layout == "array":
        source_path = export
        export = new_scratch_path(spark, "json-lines")
        read_json_array_records(spark, source_path).write.text(export)
    raw_records = read_json(
        spark, export, RECORD_TEXT_SCHEMA, multiline=False, mode="PERMISSIVE"
    )
    records = raw_records.withColumn(
        "geolocation", with_numeric_coordinates(F.col("geolocation"))
    )

    results = _build_report_tables(
        materialize(records), _infer_leaf_fields(spark, export)
    )
    published = publish_results(spark, output_folder, results)
    metrics = (
        published[table_name].selectExpr(metric_expr).scalar().alias(metric_name)
        for metric_name, (table_name, metric_expr) in _BULK_SUMMARY_METRICS.items()
    )
    return spark.range(1).select(F.lit(layout).alias("layout"), *metrics)


def _infer_leaf_fields(spark: SparkSession, jsonl_path: str) -> DataFrame:
    # Use a separate, case-sensitive session so fields that differ only in case stay distinct.
    case_sensitive_spark = spark.newSession()
    leaf_fields = []
    case_sensitive_spark.conf.set("spark.sql.caseSensitive", "true")
    if not spark.read.text(jsonl_path).isEmpty():
        leaf_fields = schema_leaves(
            read_json(case_sensitive_spark, jsonl_path, multiline=False).schema
        )
    return create_literal_df(spark, leaf_fields, "path string, data_type string")


def _build_report_tables(
    records: DataFrame, schema_df: DataFrame
) -> dict[str, DataFrame]:
    return {
        "schema": schema_df,
        "average_mass": average_mass(records),
        "fall_counts": category_counts(records),
        "missing_coordinates": missing_coordinates(records),
        "coordinate_mismatches": coordinate_mismatches(records),
        "closest_pairs": closest_pairs(points(records)),
        "locations": union_locations(records),
    }
