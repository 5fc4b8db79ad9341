"""Exploratory profiling of a folder of input files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordfall.operators.records.deliveries import filter_valid_files
from wordfall.operators.records.json_fields import infer_schema
from wordfall.sources.files import read_lines, read_whole_files


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences (`n`) and source files (`n_files`) of each distinct `line`."""
    grouped_lines = read_lines(spark, folder).groupBy("line")
    return grouped_lines.agg(
        F.count("*").alias("n"), F.count_distinct("path").alias("n_files")
    )


def infer_folder_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the merged schema of the valid JSON array files as leaf fields (path, data_type)."""
    return infer_schema(filter_valid_files(read_whole_files(spark, folder)))
