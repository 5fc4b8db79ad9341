"""Publish reports as plain Parquet folders, one per result, that any tool can read."""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wordfall.sources.file_system import Folder

PENDING, EARLIER = "_pending", "_earlier"


def publish_results(
    spark: SparkSession, folder: str, results: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Replace `folder/<name>` with each result and return DataFrames over the written files.

    All results are staged under `_pending` and then renamed into place, so an interrupted run never
    leaves partial or duplicate data in a result's folder. Results of previous runs are archived
    under `_earlier` rather than deleted.
    """
    output_dir = Folder(spark, folder)
    run_id = uuid.uuid4().hex[:12]
    for name, df in results.items():
        df.write.parquet(f"{folder}/{PENDING}/{name}-{run_id}")
    for name in results:
        if name in output_dir:
            output_dir.rename(name, f"{EARLIER}/{name}-{run_id}")
        output_dir.rename(f"{PENDING}/{name}-{run_id}", name)
    return {
        name: spark.read.schema(df.schema).parquet(f"{folder}/{name}")
        for name, df in results.items()
    }
