"""Readers for folders of plain text and JSON files.

Whole-file reads list and open files on the executors through pyarrow. This keeps file names out of
the driver's query plan, includes empty files, and allows filtering files before they are read.
"""

from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordfall.functions.aggregates import total
from wordfall.operators.common.lineage import materialize
from wordfall.sources.file_system import Folder
from wordfall.sources.tables import (
    FILES_PER_BATCH,
    create_file_stream_reader,
    create_literal_df,
)

# Target bytes per task for whole-file reads, and the estimated cost in bytes of opening a file.
BYTES_PER_TASK = 64 << 20
_BYTES_TO_OPEN = 16 << 10

# Matches the trailing number of a file name, as in "finds-2024-02-21-440.json" or "440.json".
_DELIVERY_ID_PATTERN = r"((?:(?<=/)-)?\d+)\.[^/\d]*$"

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_PATH_EXPR = "_metadata.file_path AS path"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the UTF-8 files in a folder as one (path, line) row per line.

    Lines end at CRLF, CR or LF, and a byte-order mark at the start of a file is dropped.
    """
    return spark.read.text(folder).selectExpr(_PATH_EXPR, "value AS line")


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the text files arriving in a folder as one row per line, in the column `line`."""
    return create_file_stream_reader(spark, files_per_batch).text(folder).toDF("line")


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a (path, size) row for a single file, or for each file under a folder, recursively.

    Names starting with "_" or "." are skipped, matching Spark's readers.
    """
    entries = _list_entries(
        create_literal_df(spark, [[Folder(spark, path).uri()]], "path string")
    )
    subfolders = entries.filter("size IS NULL")
    while not subfolders.isEmpty():
        children = _list_entries(
            subfolders.select("path").repartition(spark.sparkContext.defaultParallelism)
        )
        entries = entries.union(children)
        subfolders = children.filter("size IS NULL")
    return entries.filter("size IS NOT NULL")


def with_contents(files: DataFrame) -> DataFrame:
    """Replace each listed file's `size` with its `content`, decompressing it if needed."""
    files = materialize(files)
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    n_tasks = (
        files.agg(total(F.col("size") + _BYTES_TO_OPEN)).first()[0] // BYTES_PER_TASK
    )
    # Mark the UDF nondeterministic so Spark does not reread a file for each use of its content.
    content = (
        F.arrow_udf(_read_files, "binary").asNondeterministic()("path").cast("string")
    )
    repartitioned = files.repartition(max(parallelism, n_tasks), "path")
    return repartitioned.drop("size").withColumn("content", content)


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as one (path, content) row per file."""
    return with_contents(list_files(spark, folder))


def list_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """List files as (delivery_id, path, size) rows. The id is the file name's trailing number."""
    return list_files(spark, folder).select(_extract_delivery_id(), "path", "size")


def stream_deliveries(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the non-empty files arriving in a folder as (delivery_id, content) rows.

    By default Spark launches one task per file in a batch just to look up its size. Unless the
    session already sets the listing parallelism, this caps it at one task per core.
    """
    if spark.conf.get(LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    files = create_file_stream_reader(spark, files_per_batch).text(
        folder, wholetext=True, recursiveFileLookup=True
    )
    return files.selectExpr(_PATH_EXPR, "value AS content").select(
        _extract_delivery_id(), "content"
    )


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = True,
    mode: str = "FAILFAST",
) -> DataFrame:
    """Read trusted JSON files as one row per record. By default a malformed file fails the job.

    Each file holds one array, or one record per line if `multiline` is false. Without a `schema`,
    Spark infers one in an extra pass over the files.
    """
    return spark.read.json(path, schema, multiLine=multiline, mode=mode)


def _extract_delivery_id() -> Column:
    return F.coalesce(
        F.regexp_extract(F.url_decode("path"), _DELIVERY_ID_PATTERN, 1).try_cast(
            "bigint"
        ),
        F.raise_error(F.format_string("No delivery id in the file name: %s", "path")),
    ).alias("delivery_id")


def _list_entries(folders: DataFrame) -> DataFrame:
    """List the folders' direct children as materialized (path, size). Subfolders have null size."""

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            fs, path = FileSystem.from_uri(uri)
            if (file_info := fs.get_file_info(path)).is_file:
                sizes = {uri: file_info.size}
            else:
                entries = fs.get_file_info(FileSelector(path))
                visible = (
                    entry
                    for entry in entries
                    if not entry.base_name.startswith(("_", "."))
                )
                sizes = {
                    f"{uri}/{quote(entry.base_name)}": entry.size for entry in visible
                }
            columns = pa.array([*sizes], pa.string()), pa.array(
                [*sizes.values()], pa.int64()
            )
            yield pa.record_batch(list(columns), ["path", "size"])

    return materialize(folders.mapInArrow(list_partition, "path string, size bigint"))


def _read_files(uris: pa.Array) -> pa.Array:
    contents, fs_cache = [], {}
    for uri in uris.to_pylist():
        folder, _, name = uri.rpartition("/")
        if folder not in fs_cache:
            fs_cache[folder] = FileSystem.from_uri(folder)
        fs, path = fs_cache[folder]
        with fs.open_input_stream(f"{path}/{unquote(name)}") as stream:
            contents.append(stream.read())
    return pa.array(contents, pa.binary())
