"""Read and write web archives as indexed, seekable Zstandard bundles of WARC records.

An archive is a folder containing `bundles/*.warc.zst` and the Parquet table `index`. Tasks access
the bundles through pyarrow, so the folder must be on a shared file system that pyarrow can reach.
Only bundles listed in the index belong to the archive, so files from failed attempts are never read.
"""

import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from wordfall.llm.seekable import SeekableReader, SeekableWriter
from wordfall.llm.selection import deduplicate_by_column
from wordfall.llm.warc_records import format_record, parse_records
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import lookup_join
from wordfall.sources.file_system import Folder
from wordfall.sources.schemas import to_struct_type

INDEX_SCHEMA = "record_id string, page_id bigint, bundle string, frame int, offset bigint, length bigint"
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, date string, "
    "refers_to string, payload_bytes bigint, payload_digest string, payload binary"
)

_FRAMES_PER_READ = 16
_CHUNK_ROWS = 256


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive `pages` (page_id, url, html) in a new `folder` and return the index (`INDEX_SCHEMA`).

    The payload is the UTF-8 encoded html. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id is written as a response and the others as revisits.
    A bundle is closed once its uncompressed size reaches `bundle_bytes`.

    Null html is treated as empty. Null ids sort lowest, and ties go to the greatest url. Among
    duplicate rows, one becomes the response. A null or empty url is read back as null, and control
    characters and spaces in a url are percent-encoded. Other columns are ignored, and an empty
    table produces an archive with no bundles.
    """
    bundles_uri = Folder(pages.sparkSession, f"{folder}/bundles").uri()
    schema = to_arrow_schema(to_struct_type(INDEX_SCHEMA))
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )

    def write_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(bundles_uri)
        page_iter = _iter_rows(batches)
        for first_page in page_iter:
            bundle_name = f"{uuid.uuid4().hex}.warc.zst"
            entries = []
            n_bytes = 0
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{bundle_name}", compression=None
            ) as sink:
                writer = SeekableWriter(sink, frame_bytes)
                for page in chain([first_page], page_iter):
                    record = format_record(page, date)
                    entry = (
                        page["record_id"],
                        page["page_id"],
                        bundle_name,
                        *writer.append(record),
                    )
                    entries.append((*entry, len(record)))
                    if (n_bytes := n_bytes + len(record)) >= bundle_bytes:
                        break
                writer.finish()
            yield pa.record_batch(list(zip(*entries, strict=True)), schema)

    records = _plan_records(pages, min_revisit_bytes, f"{bundles_uri} {date}")
    records.mapInArrow(write_bundles, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(pages.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index of each record's bundle, frame and byte range in the decompressed frame."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, record_ids: DataFrame | None = None
) -> DataFrame:
    """Read an archive as `RECORD_SCHEMA` rows, optionally filtered to the ids in `record_ids`.

    Only frames containing a requested `record_id` are read, once each. Payloads are verified against
    their digests. A revisit has no payload, and `refers_to` is the record id of its response.
    """
    bundles_uri = Folder(spark, f"{folder}/bundles").uri()
    schema = to_arrow_schema(to_struct_type(RECORD_SCHEMA))

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(bundles_uri)
        for bundle_name, bundle_entries in groupby(
            _iter_rows(batches), itemgetter("bundle")
        ):
            with fs.open_input_file(f"{path}/{bundle_name}") as source:
                reader = SeekableReader(source)
                for frame_index, frame_entries in groupby(
                    bundle_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    raw_records = b"".join(
                        frame[entry["offset"] : entry["offset"] + entry["length"]]
                        for entry in frame_entries
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(parse_records(raw_records)), schema
                    )

    index = read_index(spark, folder)
    if record_ids is not None:
        index = index.join(record_ids.select("record_id"), "record_id", "left_semi")
    # Set the partition count explicitly, or Spark would size tasks by the index, not the bundles.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    locations = index.select("bundle", "frame", "offset", "length")
    locations = locations.repartition(
        n_partitions, "bundle", F.floor(F.col("frame") / _FRAMES_PER_READ)
    )
    return locations.sortWithinPartitions("bundle", "frame", "offset").mapInArrow(
        read_records, RECORD_SCHEMA
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int, archive: str) -> DataFrame:
    """Build the `format_record` input for each page. Revisits are derived from metadata only."""
    make_record_id = partial(_record_id, archive)
    payload = F.nvl("html", F.lit("")).cast("binary").alias("payload")
    pages = pages.select(
        F.col("page_id").cast("bigint"), F.make_valid_utf8("url").alias("url"), payload
    )
    metadata_cols = {
        "content": F.sha2("payload", 256),
        "sha1": F.unhex(F.sha1("payload")),
        "payload_bytes": F.length("payload"),
    }
    dedup_candidates = pages.where(F.length("payload") >= min_revisit_bytes)
    metadata = dedup_candidates.withColumns(
        {**metadata_cols, "value_hash": F.xxhash64("payload")}
    )
    metadata = materialize(
        metadata.drop("payload").withColumn("row", F.monotonically_increasing_id())
    )

    canonical_pages = metadata.groupBy("content").agg(
        F.max(F.struct("page_id", "url", "row")).alias("best")
    )
    revisits = lookup_join(metadata, canonical_pages, ["content"]).where(
        "row != best.row"
    )
    revisits = revisits.withColumns(
        {
            "record_id": make_record_id("content", "row"),
            "refers_to": make_record_id("content"),
        }
    )
    responses = deduplicate_by_column(
        dedup_candidates, "payload", metadata
    ).withColumns(metadata_cols)
    responses = responses.withColumn("record_id", make_record_id("content"))
    if min_revisit_bytes > 0:
        small_pages = pages.where(F.length("payload") < min_revisit_bytes).withColumns(
            metadata_cols
        )
        small_pages = small_pages.withColumn("row", F.monotonically_increasing_id())
        responses = responses.unionByName(
            small_pages.withColumn("record_id", make_record_id("content", "row")).drop(
                "row"
            )
        )
    records = responses.unionByName(revisits, allowMissingColumns=True)
    return records.select(
        "record_id", "refers_to", "page_id", "url", "payload_bytes", "sha1", "payload"
    )


def _record_id(archive: str, *parts: str) -> Column:
    """Build a WARC record id as a name-based UUID of the archive name and the `parts` columns."""
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(
        F.md5(F.concat_ws(" ", F.lit(archive), *parts)),
        uuid_pattern,
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _CHUNK_ROWS):
            yield from batch.slice(start, _CHUNK_ROWS).to_pylist()
