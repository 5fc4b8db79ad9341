"""Parallel reader that splits trusted JSON array files of any size into one line per record.

Spark reads such a file in a single task and holds all of it in memory. This module splits it into
byte-range chunks instead. The first pass computes each chunk's quote count and net change in
nesting depth. Their running sums give each chunk's starting depth and whether it starts inside a
string. The second pass uses that parser state to extract the records that start in each chunk.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordfall.operators.common.lineage import materialize
from wordfall.sources.files import list_files

CHUNK_BYTES = 16 << 20
CHUNKS_PER_TASK = 8

_QUOTE, _BACKSLASH = b'"\\'
_SUMMARY = "path string, start bigint, quotes bigint, nesting array<bigint>"


def read_json_array_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw text of each object in a JSON array file, or in a folder of such files.

    Line breaks are replaced with spaces in the output column `line`. A file with unbalanced
    brackets or quotes fails the job.
    """
    chunk_bytes = CHUNK_BYTES
    starts = F.explode(
        F.sequence(F.lit(0), F.col("size") - 1, F.lit(chunk_bytes))
    ).alias("start")
    chunks = materialize(
        list_files(spark, path).filter("size > 0").select("path", starts)
    )
    n_tasks = max(
        spark.sparkContext.defaultParallelism, chunks.count() // CHUNKS_PER_TASK
    )

    def summarize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, source in _open_chunk_files(batches):
            _, quote_counts, deltas = _scan_structural_chars(
                source, chunk["start"], chunk_bytes
            )
            nesting = [
                int(deltas[quote_counts % 2 == parity].sum()) for parity in (0, 1)
            ]
            yield pa.RecordBatch.from_pylist(
                [{**chunk, "quotes": quote_counts.max(initial=0), "nesting": nesting}]
            )

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, source in _open_chunk_files(batches):
            lines = _read_chunk_records(
                source, chunk["start"], chunk_bytes, chunk["in_string"], chunk["depth"]
            )
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    preceding = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_states = (
        chunks.repartition(n_tasks)
        .mapInArrow(summarize_chunks, _SUMMARY)
        .withColumn(
            "in_string",
            (F.nvl(F.sum("quotes").over(preceding), F.lit(0)) % 2).cast("int"),
        )
        .withColumn(
            "depth",
            F.nvl(
                F.sum(F.col("nesting")[F.col("in_string")]).over(preceding), F.lit(0)
            ),
        )
    )
    lines = chunk_states.repartition(n_tasks).mapInArrow(extract_records, "line binary")
    return lines.select(F.col("line").cast("string"))


def _open_chunk_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    for batch in batches:
        for chunk in batch.to_pylist():
            fs, path = FileSystem.from_uri(chunk["path"])
            with fs.open_input_file(path) as source:
                yield chunk, source


def _scan_structural_chars(
    source: pa.NativeFile, start: int, n_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the offset, running quote count and depth delta (1 opening, -1 closing, else 0) of
    each bracket and unescaped quote in a byte range."""
    lookback = 0
    while lookback < start and source.read_at(1, start - lookback - 1)[0] == _BACKSLASH:
        lookback += 1
    raw = source.read_at(
        min(n_bytes, source.size() - start) + lookback, start - lookback
    )
    data = np.frombuffer(raw.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8)[
        lookback:
    ]
    # Setting bit 0x20 maps square brackets to curly braces, so one comparison matches both.
    opens = data | 0x20 == ord("{")
    closes = data | 0x20 == ord("}")
    indices = np.flatnonzero(opens | closes | (data == _QUOTE))
    return (
        start + indices,
        np.cumsum(data[indices] == _QUOTE),
        opens[indices].astype(int) - closes[indices],
    )


def _read_chunk_records(
    source: pa.NativeFile, start: int, n_bytes: int, in_string: int, depth: int
) -> list[bytes]:
    """Return the records that start in a chunk, reading past its end to complete the last one."""
    scan_bytes = n_bytes + n_bytes // 100
    while True:
        offsets, quote_counts, deltas = _scan_structural_chars(
            source, start, scan_bytes
        )
        deltas = deltas * (quote_counts % 2 == in_string)
        depths = depth + np.cumsum(deltas)
        record_starts = offsets[
            (deltas == 1) & (depths == 2) & (offsets < start + n_bytes)
        ]
        record_ends = offsets[(deltas == -1) & (depths == 1)][int(depth > 1) :]
        if start + scan_bytes >= source.size() and (
            depth + deltas.sum() or quote_counts.max(initial=0) % 2 != in_string
        ):
            raise ValueError("A JSON array is cut off or malformed")
        if len(record_ends) >= len(record_starts):
            break
        scan_bytes *= 2
    text = source.read_at(min(scan_bytes, source.size() - start), start).translate(
        bytes.maketrans(b"\r\n", b"  ")
    )
    return [
        text[first : last + 1]
        for first, last in zip(
            (record_starts - start).tolist(), (record_ends - start).tolist()
        )
    ]
