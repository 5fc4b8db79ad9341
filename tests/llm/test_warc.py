import base64
import hashlib
import io
from datetime import datetime, timezone

import pyarrow as pa
import pytest
import zstandard

from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, table
from tests.support.compare import assert_rows_equal
from wordfall.llm.queries import archived_pages
from wordfall.llm.seekable import SeekableReader, SeekableWriter
from wordfall.llm.warc import read_archive, write_archive
from wordfall.llm.warc_records import parse_records

# Synthetic pages, including a payload that mimics a WARC record and a URL that attempts header injection.
PAGES = [
    (i, f"https://example.org/{i}", f"<p>{generate_text(i % 40, 30)}</p>")
    for i in range(100)
]
PAGES += [(page_id, None, html) for page_id, html in EDGE_CASE_TEXTS]
PAGES += [
    (
        200,
        "https://example.org/é b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5",
    )
]


def read_decompressed(path):
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(path.read_bytes()), read_across_frames=True
    )
    return reader.read()


@pytest.mark.usefixtures("any_limits")
def test_duplicate_payloads_use_max_page_id_as_response_record(spark, tmp_path):
    table(spark, "pages", PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    expected, responses = [], {}
    for page_id, _, html in sorted(
        PAGES, key=lambda p: (p[0] is not None, p[0]), reverse=True
    ):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if payload in responses else "response"
        expected.append(
            (page_id, len(payload), digest, record_type, responses.get(payload))
        )
        responses.setdefault(payload, page_id)
    assert_rows_equal(archived_pages(spark, str(tmp_path)), expected)


def test_archive_round_trips_pages_and_supports_random_access(spark, tmp_path):
    archive_dir = tmp_path / "an archive"
    timestamp = datetime(2024, 5, 6, 12, tzinfo=timezone.utc)
    index = write_archive(
        table(spark, "pages", PAGES), str(archive_dir), 3, 2000, 9000, timestamp
    ).collect()
    records = {
        row.record_id: row for row in read_archive(spark, str(archive_dir)).collect()
    }
    restored = [
        (r.page_id, records[r.refers_to or r.record_id].payload.decode())
        for r in records.values()
    ]
    assert_rows_equal(restored, [(page_id, html or "") for page_id, _, html in PAGES])
    assert {r.record_type for r in records.values() if r.payload_bytes < 3} == {
        "response"
    }
    assert {r.date for r in records.values()} == {"2024-05-06T12:00:00Z"}
    urls = {r.page_id: r.url for r in records.values()}
    assert (urls[200], urls[9001]) == (
        "https://example.org/é%20b%0D%0AWARC-Type:%20x",
        None,
    )

    bundles = list((archive_dir / "bundles").iterdir())
    streamed_records = [
        record for path in bundles for record in parse_records(read_decompressed(path))
    ]
    assert len(bundles) > 6 and sorted(
        r["record_id"] for r in streamed_records
    ) == sorted(records)

    # A record in a later frame is still readable when the first frame of every bundle is corrupt.
    for path in bundles:
        path.write_bytes(b"broken" + path.read_bytes()[6:])
    target_id = next(row.record_id for row in index if row.frame and row.offset)
    fetched_df = read_archive(
        spark,
        str(archive_dir),
        spark.createDataFrame([[target_id]], "record_id string"),
    )
    assert fetched_df.collect() == [records[target_id]]


def test_seek_table_has_standard_layout():
    sink = pa.BufferOutputStream()
    writer = SeekableWriter(sink, frame_bytes=4)
    assert [writer.append(record) for record in (b"ab", b"cde", b"f")] == [
        (0, 0),
        (0, 2),
        (1, 0),
    ]
    writer.finish()
    content = sink.getvalue().to_pybytes()
    assert content[-33:-25].hex() == "5e2a4d1819000000"
    assert content[-9:].hex() == "0200000000b1ea928f"
    reader = SeekableReader(pa.BufferReader(content))
    assert [reader.frame(frame_index) for frame_index in range(len(reader))] == [
        b"abcde",
        b"f",
    ]
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(content[:-1]))


def test_rejects_corrupt_records(spark, tmp_path):
    write_archive(
        table(spark, "pages", [(1, "https://example.org", "<p>hello</p>")]),
        str(tmp_path),
    )
    [content] = map(read_decompressed, (tmp_path / "bundles").iterdir())
    for corrupt_content, error_pattern in [
        (content.replace(b"hello", b"jello"), "digest"),
        (content[:-6], "cut"),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            list(parse_records(corrupt_content))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(table(spark, "pages", []), str(tmp_path)).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0
