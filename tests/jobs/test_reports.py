"""Report and ingestion tests. The input files are synthetic, and some are intentionally corrupt."""

import gzip
import json

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.failures import fail_at_commit, fail_at_rename
from wordfall.jobs.folders import count_lines, infer_folder_schema
from wordfall.jobs.ingest import load_json_folder
from wordfall.jobs.record_report import run_bulk_report, run_record_report
from wordfall.jobs.text_report import run_text_report
from wordfall.sources.store import TableStore

RECORDS = [
    {
        "id": "1",
        "mass": "10",
        "fall": "Fell",
        "year": "1990",
        "reclat": "0",
        "reclong": "0",
    },
    {
        "id": 10,
        "mass": 30,
        "fall": "Found",
        "year": "1950",
        "reclat": "0",
        "reclong": "3",
    },
    {
        "id": "9",
        "fall": "Found",
        "reclat": "0",
        "reclong": "1",
        "geolocation": {"type": "Point", "coordinates": [1, 5.164]},
    },
]


@pytest.fixture
def text_folder(tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "a.txt").write_bytes(b"On, no!\r\n" * 6)
    (folder / "b.txt").write_bytes(b"On, no!\r" * 5 + b"\rMeteor")
    return folder


@pytest.fixture
def json_folder(tmp_path):
    folder = tmp_path / "json"
    folder.mkdir()
    (folder / "finds-1.json").write_text(json.dumps(RECORDS[:2], indent=2))
    (folder / "finds-2.json").write_text(json.dumps(RECORDS[2:]))
    (folder / "finds-3.json").write_text('[{"id": "3", "only_here": 1}, {"id')
    (folder / "finds-4.json").write_text("")
    return folder


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_text_report_recovers_from_failure_and_is_idempotent(
    spark, text_folder, output
):
    expected = [
        *(
            ("top_words", w, n, None, None)
            for w, n in [("no", 11), ("on", 11), ("meteor", 1)]
        ),
        *(("longest_words", w, len(w), None, None) for w in ["meteor", "no", "on"]),
        ("average_word_length", "all", 23, 50 / 23, None),
        ("anagram_groups", "no", 22, None, "no, on"),
        ("frequent_bigrams", "on no", 11, None, None),
    ]
    with fail_at_rename(3):
        run_text_report(spark, str(text_folder), output)
    for _ in range(2):
        assert_rows_equal(run_text_report(spark, str(text_folder), output), expected)
        published = spark.read.parquet(f"{output}/top_words", recursiveFileLookup=True)
        assert_rows_equal(published, [("no", 11), ("on", 11), ("meteor", 1)])


def test_record_report_publishes_ordered_results_and_skipped_files(
    spark, json_folder, output
):
    with fail_at_rename(3):
        run_record_report(spark, str(json_folder), output)
    assert_rows_equal(
        run_record_report(spark, str(json_folder), output),
        [
            ("schema", 8, None),
            ("average_mass", 1, 20.0),
            ("fall_counts", 2, 2.0),
            ("missing_coordinates", 2, None),
            ("coordinate_mismatches", 1, None),
            ("closest_pairs", 3, brute_force.haversine_distance((0, 0), (0, 3))),
            ("locations", 4, 40.0),
        ],
    )

    def read_output(table_name):
        return spark.read.parquet(f"{output}/{table_name}")

    skipped_files = [
        path.rpartition("/")[2] for (path,) in read_output("skipped_files").collect()
    ]
    assert sorted(skipped_files) == ["finds-3.json", "finds-4.json"]
    assert_rows_equal(
        read_output("fall_counts"), [("Found", 2), ("Fell", 1)], ordered=True
    )
    assert_rows_equal(
        read_output("missing_coordinates").select("id"), [("10",), ("1",)], ordered=True
    )
    pairs = read_output("closest_pairs").select("id1", "id2")
    assert_rows_equal(pairs, [("1", "9"), ("10", "9"), ("1", "10")], ordered=True)


@pytest.mark.parametrize("layout", ["array", "lines"])
def test_bulk_report_metrics_match_across_json_layouts(spark, tmp_path, output, layout):
    records = [
        *RECORDS,
        {"id": "7", "ID": None, "geolocation": "unknown", "at": {"x": "]}"}},
    ]
    content_by_layout = {
        "array": json.dumps(records, indent=1),
        "lines": "\n".join(map(json.dumps, records)),
    }
    (tmp_path / "export.json").write_text(content_by_layout[layout])
    metrics = run_bulk_report(spark, str(tmp_path / "export.json"), layout, output)
    assert_rows_equal(
        metrics,
        [
            (
                layout,
                4,
                9,
                3,
                3,
                1,
                4,
                20.0,
                brute_force.haversine_distance((0, 0), (0, 3)),
            )
        ],
    )
    missing_coordinates = spark.read.parquet(f"{output}/missing_coordinates").select(
        "id"
    )
    assert_rows_equal(missing_coordinates, [("7",), ("10",), ("1",)], ordered=True)


def test_schema_inference_rejects_spoofed_eof_markers(spark, json_folder):
    for file_number, marker_value in [(5, "true"), (6, '""')]:
        spoofed_content = (
            f'[{{"forged":1}}],[{{"__end_of_file__":{marker_value}}}]] <html>'
        )
        (json_folder / f"finds-{file_number}.json").write_text(spoofed_content)
    (json_folder / "finds-7.json").write_bytes(b'[{"forged": "\xff"}]')
    assert (
        infer_folder_schema(spark, str(json_folder)).filter("path = 'forged'").count()
        == 0
    )


def test_load_skips_already_ingested_files(spark, tmp_path, output):
    (tmp_path / "in").mkdir()
    for content in [gzip.compress(b'[{"id": "a"}]'), b"not gzip any more"]:
        (tmp_path / "in" / "1.json.gz").write_bytes(content)
        assert_rows_equal(
            load_json_folder(spark, str(tmp_path / "in"), output).select("id"), [("a",)]
        )


def test_incremental_load_ingests_only_new_files(spark, json_folder, output):
    def load():
        return load_json_folder(spark, str(json_folder), output).select(
            "delivery_id", "id", "mass"
        )

    expected = [(1, "1", 10.0), (1, "10", 30.0), (2, "9", None)]
    with fail_at_commit(1):
        load()
    assert_rows_equal(load(), expected)
    assert_rows_equal(load(), expected)
    (json_folder / "finds-5.json").write_text(json.dumps(RECORDS[2:]))
    assert_rows_equal(load(), [*expected, (5, "9", None)])
    assert_rows_equal(
        TableStore(spark, output).read("quarantine"),
        [(3, (json_folder / "finds-3.json").read_text()), (4, "")],
    )


def test_count_lines_returns_occurrence_and_file_counts(spark, text_folder):
    expected = [("On, no!", 11, 2), ("", 1, 1), ("Meteor", 1, 1)]
    assert_rows_equal(count_lines(spark, str(text_folder)), expected)


def test_schema_inference_ignores_malformed_files(spark, json_folder):
    string_fields = [
        "id",
        "mass",
        "fall",
        "year",
        "reclat",
        "reclong",
        "geolocation.type",
    ]
    expected = [
        *((path, "string") for path in string_fields),
        ("geolocation.coordinates", "array<double>"),
    ]
    assert_rows_equal(infer_folder_schema(spark, str(json_folder)), expected)
