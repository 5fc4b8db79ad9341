"""Test queries on a small synthetic dataset against manually computed results."""

from math import log, log2

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import make_timestamp, make_point, make_record, write_tables
from wordfall.plans.registry import QUERIES

# Word counts: a 12, bb 12, ccc 2, é 1. Bigram counts: "a bb" 11, "bb a" 10, "a ccc" 1, "ccc bb" 1.
LINES = [
    (10, 1, 1, "news", None, "A bb. " * 11),
    (11, 2, 7, None, None, "a c,cc BB"),
    (12, 2, 3, None, None, "ccc\nÉ!"),
    (13, 3, 1, "empty", None, None),
]

RECORDS = [
    make_record(
        "1",
        "50.5",
        "8.5",
        make_point(8.5, 50.5),
        mass="10",
        fall="Fell",
        year="1987-01-01",
    ),
    make_record("1", "50.50", "8.5", make_point(9.5, 50.5), mass="3e1", year="1980"),
    make_record(
        "2", "-0.5", "180", make_point(1), mass="7 g", fall="fell", year="ca. 1987"
    ),
    make_record(None, "91", "0", make_point(3, 4), mass="-1", year=""),
    *[make_record("3", "0", "0", make_point(0, 0), mass=None, year="1990")] * 2,
]

EXPECTED = {
    "tokens": [(10, pos, "a" if pos % 2 else "bb") for pos in range(1, 23)]
    + [(11, 1, "a"), (11, 2, "ccc"), (11, 3, "bb"), (12, 1, "ccc"), (12, 2, "é")],
    "vocabulary": [
        ("a", 12, 1, "a"),
        ("bb", 12, 2, "bb"),
        ("ccc", 2, 3, "ccc"),
        ("é", 1, 1, "é"),
    ],
    "top_words_by_genre": [
        ("news", 1, "a", 11, 0.5),
        ("news", 2, "bb", 11, 0.5),
        (None, 1, "ccc", 2, 0.4),
        (None, 2, "a", 1, 0.2),
        (None, 3, "bb", 1, 0.2),
        (None, 4, "é", 1, 0.2),
    ],
    "word_rank_coverage": [
        ("a", 12, 1, 12 / 27),
        ("bb", 12, 2, 24 / 27),
        ("ccc", 2, 3, 26 / 27),
        ("é", 1, 4, 1.0),
    ],
    "word_length_histogram": [
        (1, 13, 2, "a", 13 / 27),
        (2, 12, 1, "bb", 25 / 27),
        (3, 2, 1, "ccc", 1.0),
    ],
    "bigram_collocations": [("a", "bb", 11, log2(11 * 23 / (12 * 12)))],
    "word_successors": [
        ("a", 1, "bb", 11, 11 / 12),
        ("a", 2, "ccc", 1, 1 / 12),
        ("bb", 1, "a", 10, 1.0),
        ("ccc", 1, "bb", 1, 1.0),
    ],
    "file_profiles": [
        (1, 1, 22, 2, 1.5, "bb", "a"),
        (2, 2, 5, 4, 2.0, "ccc", "ccc"),
        (3, 1, 0, 0, None, None, None),
    ],
    "file_keywords": [
        (1, 1, "a", 11, 2, 0.0),
        (1, 2, "bb", 11, 2, 0.0),
        (2, 1, "ccc", 2, 1, 2 * log(2)),
        (2, 2, "é", 1, 1, log(2)),
        (2, 3, "a", 1, 2, 0.0),
        (2, 4, "bb", 1, 2, 0.0),
    ],
    "inverted_index": [
        ("a", 1, 11, 1, 1),
        ("bb", 1, 11, 1, 1),
        ("a", 2, 1, 1, 7),
        ("bb", 2, 1, 1, 7),
        ("ccc", 2, 2, 2, 3),
        ("é", 2, 1, 1, 3),
    ],
    "next_word_model": [
        ("a", True, "bb", 2, 1),
        ("bb", True, "a", 1, 1),
        ("é", False, "bb", 1, 0),
    ],
    "spelling_suggestions": [
        ("b", 1, 3, "a", 1, 12),
        ("unheard", 1, 0, None, None, None),
    ],
    "grid_density": [(50, 8, 2, 1, 1, 20.0), (-1, -180, 1, 1, 0, None)],
    "station_catchments": [
        (1, 2, 1, 20.0),
        (2, 0, 0, None),
        (3, 1, 0, None),
        (4, 0, 0, None),
    ],
    "decade_summary": [
        ("decade_fall", 1980, "Fell", 1, 10.0, 0),
        ("decade_fall", 1980, "Found", 1, 30.0, 0),
        ("decade_fall", 1990, "Found", 2, None, 0),
        ("decade_fall", None, "fell", 1, None, 1),
        ("decade_fall", None, "Found", 1, -1.0, 0),
        ("decade", 1980, None, 2, 20.0, 0),
        ("decade", 1990, None, 2, None, 0),
        ("decade", None, None, 2, -1.0, 1),
        ("total", None, None, 6, 13.0, 1),
    ],
    "duplicate_ids": [
        ("1", 2, 2, "mass,fall,year,reclat,geolocation"),
        ("3", 2, 1, ""),
    ],
    "coordinate_repair": [
        ("1", "n", 50.5, 8.5, "agree"),
        ("1", "n", 50.5, 8.5, "conflict"),
        ("2", "n", -0.5, 180.0, "flat_only"),
        (None, "n", 4.0, 3.0, "nested_only"),
        *[("3", "n", None, None, "none")] * 2,
    ],
    "field_profile": [
        ("id", 1, 0, 3, 5, 1, "1", 2),
        ("name", 0, 0, 1, 0, 1, "n", 6),
        ("recclass", 0, 0, 1, 0, 2, "L5", 6),
        ("mass", 2, 0, 4, 3, 3, "-1", 1),
        ("fall", 0, 0, 3, 0, 5, "Found", 4),
        ("year", 0, 1, 5, 3, 10, "1990", 2),
        ("reclat", 0, 0, 5, 6, 5, "0", 2),
        ("reclong", 0, 0, 3, 6, 3, "0", 3),
    ],
    "record_validation": [
        ("1", "n", "mismatch"),
        ("2", "n", "bad_mass,bad_fall,no_coordinates"),
        (None, "n", "no_id,bad_mass,bad_position,mismatch"),
    ],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    # The first two stations are 245 km and 256 km north of the first site.
    positions = [(8.5, 52.7), (8.5, 52.8), (-179.0, 0.0), (0.0, 0.0)]
    tables = {
        "corpus_lines": LINES,
        "text_uploads": [(1, "f", make_timestamp(1), "a bb a é b\nunheard")] * 2,
        "meteorites": RECORDS,
        "stations": [
            (station_id, "s", *position)
            for station_id, position in enumerate(positions, 1)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("hand-worked"), tables)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_manually_computed_result(spark, folder, name):
    assert_rows_equal(QUERIES[name](spark, folder), EXPECTED[name])
