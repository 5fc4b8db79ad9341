"""JSON parsing tests. The inputs are synthetic, and many are intentionally malformed."""

from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.tables import table
from wordfall.functions.json_text import is_record_array, parse_records

VALID_JSON_ARRAYS = [
    "[]",
    ' \r\n[ {} ,\t{"a": [1, {"b": null}]} ]\n',
    '[{"id": 1, "id": 2}]',
    '[{"name": "]\\"\\u00e9", "geolocation": 5}]',
]
INVALID_JSON_ARRAYS = [
    None,
    "",
    " ",
    "null",
    "<html></html>",
    '{"id": "1"}',
    '[{"id": "1"}, {"id": "2',
    '[{"id": "1"}',
    '[{"id": "1"}] trailing',
    '[{"id": "1"}]]',
    '[{"id": "1"}][{"id": "2"}]',
    '[{"id": "1"}],[{"id": "2"}]',
    '[{"id": "1"},]',
    '[{"id": "1"}, null]',
    '[{"id": "1"}, 2]',
    '[""]',
    '[[{"id": "1"}]]',
    "[{'id': '1'}]",
    '[{"mass": NaN}]',
    '[{"mass": 01}]',
    '[{"a": {"b": [1 2]}}]',
    '[{"name": "line\nbreak"}]',
    '[{"name": "\\x"}]',
]


def parse(spark, content):
    return table(spark, [(content,)], "content string").select(
        F.inline(parse_records("content"))
    )


def test_accepts_only_single_well_formed_array_of_objects(spark):
    df = table(
        spark,
        [(content,) for content in VALID_JSON_ARRAYS + INVALID_JSON_ARRAYS],
        "content string",
    )
    assert_rows_equal(
        df.select("content", is_record_array("content")),
        [
            (content, content in VALID_JSON_ARRAYS)
            for content in VALID_JSON_ARRAYS + INVALID_JSON_ARRAYS
        ],
    )


def test_preserves_numeric_literals_in_string_fields(spark):
    content = '[{"id": 1e3, "reclat" : -0, "reclong":\n1.50, "name": "\\"id\\": 1.50"}]'
    parsed_df = parse(spark, content).select("id", "reclat", "reclong", "name")
    assert_rows_equal(parsed_df, [("1e3", "-0", "1.50", '"id": 1.50')])


def test_malformed_geolocation_does_not_affect_other_fields(spark):
    content = """[
        {"geolocation": 5, "id": "a"},
        {"geolocation": [1, {"type": "x"}], "id": "b"},
        {"geolocation": {"coordinates": {"x": [1]}, "type": "Point"}, "id": "c"},
        {"geolocation": {"coordinates": [1, " 2.5", null, "x", 1e999, [3]]}, "id": "d"}
    ]"""
    assert_rows_equal(
        parse(spark, content).select("id", "geolocation"),
        [
            ("a", None),
            ("b", None),
            ("c", (None, "Point")),
            ("d", ([1.0, 2.5, None, None, None, None], None)),
        ],
    )
