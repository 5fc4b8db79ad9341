import json
import tracemalloc
from datetime import date

import pyarrow as pa
import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import make_timestamp, table
from wordfall.operators.records.json_fields import (
    _count_fields_per_file,
    infer_schema,
    schema_drift,
)

# Field name -> (JSON value in the first file, JSON value in the second, expected leaf types by path).
FIELDS = {
    "whole": ("1", "123456789012345678901234567890", {"whole": "bigint"}),
    "fraction": ("1", "1.0", {"fraction": "double"}),
    "exponent": ("1e3", "null", {"exponent": "double"}),
    "flag": ("true", "null", {"flag": "boolean"}),
    "Flag": ("true", "1", {"Flag": "string"}),
    "blank": ('""', "1", {"blank": "string"}),
    "date": ('"2024-01-01"', '"2024-01-02"', {"date": "string"}),
    "nothing": ("null", "null", {"nothing": "string"}),
    "numbers": ("[1, null]", "[2.5]", {"numbers": "array<double>"}),
    "no_items": ("[]", "null", {"no_items": "array<string>"}),
    "matrix": ("[[1], []]", "[null]", {"matrix": "array<array<bigint>>"}),
    "ragged": ("[[1]]", "[1]", {"ragged": "array<string>"}),
    "objects": ('[{"a": 1}]', "[]", {"objects": "array<string>"}),
    "array_or_not": ("[1]", "1", {"array_or_not": "string"}),
    "object_or_not": ('{"a": {"b": 1}}', '"x"', {"object_or_not": "string"}),
    "deep": (
        '{"a": {"b": 1}, "c": null}',
        "null",
        {"deep.a.b": "bigint", "deep.c": "string"},
    ),
    "half\\ud800": ("1", "2", {"half?": "bigint"}),
    "hollow": ("{}", "null", {}),
}


@pytest.mark.usefixtures("any_limits")
def test_infer_schema_merges_types_across_files(spark):
    contents = [
        (
            "[{"
            + ", ".join(f'"{name}": {values[i]}' for name, values in FIELDS.items())
            + "}]",
        )
        for i in (0, 1)
    ]
    schema_df = infer_schema(
        table(spark, [*contents, ("[]",), ("[{}]",)], "content string")
    )
    assert_rows_equal(
        schema_df,
        [leaf for _, _, leaf_types in FIELDS.values() for leaf in leaf_types.items()],
    )


def test_schema_drift_counts_records_and_files_per_type_and_month(spark):
    files = [
        (
            1,
            "f",
            make_timestamp(1, 31, 23),
            '[{"a": 1, "b": {"c": [1]}}, {"a": 2.5, "b": null}, {"b": {}}]',
        ),
        (2, "f", make_timestamp(1), '[{"a": 3}]'),
        (3, "f", make_timestamp(2), '[{"a": "3"}]'),
    ]
    january = date(2024, 1, 1)
    february = date(2024, 2, 1)
    assert_rows_equal(
        schema_drift(table(spark, files, "meteorite_files")),
        [
            (january, "a", "number", 3, 2),
            (january, "b.c", "array", 1, 1),
            (january, "b", "null", 1, 1),
            (february, "a", "string", 1, 1),
        ],
    )


def test_colliding_field_paths_are_merged_and_counted_once_per_record(spark):
    content = '[{"a.b": 1, "a": {"b": 2.5}, "c": 1, "c.d": true}, {"a.b": 3}]'
    files_df = table(spark, [(1, "f", make_timestamp(1), content)], "meteorite_files")
    assert_rows_equal(
        infer_schema(files_df), [("a.b", "double"), ("c", "bigint"), ("c.d", "boolean")]
    )
    assert_rows_equal(
        schema_drift(files_df).filter("path = 'a.b'"),
        [(date(2024, 1, 1), "a.b", "number", 2, 1)],
    )


def test_file_batch_is_not_materialized_as_python_objects():
    contents = pa.array(
        [json.dumps([{f"field{i}": "x" * 100 for i in range(10)}])] * 1000
    )
    assert len(_count_fields_per_file(contents[:0])) == 0
    tracemalloc.start()
    try:
        field_counts = _count_fields_per_file(contents)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert field_counts.value_lengths().to_pylist() == [10] * 1000
    assert peak_bytes < contents.nbytes / 4
