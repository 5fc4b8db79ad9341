"""Helpers for comparing query results with expected rows or DuckDB output."""

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from wordfall.sources.schemas import TABLE_SCHEMAS


def collect_rows(result):
    """Collect a DataFrame or an iterable of rows into a list of tuples."""
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def assert_rows_equal(actual, expected, ordered=False):
    """Assert that the rows match, including duplicates, within floating-point tolerance."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected), _format_diff(actual, expected)
    for got, wanted in zip(actual, expected, strict=True):
        assert len(got) == len(wanted) and all(
            map(_approx_equal, got, wanted)
        ), f"{got} != {wanted}"


def assert_matches_sql(result_df, statement, data_dir):
    """Assert that the columns and rows match a DuckDB query over the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(statement)
        assert result_df.columns == list(expected.columns)
        assert_rows_equal(result_df, expected.fetchall())


def _approx_equal(got, wanted):
    if isinstance(got, float) and isinstance(wanted, int | float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def _sort_key(row):
    non_numeric = ["" if _is_number(value) else repr(value) for value in row]
    numeric = [value for value in row if _is_number(value)]
    return non_numeric, [float(f"{value:.10g}") for value in numeric], numeric


def _is_number(value):
    return isinstance(value, int | float) and not math.isnan(value)


def _format_diff(actual, expected):
    got = Counter(map(repr, actual))
    wanted = Counter(map(repr, expected))
    return f"unexpected: {list(got - wanted)[:5]}, missing: {list(wanted - got)[:5]}"
