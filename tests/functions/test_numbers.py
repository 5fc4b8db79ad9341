import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.compare import assert_rows_equal
from tests.support.tables import table
from wordfall.functions.numbers import parse_double

VALID_NUMBERS = {
    " 21.5 ": 21.5,
    "1.2E+03": 1200.0,
    "-1": -1.0,
    "+.5": 0.5,
    "5.": 5.0,
    "1e-999": 0.0,
}
MALFORMED_NUMBERS = [
    "12,5",
    "7 g",
    "7d",
    "NaN",
    "Infinity",
    "1e999",
    "0x1p3",
    "",
    ".",
    "1e",
    "1\n",
    "٣",
]


def test_parses_only_finite_decimal_strings(spark):
    expected = [
        *VALID_NUMBERS.items(),
        *((text, None) for text in [*MALFORMED_NUMBERS, None]),
    ]
    df = table(spark, [(text,) for text, _ in expected], "text string")
    assert_rows_equal(df.select("text", parse_double("text")), expected)


def test_numeric_columns_pass_through(spark):
    df = table(spark, [(1e21, 7), (float("nan"), None)], "a double, b bigint")
    assert_rows_equal(
        df.select(parse_double("a"), parse_double("b")), [(1e21, 7.0), (None, None)]
    )


def test_strict_mode_accepts_numbers_and_null(spark):
    df = table(spark, [("2",), (None,)], "text string")
    assert_rows_equal(df.select(parse_double("text", strict=True)), [(2.0,), (None,)])


@pytest.mark.parametrize("text", ["7 g", "1e999"])
def test_strict_mode_error_includes_malformed_value(spark, text):
    with pytest.raises(SparkRuntimeException, match=f"Malformed number: '{text}'"):
        table(spark, [(text,)], "text string").select(
            parse_double("text", strict=True)
        ).collect()
