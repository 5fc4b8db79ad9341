"""Expressions for parsing numeric strings and handling floating-point values."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in cast is too lenient for raw records: it also accepts "NaN", "7d" and "0x1p3".
DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and, unlike a comparison, evaluates `value` only once.
    return F.nanvl(value % math.inf, F.lit(None))


def parse_double(value: Column | str, strict: bool = False) -> Column:
    """Parse a decimal string as a finite double, allowing a sign, exponent and surrounding spaces.

    Any other string returns null, or fails the job if `strict`. Null stays null in both modes.
    """
    text = (F.col(value) if isinstance(value, str) else value).cast("string")
    parsed = F.when(
        text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double"))
    )
    if not strict:
        return parsed
    parse_error = F.raise_error(F.format_string("Malformed number: '%s'", text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def rounded_sort_key(name: str, decimals: int) -> Column:
    """Return a key that sorts like the column rounded to `decimals`. Much cheaper than `round`."""
    return F.floor(F.col(name) * 10.0**decimals + 0.5)
