"""Literals for embedding lookup tables in column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Create a literal column from a nested value of bounded size.

    `lit` sends a list to the JVM one element at a time. A JSON string needs only one call, and
    Spark constant-folds the parsing.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
