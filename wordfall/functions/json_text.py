"""Validation and parsing of JSON files that contain a single array of records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordfall.functions.numbers import parse_double
from wordfall.sources.schemas import RECORD_TEXT_SCHEMA, TEXT_FIELDS

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EOF_SENTINEL = "__end_of_file__"
_NUMBER_IN_TEXT_FIELD = (
    rf'("(?:{"|".join(TEXT_FIELDS)}|type)"\s*+:\s*+)(-?\d[\d.eE+-]*+)'
)


def is_record_array(content: Column | str) -> Column:
    """Check whether `content` is exactly one well-formed JSON array of objects. Never null.

    Spark's parser ignores anything after the first value and accepts a single object as an array.
    To detect both cases, the content is wrapped in an outer array and followed by a sentinel. The
    sentinel value is the content's own hash, so it cannot occur in the content. Spark's parser
    also rejects numbers longer than 1000 digits and nesting deeper than 1000 levels.
    """
    digest = F.sha2(content, 256)
    wrapped = F.concat(
        F.lit("["), content, F.lit(f',[{{"{_EOF_SENTINEL}":"'), digest, F.lit('"}]]')
    )
    parsed = F.from_json(
        wrapped, f"array<array<struct<{_EOF_SENTINEL}:string>>>", _STRICT_JSON_OPTIONS
    )

    def is_well_formed(outer_array: Column) -> Column:
        all_objects = F.forall(F.get(outer_array, 0), lambda record: record.isNotNull())
        has_sentinel = F.get(F.get(outer_array, 1), 0)[_EOF_SENTINEL] == digest
        return (F.size(outer_array) == 2) & has_sentinel & all_objects

    # Binding the result to a lambda argument parses the JSON once instead of once per condition.
    return F.coalesce(
        F.is_valid_utf8(content) & F.exists(F.array(parsed), is_well_formed),
        F.lit(False),
    )


def parse_records(content: Column | str) -> Column:
    """Parse a well-formed JSON array into records using the declared schema.

    JSON numbers in string fields keep their original formatting; the parser alone would turn 1.50
    into "1.5". Unknown fields are ignored, and a `geolocation` that is not an object becomes null.
    """
    quoted = F.regexp_replace(content, _NUMBER_IN_TEXT_FIELD, '$1"$2"')
    return F.transform(
        F.from_json(
            quoted, f"array<struct<{RECORD_TEXT_SCHEMA}>>", _STRICT_JSON_OPTIONS
        ),
        lambda record: record.withField(
            "geolocation", with_numeric_coordinates(record["geolocation"])
        ),
    )


def with_numeric_coordinates(geolocation: Column) -> Column:
    """Parse a geolocation's string coordinates as doubles. Invalid values become null."""
    coordinates = F.transform(
        geolocation["coordinates"], lambda item: parse_double(item)
    )
    return geolocation.withField("coordinates", coordinates)
