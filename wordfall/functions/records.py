"""Expressions for extracting and comparing the two positions in a catalog record.

The flat position comes from the string columns `reclat` and `reclong`. The nested position comes
from the `geolocation.coordinates` array, which stores longitude first and may be incomplete or
contain nulls.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordfall.functions.numbers import finite_or_null, parse_double

# Maximum allowed difference between the two positions on each axis.
TOLERANCE_DEGREES = 0.1

# The two fall categories: seen falling, or found on the ground.
FELL, FOUND = "Fell", "Found"

_COORDINATES = "geolocation.coordinates"


class Position(NamedTuple):
    """A latitude and a longitude in degrees."""

    lat: Column
    lon: Column


def flat_position(strict: bool = False) -> Position:
    """Parse `reclat` and `reclong` into a position."""
    return Position(parse_double("reclat", strict), parse_double("reclong", strict))


def nested_position() -> Position:
    """Return the first two nested coordinates as a position. Missing elements are null."""
    return Position(
        F.get(_COORDINATES, 1).cast("double"), F.get(_COORDINATES, 0).cast("double")
    )


def lacks_coordinates() -> Column:
    """Check whether the nested array is null or has fewer than two elements, counting nulls."""
    return F.col(_COORDINATES).isNull() | (F.size(_COORDINATES) < 2)


def positions_differ(
    left: Position, right: Position, tolerance: float = TOLERANCE_DEGREES
) -> Column:
    """Check whether two complete, finite positions differ by more than `tolerance` on either axis.

    Never returns null. Values are compared unrounded, and longitudes do not wrap at 180 degrees.
    """
    differs = (F.abs(left.lat - right.lat) > tolerance) | (
        F.abs(left.lon - right.lon) > tolerance
    )
    for coordinate in (*left, *right):
        differs &= finite_or_null(coordinate).isNotNull()
    return differs


def has_position_mismatch(tolerance: float = TOLERANCE_DEGREES) -> Column:
    """Check whether a record's flat and nested positions differ by more than `tolerance`."""
    return positions_differ(flat_position(), nested_position(), tolerance)


def parse_year() -> Column:
    """Parse the first four characters of `year` as an integer. Null unless all four are digits."""
    return F.when(F.col("year").rlike(r"\A\d{4}"), F.substring("year", 1, 4)).cast(
        "bigint"
    )
