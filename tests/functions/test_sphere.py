import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from wordfall.functions.sphere import (
    to_cartesian,
    chord_km,
    haversine_km,
    is_usable,
    register_haversine,
)
from wordfall.sources.tables import create_literal_df

PAIR_SCHEMA = "lat1 double, lon1 double, lat2 double, lon2 double"
POSITIONS = st.tuples(st.floats(-90, 90), st.floats(-180, 180))


def compute_distances(spark, pairs):
    df = create_literal_df(spark, pairs, PAIR_SCHEMA)
    return [row[0] for row in df.select(haversine_km(*df.columns)).collect()]


def test_known_distances(spark):
    pairs = [(0, 0, 0, 1), (10, 179.9, 10, -179.9), (8, 0, -8, 180), (90, 0, -90, 0)]
    expected = [111.194927, 21.901125, 20015.086796, 20015.086796]
    assert compute_distances(spark, pairs) == pytest.approx(expected, abs=1e-6)


def test_identical_coordinates_have_zero_distance(spark):
    assert compute_distances(
        spark, [(50.809, 8.766, 50.809, 8.766), (244.1, 400, 244.1, 400)]
    ) == [0, 0]


def test_null_and_non_finite_inputs_return_null(spark):
    pairs = [(None, 0, 0, 0), (0, math.nan, 0, 0), (0, 0, math.inf, 0), (0, 0, 0, None)]
    assert compute_distances(spark, pairs) == [None] * 4


def test_out_of_range_inputs_return_bounded_distance(spark):
    for distance in compute_distances(
        spark, [(1e308, -1e308, -1e308, 1e308), (100, 0, 80, 180)]
    ):
        assert 0 <= distance <= 20016


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.tuples(POSITIONS, POSITIONS), min_size=1, max_size=40))
def test_chord_length_matches_cartesian_distance(spark, pairs):
    df = create_literal_df(spark, [(*a, *b) for a, b in pairs], PAIR_SCHEMA)
    endpoint_cols = [
        F.array(*to_cartesian(f"lat{suffix}", f"lon{suffix}").values())
        for suffix in "12"
    ]
    for (a, b), (xyz_a, xyz_b) in zip(
        pairs, df.select(*endpoint_cols).collect(), strict=True
    ):
        chord = chord_km(brute_force.haversine_distance(a, b))
        assert chord == pytest.approx(math.dist(xyz_a, xyz_b), abs=1e-9)


def test_haversine_is_callable_from_sql(spark):
    register_haversine(spark, "great_circle")
    result = spark.sql("SELECT great_circle(0, 0, 0, 1), great_circle(0, NULL, 0, 1)")
    assert_rows_equal(result, [(brute_force.haversine_distance((0, 0), (0, 1)), None)])


def test_is_usable_validates_coordinates(spark):
    cases = [
        (90, -180, True),
        (0, 1, True),
        (0, -0.0, False),
        (90.1, 0, False),
        (1, 180.1, False),
        (None, 1, False),
        (math.nan, 1, False),
    ]
    df = create_literal_df(spark, cases, "lat double, lon double, expected boolean")
    assert_rows_equal(
        df.withColumn("expected", is_usable(F.col("lat"), F.col("lon"))), cases, True
    )
