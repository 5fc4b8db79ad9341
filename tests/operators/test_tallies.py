import math
import random

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import table
from wordfall.operators.records.tallies import (
    MASS_AGGREGATE_SCHEMA,
    fall_mass,
    update_mass_aggregates,
)

MASS_SCHEMA = "fall string, mass double"


def test_single_mass_round_trips_without_precision_loss(spark):
    rng = random.Random(1)
    masses = [0.0, -0.1, 5e-324, 1.7e308, 2.0**40, math.nextafter(2.0**40, 0), None]
    masses += [
        math.ldexp(rng.uniform(-1, 1), rng.randrange(-1070, 1020)) for _ in range(300)
    ]
    rows = [(str(i), mass) for i, mass in enumerate(masses)]
    empty_df = table(spark, [], MASS_SCHEMA)
    agg_df = update_mass_aggregates(
        table(spark, [], MASS_AGGREGATE_SCHEMA),
        table(spark, rows, MASS_SCHEMA),
        empty_df,
    )
    assert dict(collect_rows(fall_mass(agg_df).select("fall", "avg_mass"))) == dict(
        rows
    )


def test_deleted_records_are_fully_retracted_from_aggregates(spark):
    retained_rows = [("Fell", 0.1), ("Fell", 0.3), ("Fell", None), (None, None)]
    deleted_rows = [("Fell", 1e300), ("Fell", 0.11), (None, 2.0), ("Found", 1.0)]
    initial_df = table(spark, retained_rows + deleted_rows, MASS_SCHEMA)
    empty_df = table(spark, [], MASS_SCHEMA)
    agg_df = update_mass_aggregates(
        table(spark, [], MASS_AGGREGATE_SCHEMA), initial_df, empty_df
    )
    agg_df = update_mass_aggregates(
        agg_df, empty_df, table(spark, deleted_rows, MASS_SCHEMA)
    )
    assert_rows_equal(fall_mass(agg_df), [("Fell", 3, 0.2), (None, 1, None)])
