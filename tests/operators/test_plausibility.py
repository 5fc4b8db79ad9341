import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import make_point, make_record, make_records_df
from wordfall.operators.geo.plausibility import (
    resolve_position_conflicts,
    shared_positions,
)
from wordfall.operators.geo.points import points


def test_shared_positions_require_distinct_ids(spark):
    rows = [make_record(id, "0", "0") for id in ["1", "2", "3", "3", None]]
    rows += [make_record(id, "5.0", "6") for id in "45"] + [
        make_record("6", "7", "8")
    ] * 9
    shared_df = shared_positions(points(make_records_df(spark, rows)), min_ids=2)
    assert_rows_equal(shared_df, [(0.0, 0.0, 3, 5), (5.0, 6.0, 2, 2)], ordered=True)


@pytest.mark.usefixtures("any_limits")
def test_conflicts_resolve_to_position_near_records_with_same_place_name(spark):
    peers = [
        make_record("p", "10", f"{lon}", make_point(lon, 10), name="Hill 1")
        for lon in (179.9, -179.9)
    ]
    conflicts = [
        *[make_record("flat", "10", "180", make_point(10, 80), name="Hill")] * 20,
        make_record("nested", "-10", "179.8", make_point(179.8, 10), name="Hill 003"),
        make_record("undecided", "20", "170", make_point(170, -20), name="Hill 4"),
        make_record("undecided", "10", "180", make_point(10, 80), name="Hill Top 5"),
        make_record("undecided", "10", "180", make_point(10, 80), name=None),
    ]
    resolved_df = resolve_position_conflicts(make_records_df(spark, peers + conflicts))
    assert_rows_equal(
        resolved_df.select("id", "verdict"), [(row[0], row[0]) for row in conflicts]
    )
