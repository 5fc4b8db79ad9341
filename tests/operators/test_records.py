import bisect
import random
import statistics

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import make_point, make_record, make_records_df
from wordfall.operators.geo.locations import LANDMARKS, union_locations
from wordfall.operators.geo.points import points
from wordfall.operators.records import quality, summaries

ROWS = [
    make_record("1", "0", "0", make_point(0, 0), mass="10", fall="Fell", year="1900"),
    make_record("10", "0", "1", make_point(1, 0.25), mass="30", year="1950"),
    make_record("9", "0", "0", make_point(0.1, 0), mass=None, year="1960"),
    make_record("4", mass="20"),
    make_record(
        "5",
        geo={"coordinates": None, "type": "Point"},
        mass=None,
        fall=None,
        year="1880",
    ),
    make_record(
        "6", "1.1", "5", make_point(5, 1.0), mass=None, fall="Fell", year="1990"
    ),
    make_record("7", "10", "179.9", make_point(179.9), mass=None, year="1870"),
    make_record("8", "10", "-179.9", make_point(None, None), mass=None, year="2000"),
]


@pytest.fixture
def catalog(spark):
    return make_records_df(spark, ROWS)


def test_malformed_mass_is_counted_or_raises_in_strict_mode(spark, catalog):
    dirty_df = catalog.union(make_records_df(spark, [make_record("11", mass="12,5")]))
    assert_rows_equal(summaries.average_mass(dirty_df), [(20.0, 3, 1)])
    assert_rows_equal(summaries.average_mass(catalog, strict=True), [(20.0, 3, 0)])
    with pytest.raises(SparkRuntimeException, match="12,5"):
        summaries.average_mass(dirty_df, strict=True).collect()


def test_malformed_coordinate_is_dropped_or_raises_in_strict_mode(spark, catalog):
    dirty_df = catalog.union(make_records_df(spark, [make_record("11", None, "7°")]))
    assert_rows_equal(points(dirty_df), points(catalog, strict=True))
    with pytest.raises(SparkRuntimeException, match="Malformed number"):
        points(dirty_df, strict=True).collect()


def test_categories_are_sorted_by_count_desc_with_nulls_first_on_ties(spark, catalog):
    counts_df = summaries.category_counts(
        catalog.union(make_records_df(spark, [make_record("11", fall="")]))
    )
    assert_rows_equal(
        counts_df, [("Found", 5), ("Fell", 2), (None, 1), ("", 1)], ordered=True
    )


def test_missing_coordinates_are_sorted_by_year_and_null_elements_count_as_present(
    catalog,
):
    assert_rows_equal(
        quality.missing_coordinates(catalog).select("id"), "475", ordered=True
    )
    page_df = quality.missing_coordinates_page(catalog, size=2)
    assert_rows_equal(page_df.select("pos", "id"), [(1, "4"), (2, "7")], ordered=True)


def test_mismatch_requires_unrounded_difference_to_exceed_tolerance(catalog):
    assert_rows_equal(
        quality.coordinate_mismatches(catalog).select("id"), [("10",), ("6",)]
    )
    assert_rows_equal(
        quality.coordinate_mismatches(catalog, tolerance=0.2).select("id"), [("10",)]
    )


def test_mismatches_are_classified_by_first_matching_cause(spark):
    geo_by_cause = {
        "placeholder": make_point(0, 0),
        "wrap": make_point(-340, 10),
        "swapped": make_point(10, 20),
        "lat_sign": make_point(20, -10),
        "lon_sign": make_point(-20.05, 10),
        "drift": make_point(21, 10),
    }
    rows = [make_record(cause, "10", "20", geo) for cause, geo in geo_by_cause.items()]
    causes_df = quality.classify_mismatches(make_records_df(spark, rows))
    assert_rows_equal(
        causes_df.select("id", "cause"), [(cause, cause) for cause in geo_by_cause]
    )


def test_union_locations_keeps_duplicates(spark, catalog):
    catalog_locations = [
        ("Point", 0.0, 0.0),
        ("Point", 1.0, 0.25),
        ("Point", 0.1, 0.0),
        ("Point", 5.0, 1.0),
    ]
    assert_rows_equal(union_locations(catalog), [*catalog_locations, *LANDMARKS])
    extra_df = spark.sql(
        "VALUES (1, 5, 'Point'), (NULL, 5, 'Point') AS t(latitude, longitude, type)"
    )
    assert_rows_equal(
        union_locations(catalog, extra_df), [*catalog_locations, ("Point", 5.0, 1.0)]
    )


@pytest.mark.usefixtures("any_limits")
def test_medians_are_exact_when_a_class_spans_partitions(spark):
    rng = random.Random(2)
    group_sizes = {"hot": 200, None: 51, "pair": 2, "single": 1}
    masses = {
        cls: [rng.randrange(-5, 60) for _ in range(n)] for cls, n in group_sizes.items()
    }
    rows = [
        make_record("1", cls=cls, mass=str(mass))
        for cls in masses
        for mass in masses[cls]
    ]
    rows += [make_record("2", cls=cls, mass="unknown") for cls in ("hot", "massless")]
    result_df = summaries.mass_statistics(make_records_df(spark, rows))
    expected = [
        (cls, float(statistics.median(values))) for cls, values in masses.items()
    ]
    assert_rows_equal(
        result_df.select("recclass", "median_mass"), [*expected, ("massless", None)]
    )


def test_quantiles_are_observed_masses_within_rank_error_bound(spark):
    rng = random.Random(4)
    group_sizes = {"Found": 30_000, None: 300, "Fell": 1}
    masses = {
        fall: sorted(rng.lognormvariate(4, 2) for _ in range(n))
        for fall, n in group_sizes.items()
    }
    rows = [
        make_record("1", fall=fall, mass=repr(mass))
        for fall in masses
        for mass in masses[fall]
    ]
    rows += [make_record("2", fall=fall, mass="NaN") for fall in ("Found", "massless")]
    quantiles = collect_rows(summaries.mass_quantiles(make_records_df(spark, rows)))

    assert {row[:2] for row in quantiles} == {
        (f, p) for f in group_sizes for p in summaries.PERCENTS
    }
    for fall, percent, n, mass in quantiles:
        rank = bisect.bisect_right(masses[fall], mass)
        assert n == group_sizes[fall]
        assert masses[fall][rank - 1] == mass
        assert abs(rank - n * percent / 100) <= 0.005 * n + 1
