"""Check every physical plan the queries execute for operations that do not scale.

The query result tests run the same checks under the default limits.
"""

import re

import pytest

from tests.support.plans import UNPARTITIONED_WINDOW, assert_scalable, get_physical_plan
from wordfall.plans.registry import QUERIES


@pytest.mark.usefixtures("tiny_limits", "scalable_plans")
@pytest.mark.parametrize("name", QUERIES)
def test_no_cross_join_row_wise_udf_or_unpartitioned_window(spark, data_dirs, name):
    assert_scalable(get_physical_plan(QUERIES[name](spark, data_dirs["odd"])))


def test_detects_unpartitioned_window(spark):
    ranked_df = spark.range(9).selectExpr("row_number() OVER (ORDER BY -id)")
    assert UNPARTITIONED_WINDOW.search(get_physical_plan(ranked_df))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_words", "line:string"),
        ("frequent_bigrams", "line:string"),
        ("average_mass", "mass:string"),
        ("fall_counts", "fall:string"),
        ("points", "id:string,name:string,reclat:string,reclong:string"),
    ],
)
def test_query_scans_once_with_column_pruning(spark, data_dirs, name, columns):
    plan = get_physical_plan(QUERIES[name](spark, data_dirs["sf0.001"]))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]


@pytest.mark.parametrize(
    "name", ["frequent_bigrams", "word_cooccurrence", "file_profiles"]
)
def test_text_is_tokenized_once(spark, data_dirs, name):
    assert (
        get_physical_plan(QUERIES[name](spark, data_dirs["sf0.001"])).count("lower(")
        == 1
    )


@pytest.mark.parametrize("name", ["points", "coordinate_mismatches"])
def test_each_coordinate_is_parsed_once(spark, data_dirs, name):
    assert (
        get_physical_plan(QUERIES[name](spark, data_dirs["sf0.001"])).count("RLIKE(")
        == 2
    )
