"""Test each built-in query against its reference SQL, or a Python reference if it has no SQL."""

import inspect
from collections import Counter

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.support.plans import assert_scalable, get_physical_plan
from tests.support.sessions import override_conf
from wordfall.operators.geo.points import filter_valid_positions
from wordfall.plans import geo, models, text
from wordfall.plans.registry import QUERIES

pytestmark = pytest.mark.usefixtures("scalable_plans")

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def read_corpus_texts(data_dir):
    return list(pd.read_parquet(f"{data_dir}/corpus_lines.parquet")["line"])


def count_records_per_site(spark, data_dir):
    return Counter(
        collect_rows(
            filter_valid_positions(geo.points(spark, data_dir)).select("lat", "lon")
        )
    )


@pytest.mark.parametrize("tables", ["sf0.01", "odd", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dirs, name, tables):
    result_df = QUERIES[name](spark, data_dirs[tables])
    assert_scalable(get_physical_plan(result_df))
    assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dirs[tables])


@pytest.mark.parametrize(
    "name", ["catalog_upsert", "schema_drift", "record_validation"]
)
def test_results_are_independent_of_session_time_zone_and_ansi_mode(
    spark, data_dirs, name
):
    overrides = {
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.ansi.enabled": "false",
    }
    with override_conf(spark, overrides):
        result_df = QUERIES[name](spark, data_dirs["odd"])
        assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dirs["odd"])


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
def test_query_without_sql_handles_edge_case_and_empty_tables(spark, data_dirs, name):
    edge_case_df, empty_df = (
        QUERIES[name](spark, data_dirs[tables]) for tables in ("odd", "empty")
    )
    fixed_row_counts = {"approx_vocabulary_size": 1, "approx_distance_histogram": 21}
    assert_scalable(get_physical_plan(edge_case_df))
    assert edge_case_df.dtypes == empty_df.dtypes
    assert edge_case_df.collect()
    assert len(empty_df.collect()) == fixed_row_counts.get(name, 0)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
class TestAgainstPlainPython:
    def test_repeated_phrases(self, spark, data_dirs, tables):
        expected = brute_force.maximal_phrases(read_corpus_texts(data_dirs[tables]))
        assert_rows_equal(text.repeated_phrases(spark, data_dirs[tables]), expected)

    def test_word_pagerank(self, spark, data_dirs, tables):
        expected = brute_force.pagerank(read_corpus_texts(data_dirs[tables]))
        assert_rows_equal(text.word_pagerank(spark, data_dirs[tables]), expected)

    def test_strewn_fields(self, spark, data_dirs, tables):
        expected = brute_force.strewn_fields(
            count_records_per_site(spark, data_dirs[tables])
        )
        assert_rows_equal(geo.strewn_fields(spark, data_dirs[tables]), expected)

    def test_density_clusters(self, spark, data_dirs, tables):
        expected = brute_force.density_clusters(
            list(count_records_per_site(spark, data_dirs[tables]))
        )
        assert_rows_equal(geo.density_clusters(spark, data_dirs[tables]), expected)


class TestHeldOutAccuracy:
    def test_fall_classifier(self, spark, data_dirs):
        scored_df = models.fall_classifier(spark, data_dirs["sf0.01"])
        held_out_df = scored_df.where(
            "held_out AND fall IN ('Fell', 'Found')"
        ).selectExpr("p_fell AS rawPrediction", "double(fall = 'Fell') AS label")
        assert (
            BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(
                held_out_df
            )
            >= 0.8
        )

    def test_mass_imputation(self, spark, data_dirs):
        imputed_df = models.mass_imputation(spark, data_dirs["sf0.01"])
        baseline = imputed_df.where("NOT held_out").agg(F.avg(F.log("mass"))).first()[0]
        predictions = [F.log("predicted_mass"), baseline]
        rmse_exprs = [
            F.sqrt(F.avg((F.log("mass") - prediction) ** 2))
            for prediction in predictions
        ]
        model_rmse, baseline_rmse = (
            imputed_df.where("held_out").agg(*rmse_exprs).first()
        )
        assert model_rmse <= 0.9 * baseline_rmse

    def test_genre_classifier(self, spark, data_dirs):
        held_out_df = models.genre_classifier(spark, data_dirs["sf0.01"]).where(
            "held_out"
        )
        assert (
            held_out_df.selectExpr("avg(int(genre = predicted_genre))").first()[0]
            >= 0.75
        )
