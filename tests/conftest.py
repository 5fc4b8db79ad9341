import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.support.plans import assert_scalable, get_physical_plan
from tests.support.sessions import create_local_session, override_conf
from tests.support.tables import EDGE_CASE_TABLES, write_tables
from wordfall.operators.common import components, skew
from wordfall.operators.geo import distance_tables, grid, nearest, tiles
from wordfall.operators.models import similar_words
from wordfall.operators.text import phrases, sketches


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def data_dirs(spark, tmp_path_factory):
    """Map dataset names to input directories: generated data, edge cases and empty tables."""
    generated_dir = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sf0.001": str(generated_dir / "sf0.001"),
        "sf0.01": str(generated_dir / "sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture
def tiny_limits(spark, monkeypatch):
    """Lower every size limit so small inputs exercise the code paths for large, skewed data."""
    monkeypatch.setattr(skew, "MIN_ROWS_PER_TASK", 3)
    monkeypatch.setattr(skew, "MAX_ROWS_PER_TASK", 10)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 12)
    monkeypatch.setattr(distance_tables, "POINTS_PER_STRIP", 7)
    monkeypatch.setattr(grid, "POINTS_PER_TASK", 10)
    monkeypatch.setattr(nearest, "BROADCAST_TARGETS", 0)
    monkeypatch.setattr(tiles, "SITES_PER_TILE", 20)
    monkeypatch.setattr(tiles, "SAMPLE_PER_TILE", 4)
    monkeypatch.setattr(tiles, "QUERIES_PER_TASK", 25)
    monkeypatch.setattr(tiles, "QUERIES_PER_CHUNK", 16)
    monkeypatch.setattr(phrases, "STRIDES_PER_PASS", 5)
    monkeypatch.setattr(phrases, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sketches, "PARTITIONS_PER_SUMMARY", 2)
    monkeypatch.setattr(similar_words, "QUERIES_PER_TASK", 10)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with override_conf(spark, conf_overrides):
        yield


@pytest.fixture(params=["default limits", "tiny limits"])
def any_limits(request):
    """Run a test once with the default limits and once with `tiny_limits`."""
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")


@pytest.fixture
def scalable_plans(monkeypatch):
    """Assert that every checkpoint and Parquet write has a scalable plan, including in streams."""
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def check_and_checkpoint(df):
        assert_scalable(get_physical_plan(df))
        return original_checkpoint(df)

    def check_and_write(writer, *args, **kwargs):
        assert_scalable(get_physical_plan(writer._df))
        return original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrame, "checkpoint", check_and_checkpoint)
    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)
