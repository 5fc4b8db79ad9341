import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import brute_force
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import table
from wordfall.operators.common import lineage, skew
from wordfall.operators.common.components import connected_components
from wordfall.operators.common.ranking import (
    top_per_group,
    with_row_numbers,
    with_running_totals,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a sixth have a null key."""
    keys = ["hot"] * 100 + [None] * 50 + [f"k{i % 75}" for i in range(150)]
    rows = [(key, i) for i, key in enumerate(keys)]
    return lineage.materialize(table(spark, rows, "key string, i int"))


@pytest.mark.usefixtures("tiny_limits")
class TestSkew:
    def test_salt_bucket_count_scales_with_hot_key_size(self, skewed):
        assert sorted(skew.detect_hot_keys(skewed, ["key"]).values()) == [8, 16]

    def test_salt_bucket_size_is_bounded(self, skewed):
        salted_df = skew.add_salt(
            skewed, ["key"], skew.detect_hot_keys(skewed, ["key"])
        )
        assert (
            salted_df.groupBy("key", skew.SALT).count().agg(F.max("count")).first()[0]
            <= 20
        )

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    @pytest.mark.parametrize("max_hot_keys", [1, 100])
    def test_lookup_join_matches_plain_join(
        self, spark, skewed, how, max_hot_keys, monkeypatch
    ):
        monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
        lookup_df = table(
            spark, [("hot", 1), ("k3", 2), ("new", 3), (None, 4)], "key string, v int"
        )
        assert_rows_equal(
            skew.lookup_join(skewed, lookup_df, ["key"], how),
            skewed.join(lookup_df, "key", how),
        )

    @pytest.mark.parametrize("max_hot_keys", [1, 100])
    def test_salted_join_matches_plain_join(
        self, spark, skewed, max_hot_keys, monkeypatch
    ):
        monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
        right_df = table(
            spark, [("hot", 1), ("hot", 2), ("k3", 3), (None, 4)], "key string, v int"
        )
        joined_df = skew.salted_join(skewed, right_df, ["key"]).select("key", "i", "v")
        assert_rows_equal(joined_df, skewed.join(right_df, "key"))


def test_hot_key_is_salted_at_default_limits(spark):
    df = spark.range(300_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id % 1000)"))
    buckets = skew.add_salt(df, ["key"], skew.detect_hot_keys(df, ["key"])).groupBy(
        "key", skew.SALT
    )
    rows_per_task = 300_000 / spark.sparkContext.defaultParallelism
    assert buckets.count().agg(F.max("count")).first()[0] <= rows_per_task


def test_top_per_group_limits_groups_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], [F.desc("i")], 2)
    assert_rows_equal(
        top_df.filter("key = 'hot' OR key IS NULL"),
        [("hot", 99, 1), ("hot", 98, 2), (None, 149, 1), (None, 148, 2)],
    )
    assert (
        "row_number(), 2, Partial"
        in top_df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.mark.usefixtures("any_limits")
def test_running_totals_carry_across_partitions(spark):
    amounts = [None if i % 7 == 0 else i % 5 for i in range(200)]
    df = table(spark, enumerate(amounts), "i int, amount int")
    result_df = with_running_totals(df, ["i"], place=F.lit(1), so_far=F.col("amount"))
    running_totals = accumulate(amount or 0 for amount in amounts)
    assert_rows_equal(
        result_df.drop("amount"),
        [(i, i + 1, total) for i, total in enumerate(running_totals)],
    )


@pytest.mark.usefixtures("any_limits")
def test_row_numbers_carry_across_partitions(skewed):
    numbered_df = with_row_numbers(skewed, [F.desc("i")], "place")
    assert_rows_equal(
        numbered_df.select("i", "place"), [(i, 300 - i) for i in range(300)]
    )


@pytest.mark.usefixtures("any_limits")
def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = list(zip(chain, chain[1:], strict=False)) + [
        (100, leaf) for leaf in range(101, 160)
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    edges += [(-1, -1), (100, 101), (101, 100)]
    adjacency = defaultdict(set)
    for a, b in edges:
        if a != b:
            adjacency[a].add(b)
            adjacency[b].add(a)

    actual = collect_rows(
        connected_components(table(spark, edges, "a bigint, b bigint"))
    )
    assert len(actual) == len(adjacency)
    expected = brute_force.find_connected_components(adjacency).items()
    assert brute_force.group_by_label(actual) == brute_force.group_by_label(expected)


class TestSharedFolder:
    @staticmethod
    def session(master, conf):
        checkpoint_dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: checkpoint_dirs[-1],
            setCheckpointDir=checkpoint_dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    def test_uses_configured_checkpoint_dir(self):
        cluster_session = self.session(
            "yarn", {"spark.checkpoint.dir": "hdfs:///checkpoints"}
        )
        assert lineage.get_shared_dir(cluster_session) == "hdfs:///checkpoints"

    @pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
    def test_cluster_requires_checkpoint_dir(self, master):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            lineage.get_shared_dir(self.session(master, {}))

    def test_local_mode_falls_back_to_temp_dir(self, tmp_path, monkeypatch):
        monkeypatch.setattr(lineage.tempfile, "tempdir", str(tmp_path))
        assert lineage.get_shared_dir(self.session("local[2]", {})).startswith(
            str(tmp_path)
        )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with lineage.scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(3))
        files = [Path(urlparse(uri).path) for uri in scratch_df.inputFiles()]
        assert scratch_df.count() == 3 and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))
