"""PageRank over the graph with words as nodes and bigrams as edges.

A word's score is the sum of its incoming contributions plus a base score shared by all words. A
virtual node stores the base score. This makes each iteration a plain join and sum, with no global
aggregate to wait for, so several iterations run as one query plan.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import (
    SALT,
    detect_hot_keys,
    lookup_join,
    replicate_for_salts,
    add_salt,
)
from wordfall.operators.text.bigrams import successor_counts
from wordfall.sources.tables import create_literal_df

STEPS_PER_CHECKPOINT = 2
EDGES_PER_PARTITION = 2_000_000

# Word ids are non-negative, so the virtual node's id cannot collide with them.
_ALL_WORDS_NODE = -1

_STATE_SCHEMA = "node bigint, held double"


def word_pagerank(
    texts: DataFrame, text: str = "line", steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each word's `score` after exactly `steps` iterations from a uniform distribution.

    Each word distributes the fraction `damping` of its score in proportion to its bigram counts and
    the rest uniformly. A word with no outgoing edges distributes it all uniformly. Scores sum to 1.
    """
    counts = materialize(successor_counts(texts, text))
    words = materialize(
        counts.groupBy("word1")
        .agg(F.sum(F.when(F.col("word2").isNotNull(), F.col("n"))).alias("outgoing"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    uniform_prob = 1 / max(words.count(), 1)
    edges = _build_weighted_edges(counts.dropna(), words, damping, uniform_prob)
    initial_rows = [(_ALL_WORDS_NODE, uniform_prob)]
    state = _propagate_scores(
        edges, create_literal_df(texts.sparkSession, initial_rows, _STATE_SCHEMA), steps
    )

    base_score = state.filter(F.col("node") == _ALL_WORDS_NODE).select("held").scalar()
    return words.join(state, "node", "left").select(
        F.col("word1").alias("word"),
        (F.nvl("held", F.lit(0.0)) + base_score).alias("score"),
    )


def _build_weighted_edges(
    bigrams: DataFrame, words: DataFrame, damping: float, uniform_prob: float
) -> DataFrame:
    """Build (node, target, weight) edges, where `target` receives `weight` times `node`'s value."""
    targets = words.selectExpr("word1 AS word2", "node AS target")
    edges = lookup_join(bigrams, words, ["word1"])
    edges = lookup_join(
        edges, targets, ["word2"], hot=detect_hot_keys(bigrams, ["word2"])
    )
    link_weight = damping * F.col("n") / F.col("outgoing")
    teleport_weight = (
        F.when(F.col("outgoing").isNull(), 1.0).otherwise(1 - damping) * uniform_prob
    )
    word_edges = materialize(
        edges.select("node", "target", link_weight.alias("weight")).union(
            words.select("node", F.lit(_ALL_WORDS_NODE), teleport_weight)
        )
    )
    # Every word has the base score, so the virtual node's edges are the sum of all word edges.
    virtual_edges = word_edges.groupBy("target").agg(F.sum("weight").alias("weight"))
    return word_edges.unionByName(
        materialize(virtual_edges).withColumn("node", F.lit(_ALL_WORDS_NODE))
    )


def _propagate_scores(edges: DataFrame, state: DataFrame, steps: int) -> DataFrame:
    """Propagate node scores along the edges for `steps` iterations.

    The edges are partitioned once, with hot keys salted, so each iteration shuffles only sums.
    """
    hot_keys = detect_hot_keys(edges, ["node"])
    join_keys = ["node", SALT] if hot_keys else ["node"]
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    partitioning = max(parallelism, edges.count() // EDGES_PER_PARTITION), *join_keys
    edges = (
        add_salt(edges, ["node"], hot_keys)
        .repartition(*partitioning)
        .sortWithinPartitions("target")
    )
    try:
        # Spark uses a cached DataFrame's partitioning only after the cache is materialized.
        edges.persist().count()
        for step in range(1, steps + 1):
            source_scores = replicate_for_salts(state, ["node"], hot_keys).repartition(
                *partitioning
            )
            state = (
                edges.join(source_scores.hint("shuffle_hash"), join_keys)
                .groupBy(F.col("target").alias("node"))
                .agg(F.sum(F.col("weight") * F.col("held")).alias("held"))
            )
            if step % STEPS_PER_CHECKPOINT == 0 or step == steps:
                state = materialize(state)
    finally:
        edges.unpersist()
    return state
