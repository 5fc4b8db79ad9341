"""Connected components of an undirected graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import lookup_join

# The graph is contracted until it has at most this many edges (16 MB), then solved in one task.
EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return one row (node, component) per node connected to another by a bigint edge (a, b).

    Each contraction merges every node into the lowest-hash node among itself and its neighbours.
    This removes a constant fraction of the nodes even in a path graph, so the number of
    contractions is logarithmic (Bögeholz, Brand and Todor, 2020).
    """
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    edges = materialize(edges.filter("a != b").select(*endpoints).distinct())
    if edges.count() <= EDGES_PER_TASK:
        return edges.coalesce(1).mapInArrow(
            _label_nodes, "node bigint, component bigint"
        )

    both_directions = F.inline(
        F.array(F.struct("a", "b"), F.expr("struct(b AS a, a AS b)"))
    )
    leaders = materialize(
        edges.select(both_directions)
        .select(F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("choice"))
        .groupBy("node")
        .agg(F.min_by("choice", F.xxhash64("choice", F.lit(seed))).alias("leader"))
    )
    partly_relabelled = materialize(_relabel_and_reverse_edges(edges, leaders))
    components = connected_components(
        _relabel_and_reverse_edges(partly_relabelled, leaders), seed + 1
    )
    labelled = lookup_join(
        leaders, components.withColumnRenamed("node", "leader"), ["leader"], "left"
    )
    return materialize(
        labelled.select("node", F.nvl("component", "leader").alias("component"))
    )


def label_components(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with their component's smallest node, given edges (a, b)."""
    labels = np.arange(n_nodes)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent_labels := labels[labels], labels):
            labels = parent_labels
        a, b = labels[a], labels[b]
        a, b = a[a != b], b[a != b]
    return labels


def _relabel_and_reverse_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace each edge's source node with its leader, then reverse the edge."""
    joined = lookup_join(edges, leaders.withColumnRenamed("node", "a"), ["a"])
    return joined.selectExpr("b AS a", "leader AS b")


def _label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        labels = label_components(len(nodes), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})
