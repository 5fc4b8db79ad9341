"""Near-duplicate clustering using weighted MinHash over TF-IDF shingles.

Texts that share an LSH band are candidates, and candidates are joined by an edge if their exact
weighted Jaccard similarity meets the threshold. Candidate pairs are never materialized:

1. Each band bucket selects its most typical text (lowest rarity) as pivot. Buckets with the same
   pivot form a *candidate group*, so every candidate pair belongs to at least one group.
2. Each group is hash-partitioned into *strips* of bounded size, with the pivot replicated to each,
   and the strips are matched in parallel. This fully resolves small groups and connects large
   sets of near-duplicates in linear time.
3. In groups with multiple strips, texts not yet connected to the pivot are compared with all
   others, strip by strip, so no match is lost regardless of bucket size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordfall.llm.arrays import from_binary
from wordfall.llm.selection import (
    select_kept_documents,
    deduplicate_by_column,
    text_digest,
)
from wordfall.llm.shingle_weights import (
    SHINGLE_TYPE,
    TOLERANCE,
    WEIGHT_TYPE,
    build_shingle_vectors,
)
from wordfall.llm.weighted_minhash import (
    WeightedVectors,
    compute_band_keys,
    compute_weighted_minhash,
)
from wordfall.operators.common.components import connected_components
from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.skew import lookup_join

# Target strip size in shingles, including a fixed overhead of 250 per text.
SHINGLES_PER_STRIP = 500_000
_SHINGLES_PER_TEXT = 250


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    n_bands: int = 26,
    band_rows: int = 5,
) -> DataFrame:
    """Return cluster_id, cluster_size, kept and text_sha256 for each row of `docs` (doc_id, text).

    A cluster is a connected component of rows whose texts are identical or whose vectors from
    `build_shingle_vectors` have a similarity of at least `threshold`. Exact duplicates count once
    towards document frequencies. A pair with similarity s is missed with probability
    (1 - s**band_rows)**n_bands, by default 3 in 100,000 at the threshold. The smallest doc_id in a
    cluster becomes its cluster_id, and that row is kept.

    Null text is treated as empty, and a text with no words clusters only with its exact duplicates.
    Null ids sort last. Rows that share an id are each clustered by their own text, and ties are
    broken by text digest. At most one of a set of duplicate rows is kept. Other columns are
    ignored, and empty input returns no rows.
    """
    if not TOLERANCE < threshold <= 1 or min(shingle_words, n_bands, band_rows) < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and all sizes must be positive"
        )
    docs = docs.select("doc_id", F.nvl("text", F.lit("")).alias("text"))
    doc_metadata = materialize(
        docs.select(
            "doc_id",
            text_digest(F.col("text")).alias("text_sha256"),
            F.xxhash64("text").alias("value_hash"),
            F.octet_length("text").alias("bytes"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    text_sizes = doc_metadata.select("text_sha256", "bytes").distinct()
    n_texts, n_bytes = text_sizes.agg(F.count("*"), F.sum("bytes")).first()
    distinct_texts = deduplicate_by_column(docs, "text", doc_metadata)
    vectors = build_shingle_vectors(
        distinct_texts, n_texts, n_bytes or 0, shingle_words, threshold
    )
    vectors = materialize(vectors.withColumn("node", F.monotonically_increasing_id()))
    size = (F.length("weights") / 4 + _SHINGLES_PER_TEXT).alias("size")
    sketches = vectors.select(
        "node", "rarity", size, _bands(n_bands, band_rows).alias("bands")
    )
    components = _find_components(vectors, materialize(sketches), threshold)
    text_components = vectors.select("node", "text_sha256").join(components, "node")
    return _assign_clusters(doc_metadata, materialize(text_components.drop("node")))


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Deduplicate `docs` with `find_near_duplicates`, preserving all columns."""
    return select_kept_documents(
        docs, text_digest(docs["text"]), find_near_duplicates(docs, **options)
    )


def _bands(n_bands: int, band_rows: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def compute_bands(shingles: pa.Array, weights: pa.Array) -> pa.Array:
        shingles, bounds = from_binary(shingles, SHINGLE_TYPE)
        weights, _ = from_binary(weights, WEIGHT_TYPE)
        keys = np.empty((len(bounds) - 1, n_bands), np.int64)
        for row, span in enumerate(map(slice, bounds, bounds[1:])):
            signature = compute_weighted_minhash(
                shingles[span], weights[span], n_bands * band_rows
            )
            keys[row] = compute_band_keys(signature, n_bands)
        return pa.ListArray.from_arrays(n_bands * np.arange(len(bounds)), keys.ravel())

    return compute_bands("shingles", "weights")


def _find_components(
    vectors: DataFrame, sketches: DataFrame, threshold: float
) -> DataFrame:
    """Return (node, component) for every node with at least one edge."""
    nodes = vectors.select("node", "shingles", "weights").join(
        sketches.drop("size"), "node"
    )
    groups = materialize(_build_candidate_groups(sketches))
    strip_counts = groups.groupBy("pivot").agg(
        _n_strips(F.col("size")).alias("n_strips")
    )
    groups = lookup_join(groups, strip_counts, ["pivot"])
    strips = F.when(
        F.col("node") == F.col("pivot"), _all_strip_ids("n_strips")
    ).otherwise(_own_strip_ids("n_strips"))
    assignments = groups.select(
        "pivot",
        F.explode(strips).alias("tile"),
        "node",
        F.lit(True).alias("probe"),
        F.col("node").alias("label"),
    )
    edges = materialize(_find_edges_in_tiles(assignments, nodes, threshold))
    components = materialize(connected_components(edges))

    large_groups = materialize(groups.filter("n_strips > 1"))
    if not large_groups.count():
        return components
    extra_edges = _find_edges_in_tiles(
        _assign_unmatched_to_tiles(large_groups, components), nodes, threshold
    )
    return connected_components(edges.union(extra_edges))


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return distinct (pivot, node, size) rows for band buckets with more than one node."""
    entries = sketches.withColumn("band", F.explode("bands")).drop("bands")
    buckets = entries.groupBy("band").agg(
        F.min(F.struct("rarity", "node"))["node"].alias("pivot"),
        F.count("*").alias("n"),
    )
    candidates = lookup_join(entries, materialize(buckets.filter("n > 1")), ["band"])
    return candidates.select("pivot", "node", "size").distinct()


def _assign_unmatched_to_tiles(groups: DataFrame, components: DataFrame) -> DataFrame:
    """Assign tiles that pair each strip of unmatched nodes with every strip of their group.

    A node is unmatched if it is not in the pivot's connected component.
    """
    labelled = groups.join(components, "node", "left")
    labelled = materialize(labelled.withColumn("label", F.nvl("component", "node")))
    pivot_labels = labelled.filter("node = pivot").select(
        "pivot", F.col("label").alias("home")
    )
    unmatched = lookup_join(labelled, pivot_labels, ["pivot"]).filter("label != home")
    sizes = unmatched.groupBy("pivot", "home").agg(
        _n_strips(F.col("size")).alias("n_stray_strips")
    )
    members = lookup_join(labelled, materialize(sizes), ["pivot"])

    def assign_tiles(
        df: DataFrame, probe_strips: Column, strips: Column, probe: bool
    ) -> DataFrame:
        df = df.withColumn("i", F.explode(probe_strips)).withColumn(
            "j", F.explode(strips)
        )
        tile = F.col("i") * F.col("n_strips") + F.col("j")
        return df.select(
            "pivot", tile.alias("tile"), "node", F.lit(probe).alias("probe"), "label"
        )

    probes = assign_tiles(
        members.filter("label != home"),
        _own_strip_ids("n_stray_strips"),
        _all_strip_ids("n_strips"),
        True,
    )
    return probes.union(
        assign_tiles(
            members, _all_strip_ids("n_stray_strips"), _own_strip_ids("n_strips"), False
        )
    )


def _n_strips(size: Column) -> Column:
    return F.least(F.ceil(F.sum(size) / SHINGLES_PER_STRIP), F.count("*"))


def _own_strip_ids(n_strips_col: str) -> Column:
    return F.array(F.pmod(F.xxhash64("node"), n_strips_col))


def _all_strip_ids(n_strips_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_strips_col) - 1)


def _find_edges_in_tiles(
    assignments: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Return verified edges (a, b) between each tile's probes and the other nodes in that tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("rarity", "ascending"), ("node", "ascending")])
        shingles, bounds = from_binary(tile["shingles"], SHINGLE_TYPE)
        bands = (
            tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        vectors = WeightedVectors(
            shingles, from_binary(tile["weights"], WEIGHT_TYPE)[0], bounds, bands
        )
        probes = np.flatnonzero(tile["probe"].to_numpy())
        pairs = list(
            vectors.links(probes, tile["label"].to_numpy(), threshold - TOLERANCE)
        )
        a, b = tile["node"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})

    tile_nodes = assignments.join(nodes, "node")
    return tile_nodes.groupBy("pivot", "tile").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _assign_clusters(doc_metadata: DataFrame, text_components: DataFrame) -> DataFrame:
    """Cluster documents by connected component, or by text digest if the text has no edges."""
    cluster = F.nvl(F.col("component").cast("string"), "text_sha256")
    members = lookup_join(doc_metadata, text_components, ["text_sha256"], "left")
    members = materialize(
        members.select("doc_id", "text_sha256", "row", cluster.alias("cluster"))
    )
    representative = F.min(F.struct(F.isnull("doc_id"), "doc_id", "text_sha256", "row"))
    clusters = members.groupBy("cluster").agg(
        representative["doc_id"].alias("cluster_id"),
        representative["row"].alias("first_row"),
        F.count("*").alias("cluster_size"),
    )
    is_representative = (F.col("row") == F.col("first_row")).alias("kept")
    return lookup_join(members, materialize(clusters), ["cluster"]).select(
        "doc_id", "cluster_id", "cluster_size", is_representative, "text_sha256"
    )
