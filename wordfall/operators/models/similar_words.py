"""Exact nearest-neighbour search over word vectors using an inverted file (IVF) index.

Each vector is assigned to the inverted list of its nearest centroid. Probing a word's few nearest
lists gives a lower bound on the similarity of its top matches. Every list whose centroid and radius
allow that similarity is then searched, so the result is exact. Sampling only affects the centroids.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordfall.operators.common.lineage import materialize
from wordfall.operators.common.ranking import top_per_group
from wordfall.operators.common.skew import (
    SALT,
    detect_hot_keys,
    replicate_for_salts,
    add_salt,
)

# Together these cap the sample at about half a million vectors.
MAX_LISTS = 2**14
SAMPLE_PER_LIST = 32

QUERIES_PER_TASK = 50_000
_WORTH_A_TASK = 2_000

# Lists are grouped into shards (the `shelf` column) of about this many vectors, so a query is
# shuffled once per shard rather than once per list.
VECTORS_PER_SHELF = 200_000

# Upper bound on the float32 rounding error of a similarity.
_ROUNDING = 1e-5

_K_MEANS_STEPS = 5
_SIMILARITIES_PER_CHUNK = 250_000


def similar_words(vectors: DataFrame, k: int = 5, n_probes: int = 16) -> DataFrame:
    """Return each word's `k` nearest other words by cosine `similarity`, with their rank as `pos`.

    Vectors must be unit length or zero. Zero vectors have no direction and are excluded.
    `n_probes` is the number of lists probed for a word's similarity threshold; it affects
    performance but not the result.
    """
    nonzero_vectors = materialize(vectors.filter(F.exists("vector", lambda x: x != 0)))
    centroids = _fit_centroids(nonzero_vectors)

    @F.arrow_udf("array<int>")
    def find_nearest_lists(vectors: pa.Array) -> pa.Array:
        list_ids = [
            row
            for _, chunk, _ in _iter_top_matches(
                _as_matrix(vectors), centroids, n_probes
            )
            for row in chunk
        ]
        return pa.array(list_ids, pa.list_(pa.int32()))

    with_lists = materialize(
        nonzero_vectors.withColumn("lists", find_nearest_lists("vector"))
    )
    # Among words with identical vectors, only the first k + 1 can appear in any top-k result.
    candidates = top_per_group(with_lists, ["vector"], ["word"], k + 1)
    candidates = materialize(
        candidates.select("word", "vector", F.col("lists")[0].alias("list"))
    )

    queries = with_lists.select("word", "vector", F.explode("lists").alias("list"))
    radii = _compute_cluster_radii(candidates, centroids)
    search = partial(_search_neighbours, k=k, centroids=centroids, radii=radii)
    probe_matches = search(
        queries.withColumn("floor", F.lit(-1.0)), candidates, "list", QUERIES_PER_TASK
    )
    thresholds = probe_matches.filter(F.col("pos") == k).select(
        "word", F.col("similarity").alias("floor")
    )
    with_thresholds = (
        with_lists.select("word", "vector")
        .join(thresholds, "word", "left")
        .fillna({"floor": -1.0})
    )

    n_candidates = candidates.count()
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_candidates / VECTORS_PER_SHELF), 1)
    queries_per_task = min(
        max(n_candidates * n_shards // n_cores, _WORTH_A_TASK), QUERIES_PER_TASK
    )

    @F.arrow_udf("array<int>")
    def select_shards(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
        list_ids = _select_lists_to_probe(
            _as_matrix(vectors), thresholds.to_numpy(), centroids, radii
        )
        return pa.array(
            [np.unique(row % n_shards) for row in list_ids], pa.list_(pa.int32())
        )

    routed = materialize(
        with_thresholds.withColumn("shelves", select_shards("vector", "floor"))
    )
    queries = routed.select(
        "word", "vector", "floor", F.explode("shelves").alias("shelf")
    )
    return search(
        queries,
        candidates.withColumn("shelf", F.col("list") % n_shards),
        "shelf",
        queries_per_task,
    )


def _search_neighbours(
    asking: DataFrame,
    offered: DataFrame,
    key: str,
    per_task: int,
    k: int,
    centroids: np.ndarray,
    radii: np.ndarray,
) -> DataFrame:
    """Return the top `k` candidates in `offered` for each query word in `asking`.

    Candidates must share the query's `key` and meet its similarity threshold, `floor`.
    """
    hot_keys = detect_hot_keys(asking, [key], per_task)
    salted_queries = add_salt(asking, [key], hot_keys).groupBy(key, SALT)
    replicated_candidates = replicate_for_salts(offered, [key], hot_keys).groupBy(
        key, SALT
    )
    matches = salted_queries.cogroup(replicated_candidates).applyInArrow(
        lambda queries, candidates: _search_inverted_lists(
            k + 1, queries, candidates, centroids, radii
        ),
        "word string, similar_word string, similarity double",
    )
    non_self_matches = matches.filter("word != similar_word")
    top_matches = top_per_group(
        non_self_matches, ["word"], [F.desc("similarity"), "similar_word"], k
    )
    return top_matches.select("word", "pos", "similar_word", "similarity")


def _compute_cluster_radii(offered: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Compute the maximum angle between each centroid and the vectors in its list."""

    @F.arrow_udf("double")
    def angle_to_centroid(vectors: pa.Array, list_ids: pa.Array) -> pa.Array:
        products = _normalize_vectors(_as_matrix(vectors)) * _normalize_vectors(
            centroids[list_ids.to_numpy()]
        )
        return pa.array(_cosines_to_angles(products.sum(axis=1)))

    radii = np.full(len(centroids), -np.inf)
    for list_id, radius in (
        offered.groupBy("list")
        .agg(F.max(angle_to_centroid("vector", "list")))
        .collect()
    ):
        radii[list_id] = radius
    return radii


def _select_lists_to_probe(
    queries: np.ndarray,
    thresholds: np.ndarray,
    centroids: np.ndarray,
    radii: np.ndarray,
) -> Iterator[np.ndarray]:
    """For each query, yield the lists that could contain a vector meeting its similarity threshold.

    The angle to any vector in a list is at least the angle to its centroid minus its radius.
    """
    unit_centroids = _normalize_vectors(centroids)
    max_angles = _cosines_to_angles(thresholds - 2 * _ROUNDING)
    chunk_size = _SIMILARITIES_PER_CHUNK // max(len(unit_centroids), 1) + 1
    for start in range(0, len(queries), chunk_size):
        min_angles = (
            _cosines_to_angles(
                _normalize_vectors(queries[start : start + chunk_size])
                @ unit_centroids.T
            )
            - radii
        )
        yield from map(
            np.flatnonzero, min_angles <= max_angles[start : start + chunk_size, None]
        )


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row in double precision, which is needed to resolve small angles."""
    vectors_f64 = vectors.astype(float)
    return vectors_f64 / np.linalg.norm(vectors_f64, axis=1, keepdims=True)


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(cosines.clip(-1, 1))


def _fit_centroids(vectors: DataFrame) -> np.ndarray:
    """Fit about sqrt(n_vectors) centroids, up to `MAX_LISTS`, by spherical k-means on a sample."""
    n_vectors = vectors.count()
    n_lists = min(math.ceil(math.sqrt(n_vectors)), MAX_LISTS)
    hash_bucket = F.pmod(F.xxhash64("word"), F.lit(max(n_vectors, 1)))
    sample = vectors.filter(hash_bucket < n_lists * SAMPLE_PER_LIST).select(
        F.xxhash64("word"), "vector"
    )
    table = sample.toDF("order", "vector").toArrow().sort_by("order")
    points = _as_matrix(table["vector"].combine_chunks())
    centroids = points[:n_lists]
    for _ in range(_K_MEANS_STEPS):
        sums = 1e-3 * centroids
        for rows, nearest, _ in _iter_top_matches(points, centroids, 1):
            np.add.at(sums, nearest[:, 0], points[rows])
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _search_inverted_lists(
    top_n: int,
    asking: pa.Table,
    offered: pa.Table,
    centroids: np.ndarray,
    radii: np.ndarray,
) -> pa.Table:
    """For each query in `asking`, return the `top_n` matches from each list in `offered`.

    Lists and matches that cannot meet the query's similarity threshold, `floor`, are pruned.
    """
    offered = offered.sort_by("list")
    queries, candidates = (
        _as_matrix(table["vector"].combine_chunks()) for table in (asking, offered)
    )
    unit_queries = _normalize_vectors(queries)
    thresholds = asking["floor"].to_numpy() - _ROUNDING
    max_angles = _cosines_to_angles(thresholds - _ROUNDING)
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    list_ranges = np.unique(
        offered["list"].to_numpy(), return_index=True, return_counts=True
    )
    for list_id, start, size in zip(*list_ranges, strict=True) if len(queries) else ():
        min_angles = (
            _cosines_to_angles(
                unit_queries @ _normalize_vectors(centroids[[list_id]])[0]
            )
            - radii[list_id]
        )
        query_idx = np.flatnonzero(min_angles <= max_angles)
        for rows, top_idx, similarity in _iter_top_matches(
            queries[query_idx], candidates[start:][:size], top_n, thresholds[query_idx]
        ):
            row, rank = np.nonzero(similarity >= thresholds[query_idx[rows], None])
            matches.append(
                (
                    query_idx[rows[row]],
                    start + top_idx[row, rank],
                    similarity[row, rank],
                )
            )
    rows, top_idx, similarity = map(np.concatenate, zip(*matches, strict=True))
    word_columns = {
        "word": asking["word"].take(rows),
        "similar_word": offered["word"].take(top_idx),
    }
    return pa.table({**word_columns, "similarity": similarity})


def _iter_top_matches(
    queries: np.ndarray,
    targets: np.ndarray,
    n: int,
    thresholds: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield chunks of (query indexes, top `n` target indexes, similarities), best match first.

    Queries are skipped if no target meets their threshold.
    """
    n = min(n, len(targets))
    chunk_size = _SIMILARITIES_PER_CHUNK // max(len(targets), 1) + 1
    for start in range(0, len(queries) if n else 0, chunk_size):
        similarity = queries[start : start + chunk_size] @ targets.T
        query_idx = start + np.arange(len(similarity))
        if thresholds is not None:
            meets_threshold = similarity.max(axis=1) >= thresholds[query_idx]
            query_idx = query_idx[meets_threshold]
            similarity = similarity[meets_threshold]
        rows = np.arange(len(similarity))[:, None]
        top_idx = similarity.argpartition(-n)[:, -n:]
        top_idx = top_idx[rows, np.argsort(-similarity[rows, top_idx])]
        yield query_idx, top_idx, similarity[rows, top_idx]


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1 if len(vectors) else 1)
