import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support.compare import assert_rows_equal
from wordfall.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from wordfall.llm.weighted_minhash import WeightedVectors, compute_weighted_minhash


def count_shingles(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def compute_tfidf_weights(counts, idf):
    tf = {shingle: 1 + math.log(n) for shingle, n in counts.items()}
    idf_cap = sum(tf[shingle] * idf[shingle] for shingle in tf) / max(
        sum(tf.values()), 1
    )
    return Counter(
        {shingle: tf[shingle] * min(idf[shingle], idf_cap) for shingle in tf}
    )


def brute_force_clusters(rows):
    counts = {text or "": count_shingles(text or "") for _, text in rows}
    doc_freq = Counter(
        shingle for shingle_counts in counts.values() for shingle in shingle_counts
    )
    idf = {
        shingle: 1 + math.log((1 + len(counts)) / (1 + n))
        for shingle, n in doc_freq.items()
    }
    vectors = {
        text: compute_tfidf_weights(shingle_counts, idf)
        for text, shingle_counts in counts.items()
    }
    total_weights = {text: vector.total() for text, vector in vectors.items()}
    clusters = {text: {text} for text in counts}
    for a, b in combinations(sorted(counts, key=len), 2):
        intersection = (vectors[a] & vectors[b]).total()
        if (
            intersection
            and intersection / (total_weights[a] + total_weights[b] - intersection)
            >= 0.8
        ):
            merged = clusters[a] | clusters[b]
            clusters.update(dict.fromkeys(merged, merged))
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") in clusters[text or ""]
        ]
        yield doc_id, min((i for i in ids if i is not None), default=None), len(ids)


@pytest.mark.usefixtures("any_limits")
def test_clusters_match_brute_force(spark):
    rng = random.Random(0)
    base_text = generate_text("crowd", 300)
    footer = generate_text("footer", 80)
    texts = [base_text] * 30 + [f"{generate_text(i, 15)} {footer}" for i in range(20)]
    for i in range(60):
        variant = replace_words(base_text, rng.sample(range(300), 1 + i % 4), f"v{i}")
        # Some variants are too dissimilar to join the main cluster and only match a text derived from them.
        texts += [variant, replace_words(variant, [rng.randrange(300)], f"w{i}")][
            : 1 + (i % 3 == 0)
        ]
    texts += [
        replace_words(generate_text("chain", 200), range(5, 20 * i, 20), "c")
        for i in range(10)
    ]
    texts += [generate_text(i, 60) for i in range(100, 140)] + [
        generate_text(100, 60).upper(),
        "KO!",
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_TEXTS,
        (9100, LONG_TEXT + " The end."),
        (9101, LONG_TEXT[:400_000]),
    ]

    result = find_near_duplicates(make_documents_df(spark, rows)).collect()
    assert_rows_equal([row[:3] for row in result], brute_force_clusters(rows))
    representatives = [row for row in result if row.kept]
    assert all(row.doc_id == row.cluster_id for row in representatives)
    assert sum(row.cluster_size for row in representatives) == len(rows)


def test_finds_all_near_duplicates_in_large_cluster(spark):
    original = generate_text("original", 150)
    variants = [
        replace_words(original, {10 + i % 60, 80 + i % 53}, f"v{i}") for i in range(300)
    ]
    texts = [original, *variants, *(generate_text(i, 40) for i in range(600))]
    result_df = find_near_duplicates(make_documents_df(spark, list(enumerate(texts))))
    expected = [(i, 0 if i <= len(variants) else i) for i in range(len(texts))]
    assert_rows_equal(result_df.select("doc_id", "cluster_id"), expected)


def test_boilerplate_and_repeated_lines_do_not_dominate_similarity(spark):
    footers = [generate_text(name, 30) for name in "ab"]
    body = generate_text("body", 150)
    line = generate_text("line", 8)
    texts = [f"{body} {footer}" for footer in footers]
    texts += [
        generate_text("refrain", 300) + f" {line}" * n_repeats for n_repeats in (3, 30)
    ]
    texts += [f"{generate_text(i, 20)} {footers[i % 2]}" for i in range(100)]
    result_df = find_near_duplicates(make_documents_df(spark, list(enumerate(texts))))
    assert_rows_equal(
        result_df.filter("NOT kept").select("doc_id", "cluster_id"), [(1, 0), (3, 2)]
    )


def test_minhash_collision_rate_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    shingles = rng.integers(0, 2**64, 600, np.uint64)
    weights_a = rng.gamma(1, 4, 600).astype(np.float32)
    weights_b = weights_a * rng.choice([0, 0.5, 1, 1, 2], 600).astype(np.float32)
    vectors = WeightedVectors(
        np.tile(shingles, 2),
        np.append(weights_a, weights_b),
        np.array([0, 600, 1200]),
        None,
    )
    [similarity] = vectors.similarities(0, np.array([1]))
    assert similarity == pytest.approx(
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    signatures = compute_weighted_minhash(
        shingles, weights_a, 4000
    ), compute_weighted_minhash(shingles[::-1], weights_b[::-1], 4000)
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        similarity, abs=0.025
    )


def test_identical_vectors_are_linked_with_n_minus_one_edges():
    vectors = WeightedVectors(
        np.zeros(500, np.uint64), np.ones(500), np.arange(501), np.zeros((500, 2))
    )
    assert len(list(vectors.links(np.arange(500), np.arange(500), 0.8))) == 499


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    rows = [
        (4, text),
        (2, text + " More.", "b"),
        (2, text + " More.", "a"),
        (None, text),
    ]
    docs_df = make_documents_df(
        spark, [*rows, (4, other_text), (None, None), (None, "")]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "lang"), [(2, "a"), (4, None), (None, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0
