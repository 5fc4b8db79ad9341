"""Tests for the LLM queries against the generated tables."""

import zlib
from collections import Counter

import numpy as np
import pytest

from tests.support.compare import assert_rows_equal
from wordfall.llm import queries


def compute_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicate_groups, queries.EXACT_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_leaks, queries.BENCHMARK_LEAKS_SQL),
    ],
    ids=["exact_duplicate_groups", "benchmark_leaks"],
)
def test_query_matches_reference_sql(spark, generated, ask, query, statement):
    assert ask(statement)
    assert_rows_equal(query(spark, generated), ask(statement))


@pytest.mark.parametrize(
    "query, prediction, truth, fold, accuracy",
    [
        (queries.quality_scores, "predicted", "quality FROM labels", (0, 5), 0.97),
        (queries.toxicity_scores, "predicted", "toxic FROM labels", (1, 3), 0.93),
        (queries.document_languages, "lang_pred", "lang FROM documents", (0, 5), 0.99),
    ],
)
def test_classifier_meets_accuracy_threshold_on_held_out_documents(
    spark, generated, ask, query, prediction, truth, fold, accuracy
):
    rows = query(spark, generated).collect()
    labels = dict(ask(f"SELECT doc_id, {truth}"))
    assert_rows_equal(
        [(row.doc_id,) for row in rows], ask("SELECT doc_id FROM documents")
    )
    assert all(
        row.held_out == (compute_fold(row.doc_id, fold[1]) == fold[0]) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    eval_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row[prediction] == labels[row.doc_id] for row in eval_rows])
        >= accuracy
    )


def test_sixteen_shards_are_balanced_within_largest_duplicate_group_size(
    spark, generated, ask
):
    shard_sizes = Counter()
    for row in queries.document_shards(spark, generated).collect():
        shard_sizes[row.shard] += row.size
    group_sizes = [
        size
        for (size,) in ask("SELECT sum(strlen(text) + 1) FROM documents GROUP BY text")
    ]
    assert sorted(shard_sizes) == list(range(16)) and shard_sizes.total() == sum(
        group_sizes
    )
    assert all(
        abs(size - sum(group_sizes) / 16) <= max(group_sizes)
        for size in shard_sizes.values()
    )
