import math

import numpy as np
import pytest

from tests.support.compare import collect_rows
from tests.support.tables import table
from wordfall.operators.models import lda


def test_digamma_matches_log_gamma_derivative():
    points = np.array([0.6, 1, 2.5, 40, 3000])
    derivatives = [
        (math.lgamma(x + 1e-4) - math.lgamma(x - 1e-4)) / 2e-4 for x in points
    ]
    assert np.log(lda._exp_digamma(points)) == pytest.approx(derivatives, abs=1e-6)


@pytest.mark.parametrize(
    "evenness, weight", [(100, 3), (0.3, 3), (100, 5000), (0.3, 5000)]
)
def test_topic_distributions_converge_in_few_iterations(monkeypatch, evenness, weight):
    rng = np.random.default_rng(0)
    exp_digamma = lda._exp_digamma
    calls = []
    likelihoods = lda._exp_dirichlet_expectation(
        1 + 100 * rng.gamma(evenness, 1 / evenness, (8, 500))
    )
    weights = (weight * rng.random((40, 200))).astype(np.float32)
    term_likelihoods = lda._gather_likelihoods(
        likelihoods, rng.integers(0, 500, weights.shape), weights
    )
    monkeypatch.setattr(
        lda, "_exp_digamma", lambda x: calls.append(1) or exp_digamma(x)
    )
    gamma = lda._settled(term_likelihoods, weights)

    topic_scores = term_likelihoods * exp_digamma(gamma)[:, :, None]
    next_gamma = 1 + (topic_scores * (weights / topic_scores.sum(axis=1))[:, None]).sum(
        axis=2
    )
    assert np.abs(next_gamma - gamma).mean(axis=1).max() < 1e-3
    assert len(calls) < 25


def test_topic_distributions_are_independent_of_chunking_and_partitioning(
    spark, monkeypatch
):
    rng = np.random.default_rng(1)
    files = [
        (i, rng.integers(0, 20, rng.integers(2, 30)).tolist())
        for i in [None, *range(30)]
    ]

    def fit_distributions(chunks):
        rows = [
            (file_id, features, [2.0] * len(features)) for file_id, features in chunks
        ]
        chunks = table(
            spark, rows, "file_id bigint, feature array<int>, weight array<double>"
        )
        by_file = dict(
            collect_rows(
                lda.fit_topic_distributions(
                    chunks, 500, n_features=20, n_topics=3, steps=2
                )
            )
        )
        return [by_file[file_id] for file_id, _ in files]

    unchunked = fit_distributions(files)
    monkeypatch.setattr(lda, "ENTRIES_PER_TASK", 70)
    chunked = fit_distributions(
        [(file_id, features[i::2]) for i in (0, 1) for file_id, features in files]
    )
    np.testing.assert_allclose(chunked, unchunked, atol=1e-3)
