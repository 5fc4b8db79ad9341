import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_text,
)
from wordfall.llm import quality
from wordfall.llm.quality import (
    FEATURES,
    count_features,
    fit_quality_model,
    minimize_risk,
)
from wordfall.llm.text_blocks import TextBlock


def make_low_quality_text(text, how):
    """Return synthetic low-quality text: all caps, symbols, a repeated word, or a navigation menu."""
    words = text.split()
    repeated_text = f"{words[0]} " * len(words)
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        repeated_text,
        " | ".join(words),
    ][how]


@pytest.mark.parametrize("one_in", [2, 8])
def test_detects_low_quality_text_without_negative_labels(spark, one_in):
    rng = random.Random(0)
    is_positive = {i: i % one_in > 0 for i in range(1200)}
    texts = {
        i: generate_text(i, rng.randint(3 if is_positive[i] else 50, 300))
        for i in is_positive
    }
    rows = [
        (i, text if is_positive[i] else make_low_quality_text(text, rng.randrange(4)))
        for i, text in texts.items()
    ]
    docs_df = make_documents_df(spark, rows)
    positive_labels = [(i, 1) for i in range(500) if is_positive[i]]

    model = fit_quality_model(
        docs_df, make_labels_df(spark, positive_labels, "quality"), max_examples=1000
    )
    assert 1 - 1 / one_in - 0.1 < model.prior < 1 - 1 / one_in + 0.02
    scores = (
        docs_df.filter("doc_id >= 500").select("doc_id", model.score("text")).collect()
    )
    assert np.mean([(score >= 0.3) == is_positive[i] for i, score in scores]) > 0.98


@pytest.mark.parametrize("n_bins, tolerance", [(None, 1e-3), (60, 0.02)])
def test_unlabelled_risk_includes_all_texts(spark, monkeypatch, n_bins, tolerance):
    if n_bins:
        monkeypatch.setattr(quality, "INPUT_BINS", n_bins)
    texts = [generate_text(i, 60 + i) for i in range(300)]
    texts[200:] = [
        make_low_quality_text(text, i % 4) for i, text in enumerate(texts[200:])
    ]
    positive_labels_df = make_labels_df(spark, [(i, 1) for i in range(40)], "quality")
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    model = fit_quality_model(docs_df, positive_labels_df, prior=0.6, max_examples=40)
    inputs = model.inputs(count_features(TextBlock(pa.array(texts))))
    assert model.weights == pytest.approx(
        minimize_risk(inputs[:40], inputs, 0.6), abs=tolerance
    )


def test_negative_class_risk_stays_non_negative():
    # With one feature per example, the unbiased risk estimate could decrease without bound.
    positives = np.eye(40)[:10]
    unlabelled = np.eye(40)[10:]
    weights = minimize_risk(positives, unlabelled, 0.5)
    negative_class_losses = [
        np.logaddexp(0, rows @ weights).mean() for rows in (unlabelled, positives)
    ]
    assert negative_class_losses[0] - 0.5 * negative_class_losses[1] > -0.05


def test_features_are_counted_per_text():
    counts = count_features(TextBlock(pa.array(["a a A a, É 12 #\n", "a", None])))
    first_counts = {
        feature: tuple(pair) for (feature, _), pair in zip(FEATURES, counts[0])
    }
    assert (
        first_counts["capitals"],
        first_counts["digits"],
        first_counts["symbols"],
    ) == ((3, 6), (2, 18), (1, 18))
    assert (first_counts["doubled_words"], first_counts["commonest_word"]) == (
        (2, 7),
        (2, 7),
    )
    assert counts[1:, -1].tolist() == [[0, 1], [0, 0]]


def test_edge_case_rows_get_valid_scores(spark):
    docs_df = make_documents_df(
        spark, [(i, generate_text(i, 50 + 9 * i)) for i in range(60)] + EDGE_CASE_TEXTS
    )
    positive_labels = [(i, 1) for i in [*range(0, 60, 2), 0, None, 9001, 9008, 777]]
    model = fit_quality_model(
        docs_df, make_labels_df(spark, positive_labels, "quality")
    )
    scores = dict(docs_df.select("text", model.score("text")).collect())
    assert all(0 <= score <= 1 for score in scores.values())
    assert scores[None] == scores[""] == scores[" \t\n"] == 0
    assert scores[LONG_TEXT] > 0.3


@pytest.mark.parametrize("rows", [[], [(1, "Some text.")]])
def test_score_is_neutral_without_positive_labels(spark, rows):
    model = fit_quality_model(
        make_documents_df(spark, rows), make_labels_df(spark, [], "quality")
    )
    assert (
        make_documents_df(spark, [(1, "Any text")])
        .select(model.score("text"))
        .first()[0]
        == 0.5
    )
