import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_labels_df,
    generate_text,
)
from wordfall.llm.boosting import fit_isotonic, fit_trees
from wordfall.llm.text_blocks import TextBlock, hash_spans
from wordfall.llm.toxicity import Lexicon, dense_features, fit_toxicity_model

# Synthetic insults for testing.
INSULTS = ["grobnik", "snarfle", "blotwit", "dunklo"]


def with_insults(text, rng):
    words = text.split()
    for _ in range(2 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    texts = [generate_text(i, rng.randint(10, 200)) for i in range(900)]
    rows = [
        (i, with_insults(text, rng) if i % 6 == 0 else text)
        for i, text in enumerate(texts)
    ]
    return make_documents_df(spark, rows + EDGE_CASE_TEXTS)


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(i, int(i % 6 == 0)) for i in range(600)]
    labels += [(0, 0), (1, None), (None, 1), (9001, 0), (9008, 0), (9008, 0), (7777, 1)]
    return fit_toxicity_model(
        corpus, make_labels_df(spark, labels, "toxic"), max_examples=500
    )


def test_classifies_held_out_documents(corpus, model):
    scores_df = corpus.where("doc_id BETWEEN 600 AND 899").select(
        "doc_id", model.score("text")
    )
    assert (
        np.mean([(score >= 0.7) == (i % 6 == 0) for i, score in scores_df.collect()])
        > 0.99
    )


def test_detects_obfuscated_inflected_and_trailing_insults(spark, model):
    prefix = generate_text("start", 60)
    texts = [
        f"{prefix} gr0bn1k $narfl3",
        f"{prefix} BLOTWITS, snarfles!",
        LONG_TEXT + " dunklo" * 4000,
    ]
    scores = (
        make_documents_df(spark, list(enumerate(texts)))
        .select(model.score("text"))
        .collect()
    )
    assert all(score >= 0.7 for (score,) in scores)


def test_edge_case_rows_get_low_scores(spark, model):
    scores = dict(
        make_documents_df(spark, EDGE_CASE_TEXTS)
        .select("text", model.score("text"))
        .collect()
    )
    assert all(0 <= score < 0.3 for score in scores.values())
    assert scores[None] == scores[""] == scores["?!"] == 0


@pytest.mark.parametrize(
    "rows, labels", [([], [(1, 1)]), ([(1, "a")], []), ([(1, "a")], [(1, 0)])]
)
def test_score_is_near_zero_without_toxic_examples(spark, rows, labels):
    model = fit_toxicity_model(
        make_documents_df(spark, rows), make_labels_df(spark, labels, "toxic")
    )
    assert (
        make_documents_df(spark, [(1, "grobnik")])
        .select(model.score("text"))
        .first()[0]
        < 0.01
    )


def test_dense_features_match_hand_computed_values():
    term_block = TextBlock(pa.array(["grobnik"]))
    lexicon = Lexicon(
        pd.Index(hash_spans(term_block.data, np.array([1]), np.array([8]))),
        np.array([0.8]),
    )
    block = TextBlock(pa.array(["YOU are sooo gr0bnik!!", "Grobnik", "you"]))
    features = {
        name: values.tolist() for name, values in dense_features(block, lexicon).items()
    }
    assert features["strong_terms"] == [0.25, 1, 0] and features["severe_terms"] == [
        0,
        0,
        0,
    ]
    assert features["second_person"] == [0.25, 0, 1]
    assert features["closest_address"] == [0.25, 0, 0]
    assert features["shouted_words"] == features["disguised_words"] == [0.25, 0, 0]
    assert features["exclamations"] == [0.5, 0, 0] and features[
        "stretched_letters"
    ] == [0.25, 0, 0]


def test_trees_learn_feature_interaction():
    inputs = np.random.default_rng(0).random((3000, 3))
    labels = ((inputs[:, 0] > 0.3) ^ (inputs[:, 2] > 0.6)).astype(float)
    trees = fit_trees(inputs[:2000], labels[:2000])
    assert np.mean((trees.margins(inputs[2000:]) > 0) == labels[2000:]) > 0.97


def test_isotonic_calibration_matches_max_min_formula():
    rng = np.random.default_rng(1)
    scores = np.sort(rng.random(40))
    labels = (rng.random(40) < scores).astype(float)
    expected = [
        max(min(labels[a : b + 1].mean() for b in range(i, 40)) for a in range(i + 1))
        for i in range(40)
    ]
    assert np.interp(scores, *fit_isotonic(scores, labels)) == pytest.approx(expected)
