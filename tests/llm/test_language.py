import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)
from wordfall.llm.language import MAX_NGRAM_ORDER, fit_language_model
from wordfall.llm.text_blocks import TextBlock

TRAINING_ROWS = [
    (i, generate_text(i, 60, lang), lang) for lang in SYLLABLES for i in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    unusable_rows = [
        (1, None, "zz"),
        (2, "123", "zz"),
        (None, "No language", None),
        TRAINING_ROWS[0],
    ]
    return fit_language_model(make_documents_df(spark, TRAINING_ROWS + unusable_rows))


def predict_languages(spark, model, texts):
    predictions_df = make_documents_df(spark, list(enumerate(texts))).select(
        "text", model.predict("text")
    )
    return {text: tuple(prediction) for text, prediction in predictions_df.collect()}


def features(word, order):
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def extract_words(text):
    return regex.findall(r"[\p{L}\p{M}]+", text.lower())


def test_evidence_matches_per_word_ngram_backoff(model):
    orders = [0, *range(MAX_NGRAM_ORDER, 0, -1)]
    counts = {order: {lang: Counter() for lang in SYLLABLES} for order in orders}
    for _, text, lang in TRAINING_ROWS:
        for order in orders:
            counts[order][lang].update(
                f for word in extract_words(text) for f in features(word, order)
            )

    def score_word(word):
        for order in orders:
            lang_counts = counts[order].values()
            unseen_prob = 0.1 / max(count.total() for count in lang_counts)
            if known_features := [
                f
                for f in features(word, order)
                if any(f in count for count in lang_counts)
            ]:
                return [
                    np.mean(
                        [
                            math.log(max(count[f] / count.total() / unseen_prob, 1))
                            for f in known_features
                        ]
                    )
                    for count in lang_counts
                ]
        return [0, 0, 0]

    texts = [
        "Ka, ko!",
        "kakakakakaka SCHLÖZÜBERACH",
        "qk zq 漢 q",
        generate_text("new", 50, "cc"),
    ]
    expected = [
        np.sum([score_word(word) for word in words], axis=0) / math.sqrt(len(words))
        for words in map(extract_words, texts)
    ]
    assert model.languages == list(SYLLABLES)
    assert model.evidence(TextBlock(pa.array(texts))) == pytest.approx(
        np.array(expected), rel=1e-5
    )


def test_small_training_sample_covers_all_languages_and_classifies_unseen_texts(spark):
    skewed_rows = [(i, generate_text(f"hot{i}", 200), "aa") for i in range(300)]
    model = fit_language_model(
        make_documents_df(spark, TRAINING_ROWS + skewed_rows), max_training_bytes=6000
    )
    assert len(model.orders[0].features) < 1200
    rng = random.Random(0)
    expected = {
        generate_text(-i, rng.randint(2, 30), lang): lang
        for lang in SYLLABLES
        for i in range(1, 60)
    }
    assert {
        text: lang
        for text, (lang, _) in predict_languages(spark, model, expected).items()
    } == expected


def test_edge_case_predictions_use_full_text(spark, model):
    mixed_language_text = generate_text(0, 2000, "bb") + " " + LONG_TEXT
    predictions = predict_languages(
        spark,
        model,
        [*(text for _, text in EDGE_CASE_TEXTS), "́ 12", "漢", mixed_language_text],
    )
    assert {predictions[text] for text in [None, "", " \t\n", "?!", "́ 12"]} == {
        ("und", 0.0)
    }
    assert predictions["漢"] == ("aa", pytest.approx(1 / 3))
    assert predictions[mixed_language_text] == ("aa", pytest.approx(1))


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(make_documents_df(spark, []))
    assert predict_languages(spark, model, ["ka ko"]) == {"ka ko": ("und", 0.0)}
