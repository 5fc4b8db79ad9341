import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_rows
from tests.support.tables import make_lines_df
from wordfall.operators.models import word_vectors


@pytest.mark.parametrize("broadcast_words", [0, 12, 1000])
def test_vectors_match_ppmi_regardless_of_broadcast_limit(
    spark, monkeypatch, broadcast_words
):
    monkeypatch.setattr(word_vectors, "BROADCAST_WORDS", broadcast_words)
    rng = random.Random(0)
    words = [f"w{i}" for i in range(30)]
    texts = [
        rng.choices(range(30), range(30, 0, -1), k=rng.randrange(9)) for _ in range(200)
    ]
    counts = np.zeros((30, 30))
    for text in texts:
        for i, target in enumerate(text):
            for context in text[i + 1 : i + 5]:
                counts[[target, context], [context, target]] += target != context
    totals = counts.sum(axis=1)
    expected_counts = np.outer(totals, totals**0.75) / (totals**0.75).sum()
    ppmi = np.log(np.maximum(counts / np.maximum(expected_counts, 1e-30), 1))
    hash_by_word = dict(
        collect_rows(make_lines_df(spark, words).select("line", F.xxhash64("line")))
    )
    hashes = np.array([hash_by_word[word] for word in words])
    frequent_ids = np.flatnonzero(
        np.bincount([word for text in texts for word in text]) >= 5
    )
    expected = (ppmi[frequent_ids] * np.sign(hashes)) @ np.eye(1024)[hashes % 1024]
    expected /= np.linalg.norm(expected, axis=1, keepdims=True)

    corpus_df = make_lines_df(
        spark, [None, *(" ".join(words[i] for i in text) for text in texts)]
    )
    vector_by_word = dict(collect_rows(word_vectors.word_vectors(corpus_df)))
    actual = np.array([vector_by_word.pop(words[i]) for i in frequent_ids])
    assert not vector_by_word
    np.testing.assert_allclose(actual @ actual.T, expected @ expected.T, atol=2e-3)
