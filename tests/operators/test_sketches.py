import random
from collections import Counter

import pytest

from tests.support import brute_force
from tests.support.compare import collect_rows
from tests.support.tables import EDGE_CASE_TEXTS, make_lines_df, table
from wordfall.operators.text import sketches


@pytest.fixture(scope="module")
def texts():
    """Return texts with a heavy-tailed vocabulary too large for the sketches to count exactly."""
    rng = random.Random(5)
    ranks = [[int(100_000 ** rng.random()) for _ in range(20)] for _ in range(8000)]
    return [" ".join(f"w{rank}" for rank in line) for line in ranks] + EDGE_CASE_TEXTS


@pytest.mark.usefixtures("any_limits")
def test_heavy_hitter_bigrams_have_full_recall_and_bounded_error(spark, texts):
    exact_counts = Counter(
        {" ".join(pair): n for pair, n in brute_force.bigram_counts(texts).items()}
    )
    total = exact_counts.total()
    heavy_hitters = collect_rows(
        sketches.heavy_hitter_bigrams(make_lines_df(spark, texts))
    )

    assert len(exact_counts) > 50_000
    assert {bigram for bigram, n in exact_counts.items() if n >= total / 2000} <= {
        row[0] for row in heavy_hitters
    }
    for bigram, estimate, reported_total in heavy_hitters:
        assert exact_counts[bigram] >= total / 4000
        assert abs(estimate - exact_counts[bigram]) < total / 8000
        assert reported_total == total


def test_vocabulary_sizes_are_within_five_percent(spark, texts):
    texts_by_genre = {
        "large": texts[:7000],
        None: texts[7000:],
        "one word": ["a"],
        "wordless": [None, "?"],
    }
    rows = [
        (genre, text)
        for genre, group_texts in texts_by_genre.items()
        for text in group_texts
    ]
    corpus_df = table(spark, rows, "genre string, line string")
    sketches_df = sketches.vocabulary_sketches(corpus_df, "genre")
    sizes = collect_rows(sketches.vocabulary_sizes(sketches_df, "genre"))

    assert {row[:2] for row in sizes} == {
        (True, None),
        *((False, genre) for genre in texts_by_genre),
    }
    for is_total, genre, n_words, distinct_words, distinct_bigrams in sizes:
        group_texts = [text for _, text in rows] if is_total else texts_by_genre[genre]
        exact_counts = brute_force.word_counts(group_texts)
        assert n_words == exact_counts.total()
        assert distinct_words == pytest.approx(len(exact_counts), rel=0.05)
        assert distinct_bigrams == pytest.approx(
            len(brute_force.bigram_counts(group_texts)), rel=0.05
        )


def test_count_min_never_underestimates_and_rarely_exceeds_error_bound(spark, texts):
    exact_counts = brute_force.word_counts(texts)
    query_words = [*list(exact_counts)[:3000], *(f"unknown{i}" for i in range(1000))]
    sketch_df = sketches.count_min_sketch(make_lines_df(spark, texts))
    words_df = table(spark, [(word,) for word in query_words * 2], "word string")
    estimates = collect_rows(sketches.estimate_word_counts(words_df, sketch_df))

    assert sorted(word for word, _, _ in estimates) == sorted(query_words)
    assert {total for _, _, total in estimates} == {exact_counts.total()}
    errors = [estimate - exact_counts[word] for word, estimate, _ in estimates]
    assert min(errors) >= 0
    assert (
        sum(error > exact_counts.total() / 10_000 for error in errors)
        <= len(errors) / 100
    )
    assert sketch_df.count() <= sketches.COUNT_MIN_DEPTH * sketches.COUNT_MIN_WIDTH
