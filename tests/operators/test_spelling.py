import random

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import table
from wordfall.operators.text.spelling import spelling_suggestions

LETTERS = "abß🙂"


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def misspell(word, rng):
    for _ in range(rng.randint(1, 3)):
        index = rng.randint(0, len(word))
        word = (
            word[:index]
            + rng.choice(["", *LETTERS])
            + word[index + rng.randint(0, 1) :]
        )
    return word or "x"


@pytest.mark.usefixtures("any_limits")
def test_suggestions_match_brute_force(spark):
    rng = random.Random(0)
    lengths = [*range(1, 12)] * 6 + [20, 33, 60]
    vocabulary = {
        "".join(rng.choices(LETTERS, k=length)): rng.randint(1, 2) for length in lengths
    }
    query_counts = {
        misspell(word, rng): rng.randint(1, 9) for word in [*vocabulary] * 3
    }

    expected = []
    for word in query_counts.keys() - vocabulary.keys():
        candidates = sorted(
            (d, -n, candidate)
            for candidate, n in vocabulary.items()
            if (d := edit_distance(word, candidate)) <= 2
        )
        best_match = (
            (candidates[0][2], candidates[0][0], -candidates[0][1])
            if candidates
            else (None, None, None)
        )
        expected.append((word, query_counts[word], len(candidates), *best_match))
    count_dfs = (
        table(spark, list(counts.items()), "word string, n bigint")
        for counts in (query_counts, vocabulary)
    )
    assert_rows_equal(spelling_suggestions(*count_dfs), expected)


def test_transposition_counts_as_two_edits_in_long_word(spark):
    prefix = "ab" * 2000
    vocabulary_df = table(
        spark, [(prefix + "xy", 1), (prefix + "yxz", 1)], "word string, n bigint"
    )
    queries_df = table(spark, [(prefix + "yx", 5)], "word string, n bigint")
    assert_rows_equal(
        spelling_suggestions(queries_df, vocabulary_df),
        [(prefix + "yx", 5, 2, prefix + "yxz", 1, 1)],
    )
