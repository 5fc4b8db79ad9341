import random

import pytest

from tests.support import brute_force
from tests.support.compare import assert_rows_equal
from tests.support.tables import EDGE_CASE_TEXTS, make_lines_df, table
from wordfall.operators.text import phrase_sieve
from wordfall.operators.text.phrases import maximal_phrases


@pytest.mark.usefixtures("any_limits")
@pytest.mark.parametrize(
    ("seed", "alphabet", "more_than"), [(1, "ab", 10), (2, "abcde", 2)]
)
def test_maximal_phrases_match_brute_force_on_random_text(
    spark, seed, alphabet, more_than
):
    rng = random.Random(seed)
    passage = rng.choices(alphabet, k=40)
    texts = [" ".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(40)]
    texts += [
        " ".join(passage[rng.randrange(8) : 40 - rng.randrange(8)]) for _ in range(25)
    ]
    texts += EDGE_CASE_TEXTS
    phrases_df = maximal_phrases(make_lines_df(spark, texts), more_than=more_than)
    assert_rows_equal(phrases_df, brute_force.maximal_phrases(texts, more_than))


def test_long_repeated_passage_yields_single_phrase(spark):
    passage = " ".join(f"w{i}" for i in range(3000))
    texts = [f"before{i} {passage} after{i}" for i in range(11)]
    assert_rows_equal(
        maximal_phrases(make_lines_df(spark, texts)), [(passage, 3000, 11)]
    )


def test_counts_overlapping_occurrences(spark):
    assert_rows_equal(
        maximal_phrases(make_lines_df(spark, ["a " * 300])),
        [(" ".join("a" * 290), 290, 11)],
    )


def test_drops_subphrase_of_frequent_phrase_despite_standalone_occurrences(spark):
    texts = ["z a b c"] * 11 + ["y b c"] + ["b c"] * 20
    assert_rows_equal(
        maximal_phrases(make_lines_df(spark, texts)), [("z a b c", 4, 11)]
    )


def test_control_character_does_not_split_phrase_counts(spark):
    texts = ["a b c d", "a b c d e"] * 6 + ["a b c d\x01"]
    assert_rows_equal(
        maximal_phrases(make_lines_df(spark, texts)), [("a b c d", 4, 12)]
    )


def test_long_periodic_line_yields_exact_phrase(spark):
    phrases_df = maximal_phrases(make_lines_df(spark, ["tick tock " * 50_000]))
    assert_rows_equal(phrases_df, [(("tick tock " * 49_990).strip(), 99_980, 11)])


def test_rare_phrases_are_pruned_before_shuffle(spark):
    rows = [(f"a b c own{i} other{i}", 1) for i in range(200)] + [("x y", 11), ("", 20)]
    bounds = phrase_sieve.with_phrase_length_bounds(
        table(spark, rows, "text string, n bigint"), 10, 6
    ).collect()
    assert all(row.reach[0] >= 3 and row.reach[1] >= 2 for row in bounds if row.n == 1)
    assert sorted(row.reach for row in bounds if row.n > 1) == [[1], [2, 1]]
    assert (
        sum(max_length - 1 for row in bounds for max_length in row.reach) < 3 * 200 + 20
    )


def test_prefilter_hash_collisions_do_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(phrase_sieve, "MAX_CELLS", 1024)
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcdefghij", k=30)) for _ in range(600)]
    assert_rows_equal(
        maximal_phrases(make_lines_df(spark, texts)),
        brute_force.maximal_phrases(texts, 10),
    )
