import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import make_lines_df, table
from wordfall.operators.text import bigrams, words

TEXTS = [
    "Listen, silent! ENLIST.",
    "  the\tthe  ",
    "",
    "?!",
    "a,b e.g. don't x:y",
    "end . Start",
    "Straße",
    None,
]


@pytest.fixture
def counts(spark):
    return words.word_counts(make_lines_df(spark, TEXTS))


def test_top_words_are_sorted_by_frequency_then_alphabetically(counts):
    singletons = "ab don't eg end enlist listen silent start straße".split()
    assert_rows_equal(
        words.top_words(counts),
        [("the", 2), *((word, 1) for word in singletons)],
        ordered=True,
    )


def test_longest_words_are_distinct_and_sorted_by_length_descending(counts):
    expected = "enlist listen silent straße don't start end the x:y ab".split()
    assert_rows_equal(
        words.longest_words(counts), [(w, len(w)) for w in expected], ordered=True
    )


def test_average_word_length_is_weighted_by_frequency(spark, counts):
    expected = [(50 / 12, 12, 50)]
    assert_rows_equal(
        words.average_word_length(words.tokens(make_lines_df(spark, TEXTS))), expected
    )
    assert_rows_equal(words.average_word_length(counts, weight="n"), expected)


def test_average_word_length_is_null_without_tokens(spark):
    assert_rows_equal(
        words.average_word_length(words.tokens(make_lines_df(spark, ["?"]))),
        [(None, 0, 0)],
    )


def test_repeated_word_forms_anagram_group_but_not_distinct_group(counts):
    distinct_group = ("eilnst", 3, 3, "enlist, listen, silent")
    assert_rows_equal(
        words.anagram_groups(counts),
        [("eht", 2, 1, "the", "2"), (*distinct_group, "1, 1, 1")],
    )
    assert_rows_equal(words.distinct_anagram_groups(counts), [distinct_group])


def test_bigrams_span_punctuation_but_not_line_breaks(spark):
    texts_df = table(spark, [(7, "A . b\r\n\nc\rd e, f")], "id int, text string")
    expected = [(7, 1, 1, "a b"), (7, 4, 1, "d e"), (7, 4, 2, "e f")]
    assert_rows_equal(bigrams.bigrams(texts_df, "text", ["id"]), expected)


def test_frequent_bigrams_require_more_than_ten_occurrences(spark):
    counts_df = bigrams.bigram_counts(
        make_lines_df(spark, ["p q"] * 11 + ["r s"] * 10 + ["a " * 12])
    )
    assert_rows_equal(bigrams.frequent_bigrams(counts_df), [("p q", 11), ("a a", 11)])


def test_cooccurrences_count_unordered_pairs_up_to_four_tokens_apart(spark):
    pairs_df = bigrams.cooccurrences(
        make_lines_df(spark, ["a b a", "c x x x x d"]), more_than=0
    )
    assert_rows_equal(pairs_df, [("a", "b", 2, 2), ("c", "x", 4, 1), ("d", "x", 4, 1)])
