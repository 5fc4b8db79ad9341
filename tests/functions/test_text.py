import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import brute_force
from wordfall.functions.text import (
    pair_with_next_word,
    code_point_length,
    split_into_lines,
    extract_word_pairs,
    anagram_signature,
    split_into_words,
)
from wordfall.sources.tables import create_literal_df

EDGE_CASE_CHARACTERS = "aB,.?!;:- \t\x0b\x0c\x1c\x85ßÉ\N{GRINNING FACE}"


def evaluate(spark, expression, *texts):
    df = create_literal_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression).collect()]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Listen, silent! ENLIST.", ["listen", "silent", "enlist"]),
        ("a,b e.g. don't x:y well-to-do", ["ab", "eg", "don't", "x:y", "well-to-do"]),
        (" a\tb\nc\x0bd\x0ce\rf ", list("abcdef")),
        ("no\N{NO-BREAK SPACE}break", ["no\N{NO-BREAK SPACE}break"]),
        ("Straße STRASSE ÉTÉ", ["straße", "strasse", "été"]),
        ("?! ; .", []),
        ("", []),
        (None, None),
    ],
)
def test_split_into_words(spark, text, expected):
    assert evaluate(spark, split_into_words("text"), text) == [expected]


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS, min_size=1), max_size=30))
def test_split_into_words_matches_python_reference(spark, texts):
    assert evaluate(spark, split_into_words("text"), *texts) == brute_force.split_lines(
        texts
    )


def test_lines_split_only_on_cr_and_lf(spark):
    text = "a\r\nb\rc\n\nd\x0ce\N{LINE SEPARATOR}f\n\r"
    assert evaluate(spark, split_into_lines("text"), text) == [
        ["a", "b", "c", "", "d\x0ce\N{LINE SEPARATOR}f", "", ""]
    ]


@pytest.mark.parametrize(
    ("text", "gap", "expected"),
    [
        ("a b c", 1, [("a", "b"), ("b", "c")]),
        ("a b c", 2, [("a", "c")]),
        ("a b c", 5, []),
        ("a", 1, []),
        ("", 1, []),
    ],
)
def test_extract_word_pairs(spark, text, gap, expected):
    assert evaluate(spark, extract_word_pairs(split_into_words("text"), gap), text) == [
        expected
    ]


def test_last_word_is_paired_with_null(spark):
    word_pairs = evaluate(
        spark, pair_with_next_word(split_into_words("text")), "a b", ""
    )
    assert word_pairs == [[("a", "b"), ("b", None)], []]


def test_length_and_anagram_signature_use_code_points(spark):
    word = (
        "\N{GRINNING FACE}\N{FULLWIDTH LATIN SMALL LETTER Z}e\N{COMBINING ACUTE ACCENT}"
    )
    length_and_signature = F.struct(
        code_point_length("text"), anagram_signature("text")
    )
    assert evaluate(spark, length_and_signature, word) == [(4, "".join(sorted(word)))]
