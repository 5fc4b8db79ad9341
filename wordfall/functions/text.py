"""Expressions for line splitting, tokenization, word pairs and anagram signatures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation removed during tokenization. Colons, quotes and hyphens remain part of words.
PUNCTUATION_PATTERN = "[,.?!;]"

# Word delimiters: space and U+0009 to U+000D. A no-break space is not a delimiter.
WORD_SEPARATORS = r"[ \t-\r]+"


def split_into_lines(text: Column | str) -> Column:
    """Split text into lines on CRLF, CR or LF."""
    for line_ending in ("\r\n", "\r"):
        text = F.replace(text, F.lit(line_ending), F.lit("\n"))
    return F.split(text, "\n")


def split_into_words(
    text: Column | str, punctuation_pattern: str = PUNCTUATION_PATTERN
) -> Column:
    """Tokenize text into lowercase words, preserving order. Null input returns null.

    Punctuation is removed rather than replaced with a space, so "a,b" becomes the single word "ab".
    """
    cleaned = F.lower(F.regexp_replace(text, punctuation_pattern, ""))
    return F.array_remove(F.split(cleaned, WORD_SEPARATORS), "")


def extract_word_pairs(words: Column | str, offset: Column | int = 1) -> Column:
    """Return all (word1, word2) pairs that are `offset` positions apart in an array of words."""
    n_pairs = F.greatest(F.size(words) - offset, F.lit(0))
    return F.arrays_zip(
        F.slice(words, 1, n_pairs).alias("word1"),
        F.slice(words, 1 + offset, n_pairs).alias("word2"),
    )


def pair_with_next_word(words: Column | str) -> Column:
    """Pair each word (`word1`) with its successor (`word2`), which is null for the last word."""
    return extract_word_pairs(F.array_append(words, None))


def bigram(word1: Column | str = "word1", word2: Column | str = "word2") -> Column:
    """Concatenate two words with a single space."""
    return F.concat(word1, F.lit(" "), word2)


def code_point_length(text: Column | str) -> Column:
    """Return the length in code points, so an emoji or a combining mark counts as one."""
    return F.length(text).cast("bigint")


def anagram_signature(word: Column | str) -> Column:
    """Sort a word's code points in ascending order, giving a signature shared by its anagrams."""
    return F.array_join(F.sort_array(F.split(word, "")), "")
