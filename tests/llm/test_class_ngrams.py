import random
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df
from tests.support.compare import assert_rows_equal
from wordfall.llm import word_classes
from wordfall.llm.class_ngrams import score_with_class_ngrams, transition_probabilities
from wordfall.llm.text_blocks import TextBlock
from wordfall.llm.word_classes import (
    END_CLASS,
    RARE_CLASS,
    run_exchange_clustering,
    learn_word_classes,
    tokenize_block,
)

WORDS_BY_POS_TAG = {
    pos_tag: [f"{pos_tag}{i}" for i in range(n)]
    for pos_tag, n in [("det", 9), ("noun", 14), ("verb", 12)]
}


def generate_sentence(seed):
    """Generate a sentence from a toy determiner-noun-verb grammar."""
    rng = random.Random(seed)
    candidates_by_position = list(WORDS_BY_POS_TAG.values()) * rng.randint(1, 5)
    return " ".join(
        rng.choices(words, range(len(words), 0, -1))[0]
        for words in candidates_by_position
    )


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def get_word_classes(words, vocabulary):
    hashes, offsets = tokenize_block(TextBlock(pa.array(list(words), pa.binary())))
    class_by_hash = {row.word: row.word_class for row in vocabulary.collect()}
    return dict(zip(words, map(class_by_hash.get, hashes[offsets[:-1]].tolist())))


def log_likelihood(bigrams, classes):
    membership = np.eye(classes.max() + 1)[classes]
    class_bigrams = membership.T @ bigrams @ membership
    sums = [
        (n * np.log(np.maximum(n, 1))).sum()
        for n in (class_bigrams, class_bigrams.sum(0), class_bigrams.sum(1))
    ]
    return sums[0] - sums[1] - sums[2]


def test_exchange_clustering_converges_to_local_optimum():
    bigrams = np.random.default_rng(0).integers(0, 4, (16, 16)).astype(float) ** 3
    initial_classes = np.array([0, 1, *[2, 3, 4, 5] * 3, 2, 3])
    classes = run_exchange_clustering(bigrams, initial_classes, 6)
    best_score = log_likelihood(bigrams, classes)
    assert classes[:2].tolist() == [0, 1] and best_score > log_likelihood(
        bigrams, initial_classes
    )
    for word in range(2, 16):
        for candidate_class in range(2, 6):
            reassigned = np.where(np.arange(16) == word, candidate_class, classes)
            assert log_likelihood(bigrams, reassigned) <= best_score + 1e-6


def test_core_and_non_core_words_cluster_by_pos_tag(spark):
    docs = make_documents_df(
        spark, [(i, generate_sentence(i)) for i in range(900)] + [(0, "rarity")]
    )
    vocabulary = learn_word_classes(docs, n_classes=5, n_core_words=28)
    classes_per_tag = [
        set(get_word_classes([w.encode() for w in words], vocabulary).values())
        for words in WORDS_BY_POS_TAG.values()
    ]
    assert sorted(map(sorted, classes_per_tag)) == [[2], [3], [4]]
    assert get_word_classes([b"rarity", b""], vocabulary) == {
        b"rarity": RARE_CLASS,
        b"": END_CLASS,
    }


@pytest.mark.usefixtures("any_limits")
def test_words_without_core_neighbours_cluster_by_non_core_neighbours(spark):
    # Two sentence templates whose middle words are never adjacent to the four most frequent words.
    rng = random.Random(0)
    templates = ["a b{} c{} d{} e", "v w{} x{} y{} z"]
    rows = [
        (i, templates[i % 2].format(*rng.choices(range(6), k=3))) for i in range(400)
    ]
    vocabulary = learn_word_classes(
        make_documents_df(spark, rows), n_classes=16, n_core_words=4
    )
    c_classes, x_classes = (
        set(
            get_word_classes(
                [f"{prefix}{i}".encode() for i in range(6)], vocabulary
            ).values()
        )
        for prefix in "cx"
    )
    assert c_classes.isdisjoint(x_classes) and RARE_CLASS not in c_classes | x_classes


@pytest.mark.parametrize("order, limits", [(2, "spark"), (3, "tiny_limits")])
def test_scores_match_per_token_reference(spark, request, order, limits):
    request.getfixturevalue(limits)
    rows = [(i, generate_sentence(i)) for i in range(200)] + [
        (201, "DET1\x0bÉ é x"),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents_df(spark, rows)
    is_training = F.col("doc_id") % 4 != 2
    training_sequences = [
        tokenize(text)
        for doc_id, text in rows
        if doc_id is not None and doc_id % 4 != 2
    ]
    token_counts = Counter(token for tokens in training_sequences for token in tokens)
    class_by_token = get_word_classes(
        token_counts, learn_word_classes(docs.filter(is_training), 6)
    )

    def get_class_ngrams(tokens):
        class_sequence = [END_CLASS] * (order - 1) + [
            class_by_token.get(token, RARE_CLASS) for token in tokens
        ]
        return [tuple(class_sequence[i : i + order]) for i in range(len(tokens))]

    ngram_counts = np.zeros((6,) * order)
    class_counts = np.zeros(6)
    for ngram in (
        ngram for tokens in training_sequences for ngram in get_class_ngrams(tokens)
    ):
        ngram_counts[ngram] += 1
        class_counts[ngram[-1]] += 1
    oov_pseudocount = list(token_counts.values()).count(1) + 1
    class_counts[RARE_CLASS] += oov_pseudocount
    transition_probs = transition_probabilities(ngram_counts, class_counts > 0)
    total_tokens = token_counts.total()
    assert transition_probs.sum(axis=-1) == pytest.approx(1)

    def make_expected_row(doc_id, tokens):
        base_score = sum(
            log10((token_counts[token] + 1) / (total_tokens + len(token_counts) + 1))
            for token in tokens
        )
        score = sum(
            log10(
                transition_probs[ngram]
                * (token_counts[token] or oov_pseudocount)
                / class_counts[ngram[-1]]
            )
            for token, ngram in zip(tokens, get_class_ngrams(tokens))
        )
        return (
            doc_id,
            len(tokens),
            sum(token in token_counts for token in tokens),
            total_tokens,
            base_score,
            score,
        )

    result = score_with_class_ngrams(docs, is_training, order, n_classes=6).drop(
        "perplexity"
    )
    assert_rows_equal(
        result, [make_expected_row(doc_id, tokenize(text)) for doc_id, text in rows]
    )


def test_held_out_text_has_lower_perplexity_than_reversed_text(spark):
    held_out_text = " ".join(map(generate_sentence, range(-9, 0)))
    rows = [(i, generate_sentence(i)) for i in range(900)] + [
        (-1, held_out_text),
        (-2, " ".join(held_out_text.split()[::-1])),
    ]
    scores = score_with_class_ngrams(
        make_documents_df(spark, rows), F.col("doc_id") >= 0, n_classes=8
    )
    reversed_row, original_row = scores.filter("doc_id < 0").orderBy("doc_id").collect()
    assert original_row.score > original_row.base_score > reversed_row.score
    assert original_row.perplexity < 15 < 100 < reversed_row.perplexity


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark, rows):
    scores = score_with_class_ngrams(make_documents_df(spark, rows), F.lit(False))
    assert_rows_equal(scores, [(1, 3, 0, 0, 0.0, 0.0, 1.0)][: len(rows)])


def test_joins_only_bigrams_outside_broadcast_vocabulary(spark, monkeypatch):
    rows = [(i, generate_sentence(i)) for i in range(200)] + [
        (200, "x y " * 5 + "rarity x")
    ]
    docs = make_documents_df(spark, rows)
    captured_dfs = []
    original_uncommon_bigrams = word_classes._uncommon_bigrams
    expected = learn_word_classes(docs, n_classes=6, n_core_words=10)

    def spy_uncommon_bigrams(*args):
        captured_dfs.append(original_uncommon_bigrams(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(word_classes, "_uncommon_bigrams", spy_uncommon_bigrams)
    monkeypatch.setattr(word_classes, "BROADCAST_RANKS", 30)
    assert_rows_equal(learn_word_classes(docs, n_classes=6, n_core_words=10), expected)
    assert (
        13
        <= captured_dfs[0].count()
        < sum(len(tokenize(text)) for _, text in rows) / 10
    )
