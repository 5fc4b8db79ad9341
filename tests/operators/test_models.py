import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.tables import (
    EDGE_CASE_RECORDS,
    make_lines_df,
    make_record,
    make_records_df,
    table,
)
from wordfall.operators.common.lineage import materialize
from wordfall.operators.models import finds, genres, topics, word_vectors
from wordfall.operators.models.similar_words import similar_words

WORDS_BY_TOPIC = {
    topic: [f"{topic}{i}" for i in range(12)] for topic in ("sea", "sky", "ore")
}


@pytest.fixture(scope="module")
def catalog(spark):
    """Return synthetic records where 'Fell' rows are older and heavier, and class 'Iron' adds more mass."""
    rng, rows = random.Random(1), []
    for i in range(100, 1100):
        is_fall = rng.random() < 0.3
        is_iron = rng.random() < 0.5
        grams = math.exp(rng.gauss(3 + 3 * is_fall + 2 * is_iron, 0.5))
        rows.append(
            make_record(
                str(i),
                cls="Iron" if is_iron else "L5",
                mass=f"{grams:.2f}",
                fall="Fell" if is_fall else "Found",
                year=str(int(rng.gauss(1900 if is_fall else 1990, 20))),
            )
        )
    return make_records_df(spark, rows + EDGE_CASE_RECORDS)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return synthetic files that each sample words from a single topic, plus one file with no words."""
    rng = random.Random(2)
    topic_names = list(WORDS_BY_TOPIC)
    rows = [
        (
            file_id,
            None if file_id % 7 == 0 else topic,
            " ".join(rng.choices(WORDS_BY_TOPIC[topic], k=12)),
        )
        for file_id, topic in ((i, topic_names[i % 3]) for i in range(90))
        for _ in range(3)
    ]
    return table(
        spark, [*rows, (99, None, None)], "file_id bigint, genre string, line string"
    )


def assert_same_predictions(left_df, right_df, column):
    left_rows, right_rows = (
        sorted(collect_rows(df.select(column))) for df in (left_df, right_df)
    )
    assert [value for (value,) in left_rows] == pytest.approx(
        [value for (value,) in right_rows], rel=1e-6
    )


def test_classifies_held_out_falls_without_label_leakage(catalog):
    scored_df = finds.classify_falls(catalog)
    assert_rows_equal(
        scored_df.select("id", "name", "fall"), catalog.select("id", "name", "fall")
    )
    assert scored_df.filter("p_fell BETWEEN 0 AND 1").count() == catalog.count()
    is_correct = ((F.col("p_fell") > 0.5) == (F.col("fall") == "Fell")).cast("int")
    assert scored_df.filter("held_out").agg(F.avg(is_correct)).first()[0] > 0.95

    corrupted_fall = F.when(finds.is_held_out(), "Fell").otherwise(F.col("fall"))
    rescored_df = finds.classify_falls(catalog.withColumn("fall", corrupted_fall))
    assert_same_predictions(scored_df, rescored_df, "p_fell")


def test_imputes_held_out_masses_without_label_leakage(catalog):
    imputed_df = finds.impute_masses(catalog)
    assert (
        imputed_df.filter("predicted_mass BETWEEN 1e-9 AND 1e9").count()
        == catalog.count()
    )
    log_rmse = F.sqrt(F.avg(F.log(F.col("mass") / F.col("predicted_mass")) ** 2))
    assert imputed_df.filter("held_out").agg(log_rmse).first()[0] < 0.7

    corrupted_mass = F.when(finds.is_held_out(), "1e9").otherwise(F.col("mass"))
    reimputed_df = finds.impute_masses(catalog.withColumn("mass", corrupted_mass))
    assert_same_predictions(imputed_df, reimputed_df, "predicted_mass")


@pytest.mark.parametrize(
    "only_id", ["1", "5"], ids=["one training row", "no training row"]
)
def test_scores_records_with_one_or_no_training_rows(spark, only_id):
    df = make_records_df(spark, [make_record(only_id, mass="3")])
    assert 0 <= finds.classify_falls(df).first().p_fell <= 1
    assert 0 < finds.impute_masses(df).first().predicted_mass < math.inf


def test_classifies_genres_from_words_without_label_leakage(corpus):
    corrupted_genre = F.when(F.col("file_id") % 5 == 0, "wrong").otherwise(
        F.col("genre")
    )
    result_df = genres.classify_genres(corpus.withColumn("genre", corrupted_genre))
    predicted = dict(collect_rows(result_df.select("file_id", "predicted_genre")))
    assert predicted.pop(99) in WORDS_BY_TOPIC
    assert predicted == {i: list(WORDS_BY_TOPIC)[i % 3] for i in range(90)}


def test_predicts_sole_training_genre_or_null_when_untrained(corpus):
    single_genre_df = genres.classify_genres(corpus.withColumn("genre", F.lit("news")))
    assert_rows_equal(single_genre_df.select("predicted_genre").distinct(), [("news",)])
    untrained_df = genres.classify_genres(corpus.filter("file_id % 5 = 0"))
    assert_rows_equal(untrained_df.select("predicted_genre").distinct(), [(None,)])


def test_large_unlabelled_file_does_not_affect_genre_predictions(spark, corpus):
    large_file_df = spark.range(4000).selectExpr(
        "100L", "string(NULL)", "repeat('the ', 2500)"
    )
    result_df = genres.classify_genres(corpus.union(large_file_df)).filter(
        "file_id < 90"
    )
    expected = [(i, list(WORDS_BY_TOPIC)[i % 3]) for i in range(90)]
    assert_rows_equal(result_df.select("file_id", "predicted_genre"), expected)


def test_topics_include_most_and_least_frequent_words_in_large_corpus(spark):
    line_expr = (
        "if(id % 2 = 0, 'sea wave', 'sky cloud') || if(id = 7, ' once', '') AS line"
    )
    result = topics.discover_topics(
        spark.range(3000).selectExpr("id AS file_id", line_expr), 2, 3, steps=6
    )
    top_words = sorted(words.split(", ") for _, words in collect_rows(result.words))
    assert top_words[0] == ["cloud", "sky", "once"] and top_words[1][:2] == [
        "sea",
        "wave",
    ]
    assert result.mixes.count() == 6000


def test_recovers_ground_truth_topics(corpus):
    result = topics.discover_topics(corpus, n_topics=3, n_leading=5)
    topic_names = {}
    for topic, top_words in collect_rows(result.words):
        (topic_names[topic],) = {word[:3] for word in top_words.split(", ")}
    distributions = defaultdict(dict)
    for file_id, topic, share in collect_rows(result.mixes):
        distributions[file_id][topic_names[topic]] = share

    assert distributions.pop(99) == pytest.approx(dict.fromkeys(WORDS_BY_TOPIC, 1 / 3))
    assert len(distributions) == 90
    for file_id, distribution in distributions.items():
        assert sum(distribution.values()) == pytest.approx(1)
        assert distribution[list(WORDS_BY_TOPIC)[file_id % 3]] > 0.9


@pytest.mark.usefixtures("any_limits")
def test_words_with_shared_context_are_most_similar(spark, corpus):
    lines_df = corpus.select("line").union(make_lines_df(spark, ["loner"] * 5))
    vectors_df = materialize(word_vectors.word_vectors(lines_df, dimensions=3))
    vectors = dict(collect_rows(vectors_df))
    assert vectors.pop("loner") == [0, 0, 0]
    assert [math.hypot(*vector) for vector in vectors.values()] == pytest.approx(
        [1] * 36
    )

    similar_df = similar_words(vectors_df, k=4)
    assert similar_df.count() == 36 * 4
    for word, rank, neighbour, similarity in collect_rows(similar_df):
        cosines = sorted(
            np.dot(vectors[word], vectors[w]) for w in vectors if w != word
        )
        assert neighbour != word
        assert neighbour[:3] == word[:3]
        assert similarity == pytest.approx(cosines[-rank], abs=1e-5)


def test_rare_context_word_contributes_to_similarity_in_large_vocabulary(spark):
    rng = random.Random(3)
    background_texts = [
        " ".join(f"c{rng.randrange(1200)}" for _ in range(8)) for _ in range(3000)
    ]
    vectors_df = word_vectors.word_vectors(
        make_lines_df(spark, background_texts + ["cat pet", "dog pet"] * 5)
    )
    top_match = similar_words(vectors_df).filter("word = 'cat' AND pos = 1").first()
    assert (top_match.similar_word, top_match.similarity) == (
        "dog",
        pytest.approx(1, abs=1e-5),
    )


def test_similarity_search_has_high_recall_with_default_probes(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 16))[rng.integers(0, 40, 3000)] + rng.normal(
        size=(3000, 16)
    )
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    rows = [(str(i), vector) for i, vector in enumerate(vectors.tolist())]
    similar_df = similar_words(table(spark, rows, "word string, vector array<float>"))
    exact_top_k = np.argsort(-vectors @ vectors.T)[:, 1:6]
    hits = [
        int(neighbour) in exact_top_k[int(word)]
        for word, _, neighbour, _ in collect_rows(similar_df)
    ]
    assert len(hits) == exact_top_k.size and np.mean(hits) >= 0.95


@pytest.mark.parametrize(
    "n, dimensions, n_probes", [(2500, 50, 16), (2500, 3, 1), (12, 4, 1)]
)
def test_similarity_search_finds_neighbours_outside_nearest_inverted_lists(
    spark, monkeypatch, n, dimensions, n_probes
):
    if n_probes == 1:
        # With one shard per inverted list, only the list radii determine what is searched.
        monkeypatch.setattr(f"{similar_words.__module__}.VECTORS_PER_SHELF", 1)
    vectors = np.random.default_rng(0).normal(size=(n, dimensions))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    rows = [(str(i), vector) for i, vector in enumerate(vectors.tolist())]
    similar_df = similar_words(
        table(spark, rows, "word string, vector array<float>"), 5, n_probes
    )
    cosines = vectors @ vectors.T
    neighbour_cosines = np.full((n, 5), np.nan)
    for word, rank, neighbour, _ in collect_rows(similar_df):
        neighbour_cosines[int(word), rank - 1] = cosines[int(word), int(neighbour)]
    np.testing.assert_allclose(neighbour_cosines, -np.sort(-cosines)[:, 1:6], atol=1e-6)
