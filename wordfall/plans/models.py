"""Queries that train a model on the corpus or the catalog and apply it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordfall.operators.models import finds, genres, next_word, topics
from wordfall.operators.models import word_vectors as embedding
from wordfall.operators.models.similar_words import similar_words
from wordfall.operators.text.bigrams import word_pairs
from wordfall.plans import sql
from wordfall.plans.inputs import (
    catalog,
    load_corpus,
    load_distinct_uploads,
    open_store,
)
from wordfall.sources.tables import ensure_min_partitions


def fall_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's probability of being an observed fall rather than a find."""
    return finds.classify_falls(ensure_min_partitions(catalog(spark, data_dir)))


def mass_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each record's mass from its other fields."""
    return finds.impute_masses(ensure_min_partitions(catalog(spark, data_dir)))


def genre_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each file's genre from its words, including for unlabeled files."""
    return genres.classify_genres(load_corpus(spark, data_dir))


NEXT_WORD_MODEL_SQL = f"""
    WITH training AS {sql.BIGRAM_COUNTS},
    model AS (
        SELECT word1, first(word2 ORDER BY n DESC, word2) AS follower FROM training GROUP BY word1),
    fallback AS (SELECT word2 FROM training GROUP BY word2 ORDER BY sum(n) DESC, word2 LIMIT 1)
    SELECT word1 AS word, seen, predicted,
           count(*) AS n_test, count(*) FILTER (word2 = predicted) AS n_hits
    FROM (
        SELECT word1, word2, follower IS NOT NULL AS seen,
               coalesce(follower, (SELECT word2 FROM fallback)) AS predicted
        FROM {sql.UPLOAD_PAIRS} LEFT JOIN model USING (word1))
    GROUP BY ALL"""


def next_word_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-word model on the corpus and evaluate it on the uploads."""
    train_pairs = word_pairs(load_corpus(spark, data_dir))
    test_pairs = word_pairs(load_distinct_uploads(spark, data_dir), "content")
    return next_word.evaluate_next_word(train_pairs, test_pairs)


def word_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store word embeddings (minimum count 5) and return each word's five most similar words."""
    vectors = embedding.word_vectors(load_corpus(spark, data_dir))
    return similar_words(open_store(spark, output).publish("word_vectors", vectors))


def file_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's distribution over eight learned topics, with each topic's top words."""
    topic_model = topics.discover_topics(load_corpus(spark, data_dir))
    topic_shares = topic_model.mixes.join(F.broadcast(topic_model.words), "topic")
    return topic_shares.select("file_id", "topic", "share", "leading_words")
