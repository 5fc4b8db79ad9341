"""Queries over the tables `corpus_lines` and `text_uploads`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordfall.functions.text import split_into_words
from wordfall.jobs.merges import merge_uploads
from wordfall.jobs.word_index import build_index, look_up_words
from wordfall.operators.text import bigrams as pairs
from wordfall.operators.text import (
    documents,
    pagerank,
    phrases,
    sketches,
    spelling,
    words,
)
from wordfall.plans import sql
from wordfall.plans.inputs import load_corpus, load_distinct_uploads, open_store
from wordfall.sources.tables import read_table

TOKENS_SQL = f"""
    SELECT line_id, generate_subscripts(w, 1) AS pos, unnest(w) AS word
    FROM (SELECT line_id, {sql.words("line")} AS w FROM corpus_lines)"""


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in the corpus with its line id and position."""
    return words.tokens(load_corpus(spark, data_dir), keep=["line_id"])


VOCABULARY_SQL = f"""
    SELECT word, n, length(word) AS length, {sql.anagram_signature()} AS signature
    FROM {sql.WORD_COUNTS}"""


def vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store each word with its count, length and anagram signature for downstream jobs."""
    vocab = words.vocabulary(load_corpus(spark, data_dir))
    return open_store(spark, output).publish("vocabulary", vocab)


TOP_WORDS_SQL = f"SELECT word, n FROM {sql.WORD_COUNTS} ORDER BY n DESC, word LIMIT 10"


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words."""
    return words.top_words(words.word_counts(load_corpus(spark, data_dir)))


LONGEST_WORDS_SQL = f"""
    SELECT word, length(word) AS length FROM {sql.WORD_COUNTS} ORDER BY 2 DESC, word LIMIT 10"""


def longest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest distinct words."""
    return words.longest_words(words.word_counts(load_corpus(spark, data_dir)))


AVERAGE_WORD_LENGTH_SQL = f"""
    SELECT avg(length(word)) AS avg_length, count(*) AS n_words,
           coalesce(sum(length(word)), 0)::BIGINT AS n_chars
    FROM {sql.tokens()}"""


def average_word_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean word length over all tokens."""
    return words.average_word_length(words.tokens(load_corpus(spark, data_dir)))


ANAGRAM_GROUPS_SQL = f"""
    SELECT {sql.anagram_signature()} AS signature, sum(w.n)::BIGINT AS n, count(*) AS n_words,
           string_agg(word, ', ' ORDER BY word) AS words,
           string_agg(w.n::VARCHAR, ', ' ORDER BY word) AS word_counts
    FROM {sql.WORD_COUNTS} w GROUP BY 1 HAVING sum(w.n) > 1"""


def anagram_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tokens by anagram signature, keeping groups with more than one occurrence."""
    return words.anagram_groups(words.word_counts(load_corpus(spark, data_dir)))


ANAGRAM_GROUPS_DISTINCT_SQL = f"""
    SELECT signature, n, n_words, words FROM ({ANAGRAM_GROUPS_SQL}) WHERE n_words > 1"""


def anagram_groups_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anagram groups with at least two distinct words."""
    return words.distinct_anagram_groups(
        words.word_counts(load_corpus(spark, data_dir))
    )


TOP_WORDS_BY_GENRE_SQL = f"""
    SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY n DESC, word) AS pos, word, n,
           n / sum(n) OVER (PARTITION BY genre) AS share
    FROM (SELECT genre, word, count(*) AS n FROM {sql.tokens()} GROUP BY ALL)
    QUALIFY pos <= 10"""


def top_words_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words per genre, with their share of the genre's tokens."""
    return words.top_words_by(load_corpus(spark, data_dir), "genre")


WORD_LENGTH_HISTOGRAM_SQL = f"""
    SELECT *, sum(n) OVER (ORDER BY length) / sum(n) OVER () AS cumulative_share
    FROM (
        SELECT length(word) AS length, sum(w.n)::BIGINT AS n, count(*) AS n_words,
               first(word ORDER BY w.n DESC, word) AS top_word
        FROM {sql.WORD_COUNTS} w GROUP BY 1)"""


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of word lengths over tokens and over distinct words."""
    return words.word_length_histogram(words.word_counts(load_corpus(spark, data_dir)))


WORD_RANK_COVERAGE_SQL = f"""
    SELECT word, n, row_number() OVER ranks AS pos, sum(n) OVER ranks / sum(n) OVER () AS coverage
    FROM {sql.WORD_COUNTS} WINDOW ranks AS (ORDER BY n DESC, word)"""


def word_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by frequency and compute the cumulative corpus coverage at each rank."""
    return words.word_rank_coverage(words.word_counts(load_corpus(spark, data_dir)))


VOCABULARY_MERGE_SQL = f"""
    SELECT word, count(*) AS n, count(*) FILTER (is_added) AS n_added, bool_and(is_added) AS is_new
    FROM (
        SELECT word, false AS is_added FROM {sql.tokens()}
        UNION ALL SELECT word, true FROM {sql.tokens(sql.DISTINCT_UPLOADS, "content")})
    GROUP BY word"""


def vocabulary_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge each month's uploads into the stored corpus word counts."""
    uploads = read_table(spark, data_dir, "text_uploads")
    return merge_uploads(
        open_store(spark, output), load_corpus(spark, data_dir), uploads
    )


BIGRAMS_SQL = f"""
    SELECT upload_id, line_no, pos, word1 || ' ' || word2 AS bigram FROM {sql.UPLOAD_PAIRS}"""


def bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams within each line of each upload."""
    return pairs.bigrams(
        load_distinct_uploads(spark, data_dir), "content", ["upload_id"]
    )


FREQUENT_BIGRAMS_SQL = f"""
    SELECT word1 || ' ' || word2 AS bigram, n FROM {sql.BIGRAM_COUNTS} WHERE n > 10"""


def frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that occur more than ten times."""
    return pairs.frequent_bigrams(pairs.bigram_counts(load_corpus(spark, data_dir)))


BIGRAM_COLLOCATIONS_SQL = f"""
    SELECT word1, word2, n,
           log2(n * sum(n) OVER ()
                / (sum(n) OVER (PARTITION BY word1) * sum(n) OVER (PARTITION BY word2))) AS pmi
    FROM {sql.BIGRAM_COUNTS} QUALIFY n > 10"""


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the frequent bigrams by pointwise mutual information (PMI)."""
    return pairs.collocations(pairs.bigram_counts(load_corpus(spark, data_dir)))


WORD_SUCCESSORS_SQL = f"""
    SELECT word1 AS word, row_number() OVER (PARTITION BY word1 ORDER BY n DESC, word2) AS pos,
           word2 AS next_word, n, n / sum(n) OVER (PARTITION BY word1) AS probability
    FROM {sql.BIGRAM_COUNTS} QUALIFY pos <= 3"""


def word_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's three most frequent next words, with their conditional probabilities."""
    return pairs.top_successors(pairs.bigram_counts(load_corpus(spark, data_dir)))


WORD_COOCCURRENCE_SQL = f"""
    WITH placed AS {sql.positional_tokens()}
    SELECT least(a.word, b.word) AS word1, greatest(a.word, b.word) AS word2,
           count(*) AS n, count(*) FILTER (gap = 1) AS n_adjacent
    FROM placed a, range(1, 5) AS gaps(gap), placed b
    WHERE a.line_id = b.line_id AND a.line_no = b.line_no AND a.pos + gap = b.pos
      AND a.word != b.word
    GROUP BY ALL HAVING n > 10"""


def word_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unordered word pairs that frequently co-occur at most four positions apart."""
    return pairs.cooccurrences(load_corpus(spark, data_dir))


def repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximal phrases that occur more than ten times."""
    return phrases.maximal_phrases(load_corpus(spark, data_dir))


def word_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's PageRank in the bigram graph."""
    return pagerank.word_pagerank(load_corpus(spark, data_dir))


FILE_PROFILES_SQL = f"""
    SELECT file_id, n_lines, coalesce(sum(n), 0)::BIGINT AS n_words, count(word) AS n_distinct,
           sum(n * length(word)) / sum(n) AS avg_length,
           first(word ORDER BY length(word) DESC, word) AS longest_word,
           first(word ORDER BY n DESC, word) AS top_word
    FROM (SELECT file_id, count(*) AS n_lines FROM corpus_lines GROUP BY file_id)
    LEFT JOIN (SELECT file_id, word, count(*) AS n FROM {sql.tokens()} GROUP BY ALL) USING (file_id)
    GROUP BY file_id, n_lines"""


def file_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's word count, mean word length, longest word and most frequent word."""
    return documents.file_profiles(load_corpus(spark, data_dir))


FILE_KEYWORDS_SQL = f"""
    WITH counts AS (SELECT file_id, word, count(*) AS n FROM {sql.tokens()} GROUP BY ALL)
    SELECT file_id,
           row_number() OVER (PARTITION BY file_id ORDER BY round(score, 6) DESC, word) AS pos,
           word, n, n_files, score
    FROM (
        SELECT *, n * ln((SELECT count(DISTINCT file_id) FROM counts) / n_files) AS score
        FROM (SELECT *, count(*) OVER (PARTITION BY word) AS n_files FROM counts))
    QUALIFY pos <= 5"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's top five keywords by TF-IDF score."""
    return documents.file_keywords(load_corpus(spark, data_dir))


INVERTED_INDEX_SQL = f"""
    SELECT word, file_id, count(*) AS n, count(DISTINCT line_id) AS n_lines,
           min(line_no) AS first_line_no
    FROM {sql.tokens()} GROUP BY ALL"""


def inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store an inverted index mapping each word to the files that contain it."""
    return build_index(open_store(spark, output), load_corpus(spark, data_dir))


WORD_LOOKUP_SQL = f"""
    SELECT word, file_id, coalesce(n, 0) AS n, coalesce(n_lines, 0) AS n_lines, first_line_no,
           n_uploads
    FROM (
        SELECT word, count(DISTINCT upload_id) AS n_uploads
        FROM {sql.tokens(sql.DISTINCT_UPLOADS, "content")} GROUP BY word)
    LEFT JOIN ({INVERTED_INDEX_SQL}) USING (word)"""


def word_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Look up the files containing each uploaded word, building the stored index if missing."""
    store = open_store(spark, output)
    if "index_sizes" not in store:
        build_index(store, load_corpus(spark, data_dir))
    word_col = F.explode(F.array_distinct(split_into_words("content"))).alias("word")
    uploads_by_word = (
        load_distinct_uploads(spark, data_dir).select(word_col).groupBy("word")
    )
    return look_up_words(store, uploads_by_word.agg(F.count("*").alias("n_uploads")))


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the likeliest corpus word within two edits of each out-of-vocabulary upload word."""
    upload_counts = words.word_counts(load_distinct_uploads(spark, data_dir), "content")
    return spelling.spelling_suggestions(
        upload_counts, words.word_counts(load_corpus(spark, data_dir))
    )


def approx_vocabulary_size(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a sketch per genre, and estimate distinct words and bigrams per genre and overall."""
    genre_sketches = sketches.vocabulary_sketches(load_corpus(spark, data_dir), "genre")
    stored = open_store(spark, output).publish("genre_sketches", genre_sketches)
    return sketches.vocabulary_sizes(stored, "genre")


def approx_heavy_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter bigrams (at least 1 in 2000 occurrences) in bounded memory."""
    return sketches.heavy_hitter_bigrams(load_corpus(spark, data_dir))


def approx_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a count-min sketch of the corpus and estimate each uploaded word's corpus frequency."""
    sketch = sketches.count_min_sketch(load_corpus(spark, data_dir))
    stored = open_store(spark, output).publish("word_sketch", sketch)
    upload_tokens = words.tokens(read_table(spark, data_dir, "text_uploads"), "content")
    return sketches.estimate_word_counts(upload_tokens, stored)
