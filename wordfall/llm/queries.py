"""Training-data queries over a directory of the tables defined in `wordfall.llm.tables`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordfall.llm.class_ngrams import score_with_class_ngrams
from wordfall.llm.decontamination import find_contamination
from wordfall.llm.exact_duplicates import find_exact_duplicates
from wordfall.llm.language import fit_language_model
from wordfall.llm.near_duplicates import find_near_duplicates
from wordfall.llm.packing import pack_documents, explode_pieces
from wordfall.llm.quality import fit_quality_model
from wordfall.llm.sharding import kd_tree_shards
from wordfall.llm.tables import in_fold, read_table, spread
from wordfall.llm.toxicity import fit_toxicity_model
from wordfall.llm.warc import read_archive, write_archive
from wordfall.operators.common.lineage import materialize, new_scratch_path
from wordfall.operators.common.skew import lookup_join

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 size-balanced shards, split by length, language and source."""
    dimensions = [F.log1p("n_chars"), "lang", "source"]
    shards = kd_tree_shards(
        read_table(spark, data_dir, "documents"), dimensions, n_shards=16
    )
    return shards.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences of 256, 512 and 1024 tokens."""
    return explode_pieces(pack_documents(_read_documents(spark, data_dir))).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step_id",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contaminated documents with the matching benchmark item and its containment."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).drop(
        "text_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, training on positive labels with one of five folds held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    positives = read_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    return _build_predictions(
        docs,
        held_out,
        fit_quality_model(docs, positives).score("text"),
        QUALITY_THRESHOLD,
    )


def class_ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document probability under a class bigram model with one of seven folds held out."""
    held_out = in_fold(2, 7)
    scores = score_with_class_ngrams(
        _read_documents(spark, data_dir), training=~held_out
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicates(_read_documents(spark, data_dir)).drop("text_sha256")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity, training on the labels with one of three folds held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_predictions(docs, held_out, model.score("text"), TOXICITY_THRESHOLD)


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive at `output` and read back each page's record."""
    archive_dir = output or new_scratch_path(spark, "archive")
    write_archive(spread(read_table(spark, data_dir, "pages")), archive_dir)
    records = materialize(
        read_archive(spark, archive_dir).drop("payload", "url", "date")
    )
    responses = records.filter("record_type = 'response'")
    targets = responses.selectExpr("record_id AS refers_to", "page_id AS response")
    revisits = lookup_join(
        records.filter("record_type = 'revisit'"), targets, ["refers_to"], "left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "response AS refers_to",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training with one of five folds held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    prediction = (
        fit_language_model(docs.filter(~held_out)).predict("text").alias("guess")
    )
    return docs.select("doc_id", prediction).select(
        "doc_id", held_out.alias("held_out"), "guess.*"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY plain ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(plain) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
    FROM documents
)
WINDOW same AS (PARTITION BY plain)
"""

BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION SELECT true, item_id, text FROM benchmark
), words AS (
    SELECT is_item, id, md5(text) AS version, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS w
    FROM texts
), shingles AS (
    SELECT DISTINCT is_item, id, version,
           unnest([array_to_string(w[i:i + 4], ' ')
                   FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, version) AS size FROM shingles WHERE is_item
)
SELECT d.id AS doc_id, i.id AS item_id, count(*) AS shared_shingles, i.size AS item_shingles,
       count(*) / i.size AS containment
FROM shingles d JOIN items i USING (s)
WHERE NOT d.is_item
GROUP BY d.id, d.version, i.id, i.version, i.size
HAVING containment >= 0.8
"""
