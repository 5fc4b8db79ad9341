"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. Stage outputs are written to Parquet and
read back, so executor loss never causes a completed stage to be recomputed.

    spark-submit corpus_pipeline.py tables/ out/corpus
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wordfall.llm.decontamination import drop_contaminated
from wordfall.llm.exact_duplicates import drop_exact_duplicates
from wordfall.llm.near_duplicates import drop_near_duplicates
from wordfall.llm.packing import pack_documents, explode_pieces
from wordfall.llm.quality import fit_quality_model
from wordfall.llm.queries import QUALITY_THRESHOLD
from wordfall.llm.tables import read_table, spread
from wordfall.operators.common.lineage import new_scratch_path
from wordfall.session import ARROW_BATCH_BYTES_KEY, DEFAULT_SPARK_CONFIG, create_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the positive examples in `labels`.

    Null and blank texts are dropped. Duplicate rows are either all kept or all dropped. If there
    are no positive examples, every document with at least one word is kept.
    """
    docs = _prepare_stage_input(spark, docs)
    positive_labels = read_table(spark, sf_dir, "labels").filter("quality = 1")
    return docs.filter(
        fit_quality_model(docs, positive_labels).score("text") >= QUALITY_THRESHOLD
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring whitespace, and keep the smallest id (nulls last)."""
    return drop_exact_duplicates(_prepare_stage_input(spark, docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster of near-duplicates."""
    return drop_near_duplicates(_prepare_stage_input(spark, docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Null and empty texts are always kept."""
    return drop_contaminated(
        _prepare_stage_input(spark, docs), read_table(spark, sf_dir, "benchmark")
    )


def pack_corpus(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and position."""
    return explode_pieces(pack_documents(_prepare_stage_input(spark, docs)))


def _prepare_stage_input(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size and distribute the stage input across all cores."""
    spark.conf.set(ARROW_BATCH_BYTES_KEY, DEFAULT_SPARK_CONFIG[ARROW_BATCH_BYTES_KEY])
    return spread(docs)


# Every stage except the last preserves its input columns. Empty input always yields empty output.
STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all `STAGES` on the `documents` table in `sf_dir` and return the final result.

    Each stage writes to `output_dir/<stage>`, by default in the session's shared scratch directory.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(create_session(), arguments.tables, arguments.output)
