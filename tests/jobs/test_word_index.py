import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal
from tests.support.tables import table
from wordfall.jobs import word_index
from wordfall.operators.text import by_file
from wordfall.operators.text.documents import postings
from wordfall.sources.store import TableStore


@pytest.mark.parametrize("words_per_filter", [0, 1000])
def test_lookup_prunes_buckets_and_reports_scan_metrics(
    spark, tmp_path, monkeypatch, words_per_filter
):
    monkeypatch.setattr(word_index, "WORDS_PER_FILTER", words_per_filter)
    rows = [
        (1, 4, "Iron, iron!"),
        (1, 2, "iron"),
        (2, 1, "iron " + " ".join(map(str, range(300)))),
    ]
    store = TableStore(spark, str(tmp_path))
    word_index.build_index(
        store, table(spark, rows, "file_id bigint, line_no bigint, line string")
    )

    query_words = table(
        spark, [("iron", "a"), ("gold", "b")], "word string, tag string"
    )
    assert_rows_equal(
        word_index.look_up_words(store, query_words),
        [
            ("iron", 1, 3, 2, 2, "a"),
            ("iron", 2, 1, 1, 1, "a"),
            ("gold", None, 0, 0, None, "b"),
        ],
    )
    metrics = store.read("lookups").first()
    assert metrics.n_words == 2 >= metrics.buckets_read and metrics.index_buckets == 16
    assert 0 < metrics.bytes_read < metrics.index_bytes / 4


@pytest.mark.usefixtures("tiny_limits")
def test_postings_are_balanced_across_partitions_despite_file_skew(spark, monkeypatch):
    monkeypatch.setattr(by_file, "TEXT_BYTES_PER_TASK", 300)
    rows = [(max(i, 399), i, f"a w{i} a") for i in range(800)]
    postings_df = postings(
        table(spark, rows, "file_id bigint, line_no bigint, line string")
    )
    expected = [(f"w{i}", file_id, 1, 1, i) for file_id, i, _ in rows]
    expected += [("a", 399, 800, 400, 0), *(("a", i, 2, 1, i) for i in range(400, 800))]
    assert_rows_equal(postings_df, expected)
    rows_per_partition = (
        postings_df.withColumn("task", F.spark_partition_id())
        .toPandas()["task"]
        .value_counts()
    )
    assert rows_per_partition.max() < 100


def test_lookup_reads_bucket_split_across_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(word_index, "POSTINGS_PER_TASK", 50)
    corpus = spark.range(300).selectExpr(
        "id AS file_id", "1L AS line_no", "'iron w' || id AS line"
    )
    store = TableStore(spark, str(tmp_path))
    word_index.build_index(store, corpus, buckets=1)
    rows_per_file = store.read("postings").groupBy("_metadata.file_path").count()
    assert rows_per_file.agg(F.max("count")).first()[0] <= 75
    result = word_index.look_up_words(
        store, table(spark, [("iron",), ("w7",)], "word string")
    )
    assert_rows_equal(
        result, [("w7", 7, 1, 1, 1), *(("iron", i, 1, 1, 1) for i in range(300))]
    )
