import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)
from tests.support.compare import assert_rows_equal
from wordfall.llm import exact_duplicates
from wordfall.llm.exact_duplicates import (
    BucketDirectory,
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from wordfall.sources.store import TableStore

WHITESPACE_VARIANTS = [
    "a b",
    "a \t\r\n\v\fb",
    "a\nb",
    "a  b",
    " a b",
    "a b ",
    "a b\n\n",
    "a b",
    "A b",
]
ROWS = [
    *enumerate(WHITESPACE_VARIANTS + [generate_text(i % 70, 20) for i in range(200)]),
    *EDGE_CASE_TEXTS,
]
ROWS += [(9100, LONG_TEXT.replace(" ", "\n")), (9101, LONG_TEXT + "!")]


def brute_force_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0d]+", " ", text or "")].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (doc_id, ids[0], len(ids), rank == 0, digest)
            for rank, doc_id in enumerate(ids)
        )


def test_duplicate_groups_match_brute_force(spark):
    assert_rows_equal(
        find_exact_duplicates(make_documents_df(spark, ROWS)),
        brute_force_duplicate_groups(ROWS),
    )


@pytest.mark.usefixtures("tiny_limits")
def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_duplicates, "KEY_BITS", 3)
    index = TextIndex(spark, str(tmp_path), bucket_bytes=100)
    assert_rows_equal(
        index.insert(make_documents_df(spark, ROWS)), brute_force_duplicate_groups(ROWS)
    )
    assert index.entries().select("key").distinct().count() == 8


def test_directory_doubles_only_when_splitting_single_slot_bucket():
    directory = BucketDirectory([0b10, 0b11])
    directory.split([0b11])
    assert directory.slots.tolist() == [0b10, 0b10, 0b110, 0b111]
    directory.split([0b10])
    assert directory.slots.tolist() == [0b100, 0b101, 0b110, 0b111]
    directory.split([0b101])
    assert BucketDirectory(set(directory.slots.tolist())).slots.tolist() == [
        4,
        4,
        10,
        11,
        6,
        6,
        7,
        7,
    ]


def test_incremental_insert_deduplicates_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    def open_index():
        return TextIndex(spark, str(tmp_path), bucket_bytes=4000)

    open_index().insert(
        make_documents_df(spark, [(100 + i, generate_text(i, 20)) for i in range(150)])
    )
    initial_buckets = open_index().buckets()
    file_sizes_df = (
        open_index()
        .entries()
        .groupBy(F.col("_metadata.file_path"))
        .agg(F.sum(F.length("text")))
    )
    assert (
        len(initial_buckets) > 8
        and max(size for _, size in file_sizes_df.collect()) <= 4000
    )

    batch_df = make_documents_df(
        spark, [(1, generate_text(7, 20)), (3, "new"), (2, "new")]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(TableStore, "replace", lambda *_: 1 / 0)
        open_index().insert(batch_df)
    result_df = open_index().insert(batch_df).drop("text_sha256")
    assert_rows_equal(
        result_df, [(1, 107, 2, False), (2, 2, 2, True), (3, 2, 2, False)]
    )
    assert len(initial_buckets.items() - open_index().buckets().items()) <= 2
    assert open_index().entries().count() == 151


@pytest.mark.usefixtures("any_limits")
def test_drop_exact_duplicates_keeps_one_row_per_text(spark):
    docs_df = make_documents_df(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in brute_force_duplicate_groups(ROWS) if row[3]],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(make_documents_df(spark, [])).count() == 0
