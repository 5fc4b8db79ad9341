from pathlib import Path

import pytest

from tests.support.compare import assert_rows_equal
from tests.support.tables import (
    EDGE_CASE_RECORDS,
    EDGE_CASE_TABLES,
    make_records_df,
    table,
)
from wordfall.jobs.validation import publish_validated
from wordfall.jobs.word_index import build_index, look_up
from wordfall.sources.store import TableStore


def test_union_of_clean_and_quarantined_records_equals_input(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    catalog = make_records_df(spark, EDGE_CASE_RECORDS)
    quarantine_df = publish_validated(store, catalog)
    combined_df = store.read("clean").union(quarantine_df.drop("reasons"))
    assert 0 < quarantine_df.count() < combined_df.count() == catalog.count()
    assert combined_df.exceptAll(catalog).isEmpty()


@pytest.mark.usefixtures("any_limits")
def test_lookup_reads_only_one_index_partition(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    index = build_index(
        store, table(spark, EDGE_CASE_TABLES["corpus_lines"], "corpus_lines")
    )
    expected = index.filter("word = 'p'").collect()
    (bucket,) = store.read("postings").filter("word = 'p'").select("bucket").first()

    # Corrupt the other partitions so the lookup fails if it reads any of them.
    (postings_path,) = store.paths("postings")
    other_bucket_files = [
        f
        for f in Path(postings_path).glob("*/*.parquet")
        if f.parent.name != f"bucket={bucket}"
    ]
    for file in other_bucket_files:
        file.write_text("unreadable")
    assert other_bucket_files
    assert_rows_equal(look_up(TableStore(spark, str(tmp_path)), "p"), expected)
