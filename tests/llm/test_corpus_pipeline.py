import pytest

import corpus_pipeline
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents_df, generate_text
from wordfall.llm.tables import TABLE_SCHEMAS
from wordfall.sources.tables import create_literal_df

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [(i, generate_text(i, 100 + i)) for i in range(200)]

# Synthetic documents that each of the first four stages should remove, in stage order.
REJECTED_DOCS_BY_STAGE = [
    [(300 + i, "### ".join(generate_text(-i, 90).split())) for i in range(1, 40)],
    [(400, CLEAN_DOCS[3][1]), (401, CLEAN_DOCS[3][1].replace(" ", "  ", 1))],
    [(500, CLEAN_DOCS[5][1] + " Kako miru.")],
    [
        (
            600,
            f"{generate_text('before', 200)} {BENCHMARK_ITEM} {generate_text('after', 200)}",
        )
    ],
]


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(i, 1, 0) for i in range(0, 200, 2)] + [(None, 1, None), (7, None, None)]
    for name, rows in [
        ("labels", labels),
        ("benchmark", [(1, BENCHMARK_ITEM), (None, None)]),
    ]:
        create_literal_df(spark, rows, TABLE_SCHEMAS[name]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    return str(tmp_path)


def collect_doc_ids(df):
    return [doc_id for (doc_id,) in df.select("doc_id").collect()]


def test_each_stage_removes_expected_documents_and_preserves_columns(spark, folder):
    rows = CLEAN_DOCS + [
        row for stage_rows in REJECTED_DOCS_BY_STAGE for row in stage_rows
    ]
    docs, expected_ids = make_documents_df(spark, rows + EDGE_CASE_TEXTS), {
        doc_id for doc_id, _ in rows
    }
    input_columns = docs.columns
    edge_case_ids = {doc_id for doc_id, _ in EDGE_CASE_TEXTS}
    for (name, stage), rejected_rows in zip(
        corpus_pipeline.STAGES, REJECTED_DOCS_BY_STAGE
    ):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs, expected_ids = spark.read.parquet(f"{folder}/{name}"), expected_ids - {
            i for i, _ in rejected_rows
        }
        assert docs.columns == input_columns
        assert sorted(
            i for i in collect_doc_ids(docs) if i not in edge_case_ids
        ) == sorted(expected_ids)
    retained_ids = collect_doc_ids(docs)
    expected_counts = {9001: 0, 9002: 0, 9006: 1, 9008: 1, 9009: 2, None: 1}
    assert {
        doc_id: retained_ids.count(doc_id) for doc_id in expected_counts
    } == expected_counts
    assert set(
        collect_doc_ids(corpus_pipeline.pack_corpus(spark, docs, folder))
    ) == set(retained_ids)


@pytest.mark.parametrize(
    "rows",
    [CLEAN_DOCS + REJECTED_DOCS_BY_STAGE[1] + REJECTED_DOCS_BY_STAGE[3], []],
    ids=["some", "none"],
)
def test_pipeline_packs_only_clean_documents(spark, folder, rows):
    make_documents_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
    assert set(collect_doc_ids(corpus_pipeline.run(spark, folder))) == {
        i for i, _ in rows if i < 200
    }
