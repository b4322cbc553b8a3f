import pytest

import corpus_pipeline
from tests.builders import create_df
from tests.compare import collect_sorted_rows
from tests.llm.corpora import create_corpus, generate_text
from tillhouse.storage import materialize

CLEAN_DOCS = {n: generate_text(n, 600) for n in range(60)}
# Synthetic low-quality, duplicate and benchmark-contaminated documents.
LOW_QUALITY_DOCS = {
    n: generate_text(n, 600).upper().replace(" ", "!! ") for n in range(60, 90)
}
EXACT_DUPLICATE = {100: CLEAN_DOCS[1].replace(" ", "", 1)}
NEAR_DUPLICATE = {101: CLEAN_DOCS[2].lower()[:30] + CLEAN_DOCS[2][30:]}
BENCHMARK_PASSAGE = generate_text(500, 12)
CONTAMINATED_DOC = {102: f"{generate_text(501, 600)} {BENCHMARK_PASSAGE}"}
DOCUMENTS = (
    CLEAN_DOCS | LOW_QUALITY_DOCS | EXACT_DUPLICATE | NEAR_DUPLICATE | CONTAMINATED_DOC
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": create_corpus(spark, DOCUMENTS.items()),
        "labels": create_df(
            spark,
            "doc_id long, quality int",
            [(n, int(n in CLEAN_DOCS)) for n in range(10, 85)],
        ),
        "benchmark": create_df(
            spark,
            "item_id long, text string",
            [(1, BENCHMARK_PASSAGE), (2, f"{generate_text(3)[-150:]} and more")],
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def collect_doc_ids(docs_df) -> list:
    return [doc_id for doc_id, in collect_sorted_rows(docs_df, "doc_id")]


def test_each_stage_drops_only_its_target_documents(spark, folder):
    docs_df, remaining_ids = spark.read.parquet(f"{folder}/documents.parquet"), set(
        DOCUMENTS
    )
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES,
        [LOW_QUALITY_DOCS, EXACT_DUPLICATE, NEAR_DUPLICATE, [*CONTAMINATED_DOC, 3]],
    ):
        filtered_df = materialize(stage(spark, docs_df, folder))
        remaining_ids -= set(dropped_ids)
        assert collect_sorted_rows(filtered_df) == [
            row for row in collect_sorted_rows(docs_df) if row[0] in remaining_ids
        ]
        docs_df = filtered_df
    assert set(collect_doc_ids(corpus_pipeline.run(spark, folder))) == remaining_ids


@pytest.mark.parametrize(
    ("stage", "staying"),
    [
        (corpus_pipeline.drop_low_quality, [None, None, 1, 2, 3, 4, 4, 4, 5, 6, 7, 8]),
        (corpus_pipeline.drop_exact_copies, [3, 4, 4, 5, 6, 7, 8]),
        (corpus_pipeline.drop_near_copies, [1, 4, 4, 5, 6, 7, 8]),
        (corpus_pipeline.drop_contaminated, [None, None, 1, 2, 3, 4, 4, 5, 6, 7, 8]),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, folder, odd_docs, stage, staying):
    filtered_df = stage(spark, odd_docs, folder)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert collect_doc_ids(filtered_df) == staying


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_handle_empty_input(spark, folder, no_docs, name):
    assert dict(corpus_pipeline.STAGES)[name](spark, no_docs, folder).collect() == []
