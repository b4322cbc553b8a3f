import hashlib

from pyspark.sql import functions as F

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_from_texts, generate_text
from tillhouse.llm.exact_dedup import find_exact_duplicates, without_white_space
from tillhouse.llm.rows import filter_retained_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_keeps_duplicate_with_smallest_id(spark):
    result_df = find_exact_duplicates(
        create_corpus_from_texts(spark, ["a b", "ab", "a b"])
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        (0, 0, 2, True),
        (1, 1, 1, True),
        (2, 0, 2, False),
    ]


def test_keeps_longest_duplicate_when_ignoring_whitespace(spark):
    docs = create_corpus_from_texts(spark, ["éb", "é\t\vb", "é \rb", "é\u00a0b"])
    rows = collect_sorted_rows(
        find_exact_duplicates(docs, without_white_space, prefer_longest=True),
        *RESULT_COLUMNS,
        "text_sha256"
    )
    assert [row[:4] for row in rows] == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 1, 3, False),
        (3, 3, 1, True),
    ]
    assert rows[2][4] == hashlib.sha256("éb".encode()).hexdigest()


def test_hash_collisions_are_resolved_by_byte_comparison(spark):
    docs = create_corpus_from_texts(
        spark, ["aa", "bb", "aa", "cc", "bb", "long", "long", "alone"]
    )
    assert collect_sorted_rows(
        find_exact_duplicates(docs, content_hash=F.length)
    ) == collect_sorted_rows(find_exact_duplicates(docs))


def test_edge_case_rows(odd_docs):
    result_df = find_exact_duplicates(odd_docs)
    empty_text_rows = [(None, 1, 3, False), (1, 1, 3, True), (2, 1, 3, False)]
    duplicate_id_rows = [(4, 4, 2, True), (4, 4, 2, False), (4, 4, 1, True)]
    unique_rows = [(n, n, 1, True) for n in (3, 6, 7, 8)]
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == sort_rows(
        [
            *empty_text_rows,
            *duplicate_id_rows,
            *unique_rows,
            (None, 5, 2, False),
            (5, 5, 2, True),
        ]
    )
    deduplicated_df = filter_retained_rows(odd_docs, result_df)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(
        {row for row in EDGE_CASE_ROWS if row[0] not in (None, 2)}
    )


def test_empty_corpus(no_docs):
    assert filter_retained_rows(no_docs, find_exact_duplicates(no_docs)).collect() == []


def test_large_duplicate_group_without_broadcast_joins(spark, without_broadcasts):
    docs = create_corpus_from_texts(
        spark, [generate_text(0 if n % 3 == 0 else n // 3 + 1, 20) for n in range(600)]
    )
    result_df = find_exact_duplicates(docs)
    expected = [
        (n, 0, 200, n == 0) if n % 3 == 0 else (n, n // 3 * 3 + 1, 2, n % 3 == 1)
        for n in range(600)
    ]
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == expected
    assert collect_sorted_rows(filter_retained_rows(docs, result_df), "doc_id") == [
        row[:1] for row in expected if row[3]
    ]
