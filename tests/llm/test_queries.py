import hashlib
import zlib

import duckdb
import pytest

from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.test_licenses import split_words
from tests.llm.test_pii import reference_spans
from tests.llm.test_sharding import reference_jump_hash
from tests.llm.test_simhash import (
    find_pairs_within_distance,
    plain_fingerprint,
    reference_connected_components,
)
from tillhouse.llm import crosschecks, queries


@pytest.fixture(scope="module")
def documents(spark, sample_folder) -> list[tuple]:
    return collect_sorted_rows(
        queries.read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )


@pytest.mark.parametrize(
    "name", ["url_verdicts", "exact_copy_groups", "benchmark_overlaps"]
)
def test_report_matches_reference_sql(spark, sample_folder, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{sample_folder}/{table}.parquet'")
    actual_df = getattr(queries, name)(spark, sample_folder)
    expected = connection.sql(getattr(crosschecks, f"{name.upper()}_SQL"))
    assert actual_df.columns == expected.columns
    assert collect_sorted_rows(actual_df) == sort_rows(expected.fetchall())


def test_shard_assignments(spark, sample_folder, documents):
    expected = [
        (
            doc_id,
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "key",
            reference_jump_hash(doc_id, 8),
            reference_jump_hash(doc_id, 9),
        )
        for doc_id, text in documents
    ]
    assert (
        collect_sorted_rows(
            queries.shard_assignments(spark, sample_folder).drop("slot")
        )
        == expected
    )


def test_personal_data_spans(spark, sample_folder, documents):
    for (_, text), row in zip(
        documents,
        collect_sorted_rows(queries.personal_data_spans(spark, sample_folder)),
        strict=True,
    ):
        rule_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in rule_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert row[1:6] == (
            *counts,
            hashlib.sha256(",".join(rule_spans).encode()).hexdigest(),
        )
        spans = row[6].split(",") if row[6] else []
        assert spans[: len(rule_spans)] == rule_spans
        assert [span.partition(":")[0] for span in spans[len(rule_spans) :]] == [
            "secret"
        ] * text.count('token = "')


def test_license_labels(spark, sample_folder, documents):
    for (_, text), row in zip(
        documents,
        collect_sorted_rows(queries.license_labels(spark, sample_folder)),
        strict=True,
    ):
        words = split_words(text)
        phrases = [
            (label, phrase.split())
            for label, phrase in queries.BASE_LICENSE_PHRASES.items()
        ]
        labels_by_offset = {
            i: label
            for label, tokens in phrases
            for i in range(len(words))
            if words[i : i + len(tokens)] == tokens
        }
        offset_bounds = min(labels_by_offset, default=None), max(
            labels_by_offset, default=None
        )
        assert row[1:6] == (
            len(words),
            len(labels_by_offset),
            *offset_bounds,
            ",".join(sorted(set(labels_by_offset.values()))),
        )
        assert set(labels_by_offset.values()) <= set(row[6].split(","))
        assert ("gpl-3" in row[6]) == (
            "general public license version 3" in " ".join(words)
        )


def test_near_copy_groups(spark, sample_folder, documents):
    doc_ids = [doc_id for doc_id, _ in documents]
    fingerprints = [plain_fingerprint(text) for _, text in documents]
    component_ids = reference_connected_components(
        doc_ids,
        (
            (doc_ids[a], doc_ids[b])
            for a, b in find_pairs_within_distance(fingerprints, 3)
        ),
    )
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", component_ids[doc_id])
        for doc_id, fingerprint in zip(doc_ids, fingerprints)
    ]
    assert (
        collect_sorted_rows(queries.near_copy_groups(spark, sample_folder)) == expected
    )
