import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import create_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_from_texts, generate_text
from tillhouse.llm.packing import assemble_sequences, pack_pieces
from tillhouse.llm.packing_plan import linear_groups, plan_packing
from tillhouse.llm.queries import (
    PACKING_TOKENIZER,
    packed_pieces,
    build_packing_manifest,
    read_table,
)
from tillhouse.llm.tokens import (
    split_into_chunks,
    encode_token_ids,
    resolve_tokenizer_file,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids_crc32")


def reference_token_ids(texts, name: str = PACKING_TOKENIZER) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_file(name)))
    return [
        np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for text in texts
    ]


def reference_pieces(rows) -> list[tuple]:
    return sort_rows(
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(ids[start : start + 2048]),
        )
        for (doc_id, _), ids in zip(rows, reference_token_ids(text for _, text in rows))
        for start in range(0, len(ids), 2048)
    )


def validate_and_count_sequences(placements, capacity: int) -> int:
    """Assert that each sequence is contiguous and within capacity, and return the number of sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def get_planned_placements(
    histogram, capacity: int, groups: int, small: int
) -> list[tuple]:
    placements, placed_counts = [], Counter()
    for (
        length,
        first_rank,
        end_rank,
        first_sequence,
        per_sequence,
        offset,
    ) in plan_packing(histogram, capacity, groups, small):
        assert first_rank == placed_counts[length]
        placed_counts[length] = end_rank
        placements += [
            (
                first_sequence + i // per_sequence,
                offset + i % per_sequence * length,
                length,
            )
            for i in range(end_rank - first_rank)
        ]
    assert placed_counts == histogram
    return placements


def test_linear_groups_have_equal_cardinality_and_round_up():
    groups = linear_groups({9: 1, 8: 3, 5: 1, 4: 1}, 2)
    assert {size: list(length_counts) for size, length_counts in groups.items()} == {
        9: [[9, 1], [8, 2]],
        8: [[8, 1], [5, 1], [4, 1]],
    }


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 40)),
    st.integers(1, 30),
    st.integers(0, 30),
)
def test_plan_assigns_each_chunk_exactly_once(histogram, groups, small):
    validate_and_count_sequences(
        get_planned_placements(histogram, 60, groups, small), 60
    )


def test_configuration_packing_finds_optimum_missed_by_best_fit():
    histogram = {52: 600, 27: 600, 26: 600, 22: 1200}
    assert (
        validate_and_count_sequences(
            get_planned_placements(histogram, 100, groups=5, small=100), 100
        )
        == 600 + 200 + 250
    )
    assert (
        validate_and_count_sequences(
            get_planned_placements(histogram, 100, groups=5, small=10), 100
        )
        <= 901
    )


def test_plan_for_trillion_chunks_is_compact_and_near_optimal():
    histogram = {length: 10**12 // (200 + length) for length in range(1, 2049)}
    plan = plan_packing(histogram, 2048, groups=256, small=256)
    num_sequences = max(
        row.first_sequence + (row.end_rank - row.first_rank) // row.per_sequence
        for row in plan
    )
    assert len(plan) < 20_000
    assert (
        num_sequences
        < 1.005 * sum(length * count for length, count in histogram.items()) / 2048
    )


def test_packed_sample_matches_reference_token_ids_with_minimal_padding(
    spark, sample_folder
):
    packed_df = packed_pieces(spark, sample_folder)
    docs = collect_sorted_rows(
        read_table(spark, sample_folder, "documents"), "doc_id", "text"
    )
    placements = collect_sorted_rows(packed_df, "sequence_id", "offset", "length")
    assert collect_sorted_rows(packed_df, *PIECE_COLUMNS) == reference_pieces(docs)
    assert (
        validate_and_count_sequences(placements, 2048)
        < 1.005 * sum(length for *_, length in placements) / 2048
    )


def test_edge_case_rows(odd_docs):
    packed_df = build_packing_manifest(odd_docs)
    assert collect_sorted_rows(packed_df, *PIECE_COLUMNS) == reference_pieces(
        EDGE_CASE_ROWS
    )
    validate_and_count_sequences(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 2048
    )


def test_empty_corpus(no_docs):
    assert build_packing_manifest(no_docs).collect() == []


def test_per_word_encoding_matches_reference_token_ids(spark):
    rng = random.Random(3)
    alphabet = [*"aZ1 '\t\n\x1c\x85\u2003\u0301İΣ.ß中", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(3000)]
    ids = encode_token_ids(
        spark, "text", resolve_tokenizer_file(PACKING_TOKENIZER), by_word=True
    )
    rows = collect_sorted_rows(
        create_corpus_from_texts(spark, texts).coalesce(1).select("doc_id", ids)
    )
    assert [bytes(ids) for _, ids in rows] == [
        ids[:-1].tobytes() for ids in reference_token_ids(texts)
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [generate_text(n, n) for n in range(40)]
    ids = encode_token_ids(spark, "text", resolve_tokenizer_file("byte_bpe_50k.json"))
    chunks_df = split_into_chunks(
        create_corpus_from_texts(spark, texts).coalesce(1), ids, capacity=32, end_id=0
    )
    packed_df = pack_pieces(
        chunks_df.withColumn("offset", F.lit("theirs")).withColumn(
            "rank", F.lit("theirs")
        ),
        32,
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    reconstructed_docs = defaultdict(bytes)
    for doc_id, _, sequence_id, offset, length in collect_sorted_rows(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        reconstructed_docs[doc_id] += sequences[sequence_id][
            4 * offset : 4 * (offset + length)
        ]
    assert list(reconstructed_docs.values()) == [
        ids.tobytes() for ids in reference_token_ids(texts, "byte_bpe_50k.json")
    ]


def test_rejects_chunks_with_invalid_length(spark):
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_pieces(
            create_df(
                spark,
                "doc_id long, piece int, length long",
                [(1, 0, 9), (2, 0, None), (3, 0, 0), (4, 0, 8)],
            ),
            8,
        )
