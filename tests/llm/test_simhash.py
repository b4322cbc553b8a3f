import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_from_texts, generate_text
from tillhouse.llm.golay import bucket_keys, nearby_codewords
from tillhouse.llm.rows import filter_retained_rows
from tillhouse.llm.simhash import find_near_duplicates, find_spanning_edges
from tillhouse.storage import materialize


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def materialize_fingerprints(spark, fingerprints):
    return materialize(
        create_df(spark, "fingerprint long", zip(fingerprints)).coalesce(2)
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[tuple[int, int]]:
    bits = np.array(fingerprints, np.int64).view(np.uint64)
    return np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= max_distance).tolist()


def test_each_word_has_one_or_six_nearby_codewords(spark):
    size_counts_df = (
        spark.range(2**11)
        .groupBy(F.size(F.array_distinct(nearby_codewords(F.col("id")))))
        .count()
    )
    assert dict(size_counts_df.collect()) == {1: 1 + 23 + 253, 6: 1771}


def test_fingerprints_within_hamming_distance_three_share_a_home_bucket(spark):
    rng = random.Random(0)
    originals = [rng.getrandbits(64) for _ in range(6000)]
    bit_flips = (rng.sample(range(64), rng.choice([1, 2, 3, 3])) for _ in originals)
    perturbed = [
        fingerprint ^ sum(1 << bit for bit in positions)
        for fingerprint, positions in zip(originals, bit_flips)
    ]
    fingerprints_df = materialize_fingerprints(
        spark, map(signed, originals + perturbed)
    )
    keys = (
        bucket_keys(fingerprints_df)
        .groupBy("fingerprint")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "home"))))
    )
    keys = dict(keys.collect())
    for left, right in (
        (keys[signed(a)], keys[signed(b)]) for a, b in zip(originals, perturbed)
    ):
        assert any(left[key] or right[key] for key in left.keys() & right.keys())


@pytest.mark.parametrize(("distance", "bucket_rows"), [(3, 512), (3, 24), (1, 8)])
def test_spanning_edges_match_all_pairs_components_in_dense_cluster(
    spark, configure, distance, bucket_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = random.Random(distance)
    centre = rng.getrandbits(64)
    noisy_bits = [*range(0, 46, 6), *range(46, 64)]
    fingerprints = list(
        {
            signed(centre ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.22))
            for _ in range(900)
        }
    )
    edges = find_spanning_edges(
        materialize_fingerprints(spark, fingerprints), distance, bucket_rows
    ).collect()
    expected = reference_connected_components(
        fingerprints,
        (
            (fingerprints[a], fingerprints[b])
            for a, b in find_pairs_within_distance(fingerprints, distance)
        ),
    )
    assert 1 < len(set(expected.values())) < len(fingerprints)
    assert reference_connected_components(fingerprints, edges) == expected


def test_transitive_near_duplicates_match_brute_force_without_broadcasts(
    spark, without_broadcasts
):
    texts = (
        [" ".join(generate_text(n % 5, 400).split()[n // 5 * 2 :]) for n in range(150)]
        + [generate_text(7)] * 70
        + ["A b", "a\tB"]
    )
    random.Random(0).shuffle(texts)
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = reference_connected_components(
        range(len(texts)), find_pairs_within_distance(fingerprints, 3)
    )
    assert any(
        ((fingerprints[n] ^ fingerprints[root]) % 2**64).bit_count() > 3
        for n, root in component_ids.items()
    )
    actual = collect_sorted_rows(
        find_near_duplicates(create_corpus_from_texts(spark, texts)).drop("text_hash")
    )
    assert actual == [
        (n, fingerprints[n], root, n == root) for n, root in component_ids.items()
    ]


def test_handles_edge_case_rows(odd_docs):
    result_df = find_near_duplicates(odd_docs)
    component_ids = {0: 1, plain_fingerprint(generate_text(1)): 5}
    fingerprints = [
        (doc_id, plain_fingerprint(text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = sort_rows(
        (doc_id, fingerprint, component_ids.get(fingerprint, doc_id))
        for doc_id, fingerprint in fingerprints
    )
    assert (
        collect_sorted_rows(result_df, "doc_id", "fingerprint", "component_id")
        == expected
    )
    assert [
        doc_id
        for doc_id, in collect_sorted_rows(
            filter_retained_rows(odd_docs, result_df), "doc_id"
        )
    ] == [1, 4, 4, 5, 6, 7, 8]


def test_handles_empty_input_and_rejects_unsupported_max_distance(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
    with pytest.raises(ValueError, match="max_distance"):
        find_near_duplicates(no_docs, max_distance=4)
