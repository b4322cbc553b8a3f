"""Near-duplicate detection using 64-bit SimHash fingerprints (Charikar, 2002), bucketed by Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.golay import MAX_DISTANCE, bucket_keys
from tillhouse.llm.rows import (
    broadcast_if_small,
    identity_columns,
    skew_join,
    row_sort_key,
    materialize_with_row_id,
)
from tillhouse.llm.words import map_texts
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.storage import materialize, materialize_only

SHINGLE_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a signed long: the bitwise strict majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace with A-Z lowercased, and every occurrence of a shingle counts. A text
    shorter than `shingle_words` forms a single shingle; a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.view(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, "long", lambda: fingerprint_batch)


def find_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns `doc_id`, `fingerprint`, `component_id` (the component's smallest ID), `kept` and `text_hash` for every
    row; pass the result to `filter_retained_rows` to deduplicate. Only distinct fingerprints are searched, so exact
    duplicates add no search cost.

    Texts with no words, including nulls, have fingerprint 0 and are matched normally. Null IDs rank last.
    Exactly one row per component is `kept`, even among duplicate rows.
    """
    fingerprints_df = materialize_with_row_id(
        docs_df.select(
            *identity_columns(), simhash("text", shingle_words).alias("fingerprint")
        )
    )
    canonical_df = materialize_only(
        lambda: _select_canonical_docs(fingerprints_df, max_distance)
    )
    canonical_doc = F.coalesce("keeper", row_sort_key())
    return skew_join(
        fingerprints_df, canonical_df, "fingerprint", salt_by="row"
    ).select(
        "doc_id",
        "fingerprint",
        canonical_doc["doc_id"].alias("component_id"),
        (canonical_doc["row"] == F.col("row")).alias("kept"),
        "text_hash",
    )


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int = 3, max_bucket_rows: int = 512
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same connected components as all pairs within `max_distance`.

    `fingerprints_df` must be distinct and materialized. Fingerprints are compared within the buckets from
    `bucket_keys`. Buckets larger than `max_bucket_rows` are never sent to a single task: they are split repeatedly
    using the pigeonhole principle, which preserves every matching pair. Tasks emit spanning forests, so the edge
    count stays linear in the size of a dense cluster of near-duplicates.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or max_bucket_rows < 2**max_distance:
        raise ValueError(
            f"max_distance must be 0 to {MAX_DISTANCE}, and bucket_rows at least 2 to that power"
        )
    # Fingerprints are small but explode into many keys, so size-based partitioning would overload each task.
    num_partitions = int(
        fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keys_df = bucket_keys(fingerprints_df.repartition(num_partitions, "fingerprint"))
    bounded_dfs = []
    while not (
        oversized_df := _find_oversized_buckets(
            keys_df, max_bucket_rows, parts=max_distance + 1
        )
    ).isEmpty():
        oversized_df = broadcast_if_small(oversized_df)
        bounded_dfs.append(lookup_join(keys_df, oversized_df, "key", "left_anti"))
        keys_df = materialize(
            _refine_bucket_keys(lookup_join(keys_df, oversized_df, "key", "inner"))
        )
    all_keys_df = reduce(DataFrame.unionByName, bounded_dfs, keys_df)
    buckets_df = all_keys_df.repartition("key").sortWithinPartitions(
        "key", F.desc("home")
    )
    return buckets_df.mapInArrow(
        partial(_verify_candidate_buckets, max_distance=max_distance), "a long, b long"
    )


def _select_canonical_docs(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint to its component's first document by sort key, omitting single-document components."""
    first_doc = F.min(row_sort_key()).alias("keeper")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            first_doc, F.count("*").alias("documents")
        )
    )
    roots_df = find_connected_components(
        find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    )
    components_df = materialize(
        roots_df.union(roots_df.select("root", "root").distinct()).toDF(
            "fingerprint", "root"
        )
    )
    members_df = distinct_df.join(
        broadcast_if_small(components_df), "fingerprint", "left"
    )
    members_df = members_df.filter(F.isnotnull("root") | (F.col("documents") > 1))
    members_df = materialize(
        members_df.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_df = materialize(
        members_df.groupBy("root").agg(F.min("keeper").alias("keeper"))
    )
    return skew_join(
        members_df.select("fingerprint", "root"),
        canonical_df,
        "root",
        salt_by="fingerprint",
    ).drop("root")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int(np.packbits(votes > 0).view("<i8")[0])


def _find_oversized_buckets(
    keys_df: DataFrame, max_bucket_rows: int, parts: int
) -> DataFrame:
    """Return the keys of buckets over `max_bucket_rows`, with `masks` splitting their varying bits `parts` ways."""
    varying_mask = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    stats_df = keys_df.groupBy("key").agg(
        F.count("*").alias("rows"), varying_mask.alias("varying")
    )
    all_bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda shift: F.call_function("shiftleft", F.lit(1).cast("long"), shift),
    )
    varying_bits = F.filter(all_bits, lambda bit: F.col("varying").bitwiseAND(bit) != 0)

    def build_mask(part: int) -> Column:
        part_bits = F.filter(varying_bits, lambda _, index: index % parts == part)
        return F.aggregate(
            part_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    masks = F.array(*map(build_mask, range(parts)))
    return materialize(
        stats_df.filter(F.col("rows") > max_bucket_rows).select(
            "key", masks.alias("masks")
        )
    )


def _refine_bucket_keys(members_df: DataFrame) -> DataFrame:
    """Derive one sub-bucket key per mask. Masks outnumber differing bits, so matching pairs still share a key."""
    exploded_df = members_df.select(
        "fingerprint", "key", "home", F.explode("masks").alias("mask")
    )
    refined_key = F.xxhash64(
        "key", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    return exploded_df.select("fingerprint", refined_key.alias("key"), "home")


def _verify_candidate_buckets(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield verified edges from a sorted partition. Buckets can span batches, so the last one is carried over."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        keys = rows["key"].to_numpy()
        fingerprints = rows["fingerprint"].to_numpy()
        carryover = [rows[np.searchsorted(keys, keys[-1]) :]]
        left, right = _find_pairs_within_distance(
            keys,
            fingerprints,
            rows["home"].to_numpy(zero_copy_only=False),
            max_distance,
        )
        if len(left):
            yield pa.record_batch(_build_spanning_forest(left, right), names=["a", "b"])


def _find_pairs_within_distance(
    keys: np.ndarray, fingerprints: np.ndarray, is_home: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return pairs within `max_distance`, comparing each bucket's `home` rows (sorted first) with its later rows."""
    pairs = [np.empty((2, 0), np.int64)]
    indices = np.flatnonzero(is_home)
    offset = 1
    while len(indices := indices[indices + offset < len(keys)]):
        indices = indices[keys[indices] == keys[indices + offset]]
        matches = indices[
            np.bitwise_count(
                (fingerprints[indices] ^ fingerprints[indices + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        pairs.append(fingerprints[np.stack([matches, matches + offset])])
        offset += 1
    return np.concatenate(pairs, axis=1)


def _build_spanning_forest(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce the edges to one per non-root node, pointing to the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
