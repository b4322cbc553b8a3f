"""Find benchmark passages in a corpus by joining winnowing fingerprints and extending the matches word by word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bloom import MAX_WORDS, build_bitset
from tillhouse.llm.expressions import let, prefix_scan
from tillhouse.llm.rows import (
    broadcast_if_small,
    identity_columns,
    skew_join,
    materialize_with_row_id,
)
from tillhouse.llm.winnowing import FINGERPRINTED, fingerprint, extract_normalized_words
from tillhouse.llm.words import map_texts
from tillhouse.storage import materialize

# Each shift derives one Bloom filter bit position from a fingerprint.
_BLOOM_SHIFTS = (1, 18, 35)
_MIN_BLOOM_WORDS = 2**14


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 6
) -> DataFrame:
    """Find every span where a document shares `window_words` consecutive words with a benchmark item.

    `benchmark` has `item_id` and `text`; an item shorter than the window must match in full. ASCII case and
    punctuation are ignored. For each input row, returns `doc_id`, `n_words`, the merged `spans` of matched words
    (`start` inclusive, `end` exclusive), their total length `n_hit`, sorted `item_ids`, `contaminated` and `text_hash`.

    The corpus is read once and its texts are never shuffled. A Bloom filter of at most 32 MB prefilters its
    fingerprints, and those that pass are joined along with their context words. Matches are extended by comparing these
    words, so hash collisions cause no false positives, and `gram_words` affects the cost but never the result.

    Null and empty texts have no words, and such items match nothing. Items sharing an id count as one; an item with
    a null id contributes spans but is omitted from `item_ids`. Duplicate documents are reported separately.
    """
    if min(gram_words, window_words) < 1:
        raise ValueError("windows and k-grams need at least one word")
    benchmark_seeds = _build_benchmark_seeds(benchmark, window_words, gram_words)
    fingerprinted = docs.select(
        *identity_columns(),
        _prefilter_fingerprints(benchmark_seeds, window_words, gram_words).alias(
            "found"
        ),
    )
    fingerprinted = materialize_with_row_id(
        fingerprinted.select("doc_id", "text_hash", "found.*")
    )
    candidates = skew_join(
        fingerprinted.select("row", F.inline("seeds")),
        benchmark_seeds,
        "hash",
        salt_by="row",
        how="inner",
    )
    spans = _merge_spans(F.sort_array(F.collect_set("span"))).alias("spans")
    hits = materialize(
        _extend_seed_matches(candidates)
        .groupBy("row")
        .agg(spans, F.collect_set("item_id").alias("ids"))
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return fingerprinted.join(broadcast_if_small(hits), "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(n_hit, F.lit(0)).alias("n_hit"),
        F.coalesce(F.sort_array("ids"), F.array()).alias("item_ids"),
        F.isnotnull("ids").alias("contaminated"),
        "text_hash",
    )


def _build_benchmark_seeds(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def fingerprint_items(texts: pa.Array) -> pa.Array:
        words = extract_normalized_words(texts)
        window_sizes = np.clip(words.counts, 1, window_words)
        return fingerprint(
            words,
            {window: window_sizes == window for window in set(window_sizes.tolist())},
            gram_words,
        )

    items = benchmark.select(
        "item_id",
        map_texts("text", FINGERPRINTED, lambda: fingerprint_items).alias("found"),
    )
    seeds = items.select("item_id", F.inline("found.seeds")).drop("start").distinct()
    return materialize(
        seeds.withColumnsRenamed({"window": "item_window", "context": "item_context"})
    )


def _prefilter_fingerprints(
    benchmark_seeds: DataFrame, window_words: int, gram_words: int
) -> Column:
    """Fingerprint a document for each benchmark window size, keeping fingerprints that pass the Bloom filter."""
    n_seeds, window_sizes = benchmark_seeds.agg(
        F.count("*"), F.collect_set("item_window")
    ).first()
    n_bloom_words = min(
        MAX_WORDS, max(_MIN_BLOOM_WORDS, 2 ** (2 * n_seeds).bit_length())
    )
    position_mask = 64 * n_bloom_words - 1
    positions = [
        F.shiftrightunsigned("hash", shift).bitwiseAND(position_mask)
        for shift in _BLOOM_SHIFTS
    ]
    bloom_filter = benchmark_seeds.sparkSession.sparkContext.broadcast(
        np.array(build_bitset(benchmark_seeds, positions, n_bloom_words), np.int64)
    )

    def probe_bloom_filter(hashes: np.ndarray) -> np.ndarray:
        candidate_indices = np.arange(len(hashes))
        for shift in _BLOOM_SHIFTS:
            bits = (hashes[candidate_indices] >> np.uint64(shift)).view(
                np.int64
            ) & position_mask
            candidate_indices = candidate_indices[
                bloom_filter.value[bits >> 6] >> (bits & 63) & 1 == 1
            ]
        return candidate_indices

    def fingerprint_documents(texts: pa.Array) -> pa.Array:
        masks_by_window = dict.fromkeys(
            window_sizes or [window_words], np.ones(len(texts), bool)
        )
        return fingerprint(
            extract_normalized_words(texts),
            masks_by_window,
            gram_words,
            probe_bloom_filter,
        )

    return map_texts("text", FINGERPRINTED, lambda: fingerprint_documents)


def _extend_seed_matches(candidates: DataFrame) -> DataFrame:
    """Slide a window across each shared k-gram and return the span where the document and item words match."""
    window = F.col("window")

    def matches_at(shift: Column) -> Column:
        doc_words, item_words = (
            F.slice(name, shift + 1, window) for name in ("context", "item_context")
        )
        return (doc_words == item_words) & F.forall(
            doc_words, lambda word: word.isNotNull()
        )

    shifts = F.filter(F.sequence(F.lit(0), F.size("context") - window), matches_at)
    first_start = F.col("start") + F.array_min("shifts")
    last_start = F.col("start") + F.array_max("shifts")
    extended = candidates.filter(window == F.col("item_window")).withColumn(
        "shifts", shifts
    )
    span = F.struct(first_start.alias("start"), (last_start + window).alias("end"))
    return extended.filter(F.size("shifts") > 0).select(
        "row", "item_id", span.alias("span")
    )


def _merge_spans(sorted_spans: Column) -> Column:
    """Merge overlapping or adjacent spans."""

    def merge(spans: Column, max_ends: Column) -> Column:
        starts = F.filter(
            spans["start"], lambda start, i: (i == 0) | (start > F.get(max_ends, i - 1))
        )
        ends = F.filter(
            max_ends,
            lambda end, i: F.coalesce(F.get(spans, i + 1)["start"] > end, F.lit(True)),
        )
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        sorted_spans,
        lambda spans: let(
            prefix_scan(spans["end"], F.greatest), lambda ends: merge(spans, ends)
        ),
    )
