"""Joins that tolerate key skew and minimize shuffling when only a few keys are needed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Broadcast threshold for measured table sizes, and the hash table overhead per row.
BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64

# The Bloom filter sets a few bits of one 64-bit word per key. Too many keys per word cause too many false positives.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 24


def lookup_join(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup `table` with at most one row per key, using null-safe equality.

    Spark broadcasts the table if it is small enough and shuffles otherwise. It can split a skewed partition of a
    shuffle join only if both sides come directly from a shuffle and nothing downstream relies on their partitioning,
    which an aggregation on the same key prevents. Null-safe keys hash differently from grouping keys, so this join
    always has its own shuffles and is always eligible for skew join optimization.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def prefilter(rows: DataFrame, include_df: DataFrame, key: str) -> DataFrame:
    """Drop most `rows` whose `key` is not in `include_df` before any shuffle. Matching rows are always kept.

    Use this before joining a full table to one day or one batch: Spark would otherwise shuffle the table before
    it learns how small the other side is. The key range is pushed down to the scan, which skips most files if
    ids increase over time. The keys themselves are also broadcast if they are small enough; otherwise a Bloom
    filter of them is.
    """
    keys = include_df.select(key)
    min_key, max_key, count, size_bytes = keys.agg(
        F.min(key), F.max(key), F.count(key), _estimate_broadcast_bytes(keys)
    ).first()
    if min_key is None:
        return rows.limit(0)
    in_range_df = rows.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    if size_bytes <= BROADCAST_BYTES:
        return in_range_df.join(F.broadcast(keys), key, "left_semi")
    # Duplicates take no space in a Bloom filter, so fall back to the distinct count if the row count is too high.
    num_words = _bloom_filter_num_words(count) or _bloom_filter_num_words(
        keys.agg(F.approx_count_distinct(key)).first()[0]
    )
    return (
        _apply_bloom_filter(in_range_df, keys, key, num_words, "left_semi")
        if num_words
        else in_range_df
    )


def anti_join(rows: DataFrame, exclude_df: DataFrame, key: str) -> DataFrame:
    """Anti join on `key`. If there are too many keys to broadcast, only candidate matches are shuffled."""
    keys = exclude_df.select(key)
    count, size_bytes = keys.agg(F.count("*"), _estimate_broadcast_bytes(keys)).first()
    if (size_bytes or 0) <= BROADCAST_BYTES:
        return rows.join(F.broadcast(keys), key, "left_anti")
    if not (num_words := _bloom_filter_num_words(count)):
        return rows.join(keys, key, "left_anti")
    candidates_df, unmatched_df = (
        _apply_bloom_filter(rows, keys, key, num_words, how)
        for how in ("left_semi", "left_anti")
    )
    return candidates_df.join(keys, key, "left_anti").unionByName(unmatched_df)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's measured size is within the broadcast threshold."""
    (size_bytes,) = table.agg(_estimate_broadcast_bytes(table)).first()
    return (size_bytes or 0) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint if the table passes `fits_broadcast`. Spark's own estimate rejects much smaller tables."""
    return F.broadcast(table) if fits_broadcast(table) else table


def as_of_join(rows: DataFrame, history: DataFrame, key: str, day: str) -> DataFrame:
    """Join each row to the latest `history` row for its key on or before its `day`.

    `history` has at most one row per key and day. Only the distinct lookup days of each key are sorted with its
    history, so window size is bounded by the number of days and each row matches at most one version.
    """
    value_cols = [name for name in history.columns if name not in (key, day)]
    states = history.select(
        key, day, F.struct(*value_cols).alias("_state"), F.lit(False).alias("_asked")
    )
    lookup_keys = rows.select(key, day).distinct().withColumn("_asked", F.lit(True))
    as_of_window = (
        Window.partitionBy(key)
        .orderBy(day, "_asked")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched_states = (
        states.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_state", F.last("_state", ignorenulls=True).over(as_of_window))
        .filter(F.col("_asked") & F.isnotnull("_state"))
        .select(key, day, "_state.*")
    )
    return lookup_join(rows, matched_states, [key, day])


def _bloom_filter_num_words(num_keys: int) -> int:
    """Return the Bloom filter size in words, or 0 if no broadcastable filter would be selective enough."""
    num_words = min(
        num_keys // _KEYS_PER_WORD + 1, BROADCAST_BYTES // _ROW_OVERHEAD_BYTES
    )
    return num_words if num_keys <= num_words * _MAX_KEYS_PER_WORD else 0


def _apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str, words: int, how: str
) -> DataFrame:
    """Semi or anti join `rows` to a broadcast Bloom filter, which matches all `keys` plus some false positives."""
    # Cast to string so that an id has the same hash in integer columns of different widths.
    key_hash = F.xxhash64(F.col(key).cast("string"))
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % words
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        how,
    )


def _estimate_broadcast_bytes(table: DataFrame) -> Column:
    row_string = F.concat_ws(
        "", *(F.col(name).cast("string") for name in table.columns)
    )
    return F.sum(F.octet_length(row_string) + _ROW_OVERHEAD_BYTES)
