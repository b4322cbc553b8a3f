"""Exact deduplication by a 128-bit content hash, verified by byte comparison within each group."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import or_empty
from tillhouse.llm.rows import (
    broadcast_if_small,
    identity_columns,
    skew_join,
    row_sort_key,
    split_by_bloom_filter,
    materialize_with_row_id,
)
from tillhouse.storage import materialize, materialize_only


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace."""
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), " \t\n\v\f\r", text)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = lambda text: text,
    prefer_longest: bool = False,
    content_hash: Callable[[Column], Column] = md5_bytes,
) -> DataFrame:
    """Group documents whose texts are equal after `normalise`, and select one per group to retain.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` (of the normalised text) and `text_hash` for
    each input row; apply the result with `filter_retained_rows`. The smallest id is retained or, with
    `prefer_longest`, the smallest id among the documents with the longest original text.

    Documents are first grouped by hash alone. Their contents are then compared byte for byte, and documents with
    colliding hashes are regrouped by content. Both steps aggregate duplicates map-side before the shuffle, so
    groups can be arbitrarily large.

    Null and empty texts form one group. Null ids sort last. Duplicate rows all count towards `group_size`,
    and exactly one row per group is marked `kept`.
    """
    text = or_empty("text")
    rank = -F.length(text) if prefer_longest else F.lit(0)
    contents = docs.select(
        *identity_columns(),
        rank.alias("rank"),
        normalise(text).cast("binary").alias("content"),
    )
    hashed = contents.withColumns(
        {"hash": content_hash(F.col("content")), "text_sha256": F.sha2("content", 256)}
    )
    digests = materialize_with_row_id(hashed.drop("content"))
    groups = _find_duplicate_groups(digests, "hash")
    colliding_hashes = materialize_only(
        lambda: _find_hash_collisions(hashed, digests, groups)
    )
    if colliding_hashes.isEmpty():
        return _build_dedup_decisions(digests, groups, "hash")
    colliding_hashes = broadcast_if_small(colliding_hashes)
    colliding_docs = materialize_with_row_id(
        hashed.join(colliding_hashes, "hash", "left_semi")
    )
    content_decisions = _build_dedup_decisions(
        colliding_docs, _find_duplicate_groups(colliding_docs, "content"), "content"
    )
    return _build_dedup_decisions(
        digests.join(colliding_hashes, "hash", "left_anti"), groups, "hash"
    ).unionByName(content_decisions)


def _find_duplicate_groups(df: DataFrame, key: str) -> DataFrame:
    groups = df.groupBy(key).agg(
        F.min(row_sort_key("rank")).alias("keeper"), F.count("*").alias("group_size")
    )
    return materialize(groups.filter(F.col("group_size") > 1))


def _find_hash_collisions(
    hashed: DataFrame, digests: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the hashes shared by more than one distinct content value.

    A Bloom filter on duplicate group members avoids normalising and shuffling most other texts. A false positive
    has a unique hash, so it does not affect the result.
    """
    duplicate_digests = skew_join(
        digests, groups.select("hash"), "hash", salt_by="row", how="left_semi"
    )
    candidates, _ = split_by_bloom_filter(hashed, duplicate_digests, ["text_hash"])
    return (
        candidates.select("hash", "content")
        .distinct()
        .groupBy("hash")
        .count()
        .filter(F.col("count") > 1)
        .select("hash")
    )


def _build_dedup_decisions(df: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    is_unique = F.isnull("keeper")
    return skew_join(df, groups, key, salt_by="row").select(
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("keeper.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("keeper.row") == F.col("row"))).alias("kept"),
        "text_sha256",
        "text_hash",
    )
