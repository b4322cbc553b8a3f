"""Deduplication and joins that share a single shuffle.

Deduplicating and then joining shuffles each table twice. Duplicates share their join key, so one shuffle on that
key can serve both steps, provided no key has too many rows for one task. These hot keys are detected first by
sampling. Their rows are partially aggregated before the shuffle and partitioned by all columns instead. The same
sample estimates the row count, which determines the number of shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import spread

HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1000

# Expected number of sampled rows for a key at the hot key threshold; large enough to limit sampling noise.
_SIGHTINGS = 20


def deduplicate_and_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    extend: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate and inner join two tables. `right_df` must have a single distinct row per key.

    `extend` adds columns to `left_df` before the join, but is not applied when sampling its keys.
    """
    left_df = left_df.filter(F.isnotnull(key))
    right_df = right_df.filter(F.isnotnull(key))
    count, hot_keys = measure_keys(key, left_df, right_df)
    left_df = extend(left_df) if extend else left_df
    if len(hot_keys) > MAX_HOT_KEYS:
        return left_df.distinct().join(right_df.distinct(), key)
    deduplicate = partial(_repartition_and_deduplicate, key=key, count=count)
    if not hot_keys:
        return deduplicate(left_df).join(deduplicate(right_df), key)
    is_hot = F.col(key).isin(hot_keys)
    non_skewed_df = deduplicate(left_df.filter(~is_hot)).join(
        deduplicate(right_df.filter(~is_hot)), key
    )
    # Broadcast the single right row per hot key, so the matching left rows are never shuffled to one task.
    return non_skewed_df.unionByName(
        left_df.filter(is_hot)
        .distinct()
        .join(F.broadcast(right_df.filter(is_hot).distinct()), key)
    )


def deduplicate_copartitioned(key: str, *tables: DataFrame) -> list[DataFrame]:
    """Deduplicate each table. Unless a key is hot, joining or grouping the results by `key` needs no extra shuffle."""
    count, hot_keys = measure_keys(key, *tables)
    if hot_keys:
        return [table.distinct() for table in tables]
    return [_repartition_and_deduplicate(table, key, count) for table in tables]


def measure_keys(key: str, *tables: DataFrame) -> tuple[int, list]:
    """Sample the tables to estimate their total row count and find keys with more than about `HOT_KEY_ROWS` rows.

    Beyond `MAX_HOT_KEYS`, only the most frequent keys are listed. The estimates affect only the plan, not the results.
    """
    keys = reduce(DataFrame.union, (table.select(key) for table in tables))
    sample_fraction = _SIGHTINGS / HOT_KEY_ROWS
    sample_counts = (
        keys.sample(sample_fraction, seed=1)
        .rollup(key)
        .agg(F.grouping(key).alias("_total"), F.count("*").alias("_seen"))
    )
    sorted_counts = sample_counts.filter(F.col("_seen") >= _SIGHTINGS).orderBy(
        F.desc("_total"), F.desc("_seen"), key
    )
    top_counts = sorted_counts.take(MAX_HOT_KEYS + 2)
    return round(top_counts[0]["_seen"] / sample_fraction) if top_counts else 0, [
        row[key] for row in top_counts[1:]
    ]


def _repartition_and_deduplicate(rows: DataFrame, key: str, count: int) -> DataFrame:
    return spread(rows, count, key).distinct()
