"""Skew-tolerant joins and aggregations by key, with partition counts based on row count.

Spark applies neither partial aggregation nor skew splitting to a shuffle with an explicit partition count, so hot
keys bypass that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.copies import measure_keys
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.sizing import spread, estimate_num_partitions


def apply_with_skew_isolation(
    transform: Callable[..., DataFrame],
    key: str,
    rows: DataFrame,
    *other_tables: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform(rows, *other_tables)`, which must join or group by `key` and treat each key independently.

    Hot keys are processed separately without repartitioning, so they are partially aggregated before the shuffle.
    `like` is sampled instead of `rows` if given: a table with roughly the same keys that is cheaper to read.
    """
    tables = (rows, *other_tables)
    count, hot_keys = measure_keys(key, rows if like is None else like, *other_tables)
    if not hot_keys:
        return transform(*(spread(table, count, key) for table in tables))
    if not estimate_num_partitions(rows.sparkSession, count):
        return transform(*tables)
    is_isolated = _is_hot_or_null(key, hot_keys)
    non_skewed_df = transform(
        *(spread(table.filter(~is_isolated), count, key) for table in tables)
    )
    return non_skewed_df.unionByName(
        transform(*(table.filter(is_isolated) for table in tables))
    )


def lookup_large(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    pre_aggregate: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    like: DataFrame | None = None,
) -> DataFrame:
    """Like `lookup_join`, for a table that may be too large to broadcast. Only its rows for hot keys are broadcast.

    `pre_aggregate` first groups `rows` by the key and other columns, reusing the same shuffle. See
    `apply_with_skew_isolation` for `like`.
    """
    count, hot_keys = measure_keys(key, rows if like is None else like, table)
    if not estimate_num_partitions(rows.sparkSession, count):
        return lookup_join(pre_aggregate(rows), table, key)
    is_isolated = _is_hot_or_null(key, hot_keys)
    left_df, right_df = (
        spread(df.filter(~is_isolated), count, key) for df in (rows, table)
    )
    non_skewed_df = pre_aggregate(left_df).join(
        right_df.hint("shuffle_hash"), key, "left"
    )
    return lookup_join(
        pre_aggregate(rows.filter(is_isolated)),
        F.broadcast(table.filter(is_isolated)),
        key,
    ).unionByName(non_skewed_df)


def _is_hot_or_null(key: str, hot_keys: list) -> Column:
    return F.isnull(key) | F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
