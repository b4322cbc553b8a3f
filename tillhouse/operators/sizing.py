"""Shuffle partition sizing based on row count.

A session uses the same number of shuffle partitions for all inputs, and Spark coalesces them by compressed size. A
stage that hashes and sorts its rows needs many times that size in memory, so it is sized by row count instead.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

ROWS_PER_TASK = 400_000


def estimate_num_partitions(spark: SparkSession, count: int) -> int | None:
    """Return the number of partitions needed for `count` rows, or `None` if Spark's default is sufficient."""
    required = ceil(count / ROWS_PER_TASK)
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        max(required, configured)
        if required > min(configured, spark.sparkContext.defaultParallelism)
        else None
    )


def spread(rows: DataFrame, count: int, *keys: Column | str) -> DataFrame:
    """Repartition `rows` by `keys`, with enough partitions to process about `count` rows."""
    num_partitions = estimate_num_partitions(rows.sparkSession, count)
    return (
        rows.repartition(num_partitions, *keys)
        if num_partitions
        else rows.repartition(*keys)
    )
