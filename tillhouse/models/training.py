"""Partitioning of training data for iterative model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 50_000


def repartition_for_training(df: DataFrame, *key: str) -> DataFrame:
    """Repartition and sort materialized data by `key` for reproducible fits, sizing partitions by row count."""
    return df.repartition(1 + df.count() // ROWS_PER_TASK, *key).sortWithinPartitions(
        *key
    )
