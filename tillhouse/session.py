"""Spark session setup for the CLI; library callers may supply their own session."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A load runs many short queries. These three settings reduce per-query planning and compilation time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

JOIN_TUNING = {
    # A single product, customer or order can skew a join; splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sorting long IDs makes sort-merge joins slow; AQE uses a shuffled hash join when partitions are within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    app_name: str = "tillhouse", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SESSION_CONFIG` and `config`, then apply any `JOIN_TUNING` keys not already set."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_CONFIG, **(config or {})})
        .getOrCreate()
    )
    for key in JOIN_TUNING.keys() - spark.conf.getAll.keys():
        spark.conf.set(key, JOIN_TUNING[key])
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks share the driver's process, memory and disk."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))
