"""Working folders in the shared location that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import is_local
from tillhouse.storage import files

_intermediate_copies: ContextVar[list[str]] = ContextVar("copies_on_the_way")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that all executors can access."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/tillhouse/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a shared scratch directory and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage, and gives the planner accurate size statistics.
    """
    path = scratch_folder(df.sparkSession, "step")
    _intermediate_copies.get([]).append(path)
    return _materialize_to_parquet(df, path)


def materialize_only(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df`, then delete any intermediate results it materialized."""
    intermediate_paths: list[str] = []
    token = _intermediate_copies.set(intermediate_paths)
    try:
        df = build_df()
    finally:
        _intermediate_copies.reset(token)
    materialized_df = materialize(df)
    for path in intermediate_paths:
        files.remove(df.sparkSession, path)
    return materialized_df


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` for the duration of a `with` block and delete its scratch files on exit."""
    path = scratch_folder(df.sparkSession, "step")
    materialized_df = _materialize_to_parquet(df, path)
    try:
        yield materialized_df
    finally:
        files.remove(df.sparkSession, path)


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
