"""Sharding by jump consistent hashing (Lamping and Veach, 2014), which needs no hash ring or lookup table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillhouse.llm.rows import add_group_row_number, materialize_with_row_id

# Multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757


def jump_hash(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return the shard ID of each 64-bit key. Vectorized over the keys, each taking about ln(num_shards) jumps."""
    shard_ids = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    states = keys.astype(np.uint64)
    while len(active_indices):
        states = states * np.uint64(_MULTIPLIER) + np.uint64(1)
        next_shards = (shard_ids[active_indices] + 1.0) * (
            2.0**31 / ((states >> np.uint64(33)) + 1.0)
        )
        in_range = next_shards < num_shards
        active_indices = active_indices[in_range]
        states = states[in_range]
        shard_ids[active_indices] = next_shards[in_range]
    return shard_ids


def compute_shard_id(df: DataFrame, num_shards: int, key: str = "doc_id") -> Column:
    """Return the zero-based shard ID for each row's `key`.

    Integer keys are used directly; other types are cast to string and hashed. Null keys map to shard 0.
    """
    if not 1 <= num_shards < 2**31:
        raise ValueError(f"cannot make {num_shards} shards")

    def jump_hash_batch(keys: pa.Array) -> pa.Array:
        return pa.array(jump_hash(keys.to_numpy(), num_shards))

    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    numeric_key = (
        F.col(key).cast("long") if is_integer else F.xxhash64(F.col(key).cast("string"))
    )
    return F.arrow_udf(jump_hash_batch, "int")(
        F.when(F.isnull(key), 0).otherwise(numeric_key)
    )


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot` columns, where `slot` is the zero-based row number within the shard, ordered by key.

    Rows with equal keys, including duplicates, share a shard and get consecutive slots; null keys sort first
    in shard 0. Existing `shard` and `slot` columns are replaced. Avoids sorting a whole shard in a single task.
    """
    input_df = df.drop("shard", "slot")
    sharded_df = input_df.select(
        F.struct("*").alias("given"),
        F.col(key).alias("key"),
        compute_shard_id(input_df, num_shards, key).alias("shard"),
    )
    return add_group_row_number(
        materialize_with_row_id(sharded_df), "shard", ["key"], "slot"
    ).select("given.*", "shard", "slot")


def find_rows_to_reshard(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when scaling up from `num_shards` to `new_num_shards`, with their new `shard`."""
    return df.withColumn("shard", compute_shard_id(df, new_num_shards, key)).filter(
        F.col("shard") >= num_shards
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by shard to `path`, which must not exist. Large shards are split across tasks."""
    sharded_df = df.withColumn("shard", compute_shard_id(df, num_shards, key))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
