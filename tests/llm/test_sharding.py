import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import collect_sorted_rows
from tillhouse.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    write_shards,
)


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df) -> None:
    for _, slots in sharded_df.groupBy("shard").agg(F.collect_list("slot")).collect():
        assert sorted(slots) == list(range(len(slots)))


@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.integers(1, 2**31 - 1))
def test_vectorized_jump_hash_matches_scalar_reference(keys, shards):
    assert jump_hash(np.array(keys, np.int64), shards).tolist() == [
        reference_jump_hash(key, shards) for key in keys
    ]


@pytest.mark.parametrize("key_type", ["long", "string"])
def test_resharding_is_balanced_and_moves_rows_only_to_new_shard(spark, key_type):
    df = spark.range(9000).select(F.col("id").cast(key_type).alias("doc_id"))
    sharded_df = assign_shards(df, 8)
    before, after = (
        dict(collect_sorted_rows(assignments_df, "doc_id", "shard"))
        for assignments_df in (sharded_df, assign_shards(df, 9))
    )
    moved = {key: shard for key, shard in after.items() if shard != before[key]}
    assert set(moved.values()) == {8}
    assert np.allclose(np.bincount(list(after.values())), 1000, rtol=0.12)
    assert dict(collect_sorted_rows(find_rows_to_reshard(df, 8, 9))) == moved
    assert_contiguous_slots(sharded_df)


def test_handles_edge_case_rows(odd_docs):
    sharded_df = assign_shards(odd_docs.withColumn("slot", F.lit("theirs")), 3)
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == collect_sorted_rows(
        odd_docs
    )
    assert all(
        shard == reference_jump_hash(key or 0, 3)
        for key, shard in collect_sorted_rows(sharded_df, "doc_id", "shard")
    )
    assert_contiguous_slots(sharded_df)


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert assign_shards(no_docs, 8).collect() == []
    with pytest.raises(ValueError, match="0 shards"):
        assign_shards(no_docs, 0)


def test_write_shards_writes_each_row_exactly_once(spark, tmp_path):
    write_shards(spark.range(100), str(tmp_path / "shards"), 4, key="id")
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "shards"))) == [
        (key, reference_jump_hash(key, 4)) for key in range(100)
    ]
