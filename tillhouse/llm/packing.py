"""Bin-pack document chunks into as few fixed-capacity training sequences as possible."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.packing_plan import Placement, plan_packing
from tillhouse.llm.rows import add_group_row_number, materialize_with_row_id


def pack_pieces(
    chunks: DataFrame, capacity: int, groups: int = 1024, small_fraction: float = 1 / 8
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset`, so that sequences have no gaps and fit within `capacity`.

    `chunks` has `doc_id`, `piece` and `length`, as returned by `split_into_chunks`. Spark builds a length histogram
    of at most `capacity` entries, `plan_packing` turns it into rank ranges, and each chunk is placed by its rank among
    chunks of the same length. The packing is therefore global and independent of partitioning. Rounding wastes at worst
    about one sequence in `groups`; chunks up to `small_fraction` of the capacity are not rounded and fill the gaps.

    Chunks of equal length are ranked by id, nulls first, and duplicate rows are placed separately. Raises `ValueError`
    if a length is null, below 1 or above `capacity`. Existing `sequence_id` and `offset` columns are overwritten.
    """
    input_df = chunks.drop("sequence_id", "offset")
    materialized_df = materialize_with_row_id(
        input_df.select(F.struct("*").alias("given"), "doc_id", "piece", "length")
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    placements = plan_packing(
        histogram, capacity, groups, small=int(small_fraction * capacity)
    )
    schema = pa.schema([(name, pa.int64()) for name in Placement._fields])
    plan = chunks.sparkSession.createDataFrame(
        pa.Table.from_pylist([row._asdict() for row in placements], schema)
    )
    ranked = add_group_row_number(
        materialized_df, "length", ["doc_id", "piece"], "rank"
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    # Safe to broadcast: the plan's size is bounded by `capacity` and `groups`, regardless of the number of chunks.
    placed = ranked.join(F.broadcast(plan), "length").filter(
        (relative_rank >= 0) & (F.col("rank") < F.col("end_rank"))
    )
    return placed.select(
        "given.*",
        (
            F.col("first_sequence")
            + F.call_function("div", relative_rank, F.col("per_sequence"))
        ).alias("sequence_id"),
        (
            F.col("first_offset")
            + relative_rank % F.col("per_sequence") * F.col("length")
        ).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids`, plus its chunks' `doc_ids` and `offsets` for attention masks.

    `packed` is the output of `pack_pieces` and must still have `ids`. Each aggregation group holds only one sequence.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )
