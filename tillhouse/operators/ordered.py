"""Running totals and lag values for groups that are too large for one task.

A plain window sends a whole group to one task. Here the rows are range partitioned, each partition runs its own
window, and a table with at most one row per partition carries over a group's state from preceding partitions.
The partitioned data is materialized because Spark resamples the range bounds each time it plans the query.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import or_zero
from tillhouse.storage import materialize


def with_exclusive_running_totals(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    /,
    **amounts: Column,
) -> DataFrame:
    """Add one column per amount with its sum over the group's preceding rows, or 0 for the first row.

    `order` must be unique within a group. If `group_cols` is empty, all rows form a single group.
    """
    partitioned_df = _range_partition_and_sort(rows, group_cols, order)
    cross_partition_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        partitioned_df.groupBy("_group", "_range")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            "_group",
            "_range",
            F.count("*").over(cross_partition_window).alias("_earlier_ranges"),
            F.struct(
                *(
                    F.sum(name).over(cross_partition_window).alias(name)
                    for name in amounts
                )
            ).alias("_carried"),
        )
        .filter(F.col("_earlier_ranges") > 0)
    )
    local_window = (
        Window.partitionBy("_range", *group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return _with_partition_carryover(partitioned_df, carryover_df).select(
        *rows.columns,
        *(
            (
                or_zero(F.sum(amount).over(local_window)) + or_zero(f"_carried.{name}")
            ).alias(name)
            for name, amount in amounts.items()
        ),
    )


def with_previous_row(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], *columns: str
) -> DataFrame:
    """Add `previous`: a struct of `columns` from the group's preceding row, or null for the first row.

    `order` is ascending and must be unique within a group.
    """
    partitioned_df = _range_partition_and_sort(rows, group_cols, order)
    values = F.struct(*columns)
    sortable_row = F.struct(
        "_group", F.struct(*order).alias("_place"), values.alias("_values")
    )
    cross_partition_window = Window.partitionBy("_group").orderBy("_range", "_end")
    carryover_df = (
        partitioned_df.groupBy("_range")
        .agg(F.array(F.min(sortable_row), F.max(sortable_row)).alias("_ends"))
        .select("_range", F.posexplode("_ends").alias("_end", "_row"))
        .select("_range", "_end", "_row.*")
        .withColumn("_carried", F.lag("_values").over(cross_partition_window))
        .filter(F.col("_end") == 0)
    )
    local_window = Window.partitionBy("_range", *group_cols).orderBy(*order)
    previous = F.coalesce(F.lag(values).over(local_window), "_carried")
    return _with_partition_carryover(partitioned_df, carryover_df).select(
        *rows.columns, previous.alias("previous")
    )


def _range_partition_and_sort(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    partitioned_df = rows.repartitionByRange(*group_cols, *order)
    group_key = F.struct(*group_cols) if group_cols else F.lit(0)
    return materialize(
        partitioned_df.withColumns(
            {"_range": F.spark_partition_id(), "_group": group_key}
        )
    )


def _with_partition_carryover(
    partitioned_df: DataFrame, carryover_df: DataFrame
) -> DataFrame:
    # Only a partition's first group can have preceding rows, so `carryover_df` has at most one row per partition.
    return partitioned_df.join(
        F.broadcast(carryover_df.select("_range", "_group", "_carried")),
        ["_range", "_group"],
        "left",
    )
