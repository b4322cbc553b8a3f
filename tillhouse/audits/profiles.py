"""Profiling of source columns and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import net_amount, or_zero, total
from tillhouse.operators.copies import deduplicate_and_join
from tillhouse.sources import Location, Sources
from tillhouse.sources.schemas import CORE_SOURCES, SOURCE_SCHEMAS, TEXT
from tillhouse.transforms.sales import PRICING_COLUMNS


def profile_source_columns(
    spark: SparkSession, source: Location, tables: Sequence[str] = CORE_SOURCES
) -> DataFrame:
    """Return row, null and exact distinct counts for each raw source column.

    String columns also get empty and space-padded counts and a maximum length. Each table is scanned once,
    and all metrics are derived from its value counts.
    """
    sources = Sources(spark, source)
    group_keys = ["table_name", "column_name"]
    value = F.col("value")
    count_conditions = {
        "row_count": F.lit(True),
        "null_count": value.isNull(),
        "empty_count": value == "",
        "padded_count": value.startswith(" ") | value.endswith(" "),
    }
    metrics = (
        reduce(
            DataFrame.unionByName, (_value_counts(sources, table) for table in tables)
        )
        .groupBy(*group_keys)
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in count_conditions.items()
            ),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
        )
    )
    is_text = F.col("is_text")
    return (
        _declared_columns(spark, tables)
        .join(metrics, group_keys, "left")
        .select(
            *group_keys,
            *(
                or_zero(name).alias(name)
                for name in ("row_count", "null_count", "distinct_count")
            ),
            *(
                F.when(is_text, or_zero(name)).alias(name)
                for name in ("empty_count", "padded_count")
            ),
            F.when(is_text, F.col("max_length")).alias("max_length"),
        )
    )


def late_arrival_profile(spark: SparkSession, source: Location) -> DataFrame:
    """Summarize lines by month and arrival lag in days from the business date, with the cumulative share loaded.

    A line can be loaded once both it and its order are recorded. The lag at which `loaded_share` approaches 1
    is the lookback window that nightly reruns need.
    """
    sources = Sources(spark, source)
    orders = sources.table(
        "retail_orders", "order_id", "order_date", "recorded_at"
    ).filter(F.isnotnull("order_date"))
    items = sources.table(
        "order_items", "item_id", "order_id", "recorded_at", *PRICING_COLUMNS
    )
    arrival_date = F.to_date(F.greatest("recorded_at", "order_recorded_at"))
    month_window = Window.partitionBy("month_start")
    return (
        deduplicate_and_join(
            items,
            orders.withColumnRenamed("recorded_at", "order_recorded_at"),
            "order_id",
        )
        .groupBy(
            month_start("order_date").alias("month_start"),
            F.greatest(F.datediff(arrival_date, "order_date"), F.lit(0)).alias(
                "days_late"
            ),
        )
        .agg(F.count("*").alias("lines"), total(net_amount()).alias("amount"))
        .withColumn(
            "loaded_share",
            F.sum("lines").over(month_window.orderBy("days_late"))
            / F.sum("lines").over(month_window),
        )
    )


def _value_counts(sources: Sources, table: str) -> DataFrame:
    df = sources.table(table)
    return (
        df.select(*(F.col(name).cast("string") for name in df.columns))
        .unpivot([], df.columns, "column_name", "value")
        .groupBy(F.lit(table).alias("table_name"), "column_name", "value")
        .count()
    )


def _declared_columns(spark: SparkSession, tables: Sequence[str]) -> DataFrame:
    """Return one row per schema column, so that empty tables are also profiled."""
    column_structs = [
        F.struct(F.lit(table), F.lit(field.name), F.lit(field.dataType == TEXT))
        for table in tables
        for field in SOURCE_SCHEMAS[table]
    ]
    df = spark.range(1, numPartitions=1).select(F.inline(F.array(*column_structs)))
    return df.toDF("table_name", "column_name", "is_text")
