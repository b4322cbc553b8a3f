"""Reconciliation audits for order amounts and revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import net_amount, or_zero, total
from tillhouse.jobs.backfill import build_star
from tillhouse.operators.keyed import apply_with_skew_isolation
from tillhouse.operators.sizing import spread
from tillhouse.sources import Location, Sources
from tillhouse.storage import Store, scratch_folder
from tillhouse.tables import FACT_SALES
from tillhouse.transforms.channels import aggregate_channel_days
from tillhouse.transforms.sales import PRICING_COLUMNS


def order_total_gaps(spark: SparkSession, source: Location) -> DataFrame:
    """Return orders, including undated ones, whose billed amount is null or differs from their line total.

    Channel revenue sums billed amounts while the fact table sums lines, so these orders explain the mismatch.
    """
    sources = Sources(spark, source)
    orders = sources.table("retail_orders", "order_id", "order_date", "final_amount")
    items = sources.table(
        "order_items", "item_id", "order_id", *PRICING_COLUMNS
    ).filter(F.isnotnull("order_id"))
    return (
        apply_with_skew_isolation(_with_line_totals, "order_id", orders, items)
        .withColumns(
            {
                name: or_zero(name)
                for name in ("line_count", "unpriced_lines", "line_amount")
            }
        )
        .withColumn("gap", F.col("final_amount") - F.col("line_amount"))
        .filter(~F.col("gap").eqNullSafe(0))
    )


def revenue_restatement(spark: SparkSession, source: Location) -> DataFrame:
    """Return the dates and channels whose order count or revenue changes after applying source corrections."""
    sources = Sources(spark, source)
    before, after = (
        aggregate_channel_days(
            view.dated_orders("channel", "final_amount"), sources.channel_terms()
        ).select(
            "order_date",
            "channel_id",
            "order_count",
            "gross_revenue",
            F.lit(view.corrected).alias("corrected"),
        )
        for view in (sources, sources.with_corrections())
    )
    is_corrected = F.col("corrected")
    return (
        before.unionByName(after)
        .groupBy("order_date", "channel_id")
        .agg(
            F.sum(F.when(~is_corrected, F.col("order_count")).otherwise(0)).alias(
                "orders_before"
            ),
            F.sum(F.when(is_corrected, F.col("order_count")).otherwise(0)).alias(
                "orders_after"
            ),
            total("gross_revenue", where=~is_corrected).alias("revenue_before"),
            total("gross_revenue", where=is_corrected).alias("revenue_after"),
        )
        .withColumn("revenue_change", F.col("revenue_after") - F.col("revenue_before"))
        .filter(
            (F.col("orders_after") != F.col("orders_before"))
            | (F.col("revenue_change") != 0)
        )
    )


def reconcile_source_to_fact(
    spark: SparkSession, source: Location, store: Store | None = None
) -> DataFrame:
    """Compare the fact table with the corrected source by date: line counts, amounts, missing and extra lines.

    If `store` is omitted, build the fact table from the uncorrected source to show the impact of corrections.
    """
    sources = Sources(spark, source)
    if store is None:
        store = Store(spark, scratch_folder(spark, "warehouse"))
        store.run(build_star, sources)
    release = store.release()
    join_keys = ["order_date", "item_id"]
    fact_lines = release.read(FACT_SALES).select(
        "order_date",
        F.col("order_item_id").alias("item_id"),
        "amount",
        F.lit(True).alias("in_fact"),
    )
    source_lines = sources.with_corrections().lines(*PRICING_COLUMNS)
    source_lines = source_lines.select(
        "order_date",
        "item_id",
        net_amount().alias("net"),
        F.lit(True).alias("in_source"),
    )
    estimated_rows = 2 * release.row_counts(FACT_SALES).total()
    return (
        spread(fact_lines, estimated_rows, *join_keys)
        .join(spread(source_lines, estimated_rows, *join_keys), join_keys, "full")
        .groupBy("order_date")
        .agg(
            F.count("in_fact").alias("fact_lines"),
            F.count("in_source").alias("source_lines"),
            total("amount").alias("fact_amount"),
            total("net").alias("source_amount"),
            F.count_if(F.isnull("in_fact")).alias("missing_lines"),
            F.count_if(F.isnull("in_source")).alias("surplus_lines"),
        )
    )


def _with_line_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    line_totals = (
        items.distinct()
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.isnull("quantity") | F.isnull("unit_price")).alias(
                "unpriced_lines"
            ),
            total(net_amount()).alias("line_amount"),
        )
    )
    return orders.distinct().join(line_totals, "order_id", "left")
