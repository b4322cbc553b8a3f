"""Product reports: profit rankings, ABC classification, point-in-time cost and days of stock cover."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.days import DateLike, parse_date
from tillhouse.functions.calendar import month_start
from tillhouse.functions.keys import or_unknown
from tillhouse.functions.money import (
    MONEY,
    TOTAL,
    net_amount,
    or_zero,
    safe_divide,
    total,
)
from tillhouse.operators.changes import CHANGE_ORDER, is_delete, get_latest_records
from tillhouse.operators.joins import as_of_join, broadcast_if_small, lookup_join
from tillhouse.operators.keyed import apply_with_skew_isolation
from tillhouse.operators.ordered import with_exclusive_running_totals
from tillhouse.sources import Location, Sources
from tillhouse.storage import materialize
from tillhouse.transforms.sales import PRICING_COLUMNS, aggregate_listed_product_profit

# A product gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}
COVER_DAYS = 28


def top_products_by_category(
    spark: SparkSession, source: Location, places: int = 10
) -> DataFrame:
    """Return the most profitable catalog products per month and category.

    Spark keeps only the top `places` rows per group in each task before the shuffle, so a large category is
    never fully sorted.
    """
    sources = Sources(spark, source)
    product_sales = aggregate_listed_product_profit(
        sources.lines("product_id", *PRICING_COLUMNS),
        sources.products("cost_price", "category"),
        month_start("order_date").alias("month_start"),
        like=sources.table("order_items", "product_id"),
    ).withColumns(
        {
            "category": or_unknown("category"),
            "units": or_zero("units"),
            "amount": or_zero("net").cast(TOTAL),
            "profit_amount": or_zero("profit").cast(TOTAL),
        }
    )
    rank_window = Window.partitionBy("month_start", "category").orderBy(
        F.desc("profit_amount"), "product_id"
    )
    return (
        product_sales.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "month_start",
            "category",
            "place",
            "product_id",
            "units",
            "amount",
            "profit_amount",
        )
    )


def product_abc_classes(spark: SparkSession, source: Location) -> DataFrame:
    """Rank products with positive net sales and classify them as A, B or C by cumulative share of sales."""
    sales = materialize(
        Sources(spark, source)
        .lines("product_id", *PRICING_COLUMNS)
        .dropna(subset="product_id")
        .groupBy("product_id")
        .agg(total(net_amount()).alias("amount"))
        .filter(F.col("amount") > 0)
    )
    ranked = with_exclusive_running_totals(
        sales,
        [],
        [F.desc("amount"), "product_id"],
        ahead=F.lit(1),
        amount_ahead=F.col("amount"),
    )
    class_cases = [
        F.when(F.col("amount_ahead") * 100 < F.col("all_sales") * percent, name)
        for name, percent in ABC_THRESHOLDS.items()
    ]
    return ranked.withColumn("all_sales", sales.agg(F.sum("amount")).scalar()).select(
        "product_id",
        "amount",
        (F.col("ahead") + 1).alias("place"),
        safe_divide(F.col("amount_ahead") + F.col("amount"), "all_sales").alias(
            "cumulative_share"
        ),
        F.coalesce(*class_cases, F.lit("C")).alias("abc_class"),
    )


def cost_at_sale_as_of(spark: SparkSession, source: Location) -> DataFrame:
    """Compute each order line's cost as of its order date; `cost_shift` is the difference from its catalog cost."""
    sources = Sources(spark, source)
    changes = (
        sources.table("product_changes")
        .filter(~is_delete())
        .withColumn("order_date", F.to_date("changed_at"))
    )
    changes = changes.select(
        "product_id", "order_date", *CHANGE_ORDER, F.col("cost_price").alias("edited")
    )
    end_of_day_costs = get_latest_records(changes, ["product_id", "order_date"]).drop(
        "changed_at"
    )
    lines = as_of_join(
        sources.lines("product_id", "quantity"),
        end_of_day_costs,
        "product_id",
        "order_date",
    )
    catalog = sources.products("cost_price").withColumnRenamed("cost_price", "listed")
    lines = lookup_join(lines, broadcast_if_small(catalog), "product_id")
    unit_cost = or_zero(
        F.when(F.isnull("change_id"), F.col("listed")).otherwise(F.col("edited"))
    )
    return lines.select(
        F.col("item_id").alias("order_item_id"),
        "order_date",
        "product_id",
        "change_id",
        unit_cost.cast(MONEY).alias("cost_price"),
        (F.col("quantity") * unit_cost).cast(MONEY).alias("cost_at_sale"),
        (F.col("quantity") * (unit_cost - or_zero("listed")))
        .cast(MONEY)
        .alias("cost_shift"),
    )


def product_stock_cover(
    spark: SparkSession, source: Location, as_of: DateLike = date(2025, 6, 30)
) -> DataFrame:
    """Return each product's days of stock cover at its trailing four-week sales rate, and its last sale date."""
    sources = Sources(spark, source)
    as_of = parse_date(as_of)
    is_recent = F.col("order_date") > as_of - timedelta(COVER_DAYS)

    def join_product_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
        product_sales = lines.groupBy("product_id").agg(
            F.sum(F.when(is_recent, F.col("quantity"))).alias("units"),
            F.max(F.when(F.col("quantity") > 0, F.col("order_date"))).alias(
                "last_sold"
            ),
        )
        return products.join(product_sales, "product_id", "left")

    lines_to_date = sources.lines("product_id", "quantity").filter(
        F.col("order_date") <= as_of
    )
    catalog = sources.products("supplier", "stock")
    items = sources.table("order_items", "product_id")
    stock_on_hand = (
        F.when(F.col("stock") < 0, 0).otherwise(F.col("stock")).cast("bigint")
    )
    return apply_with_skew_isolation(
        join_product_sales, "product_id", lines_to_date, catalog, like=items
    ).select(
        "product_id",
        "supplier",
        "stock",
        or_zero("units").alias("units_28d"),
        safe_divide(stock_on_hand * COVER_DAYS, "units").alias("days_of_cover"),
        "last_sold",
    )
