"""Sales and profit by period, category, brand and payment method."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    explode_reporting_periods,
    is_weekend,
    month_index,
    month_start,
)
from tillhouse.functions.keys import or_unknown
from tillhouse.functions.money import TOTAL, net_amount, or_zero, safe_divide, total
from tillhouse.functions.text import normalize_text
from tillhouse.operators.joins import lookup_join
from tillhouse.sources import Location, Sources
from tillhouse.sources.schemas import BIGINT, TEXT, columns
from tillhouse.storage import Load, Store, Table, scratch_folder
from tillhouse.transforms.channels import with_channel
from tillhouse.transforms.sales import (
    PRICING_COLUMNS,
    compute_partial_profit_totals,
    with_profit,
)

SALES_SUMMARY = Table(
    "sales_summary",
    columns(
        period=TEXT,
        channel_type=TEXT,
        category=TEXT,
        lines=BIGINT,
        orders=BIGINT,
        amount=TOTAL,
        cost_amount=TOTAL,
        profit_amount=TOTAL,
    ),
)

ORDER_STATUSES = ("fulfilled", "pending", "cancelled", "returned")
# Each band's maximum discount, as a fraction of the line's gross amount. Anything above is "deep".
DISCOUNT_BANDS = {
    "none": Decimal("0"),
    "light": Decimal("0.10"),
    "medium": Decimal("0.25"),
}

_MEASURES = {"net": "amount", "cost": "cost_amount", "profit": "profit_amount"}


def daily_channel_sales(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate line count, net amount, cost of goods and profit by day and channel."""
    sources = Sources(spark, source)
    lines = sources.lines("channel", "product_id", *PRICING_COLUMNS)
    products = sources.products("cost_price")
    partial_totals = compute_partial_profit_totals(
        lines,
        products,
        "order_date",
        "channel",
        like=sources.table("order_items", "product_id"),
    )
    return (
        with_channel(partial_totals, sources.channel_terms(), "channel_name")
        .groupBy(
            "order_date", "channel_id", or_unknown("channel_name").alias("channel_name")
        )
        .agg(
            F.sum("lines").alias("lines"),
            *(total(column).alias(name) for column, name in _MEASURES.items()),
        )
    )


def sales_rollup(
    spark: SparkSession, source: Location, store: Store | None = None
) -> DataFrame:
    """Write and return the summary table of sales by period, channel type and category.

    A null channel type or category marks a subtotal over that dimension. An order has one month and one channel
    type, so order counts are additive over both. Subtotals across categories count each order only under its
    first category, to avoid double counting.
    """
    sources = Sources(spark, source)
    products = sources.products("cost_price", "category")
    lines = with_profit(
        sources.lines("channel", "product_id", *PRICING_COLUMNS), products
    )
    lines = with_channel(lines, sources.channel_terms(), "type").withColumns(
        {
            "month": month_start("order_date"),
            "channel_type": or_unknown("type"),
            "category": or_unknown("category"),
        }
    )
    group_keys = ["month", "channel_type", "category"]
    sum_exprs = [
        F.sum("lines").alias("lines"),
        *(total(name).alias(name) for name in _MEASURES.values()),
    ]
    grouping_sets = [
        ["period", *dims]
        for dims in ([], ["channel_type"], ["category"], ["channel_type", "category"])
    ]
    order_count = F.when(
        F.grouping("category") == 1, F.sum("first_categories")
    ).otherwise(F.sum("orders"))
    summary = (
        lines.groupBy("order_id", *group_keys)
        .agg(
            F.count("*").alias("lines"),
            *(F.sum(column).alias(name) for column, name in _MEASURES.items()),
        )
        .withColumn(
            "is_first",
            F.row_number().over(Window.partitionBy("order_id").orderBy("category"))
            == 1,
        )
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("orders"),
            F.count_if("is_first").alias("first_categories"),
            *sum_exprs,
        )
        .withColumn("period", explode_reporting_periods("month"))
        .groupingSets(grouping_sets, "period", "channel_type", "category")
        .agg(order_count.alias("orders"), *sum_exprs)
    )
    store = store or Store(spark, scratch_folder(spark, "summary"))
    store.run(Load.overwrite, SALES_SUMMARY, summary)
    return store.read(SALES_SUMMARY)


def weekly_brand_sales(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate units, net sales, weekend sales, profit and margin by brand and ISO week."""
    sources = Sources(spark, source)
    lines = sources.lines("product_id", *PRICING_COLUMNS)
    products = sources.products("cost_price", "brand")
    group_keys = F.trunc("order_date", "week").alias("week_start"), is_weekend(
        "order_date"
    ).alias("on_weekend")
    return (
        compute_partial_profit_totals(
            lines,
            products,
            *group_keys,
            like=sources.table("order_items", "product_id"),
        )
        .groupBy(
            "week_start",
            F.weekofyear("week_start").alias("week_of_year"),
            or_unknown("brand").alias("brand"),
        )
        .agg(
            or_zero(F.sum("units")).alias("units"),
            total("net").alias("amount"),
            total("net", where=F.col("on_weekend")).alias("weekend_amount"),
            total("profit").alias("profit_amount"),
        )
        .withColumn(
            "margin",
            F.try_divide(
                F.col("profit_amount").cast("double"), F.col("amount").cast("double")
            ),
        )
    )


def category_growth(spark: SparkSession, source: Location) -> DataFrame:
    """Return monthly net sales per category, with month-over-month and year-over-year growth."""
    sources = Sources(spark, source)
    lines = sources.lines("product_id", *PRICING_COLUMNS).withColumn(
        "month_start", month_start("order_date")
    )
    product_sales = lines.groupBy("product_id", "month_start").agg(
        F.sum(net_amount()).alias("net")
    )
    month_window = Window.partitionBy("category").orderBy(month_index("month_start"))
    return (
        lookup_join(product_sales, sources.products("category"), "product_id")
        .groupBy(or_unknown("category").alias("category"), "month_start")
        .agg(total("net").alias("amount"))
        .withColumns(
            {
                "previous_amount": F.max("amount").over(
                    month_window.rangeBetween(-1, -1)
                ),
                "year_ago_amount": F.max("amount").over(
                    month_window.rangeBetween(-12, -12)
                ),
            }
        )
        .withColumns(
            {
                "month_growth": safe_divide(
                    F.col("amount") - F.col("previous_amount"), "previous_amount"
                ),
                "year_growth": safe_divide(
                    F.col("amount") - F.col("year_ago_amount"), "year_ago_amount"
                ),
            }
        )
    )


def discount_band_margins(spark: SparkSession, source: Location) -> DataFrame:
    """Aggregate discounts, net sales, profit and loss-making line counts by category and discount band.

    Refunds and lines without a positive price have no discount rate and are excluded.
    """
    sources = Sources(spark, source)
    lines = sources.lines("product_id", *PRICING_COLUMNS).filter(
        (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    )
    gross = F.col("quantity") * F.col("unit_price")
    band_cases = [
        F.when(or_zero("discount") <= gross * max_rate, name)
        for name, max_rate in DISCOUNT_BANDS.items()
    ]
    return (
        with_profit(lines, sources.products("cost_price", "category"))
        .groupBy(
            or_unknown("category").alias("category"),
            F.coalesce(*band_cases, F.lit("deep")).alias("band"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("profit") < 0).alias("loss_lines"),
            total("discount").alias("discount"),
            total("net").alias("amount"),
            total("profit").alias("profit_amount"),
        )
    )


def payment_status_mix(spark: SparkSession, source: Location) -> DataFrame:
    """Return monthly revenue by payment method, pivoted by order status, with each method's share of orders."""
    raw_totals = (
        Sources(spark, source)
        .dated_orders("payment_method", "status", "final_amount")
        .groupBy(
            month_start("order_date").alias("month_start"), "payment_method", "status"
        )
        .agg(F.count("*").alias("orders"), F.sum("final_amount").alias("due"))
    )
    status = F.coalesce(normalize_text("status"), F.lit(""))
    return (
        raw_totals.groupBy(
            "month_start",
            or_unknown(normalize_text("payment_method")).alias("payment_method"),
        )
        .agg(
            F.sum("orders").alias("orders"),
            *(
                total("due", where=status == name).alias(name)
                for name in ORDER_STATUSES
            ),
            total("due", where=~status.isin(*ORDER_STATUSES)).alias("other_status"),
        )
        .withColumn(
            "order_share",
            F.col("orders") / F.sum("orders").over(Window.partitionBy("month_start")),
        )
    )
