"""Revenue and cost reports by sales channel.

Orders are aggregated by day and channel first, so every window partition here is bounded by the number of days.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.days import DateLike, Days, parse_date
from tillhouse.functions.calendar import (
    CALENDAR_END,
    CALENDAR_START,
    explode_date_range,
    month_start,
)
from tillhouse.functions.money import MONEY, cost_of_goods, or_zero, safe_divide, total
from tillhouse.sources import Location, Sources
from tillhouse.tables import CHANNEL_ATTRIBUTES
from tillhouse.transforms.channels import (
    CHANNEL_TERM_COLUMNS,
    aggregate_channel_days,
    build_channel_performance,
    with_channel,
    with_daily_costs,
)
from tillhouse.transforms.sales import join_order_lines_with_products

BASELINE_WEEKS = 9
ANOMALY_DEVIATION_THRESHOLD = 5


def channel_costs_daily(spark: SparkSession, source: Location) -> DataFrame:
    """Return commission, acquisition cost, allocated fixed cost and net revenue per day and channel.

    Total cost and net revenue are null when the acquisition cost is missing, as it is for the unknown channel.
    """
    sources = Sources(spark, source)
    daily_costs = with_daily_costs(
        aggregate_channel_days(
            sources.dated_orders("channel", "final_amount"), sources.channel_terms()
        )
    )
    total_cost = (
        F.col("commission_cost") + F.col("cac_cost") + F.col("fixed_cost_alloc")
    )
    daily_costs = daily_costs.withColumns(
        {"total_cost": total_cost, "net_revenue": F.col("gross_revenue") - total_cost}
    )
    amount_columns = (
        "gross_revenue",
        "commission_cost",
        "cac_cost",
        "fixed_cost_alloc",
        "total_cost",
        "net_revenue",
    )
    return daily_costs.select(
        "order_date",
        "channel_id",
        "order_count",
        *(F.col(name).cast(MONEY) for name in amount_columns),
    )


def channel_monthly_profit(spark: SparkSession, source: Location) -> DataFrame:
    """Return monthly profit per channel after cost of goods, commission, acquisition and fixed costs.

    A channel incurs its fixed cost on every day it appears in the channel terms, including days without orders.
    """
    sources = Sources(spark, source)
    terms = sources.channel_terms()
    items, orders = sources.line_parts("channel", "product_id", "quantity")
    lines = with_channel(
        join_order_lines_with_products(items, orders, sources.products("cost_price")),
        terms,
    )
    line_costs = lines.select(
        "order_date", "channel_id", cost_of_goods().alias("goods_cost")
    )
    total_cost = (
        F.col("goods_cost")
        + F.col("commission_cost")
        + F.col("cac_cost")
        + F.col("fixed_cost")
    )
    return (
        get_daily_revenue_and_costs(sources)
        .unionByName(line_costs, allowMissingColumns=True)
        .groupBy(month_start("order_date").alias("month_start"), "channel_id")
        .agg(
            total("gross_revenue").alias("revenue"),
            total("goods_cost").alias("goods_cost"),
            total("commission_cost").alias("commission_cost"),
            total("cac_cost").alias("cac_cost"),
            total("fixed_cost_alloc").alias("fixed_cost"),
        )
        .withColumn("profit", F.col("revenue") - total_cost)
    )


def get_daily_revenue_and_costs(sources: Sources) -> DataFrame:
    """Return revenue, commission, acquisition cost and fixed cost for each day a channel has orders or terms."""
    terms = sources.channel_terms()
    daily_sales = aggregate_channel_days(
        sources.dated_orders("channel", "final_amount"), terms
    ).drop(*CHANNEL_TERM_COLUMNS)
    daily_terms = terms.withColumnRenamed("snapshot_date", "order_date")
    return with_daily_costs(
        daily_sales.join(daily_terms, ["order_date", "channel_id"], "full")
    )


def channel_item_counts(spark: SparkSession, source: Location) -> DataFrame:
    """Return order counts, line counts and revenue per day and raw source channel.

    Lines are counted per order before the join, so join fan-out does not inflate order revenue.
    """
    orders, items = Sources(spark, source).orders_and_items(
        ["order_date", "channel", "final_amount"], []
    )
    return (
        orders.filter(F.isnotnull("order_date"))
        .join(
            items.groupBy("order_id").agg(F.count("*").alias("lines")),
            "order_id",
            "left",
        )
        .groupBy("order_date", "channel")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.isnull("lines")).alias("empty_orders"),
            F.sum(or_zero("lines")).alias("item_count"),
            F.avg(or_zero("lines")).alias("items_per_order"),
            total("final_amount").alias("revenue"),
        )
    )


def channel_change_log(spark: SparkSession, source: Location) -> DataFrame:
    """Classify each channel's version per nightly run as new, changed, unchanged or expired, and list changed columns."""
    sources = Sources(spark, source)
    performance = build_channel_performance(
        sources.dated_orders("channel", "final_amount"), sources.channel_terms()
    )
    attributes = F.struct(*CHANNEL_ATTRIBUTES)
    current_snapshot = performance.select(
        F.col("order_date").alias("run_date"), "channel_id", attributes.alias("today")
    )
    previous_snapshot = performance.select(
        F.date_add("order_date", 1).alias("run_date"),
        "channel_id",
        attributes.alias("eve"),
    )
    changed_columns = [
        F.when(F.col(f"today.{name}") != F.col(f"eve.{name}"), name)
        for name in CHANNEL_ATTRIBUTES
    ]
    outcome = (
        F.when(F.isnull("eve"), "new")
        .when(F.isnull("today"), "expired")
        .when(F.col("today") != F.col("eve"), "changed")
        .otherwise("unchanged")
    )
    return (
        current_snapshot.join(previous_snapshot, ["run_date", "channel_id"], "full")
        .filter(F.col("run_date") <= sources.last_order_date())
        .withColumns(
            {"outcome": outcome, "changed_columns": F.concat_ws(",", *changed_columns)}
        )
        .drop("today", "eve")
    )


def channel_revenue_trend(
    spark: SparkSession,
    source: Location,
    first: DateLike = CALENDAR_START,
    last: DateLike = CALENDAR_END,
) -> DataFrame:
    """Return each known channel's daily revenue up to the latest order date, with rolling and period-to-date totals."""
    sources = Sources(spark, source)
    first, last = parse_date(first), parse_date(last)
    lookback_start = min(first - timedelta(27), first.replace(month=1, day=1))
    channel_window = Window.partitionBy("channel_id").orderBy("full_date")
    windows = {
        "revenue_7d": channel_window.rowsBetween(-6, 0),
        "revenue_28d": channel_window.rowsBetween(-27, 0),
        "month_to_date": channel_window.partitionBy(
            "channel_id", month_start("full_date")
        ),
        "year_to_date": channel_window.partitionBy("channel_id", F.year("full_date")),
    }
    return (
        get_daily_revenue(sources, lookback_start, last)
        .filter(F.col("full_date") <= sources.last_order_date())
        .withColumns(
            {name: F.sum("revenue").over(window) for name, window in windows.items()}
        )
        .filter(F.col("full_date") >= first)
    )


def revenue_anomaly_days(
    spark: SparkSession,
    source: Location,
    first: DateLike = date(2024, 3, 4),
    last: DateLike = date(2025, 6, 30),
) -> DataFrame:
    """Detect daily revenue anomalies per channel, such as those caused by outages or duplicate loads.

    The baseline is the median of the same weekday over the previous nine weeks. An anomaly is more than five median
    absolute deviations (MAD) from it. Using medians prevents one outlier from masking the next.
    """
    first, last = parse_date(first), parse_date(last)
    weekday_window = Window.partitionBy("channel_id", F.weekday("full_date")).orderBy(
        "full_date"
    )
    median_index = BASELINE_WEEKS // 2
    absolute_deviations = F.transform(
        "history", lambda revenue: F.abs(revenue - F.col("expected"))
    )
    deviation = F.col("revenue") - F.col("expected")
    return (
        get_daily_revenue(
            Sources(spark, source), first - timedelta(weeks=BASELINE_WEEKS), last
        )
        .withColumn(
            "history",
            F.collect_list("revenue").over(
                weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
            ),
        )
        .filter(F.col("full_date") >= first)
        .withColumn("expected", F.get(F.sort_array("history"), median_index))
        .withColumn("spread", F.get(F.sort_array(absolute_deviations), median_index))
        .filter(
            (F.col("spread") > 0)
            & (F.abs(deviation) > F.col("spread") * ANOMALY_DEVIATION_THRESHOLD)
        )
        .select(
            "channel_id",
            "full_date",
            "revenue",
            "expected",
            "spread",
            safe_divide(deviation, "spread").alias("score"),
        )
    )


def get_daily_revenue(sources: Sources, first: date, last: date) -> DataFrame:
    """Return `revenue` for every known channel and `full_date` in a range, with 0 for days without orders."""
    daily_revenue = (
        sources.dated_orders("channel", "final_amount", days=Days.between(first, last))
        .groupBy(
            F.col("channel").alias("channel_id"), F.col("order_date").alias("full_date")
        )
        .agg(total("final_amount").alias("revenue"))
    )
    return (
        sources.table("channels")
        .select("channel_id", explode_date_range(first, last).alias("full_date"))
        .join(daily_revenue, ["channel_id", "full_date"], "left")
        .withColumn("revenue", or_zero("revenue"))
    )
