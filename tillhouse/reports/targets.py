"""Monthly targets versus actuals for channels, stores, teams and employees."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import (
    CALENDAR_END,
    CALENDAR_START,
    days_in_month,
    explode_date_range,
    month_number,
)
from tillhouse.functions.money import TOTAL, or_zero, safe_divide, round_to_cents, total
from tillhouse.functions.text import normalize_text
from tillhouse.operators.copies import deduplicate_copartitioned
from tillhouse.operators.joins import broadcast_if_small, lookup_join
from tillhouse.operators.keyed import apply_with_skew_isolation
from tillhouse.operators.sizing import spread
from tillhouse.reports.channels import get_daily_revenue_and_costs
from tillhouse.sources import Location, Sources

# Maps each target level to the column that identifies the target's owner.
OWNER_COLUMNS = {
    "channel": "channel",
    "store": "store_id",
    "team": "team_id",
    "employee": "employee_id",
}

_ATTRIBUTION_COLUMNS = ("channel", "store_id", "employee_id")
_OWNER_KEY = ["target_level", "owner"]
_OWNER_MONTH_KEY = [*_OWNER_KEY, "year", "month"]


def target_attainment(spark: SparkSession, source: Location) -> DataFrame:
    """Return actual orders, actual revenue and their attainment ratios for every monthly target.

    A target with an invalid level, owner, month or year matches no orders but is kept in the output.
    """
    sources = Sources(spark, source)
    orders = sources.dated_orders(*_ATTRIBUTION_COLUMNS, "final_amount")
    actuals = _aggregate_by_owner_month(
        orders, sources, orders=F.count("*"), revenue=total("final_amount")
    )
    return lookup_join(_load_targets(sources), actuals, _OWNER_MONTH_KEY).select(
        "target_id",
        "target_level",
        or_zero("orders").alias("actual_orders"),
        or_zero("revenue").alias("actual_revenue"),
        safe_divide(or_zero("revenue"), "target_revenue").alias("revenue_attainment"),
        safe_divide(or_zero("orders"), "target_orders").alias("order_attainment"),
    )


def rate_target_attainment(spark: SparkSession, source: Location) -> DataFrame:
    """Return actual rates, target rates and attainment ratios for each target's owner and month.

    - `conversion_rate`: orders per recorded visit.
    - `upsell_rate`: the share of orders with more than one line.
    - `customer_satisfaction`: the mean of valid scores (1 to 5) for the month's orders, regardless of rating date.
    - `roi`, for channels: revenue minus commission, acquisition and fixed costs, divided by those costs.
    - `avg_order`: revenue per order.

    A rate is null if it has no underlying data. Attainment is also null if the target is missing or not positive.
    `fulfilment_rate`, the share of orders that were fulfilled, has no target.
    """
    sources = Sources(spark, source)
    # Counting owner-months would cost as much as aggregating them, so estimate from the tables that bound their growth.
    estimated_rows = sum(
        sources.table(name).count()
        for name in ("monthly_targets", "retail_orders", "visit_counts")
    )
    targets, rate_targets = (
        spread(df, estimated_rows, "target_id")
        for df in (_load_targets(sources), sources.table("rate_targets"))
    )
    metrics = spread(
        targets.join(rate_targets, "target_id", "left"),
        estimated_rows,
        *_OWNER_MONTH_KEY,
    )
    for actuals in (
        _aggregate_monthly_outcomes(sources),
        _aggregate_monthly_visits(sources),
    ):
        metrics = metrics.join(
            spread(actuals, estimated_rows, *_OWNER_MONTH_KEY), _OWNER_MONTH_KEY, "left"
        )
    metrics = lookup_join(
        metrics, F.broadcast(_compute_channel_returns(sources)), _OWNER_MONTH_KEY
    )
    rates = {
        "conversion_rate": safe_divide(or_zero("orders"), "visits"),
        "upsell_rate": safe_divide("upsold", "orders"),
        "customer_satisfaction": safe_divide("points", "ratings"),
        "roi": F.col("channel_return"),
        "avg_order": safe_divide("revenue", "orders"),
    }
    comparison_columns = (
        (
            rate.alias(name),
            f"target_{name}",
            safe_divide(rate, f"target_{name}").alias(f"{name}_attainment"),
        )
        for name, rate in rates.items()
    )
    return metrics.select(
        "target_id",
        *_OWNER_MONTH_KEY,
        *(or_zero(name).alias(name) for name in ("orders", "visits", "ratings")),
        safe_divide("fulfilled", "orders").alias("fulfilment_rate"),
        *chain.from_iterable(comparison_columns),
    )


def store_target_pacing(spark: SparkSession, source: Location) -> DataFrame:
    """Return month-to-date revenue, the prorated target and their difference for each day of a store target's month."""
    sources = Sources(spark, source)
    first_day = F.make_date("year", "month", F.lit(1))
    target_days = (
        _load_targets(sources)
        .filter(
            (F.col("target_level") == "store")
            & F.col("year").between(CALENDAR_START.year, CALENDAR_END.year)
        )
        .dropna(subset=["store_id", "target_revenue", "month"])
        .withColumn("full_date", explode_date_range(first_day, F.last_day(first_day)))
    )
    daily_revenue = (
        sources.dated_orders("store_id", "final_amount")
        .groupBy("store_id", F.col("order_date").alias("full_date"))
        .agg(total("final_amount").alias("revenue"))
    )
    month_to_date_window = Window.partitionBy("target_id").orderBy("full_date")
    prorated_target = round_to_cents(
        F.col("target_revenue") * F.dayofmonth("full_date") / days_in_month("full_date")
    )
    return (
        lookup_join(target_days, daily_revenue, ["store_id", "full_date"])
        .select(
            "target_id",
            "full_date",
            "store_id",
            F.sum(or_zero("revenue"))
            .over(month_to_date_window)
            .alias("revenue_to_date"),
            prorated_target.cast(TOTAL).alias("target_to_date"),
        )
        .withColumn("ahead_by", F.col("revenue_to_date") - F.col("target_to_date"))
    )


def _load_targets(sources: Sources) -> DataFrame:
    owner_cases = [
        F.when(F.col("target_level") == level, F.col(name).cast("string"))
        for level, name in OWNER_COLUMNS.items()
    ]
    return sources.table("monthly_targets").withColumns(
        {"owner": F.coalesce(*owner_cases), "month": month_number("month")}
    )


def _explode_owner_levels(df: DataFrame) -> DataFrame:
    """Explode each row into one row per target level that has a non-null owner."""
    owner_structs = [
        F.struct(
            F.lit(level).alias("target_level"),
            F.col(name).cast("string").alias("owner"),
        )
        for level, name in OWNER_COLUMNS.items()
        if name in df.columns
    ]
    return df.select("*", F.inline(F.array(*owner_structs))).dropna(subset="owner")


def _aggregate_by_owner_month(
    dated_orders: DataFrame, sources: Sources, **measures: Column
) -> DataFrame:
    teams = sources.table("employees", "employee_id", "team_id")
    with_team = lookup_join(dated_orders, broadcast_if_small(teams), "employee_id")
    return (
        _explode_owner_levels(with_team)
        .groupBy(
            *_OWNER_KEY,
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
        )
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )


def _aggregate_monthly_outcomes(sources: Sources) -> DataFrame:
    """Aggregate order counts (total, fulfilled and multi-line), revenue and ratings by owner and month."""
    items, orders = sources.line_parts(*_ATTRIBUTION_COLUMNS, "final_amount", "status")
    ratings = sources.table("order_ratings", "rating_id", "order_id", "score").filter(
        F.col("score").between(1, 5)
    )
    return _aggregate_by_owner_month(
        apply_with_skew_isolation(
            _join_order_outcomes,
            "order_id",
            orders,
            *(df.dropna(subset="order_id") for df in (items, ratings)),
        ),
        sources,
        orders=F.count("*"),
        fulfilled=F.count_if(normalize_text("status") == "fulfilled"),
        upsold=F.count_if(F.col("lines") > 1),
        revenue=total("final_amount"),
        ratings=F.sum("ratings"),
        points=F.sum("points"),
    )


def _join_order_outcomes(
    orders: DataFrame, items: DataFrame, ratings: DataFrame
) -> DataFrame:
    line_counts = items.distinct().groupBy("order_id").agg(F.count("*").alias("lines"))
    rating_totals = (
        ratings.distinct()
        .groupBy("order_id")
        .agg(F.count("*").alias("ratings"), F.sum("score").alias("points"))
    )
    return (
        orders.distinct()
        .join(line_counts, "order_id", "left")
        .join(rating_totals, "order_id", "left")
    )


def _aggregate_monthly_visits(sources: Sources) -> DataFrame:
    (visit_counts,) = deduplicate_copartitioned(
        "count_id", sources.table("visit_counts").filter(F.isnotnull("visit_date"))
    )
    return _aggregate_by_owner_month(
        visit_counts.withColumnRenamed("visit_date", "order_date"),
        sources,
        visits=F.sum("visits"),
    )


def _compute_channel_returns(sources: Sources) -> DataFrame:
    """Compute ROI per known channel and month. The result is small enough to broadcast."""
    cost = total("commission_cost") + total("cac_cost") + total("fixed_cost_alloc")
    return (
        _explode_owner_levels(
            get_daily_revenue_and_costs(sources).withColumnRenamed(
                "channel_id", "channel"
            )
        )
        .groupBy(
            *_OWNER_KEY,
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
        )
        .agg(safe_divide(total("gross_revenue") - cost, cost).alias("channel_return"))
    )
