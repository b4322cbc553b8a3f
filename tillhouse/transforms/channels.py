"""Channel lookup for orders, and daily revenue and costs per channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import days_in_month
from tillhouse.functions.keys import UNKNOWN_CHANNEL_ID, or_unknown
from tillhouse.functions.money import MONEY, RATE, or_zero, round_to_cents

CHANNEL_TERM_COLUMNS = (
    "channel_name",
    "type",
    "commission_rate",
    "monthly_fixed_cost",
    "avg_acquisition_cost",
)


def with_channel(df: DataFrame, channel_terms: DataFrame, *columns: str) -> DataFrame:
    """Replace `channel` with `channel_id` and look up `columns` from `channel_terms` as of `order_date`.

    Null and unmatched channels map to the unknown channel. `channel_terms` holds either the nightly snapshots or,
    if it has no `snapshot_date` column, a single lookup table for all dates.
    """
    join_keys = {"channel": "channel_id"}
    if "snapshot_date" in channel_terms.columns:
        join_keys["order_date"] = "snapshot_date"
    lookup_df = channel_terms.select(
        *(F.col(name).alias(key) for key, name in join_keys.items()),
        "channel_id",
        *columns,
    )
    return (
        df.join(lookup_df, list(join_keys), "left")
        .fillna({"channel_id": UNKNOWN_CHANNEL_ID})
        .drop("channel")
    )


def channel_attribute_columns() -> list[Column]:
    """Return the warehouse's channel attribute columns, defaulting missing text to unknown and numbers to 0."""
    return [
        or_unknown("channel_name").alias("channel_name"),
        or_unknown("type").alias("channel_type"),
        or_zero("commission_rate").cast(RATE).alias("commission_rate"),
        or_zero("monthly_fixed_cost").cast(MONEY).alias("monthly_fixed_cost"),
        or_zero("avg_acquisition_cost").cast(MONEY).alias("customer_acquisition_cost"),
    ]


def aggregate_channel_days(orders: DataFrame, channel_terms: DataFrame) -> DataFrame:
    """Aggregate `order_count` and `gross_revenue` by date and channel, with the channel terms for that date.

    `orders` must have one row per order. Orders are pre-aggregated before the channel lookup, so the join
    processes only a few rows per date regardless of channel skew.
    """
    daily_totals = orders.groupBy("order_date", "channel").agg(
        F.count("*").alias("orders"), F.sum("final_amount").alias("due")
    )
    return (
        with_channel(daily_totals, channel_terms, *CHANNEL_TERM_COLUMNS)
        .groupBy("order_date", "channel_id", *CHANNEL_TERM_COLUMNS)
        .agg(F.sum("orders").alias("order_count"), F.sum("due").alias("gross_revenue"))
    )


def build_channel_performance(orders: DataFrame, channel_terms: DataFrame) -> DataFrame:
    """Build the channel staging rows. Includes orders of any status, with or without lines."""
    return aggregate_channel_days(orders, channel_terms).select(
        F.col("order_date").alias("run_date"),
        "order_date",
        "channel_id",
        *channel_attribute_columns(),
        "order_count",
        or_zero("gross_revenue").alias("revenue"),
    )


def with_daily_costs(daily_totals: DataFrame) -> DataFrame:
    """Add daily commission, customer acquisition and allocated fixed costs per channel, to the nearest cent.

    A null commission rate or fixed cost is treated as zero. A null acquisition cost means unknown, so
    `cac_cost` stays null.
    """
    return daily_totals.withColumns(
        {
            "commission_cost": round_to_cents(
                F.col("gross_revenue") * or_zero("commission_rate")
            ),
            "cac_cost": F.col("order_count") * F.col("avg_acquisition_cost"),
            "fixed_cost_alloc": round_to_cents(
                or_zero("monthly_fixed_cost") / days_in_month("order_date")
            ),
        }
    )
