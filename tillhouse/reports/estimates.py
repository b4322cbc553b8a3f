"""Reports based on sketches, pre-aggregated counts and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.days import ALL_DATES, Days
from tillhouse.functions.calendar import explode_reporting_periods, month_start
from tillhouse.functions.money import net_amount, or_zero, total
from tillhouse.operators.joins import lookup_join, prefilter
from tillhouse.operators.keyed import apply_with_skew_isolation
from tillhouse.operators.ordered import with_exclusive_running_totals
from tillhouse.sources import Location, Sources
from tillhouse.sources.schemas import BIGINT, BYTES, DATE, columns
from tillhouse.storage import Load, Release, Store, Table, materialize, scratch_folder
from tillhouse.transforms.channels import with_channel
from tillhouse.transforms.sales import PRICING_COLUMNS

DAILY_REACH = Table(
    "daily_customer_reach",
    columns(order_date=DATE, channel_id=BIGINT, orders=BIGINT, buyers=BYTES),
    key=("order_date", "channel_id"),
    day="order_date",
    check_key=False,
)

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
REACH_PRECISION = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_daily_reach(load: Load, sources: Sources, days: Days = ALL_DATES) -> None:
    """Overwrite the daily summaries for `days` with an order count and a customer HLL sketch per channel."""
    orders = sources.dated_orders("customer_id", "channel", days=days).filter(
        F.isnotnull("customer_id")
    )
    # HLL sketches ignore empty strings, so hash the IDs first.
    customer_sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), REACH_PRECISION)
    summaries = (
        with_channel(orders, sources.channel_terms(days))
        .groupBy("order_date", "channel_id")
        .agg(F.count("*").alias("orders"), customer_sketch.alias("buyers"))
    )
    load.replace_days(DAILY_REACH, summaries, days)


def approx_customer_reach(
    spark: SparkSession, source: Location, store: Store | None = None
) -> DataFrame:
    """Store the daily sketches, and use them to estimate distinct customers per period and channel."""
    store = store or Store(spark, scratch_folder(spark, "reach"))
    store.run(store_daily_reach, Sources(spark, source))
    return estimate_reach_from_sketches(store.release())


def estimate_reach_from_sketches(release: Release) -> DataFrame:
    """Return orders and estimated customers per period and channel (null for all channels). No source table is read."""
    return (
        release.read(DAILY_REACH)
        .groupBy(month_start("order_date").alias("month"), "channel_id")
        .agg(F.sum("orders").alias("orders"), F.hll_union_agg("buyers").alias("buyers"))
        .withColumn("period", explode_reporting_periods("month"))
        .groupingSets([["period", "channel_id"], ["period"]], "period", "channel_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
        )
    )


def approx_order_value_quantiles(spark: SparkSession, source: Location) -> DataFrame:
    """Return the median and upper percentiles of order value per month and channel, without interpolation.

    The rank error is zero. Spark's quantile sketches use doubles, which lose precision on large amounts. Counts per
    distinct amount benefit equally from map-side aggregation, and are accumulated over balanced range partitions.
    """
    sources = Sources(spark, source)
    group_keys = ["month_start", "channel_id"]
    orders = sources.dated_orders("channel", "final_amount").filter(
        F.isnotnull("final_amount")
    )
    orders = with_channel(orders, sources.channel_terms()).withColumn(
        "month_start", month_start("order_date")
    )
    amount_counts = materialize(orders.groupBy(*group_keys, "final_amount").count())
    group_sizes = amount_counts.groupBy(*group_keys).agg(F.sum("count").alias("orders"))
    ranked_amounts = lookup_join(
        with_exclusive_running_totals(
            amount_counts, group_keys, ["final_amount"], cheaper=F.col("count")
        ),
        group_sizes,
        group_keys,
    )
    quantile_filters = {
        name: F.col("cheaper") < F.col("orders") * probability
        for name, probability in QUANTILES.items()
    }
    quantiles = (
        F.max(F.when(condition, F.col("final_amount"))).alias(name)
        for name, condition in quantile_filters.items()
    )
    return ranked_amounts.groupBy(*group_keys, "orders").agg(*quantiles)


def approx_best_sellers(
    spark: SparkSession, source: Location, places: int = 20
) -> DataFrame:
    """Return each channel's top products by order line count.

    The counts are exact. Map-side aggregation reduces frequent products just as a sketch would, and the
    long tail costs little compared with deduplicating the lines, which a sketch would also require.
    """
    sources = Sources(spark, source)
    lines = sources.lines("channel", "product_id").filter(F.isnotnull("product_id"))
    line_counts = apply_with_skew_isolation(
        lambda df: df.groupBy("channel_id", "product_id").agg(
            F.count("*").alias("lines")
        ),
        "product_id",
        with_channel(lines, sources.channel_terms()),
        like=sources.table("order_items", "product_id"),
    )
    rank_window = Window.partitionBy("channel_id").orderBy(
        F.desc("lines"), "product_id"
    )
    return (
        line_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .join(
            line_counts.groupBy("channel_id").agg(F.sum("lines").alias("total_lines")),
            "channel_id",
        )
        .select("channel_id", "place", "product_id", "lines", "total_lines")
    )


def audit_sample_orders(
    spark: SparkSession,
    source: Location,
    samples_per_group: int = 25,
    seed: str = "audit",
) -> DataFrame:
    """Return a random sample of orders stratified by month and channel, with line totals, for manual auditing.

    Orders are sampled by a hash of `seed` and the order ID, so the sample is deterministic and independent of row order.
    """
    sources = Sources(spark, source)
    group_keys = ["month_start", "channel_id"]
    orders = with_channel(
        sources.dated_orders("channel", "final_amount"), sources.channel_terms()
    )
    orders = orders.withColumns(
        {
            "month_start": month_start("order_date"),
            "lot": F.xxhash64(F.lit(seed), "order_id"),
        }
    )
    sampled_orders = materialize(
        orders.withColumn(
            "draw",
            F.row_number().over(
                Window.partitionBy(*group_keys).orderBy("lot", "order_id")
            ),
        )
        .filter(F.col("draw") <= samples_per_group)
        .join(
            orders.groupBy(*group_keys).agg(F.count("*").alias("group_orders")),
            group_keys,
        )
    )
    line_amounts = (
        prefilter(
            sources.table("order_items", "item_id", "order_id", *PRICING_COLUMNS),
            sampled_orders,
            "order_id",
        )
        .distinct()
        .groupBy("order_id")
        .agg(total(net_amount()).alias("line_amount"))
    )
    return sampled_orders.join(line_amounts, "order_id", "left").select(
        "order_id",
        *group_keys,
        "group_orders",
        "final_amount",
        or_zero("line_amount").alias("line_amount"),
    )
