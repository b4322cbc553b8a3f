"""Order models: revenue forecasting and cancellation or return risk."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.days import DateLike, parse_date
from tillhouse.functions.calendar import CALENDAR_START
from tillhouse.functions.money import or_zero, safe_divide
from tillhouse.functions.text import normalize_text
from tillhouse.models.classifier import round_to_multiple, with_predicted_probability
from tillhouse.reports.channels import get_daily_revenue
from tillhouse.sources import Location, Sources

LEVEL_WEEKS = 6
PROFILE_WEEKS = 52


def forecast_channel_revenue(
    spark: SparkSession,
    source: Location,
    first_day: DateLike = date(2025, 6, 3),
    days: int = 28,
    history_start: DateLike = CALENDAR_START,
) -> DataFrame:
    """Forecast daily revenue per channel from `first_day` onward using earlier data, and return it with actuals.

    The forecast is the channel's median weekly revenue over the last six weeks, multiplied by the weekday's median
    share of weekly revenue over the last year. Medians prevent a promotion or an outage from being projected
    forward. `baseline`, the mean of all earlier days, is the benchmark for the forecast.
    """
    first_day = parse_date(first_day)
    revenue_df = get_daily_revenue(
        Sources(spark, source),
        parse_date(history_start),
        first_day + timedelta(days - 1),
    )
    weeks_ago = F.ceil(F.datediff(F.lit(first_day), "full_date") / 7)
    is_past = weeks_ago > 0
    sales = F.greatest("revenue", F.lit(0))

    channel_window = Window.partitionBy("channel_id")
    week_window = Window.partitionBy("channel_id", weeks_ago)
    weekday_window = Window.partitionBy("channel_id", F.weekday("full_date"))
    weekly_level = F.median(
        F.when(weeks_ago.between(1, LEVEL_WEEKS), F.col("week_sales"))
    ).over(channel_window)
    weekday_share = F.median(
        F.when(weeks_ago.between(1, PROFILE_WEEKS), safe_divide(sales, "week_sales"))
    ).over(weekday_window)
    baseline = safe_divide(
        F.sum(F.when(is_past, F.col("revenue"))).over(channel_window),
        F.count_if(is_past).over(channel_window),
    )
    return (
        revenue_df.repartition("channel_id")
        .withColumn("week_sales", F.sum(sales).over(week_window))
        .select(
            "channel_id",
            "full_date",
            F.col("revenue").alias("actual"),
            baseline.alias("baseline"),
            or_zero(weekly_level * weekday_share).alias("forecast"),
        )
        .filter(F.col("full_date") >= first_day)
    )


def predict_order_loss(
    spark: SparkSession, source: Location, first_day: DateLike = date(2025, 4, 1)
) -> DataFrame:
    """Predict the probability that each order placed on or after `first_day` is cancelled or returned.

    `risk` is the prediction and `lost` is the actual outcome. The model is trained on earlier orders with a known
    outcome, and uses only features available at checkout.
    """
    first_day = parse_date(first_day)
    status = normalize_text("status")
    orders_df = (
        Sources(spark, source)
        .dated_orders(
            "channel", "payment_method", "total_amount", "discount_amount", "status"
        )
        .withColumn(
            "lost",
            F.when(status.isin("cancelled", "returned"), 1).when(
                status == "fulfilled", 0
            ),
        )
    )
    discount_rate = F.least(
        F.greatest(safe_divide("discount_amount", "total_amount"), F.lit(0.0)),
        F.lit(1.0),
    )
    features = {
        "channel": F.coalesce(F.col("channel").cast("string"), F.lit("")),
        "payment": F.coalesce(normalize_text("payment_method"), F.lit("")),
        "size": round_to_multiple(F.log1p(F.abs("total_amount")), 0.25),
        "size_unknown": F.isnull("total_amount").cast("double"),
        "discount": round_to_multiple(discount_rate, 0.05),
    }
    training_df = orders_df.filter(
        (F.col("order_date") < first_day) & F.isnotnull("lost")
    )
    scoring_df = orders_df.filter(F.col("order_date") >= first_day)
    return with_predicted_probability(
        scoring_df, "risk", training_df, "lost", features
    ).select("order_id", "lost", "risk")
