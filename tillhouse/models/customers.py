"""Customer models: repeat-purchase prediction and RFM segmentation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.days import DateLike, parse_date
from tillhouse.models.classifier import round_to_multiple, with_predicted_probability
from tillhouse.models.clustering import with_cluster
from tillhouse.reports.customers import summarize_customer_activity, get_customer_orders
from tillhouse.sources import Location, Sources
from tillhouse.storage import materialize

QUARTER_DAYS = 91
TRAINING_QUARTERS = 3


def predict_customer_return(
    spark: SparkSession, source: Location, first_day: DateLike = date(2025, 4, 1)
) -> DataFrame:
    """Predict each previous buyer's probability of ordering in the 91 days starting on `first_day`.

    `chance` is the prediction and `came_back` is the actual outcome. The model is trained on snapshots taken one,
    two and three quarters earlier, whose labels are all observed before `first_day`.
    """
    first_day = parse_date(first_day)
    days_before_cutoff = F.datediff(
        F.date_sub(F.lit(first_day), F.col("quarters_back") * QUARTER_DAYS),
        "order_date",
    )

    def count_recent_orders(days: int) -> Column:
        return F.sum(F.when(days_before_cutoff.between(1, days), F.col("orders")))

    snapshots_df = materialize(
        get_customer_orders(Sources(spark, source))
        .groupBy("customer_id", "order_date")
        .agg(F.count("*").alias("orders"))
        .withColumn(
            "quarters_back", F.explode(F.sequence(F.lit(0), F.lit(TRAINING_QUARTERS)))
        )
        .groupBy("customer_id", "quarters_back")
        .agg(
            F.sum(F.when(days_before_cutoff > 0, F.col("orders"))).alias("past_orders"),
            count_recent_orders(QUARTER_DAYS).alias("orders_last_quarter"),
            count_recent_orders(2 * QUARTER_DAYS).alias("orders_last_half"),
            F.min(F.when(days_before_cutoff > 0, days_before_cutoff)).alias(
                "days_silent"
            ),
            F.max(days_before_cutoff).alias("days_known"),
            F.max(days_before_cutoff.between(1 - QUARTER_DAYS, 0).cast("int")).alias(
                "came_back"
            ),
        )
        .filter(F.col("past_orders") > 0)
    )
    feature_names = (
        "past_orders",
        "orders_last_quarter",
        "orders_last_half",
        "days_silent",
        "days_known",
    )
    features = {name: round_to_multiple(F.log1p(name), 0.125) for name in feature_names}
    scoring_df = snapshots_df.filter(F.col("quarters_back") == 0)
    training_df = snapshots_df.filter(F.col("quarters_back") > 0)
    return (
        with_predicted_probability(
            scoring_df, "chance", training_df, "came_back", features
        )
        .withColumn("last_order_date", F.date_sub(F.lit(first_day), "days_silent"))
        .select("customer_id", "past_orders", "last_order_date", "came_back", "chance")
    )


def cluster_customers(
    spark: SparkSession, source: Location, num_segments: int = 6
) -> DataFrame:
    """Segment buyers by log-transformed recency, frequency and spend. Cluster IDs increase with spend."""
    activity_df = materialize(summarize_customer_activity(Sources(spark, source)))
    recency = F.datediff(
        activity_df.agg(F.max("last_order_date")).scalar(), "last_order_date"
    )
    customers_df = activity_df.select(
        "customer_id", recency.alias("recency_days"), "orders", "spend"
    )
    features = [
        F.log1p(F.greatest(name, F.lit(0)))
        for name in ("spend", "orders", "recency_days")
    ]
    return with_cluster(customers_df, "cluster_id", features, num_segments)
