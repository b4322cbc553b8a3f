"""Customer segmentation, retention and identity resolution reports.

A shared account such as the walk-in customer can heavily skew the orders, so no report here sorts
all of a customer's orders in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_index, month_start
from tillhouse.functions.money import TOTAL, safe_divide, total
from tillhouse.functions.text import normalize_text, phone_digits
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_exclusive_running_totals, with_previous_row
from tillhouse.sources import Location, Sources
from tillhouse.storage import materialize, materialize_only
from tillhouse.transforms.channels import with_channel

NUM_SCORE_BUCKETS = 5
PAYBACK_DAYS = (30, 90)


def get_customer_orders(sources: Sources, *columns: str) -> DataFrame:
    """Return dated orders with a non-null `customer_id`, whether or not it exists in the customer table."""
    return sources.dated_orders("customer_id", *columns).filter(
        F.isnotnull("customer_id")
    )


def summarize_customer_activity(sources: Sources) -> DataFrame:
    """Return each customer's `last_order_date`, number of `orders` and total `spend`."""
    return (
        get_customer_orders(sources, "final_amount")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("orders"),
            total("final_amount").alias("spend"),
        )
    )


def customer_rfm_scores(spark: SparkSession, source: Location) -> DataFrame:
    """Score each customer by exact quintile (1 to 5) of recency, frequency and spend. Ties get the same score.

    Only distinct values are ranked. The lower bound of each score, at most fifteen values in total, is collected
    to the driver, and every customer is then compared against these thresholds.
    """
    customers = materialize(summarize_customer_activity(Sources(spark, source)))
    measures = {
        "recency": F.unix_date("last_order_date"),
        "frequency": F.col("orders"),
        "spend": F.col("spend"),
    }
    value_counts = (
        customers.select(
            *(value.cast(TOTAL).alias(name) for name, value in measures.items())
        )
        .unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    bucket_index = F.call_function(
        "div", F.col("below") * NUM_SCORE_BUCKETS, customers.agg(F.count("*")).scalar()
    )
    thresholds = (
        with_exclusive_running_totals(
            value_counts, ["measure"], ["value"], below=F.col("count")
        )
        .withColumn("score", bucket_index + 1)
        .groupBy("measure", "score")
        .agg(F.min("value").alias("floor"))
        .collect()
    )
    scores = {}
    for name, value in measures.items():
        candidate_scores = [
            F.when(value >= row.floor, row.score)
            for row in thresholds
            if row.measure == name
        ]
        scores[f"{name}_score"] = F.array_max(F.array(F.lit(1), *candidate_scores))
    return customers.withColumns(scores)


def cohort_retention(spark: SparkSession, source: Location) -> DataFrame:
    """Return monthly active customers, retention and revenue for each cohort, defined by month of first order."""
    monthly_spend = (
        get_customer_orders(Sources(spark, source), "final_amount")
        .groupBy("customer_id", month_start("order_date").alias("month"))
        .agg(F.sum("final_amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    # Every customer in a cohort is active in its first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_spend.groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), total("spend").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide("active_customers", "cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "revenue",
        )
    )


def channel_acquisition_payback(spark: SparkSession, source: Location) -> DataFrame:
    """Compare each channel's monthly customer acquisition cost with those customers' spend across all channels."""
    sources = Sources(spark, source)
    daily_spend = (
        get_customer_orders(sources, "channel", "final_amount", "recorded_at")
        .groupBy("customer_id", "order_date")
        .agg(
            F.min(F.struct("recorded_at", "order_id", "channel")).alias("opening"),
            F.sum("final_amount").alias("spend"),
        )
        .withColumn(
            "age",
            F.datediff(
                "order_date",
                F.min("order_date").over(Window.partitionBy("customer_id")),
            ),
        )
    )
    revenue_filters = {
        f"revenue_{days}d": F.col("age") < days for days in PAYBACK_DAYS
    } | {"revenue_total": None}
    customers = daily_spend.groupBy("customer_id").agg(
        F.min("order_date").alias("order_date"),
        F.min_by("opening.channel", "order_date").alias("channel"),
        *(
            total("spend", where=condition).alias(name)
            for name, condition in revenue_filters.items()
        ),
    )
    return (
        with_channel(customers, sources.channel_terms(), "avg_acquisition_cost")
        .groupBy("channel_id", month_start("order_date").alias("cohort_month"))
        .agg(
            F.count("*").alias("customers"),
            total("avg_acquisition_cost").alias("acquisition_cost"),
            *(total(name).alias(name) for name in revenue_filters),
        )
        .withColumn("payback_90d", safe_divide("revenue_90d", "acquisition_cost"))
    )


def channel_switching(spark: SparkSession, source: Location) -> DataFrame:
    """Count channel transitions between each customer's consecutive orders, with the mean interval in days."""
    sources = Sources(spark, source)
    orders = with_channel(
        get_customer_orders(sources, "channel", "recorded_at"), sources.channel_terms()
    )
    sort_keys = ["order_date", "recorded_at", "order_id"]
    return (
        with_previous_row(
            orders, ["customer_id"], sort_keys, "channel_id", "order_date"
        )
        .filter(F.isnotnull("previous"))
        .groupBy(
            F.col("previous.channel_id").alias("from_channel"),
            F.col("channel_id").alias("to_channel"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg(F.datediff("order_date", "previous.order_date")).alias("mean_days"),
        )
        .withColumn(
            "move_share",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_channel")),
        )
    )


def customer_identity_groups(spark: SparkSession, source: Location) -> DataFrame:
    """Group accounts that share an email or phone number, directly or transitively.

    Accounts sharing a contact are linked to their lowest `customer_id` rather than pairwise, so a placeholder
    address used by many accounts produces only one edge per account.
    """
    accounts = Sources(spark, source).table(
        "retail_customers", "customer_id", "email", "phone"
    )
    contacts = accounts.select(
        "customer_id",
        F.posexplode(F.array(normalize_text("email"), phone_digits("phone"))).alias(
            "kind", "contact"
        ),
    ).dropna(subset="contact")
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("customer_id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = lookup_join(contacts, shared_contacts, ["kind", "contact"], "inner").select(
        "customer_id", "first_holder"
    )
    master_id_lookup = materialize_only(lambda: find_connected_components(edges)).toDF(
        "customer_id", "master_id"
    )
    group_sizes = master_id_lookup.groupBy("master_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    resolved_accounts = accounts.join(master_id_lookup, "customer_id", "left").select(
        "customer_id", F.coalesce("master_id", "customer_id").alias("master_id")
    )
    return lookup_join(resolved_accounts, group_sizes, "master_id").fillna(
        {"group_size": 1}
    )
