"""Audits for key cardinality, duplicate keys, referential integrity and invalid order lines."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.keys import UNKNOWN_PRODUCT_ID
from tillhouse.operators.changes import is_delete
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.keyed import apply_with_skew_isolation
from tillhouse.sources import Location, Sources
from tillhouse.sources.schemas import INT, ITEM_COLUMNS, TEXT, TIME, columns
from tillhouse.storage import Load, Store, Table, materialized, scratch_folder
from tillhouse.transforms.channels import with_channel

ACCEPTED_ITEMS = Table("accepted_items", columns(**ITEM_COLUMNS, recorded_at=TIME))
QUARANTINED_ITEMS = Table(
    "quarantined_items",
    columns(**ITEM_COLUMNS, recorded_at=TIME, reason=TEXT, broken_rules=INT),
)

# Referenced table and key column for each foreign key.
_REFERENCE_TABLES = {
    "order": ("retail_orders", "order_id"),
    "product": ("products", "product_id"),
    "channel": ("channels", "channel_id"),
    "customer": ("retail_customers", "customer_id"),
    "store": ("stores", "store_id"),
    "employee": ("employees", "employee_id"),
}


def daily_distinct_keys(spark: SparkSession, source: Location) -> DataFrame:
    """Return exact distinct counts of the channel, order, product and item IDs in each day's fact load.

    `new_products` counts the products that first appear on that day.
    """
    sources = Sources(spark, source)
    lines = sources.lines("channel", "product_id").fillna(
        {"product_id": UNKNOWN_PRODUCT_ID}
    )
    # The lines are already partitioned by order, so counting orders does not reshuffle them.
    channel_counts = (
        lines.groupBy("order_id", "order_date", "channel")
        .count()
        .groupBy("order_date", "channel")
        .agg(F.count("*").alias("orders"), F.sum("count").alias("lines"))
    )
    order_counts = (
        with_channel(channel_counts, sources.channel_terms())
        .groupBy("order_date")
        .agg(
            F.size(F.collect_set("channel_id")).cast("long").alias("channel_count"),
            F.sum("orders").alias("order_count"),
            F.sum("lines").alias("item_count"),
        )
    )
    product_sale_dates = apply_with_skew_isolation(
        lambda df: df.groupBy("product_id").agg(
            F.sort_array(F.collect_set("order_date")).alias("days")
        ),
        "product_id",
        lines,
        like=sources.table("order_items", "product_id").fillna(UNKNOWN_PRODUCT_ID),
    )
    product_counts = (
        product_sale_dates.select(F.posexplode("days").alias("nth_day", "order_date"))
        .groupBy("order_date")
        .agg(
            F.count("*").alias("product_count"),
            F.count_if(F.col("nth_day") == 0).alias("new_products"),
        )
    )
    count_columns = (
        "channel_count",
        "order_count",
        "product_count",
        "item_count",
        "new_products",
    )
    return order_counts.join(product_counts, "order_date").select(
        "order_date", *count_columns
    )


def staging_key_violations(spark: SparkSession, source: Location) -> DataFrame:
    """Return the line keys that would be duplicated if source rows and corrections were staged as is."""
    sources = Sources(spark, source)
    raw_orders = sources.table("retail_orders", "order_id", "order_date").withColumn(
        "copies", F.lit(1)
    )
    corrections = (
        sources.table("order_changes")
        .filter(~is_delete())
        .select("order_id", "order_date")
    )
    orders = (
        raw_orders.unionByName(corrections.withColumn("copies", F.lit(0)))
        .groupBy("order_id")
        .agg(
            F.sum("copies").alias("order_copies"),
            F.count_distinct("order_date").alias("date_count"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
        )
        .filter(F.col("date_count") > 0)
    )
    key_counts = (
        sources.table("order_items")
        .groupBy("order_id", F.col("item_id").alias("order_item_id"))
        .agg(F.count("*").alias("item_copies"))
    )
    return lookup_join(key_counts, orders, "order_id", "inner").filter(
        F.greatest("item_copies", "order_copies", "date_count") > 1
    )


def broken_references(spark: SparkSession, source: Location) -> DataFrame:
    """Return orphaned foreign keys in orders and lines, with the dates they were first and last seen."""
    sources = Sources(spark, source)
    items = sources.items("recorded_at", "order_id", "product_id")
    orders = sources.orders(
        "recorded_at", "channel", "customer_id", "store_id", "employee_id"
    )
    item_refs = _unpivot_foreign_keys(items, order="order_id", product="product_id")
    order_refs = _unpivot_foreign_keys(
        orders,
        channel="channel",
        customer="customer_id",
        store="store_id",
        employee="employee_id",
    )
    parent_keys = (
        sources.table(table, column).select(
            F.lit(link).alias("link"), F.col(column).cast("string").alias("id")
        )
        for link, (table, column) in _REFERENCE_TABLES.items()
    )
    return (
        item_refs.unionByName(order_refs)
        .groupBy("link", "id")
        .agg(
            F.count("*").alias("row_count"),
            F.to_date(F.min("recorded_at")).alias("first_seen"),
            F.to_date(F.max("recorded_at")).alias("last_seen"),
        )
        .join(
            reduce(DataFrame.unionByName, parent_keys).distinct(),
            ["link", "id"],
            "left_anti",
        )
        .withColumnRenamed("id", "missing_id")
    )


def split_order_items(load: Load, sources: Sources) -> None:
    """Write each order line as accepted, or as quarantined with its first failed rule and violation count.

    The rules model a fact table with non-nullable columns and an unsigned quantity.
    """
    orders, items = sources.orders_and_items(
        ["order_date"], ACCEPTED_ITEMS.schema.names
    )
    items = items.join(orders.withColumn("has_order", F.lit(True)), "order_id", "left")
    null_key_items = sources.items(*ACCEPTED_ITEMS.schema.names).filter(
        F.isnull("order_id")
    )
    items = items.unionByName(null_key_items, allowMissingColumns=True)
    items = lookup_join(
        items, sources.products().withColumn("has_product", F.lit(True)), "product_id"
    )
    rules = {
        "no_order": F.isnull("has_order"),
        "no_date": F.col("has_order") & F.isnull("order_date"),
        "no_quantity": F.isnull("quantity"),
        "negative_quantity": F.col("quantity") < 0,
        "no_price": F.isnull("unit_price"),
        "no_product": F.isnull("has_product"),
    }
    flagged_items = items.select(
        *ACCEPTED_ITEMS.schema.names,
        F.coalesce(
            *(F.when(is_violated, name) for name, is_violated in rules.items())
        ).alias("reason"),
        sum(
            F.when(is_violated, 1).otherwise(0) for is_violated in rules.values()
        ).alias("broken_rules"),
    )
    with materialized(flagged_items) as checked_items:
        run_concurrently(
            load.spark,
            partial(
                load.overwrite, ACCEPTED_ITEMS, checked_items.filter(F.isnull("reason"))
            ),
            partial(
                load.overwrite,
                QUARANTINED_ITEMS,
                checked_items.filter(F.isnotnull("reason")),
            ),
        )


def quarantine_bad_lines(
    spark: SparkSession, source: Location, store: Store | None = None
) -> DataFrame:
    """Split the order lines into accepted and quarantined, and return the quarantined ones with their reason."""
    store = store or Store(spark, scratch_folder(spark, "quarantine"))
    store.run(split_order_items, Sources(spark, source))
    return store.read(QUARANTINED_ITEMS).select(
        "item_id", "order_id", "reason", "broken_rules"
    )


def _unpivot_foreign_keys(df: DataFrame, **foreign_keys: str) -> DataFrame:
    """Unpivot foreign key columns into (`link`, `id`) rows, dropping null IDs."""
    id_columns = [
        F.col(column).cast("string").alias(link)
        for link, column in foreign_keys.items()
    ]
    return (
        df.select("recorded_at", *id_columns)
        .unpivot("recorded_at", list(foreign_keys), "link", "id")
        .dropna(subset="id")
    )
