"""Net amount, cost and profit calculations for order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN_PRODUCT_ID
from tillhouse.functions.money import cost_of_goods, net_amount, or_zero
from tillhouse.operators.copies import deduplicate_and_join
from tillhouse.operators.joins import fits_broadcast, lookup_join
from tillhouse.operators.keyed import lookup_large
from tillhouse.transforms.channels import with_channel

PRICING_COLUMNS = ("quantity", "unit_price", "discount")
STAGED_ORDER_COLUMNS = (
    "customer_id",
    "store_id",
    "employee_id",
    "channel",
    "payment_method",
    "status",
)


def with_profit(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add product columns, `net`, `cost` and `profit` to each line. Products not in the catalog have zero cost."""
    return lookup_join(lines, products, "product_id").withColumns(
        _line_amount_columns()
    )


def join_order_lines_with_products(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per line, joined to its order and product. `items` and `orders` may contain duplicates.

    If the catalog is too large to broadcast, it is joined to the items first, before the order columns double
    the row width.
    """
    if fits_broadcast(products):
        return lookup_join(
            deduplicate_and_join(items, orders, "order_id"),
            F.broadcast(products),
            "product_id",
        )
    return deduplicate_and_join(
        items,
        orders,
        "order_id",
        extend=partial(lookup_large, table=products, key="product_id"),
    )


def compute_partial_profit_totals(
    lines: DataFrame,
    products: DataFrame,
    *group_cols: Column | str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return partial totals that sum to those of `aggregate_product_profit`, for reports that aggregate further.

    A small enough catalog is broadcast-joined directly to the lines. Few lines share a product and date, so
    pre-aggregation only helps when the lines would have to be shuffled by product anyway.
    """
    if not fits_broadcast(products):
        return aggregate_product_profit(lines, products, *group_cols, like=like)
    lines_with_profit = with_profit(
        lines.select("product_id", *PRICING_COLUMNS, *group_cols), F.broadcast(products)
    )
    return lines_with_profit.withColumns(
        {"lines": F.lit(1), "units": F.col("quantity")}
    )


def aggregate_listed_product_profit(
    lines: DataFrame,
    products: DataFrame,
    *group_cols: Column | str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Return the result of `aggregate_product_profit`, filtered to products in the catalog."""
    flagged_products = products.withColumn("_listed", F.lit(True))
    return (
        aggregate_product_profit(lines, flagged_products, *group_cols, like=like)
        .filter("_listed")
        .drop("_listed")
    )


def aggregate_product_profit(
    lines: DataFrame,
    products: DataFrame,
    *group_cols: Column | str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Aggregate `net`, `cost`, `profit`, `lines` and `units` by product and `group_cols`, and add product columns.

    Lines are aggregated before the catalog join, so a hot product key contributes only one row per group. A line
    with no price counts toward cost but not profit. Pass the raw items as `like` to estimate the row count
    without evaluating `lines`.
    """
    agg_exprs = (
        F.count("*").alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(F.when(F.isnotnull("unit_price"), F.col("quantity"))).alias(
            "priced_units"
        ),
        F.sum(net_amount()).alias("net"),
    )
    amount_columns = {
        "cost": cost_of_goods("units"),
        "profit": F.col("net") - cost_of_goods("priced_units"),
    }
    product_totals = lookup_large(
        lines,
        products,
        "product_id",
        lambda df: df.groupBy("product_id", *group_cols).agg(*agg_exprs),
        like,
    )
    return product_totals.withColumns(amount_columns)


def build_sales_transactions(
    items: DataFrame, orders: DataFrame, products: DataFrame, channel_terms: DataFrame
) -> DataFrame:
    """Build the sales staging rows. Unlike the source column of the same name, `subtotal` is net of the discount."""
    lines = join_order_lines_with_products(items, orders, products).withColumns(
        _line_amount_columns()
    )
    return with_channel(lines, channel_terms).select(
        F.col("order_date").alias("run_date"),
        "order_date",
        "order_id",
        F.col("item_id").alias("order_item_id"),
        "customer_id",
        "store_id",
        "employee_id",
        "channel_id",
        F.coalesce("product_id", F.lit(UNKNOWN_PRODUCT_ID)).alias("product_id"),
        F.col("quantity").alias("qty"),
        "unit_price",
        or_zero("discount").alias("discount_amount"),
        F.col("net").alias("subtotal"),
        F.col("cost").alias("cost_at_sale"),
        F.col("profit").alias("profit_amount"),
        "payment_method",
        "status",
    )


def _line_amount_columns() -> dict[str, Column]:
    return {
        "net": net_amount(),
        "cost": cost_of_goods(),
        "profit": net_amount() - cost_of_goods(),
    }
