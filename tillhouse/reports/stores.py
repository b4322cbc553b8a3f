"""Store profitability and employee commission reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.money import TOTAL, or_zero, safe_divide, round_to_cents, total
from tillhouse.functions.text import normalize_text
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ordered import with_exclusive_running_totals
from tillhouse.sources import Location, Sources
from tillhouse.storage import materialize
from tillhouse.transforms.sales import PRICING_COLUMNS, compute_partial_profit_totals


def store_monthly_profit(spark: SparkSession, source: Location) -> DataFrame:
    """Return each store's monthly contribution after cost of goods, rent and salaries, and sales per square metre.

    Every store has a row for every month in which the chain had sales, so a store without sales still shows its costs.
    """
    sources = Sources(spark, source)
    store_month_key = ["store_id", "month_start"]
    items = sources.table("order_items", "product_id")
    lines = sources.lines("store_id", "product_id", *PRICING_COLUMNS)
    lines = lines.withColumn("month_start", month_start("order_date"))
    sales = materialize(
        compute_partial_profit_totals(
            lines, sources.products("cost_price"), *store_month_key, like=items
        )
        .groupBy(*store_month_key)
        .agg(total("net").alias("amount"), total("profit").alias("gross_profit"))
    )
    trading_months = sales.agg(F.collect_set("month_start")).scalar()
    store_months = (
        sources.table("stores", "store_id", "region", "area_sqm", "monthly_rent")
        .withColumn("months", trading_months)
        .withColumn("month_start", F.explode("months"))
        .drop("months")
        .join(sales, store_month_key, "left")
    )
    # Payroll is a running total of new hires' salaries per store. Null hire dates sort first and count in every month.
    hires = (
        sources.table("employees")
        .groupBy("store_id", month_start("hire_date").alias("month_start"))
        .agg(total("base_salary").alias("new_salaries"))
    )
    payroll = F.sum("new_salaries").over(
        Window.partitionBy("store_id").orderBy("month_start")
    )
    amount_columns = {
        "amount": "amount",
        "gross_profit": "gross_profit",
        "rent": "monthly_rent",
        "salaries": "payroll",
    }
    return (
        store_months.unionByName(hires, allowMissingColumns=True)
        .withColumn("payroll", payroll)
        .filter(F.isnull("new_salaries"))
        .withColumns(
            {
                name: or_zero(column).cast(TOTAL)
                for name, column in amount_columns.items()
            }
        )
        .select(
            *store_month_key,
            "region",
            *amount_columns,
            (F.col("gross_profit") - F.col("rent") - F.col("salaries")).alias(
                "contribution"
            ),
            safe_divide("amount", "area_sqm").alias("amount_per_sqm"),
        )
    )


def employee_commissions(spark: SparkSession, source: Location) -> DataFrame:
    """Return each employee's monthly commission on fulfilled orders, total pay and revenue rank within their store."""
    sources = Sources(spark, source)
    employee_sales = materialize(
        sources.dated_orders("employee_id", "status", "final_amount")
        .filter(normalize_text("status") == "fulfilled")
        .groupBy("employee_id", month_start("order_date").alias("month_start"))
        .agg(F.count("*").alias("orders"), total("final_amount").alias("revenue"))
        .join(
            sources.table(
                "employees", "employee_id", "store_id", "base_salary", "commission_rate"
            ),
            "employee_id",
        )
    )
    rank_key = ["store_id", "month_start", "revenue"]
    staff_counts = employee_sales.groupBy(*rank_key).agg(F.count("*").alias("staff"))
    ranked = with_exclusive_running_totals(
        staff_counts,
        ["store_id", "month_start"],
        [F.desc("revenue")],
        ahead=F.col("staff"),
    )
    commission = round_to_cents(F.col("revenue") * or_zero("commission_rate")).cast(
        TOTAL
    )
    return lookup_join(employee_sales, ranked, rank_key).select(
        "employee_id",
        "month_start",
        "store_id",
        "orders",
        "revenue",
        commission.alias("commission"),
        (or_zero("base_salary") + commission).alias("pay"),
        (F.col("ahead") + 1).cast("int").alias("store_rank"),
    )
