"""Business reports. Each takes a SparkSession and the source tables' location, and returns a DataFrame.

Unless a report says otherwise, source records are deduplicated, all order statuses are included, orders without
a date are excluded, and sums ignore nulls.
"""

from tillhouse.reports.baskets import basket_product_pairs, frequent_product_sets
from tillhouse.reports.channels import (
    channel_change_log,
    channel_costs_daily,
    channel_item_counts,
    channel_monthly_profit,
    channel_revenue_trend,
    revenue_anomaly_days,
)
from tillhouse.reports.customers import (
    channel_acquisition_payback,
    channel_switching,
    cohort_retention,
    customer_identity_groups,
    customer_rfm_scores,
)
from tillhouse.reports.estimates import (
    approx_best_sellers,
    approx_customer_reach,
    approx_order_value_quantiles,
    audit_sample_orders,
)
from tillhouse.reports.products import (
    cost_at_sale_as_of,
    product_abc_classes,
    product_stock_cover,
    top_products_by_category,
)
from tillhouse.reports.sales import (
    category_growth,
    daily_channel_sales,
    discount_band_margins,
    payment_status_mix,
    sales_rollup,
    weekly_brand_sales,
)
from tillhouse.reports.stores import employee_commissions, store_monthly_profit
from tillhouse.reports.targets import (
    rate_target_attainment,
    store_target_pacing,
    target_attainment,
)

__all__ = [
    "approx_best_sellers",
    "approx_customer_reach",
    "approx_order_value_quantiles",
    "audit_sample_orders",
    "basket_product_pairs",
    "category_growth",
    "channel_acquisition_payback",
    "channel_change_log",
    "channel_costs_daily",
    "channel_item_counts",
    "channel_monthly_profit",
    "channel_revenue_trend",
    "channel_switching",
    "cohort_retention",
    "cost_at_sale_as_of",
    "customer_identity_groups",
    "customer_rfm_scores",
    "daily_channel_sales",
    "discount_band_margins",
    "employee_commissions",
    "frequent_product_sets",
    "payment_status_mix",
    "product_abc_classes",
    "product_stock_cover",
    "rate_target_attainment",
    "revenue_anomaly_days",
    "sales_rollup",
    "store_monthly_profit",
    "store_target_pacing",
    "target_attainment",
    "top_products_by_category",
    "weekly_brand_sales",
]
