"""Forecasting, scoring and segmentation models. All are deterministic and trained on historical data only."""

from tillhouse.models.customers import cluster_customers, predict_customer_return
from tillhouse.models.orders import forecast_channel_revenue, predict_order_loss
from tillhouse.models.products import discount_response, fill_product_categories
from tillhouse.models.recommendations import recommend_products

__all__ = [
    "cluster_customers",
    "discount_response",
    "fill_product_categories",
    "forecast_channel_revenue",
    "predict_customer_return",
    "predict_order_loss",
    "recommend_products",
]
