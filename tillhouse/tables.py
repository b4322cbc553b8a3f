"""Table definitions for the staging layer and the star schema."""

from tillhouse.functions.money import MONEY, RATE
from tillhouse.sources.schemas import (
    BIGINT,
    DATE,
    INSTANT,
    INT,
    SOURCE_SCHEMAS,
    TEXT,
    columns,
)
from tillhouse.storage import Table

CHANNEL_ATTRIBUTES = dict(
    channel_name=TEXT,
    channel_type=TEXT,
    commission_rate=RATE,
    monthly_fixed_cost=MONEY,
    customer_acquisition_cost=MONEY,
)
PRODUCT_ATTRIBUTES = dict(
    product_name=TEXT, category=TEXT, brand=TEXT, cost_price=MONEY, selling_price=MONEY
)
AUDIT_COLUMNS = dict(created_at=INSTANT, updated_at=INSTANT)
_AUDIT_DEFAULTS = dict.fromkeys(AUDIT_COLUMNS, "CURRENT_TIMESTAMP")

STG_SALES = Table(
    "stg_sales_transactions",
    columns(
        run_date=DATE,
        order_date=DATE,
        order_id=TEXT,
        order_item_id=TEXT,
        customer_id=TEXT,
        store_id=TEXT,
        employee_id=TEXT,
        channel_id=BIGINT,
        product_id=TEXT,
        qty=INT,
        unit_price=MONEY,
        discount_amount=MONEY,
        subtotal=MONEY,
        cost_at_sale=MONEY,
        profit_amount=MONEY,
        payment_method=TEXT,
        status=TEXT,
        **AUDIT_COLUMNS,
    ),
    key=("order_id", "order_item_id"),
    day="order_date",
    defaults=_AUDIT_DEFAULTS,
)

STG_CHANNELS = Table(
    "stg_channel_performance",
    columns(
        run_date=DATE,
        order_date=DATE,
        channel_id=BIGINT,
        **CHANNEL_ATTRIBUTES,
        order_count=BIGINT,
        revenue=MONEY,
        **AUDIT_COLUMNS,
    ),
    key=("order_date", "channel_id"),
    day="order_date",
    defaults=_AUDIT_DEFAULTS,
)

# The key check is disabled because the check for overlapping SCD Type 2 versions also catches duplicate keys.
DIM_CHANNEL = Table(
    "dim_channel",
    columns(
        channel_key=TEXT,
        channel_id=BIGINT,
        **CHANNEL_ATTRIBUTES,
        is_active=INT,
        is_digital=INT,
        from_date=DATE,
        to_date=DATE,
    ),
    key=("channel_id", "from_date"),
    check_key=False,
)

DIM_PRODUCT = Table(
    "dim_product",
    columns(
        product_key=TEXT,
        product_id=TEXT,
        **PRODUCT_ATTRIBUTES,
        is_new=INT,
        update_date=DATE,
        is_delisted=INT,
    ),
    key=("product_id",),
    defaults={"is_new": "0", "update_date": "NULL", "is_delisted": "0"},
)

DIM_DATE = Table(
    "dim_date",
    columns(
        date_key=INT,
        full_date=DATE,
        day_of_week=INT,
        day_name=TEXT,
        week_of_year=INT,
        month=INT,
        month_name=TEXT,
        quarter=INT,
        year=INT,
        is_weekend=INT,
    ),
    key=("date_key",),
    check_key=False,
)

# The key is inherited from STG_SALES, where it is validated. `unlisted_product_id` is set only when the product
# lookup finds no match.
FACT_SALES = Table(
    "fact_sales",
    columns(
        order_date=DATE,
        date_key=INT,
        channel_key=TEXT,
        product_key=TEXT,
        order_id=TEXT,
        order_item_id=TEXT,
        qty=INT,
        unit_price=MONEY,
        discount=MONEY,
        amount=MONEY,
        cost_amount=MONEY,
        profit_amount=MONEY,
        unlisted_product_id=TEXT,
    ),
    key=("order_id", "order_item_id"),
    day="order_date",
    check_key=False,
)

# The latest applied change record for each order. All later loads read the orders with these changes applied.
ORDER_CORRECTIONS = Table(
    "order_corrections",
    SOURCE_SCHEMAS["order_changes"],
    key=("order_id",),
    check_key=False,
)

STAGING_TABLES = (STG_SALES, STG_CHANNELS)
STAR_TABLES = (DIM_CHANNEL, DIM_PRODUCT, DIM_DATE, FACT_SALES)
