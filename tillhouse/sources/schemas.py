"""Explicit schemas for all source tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tillhouse.functions.money import MONEY, RATE

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
BYTES = BinaryType()
DATE = DateType()
TIME = TimestampNTZType()
INSTANT = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ORDER_COLUMNS = dict(
    order_id=TEXT,
    order_date=DATE,
    customer_id=TEXT,
    store_id=TEXT,
    employee_id=TEXT,
    channel=BIGINT,
    total_amount=MONEY,
    discount_amount=MONEY,
    final_amount=MONEY,
    payment_method=TEXT,
    status=TEXT,
)
ITEM_COLUMNS = dict(
    item_id=TEXT,
    order_id=TEXT,
    product_id=TEXT,
    quantity=INT,
    unit_price=MONEY,
    subtotal=MONEY,
    discount=MONEY,
)
PRODUCT_COLUMNS = dict(
    product_id=TEXT,
    name=TEXT,
    category=TEXT,
    brand=TEXT,
    cost_price=MONEY,
    selling_price=MONEY,
    stock=INT,
    supplier=TEXT,
)
CHANNEL_COLUMNS = dict(
    channel_id=BIGINT,
    channel_name=TEXT,
    type=TEXT,
    commission_rate=RATE,
    monthly_fixed_cost=MONEY,
    avg_acquisition_cost=MONEY,
)
CHANGE_COLUMNS = dict(change_id=BIGINT, changed_at=TIME, op=TEXT)

CORE_SOURCES = ("retail_orders", "order_items", "products", "channels")

SOURCE_SCHEMAS = {
    "retail_orders": columns(**ORDER_COLUMNS, recorded_at=TIME),
    "order_items": columns(**ITEM_COLUMNS, recorded_at=TIME),
    "order_changes": columns(**CHANGE_COLUMNS, **ORDER_COLUMNS),
    "products": columns(**PRODUCT_COLUMNS),
    "product_changes": columns(**CHANGE_COLUMNS, **PRODUCT_COLUMNS),
    "channels": columns(**CHANNEL_COLUMNS),
    "channel_snapshots": columns(snapshot_date=DATE, **CHANNEL_COLUMNS),
    "export_lines": columns(
        line_id=BIGINT, feed=TEXT, file_name=TEXT, line_no=INT, raw_line=TEXT
    ),
    "retail_customers": columns(
        customer_id=TEXT,
        name=TEXT,
        email=TEXT,
        phone=TEXT,
        city=TEXT,
        registration_date=DATE,
        segment=TEXT,
        lifetime_value=MONEY,
        total_orders=INT,
    ),
    "stores": columns(
        store_id=TEXT,
        name=TEXT,
        city=TEXT,
        region=TEXT,
        type=TEXT,
        opening_date=DATE,
        area_sqm=INT,
        monthly_rent=MONEY,
        manager=TEXT,
    ),
    "employees": columns(
        employee_id=TEXT,
        name=TEXT,
        store_id=TEXT,
        team_id=TEXT,
        position=TEXT,
        hire_date=DATE,
        base_salary=MONEY,
        commission_rate=RATE,
        performance_rating=TEXT,
    ),
    "monthly_targets": columns(
        target_id=TEXT,
        month=TEXT,
        year=INT,
        target_level=TEXT,
        channel=BIGINT,
        store_id=TEXT,
        team_id=TEXT,
        employee_id=TEXT,
        target_revenue=MONEY,
        target_orders=INT,
        target_conversion_rate=RATE,
        target_avg_order=MONEY,
    ),
    "rate_targets": columns(
        target_id=TEXT,
        target_upsell_rate=RATE,
        target_customer_satisfaction=RATE,
        target_roi=RATE,
    ),
    "visit_counts": columns(
        count_id=BIGINT,
        visit_date=DATE,
        channel=BIGINT,
        store_id=TEXT,
        employee_id=TEXT,
        visits=INT,
    ),
    "order_ratings": columns(rating_id=BIGINT, order_id=TEXT, score=INT, rated_at=TIME),
}
