"""Exact decimal arithmetic on monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
RATE = DecimalType(6, 4)
TOTAL = DecimalType(38, 2)

ColumnOrName = Column | str


def _to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum an amount, optionally filtered by `where`. Nulls are ignored and an empty sum is 0."""
    summed = F.sum(amount if where is None else F.when(where, _to_column(amount)))
    return or_zero(summed).cast(TOTAL)


def round_to_cents(amount: Column) -> Column:
    """Round to cents using HALF_UP (ties round away from zero)."""
    return F.round(amount, 2)


def net_amount() -> Column:
    """Return an order line's net amount: quantity times unit price, minus the line discount."""
    return F.col("quantity") * F.col("unit_price") - or_zero("discount")


def cost_of_goods(quantity: ColumnOrName = "quantity") -> Column:
    """Return the cost of goods, treating a null `cost_price` as 0."""
    return _to_column(quantity) * or_zero("cost_price")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is not positive."""
    denominator = _to_column(denominator)
    return F.when(
        denominator > 0,
        _to_column(numerator).cast("double") / denominator.cast("double"),
    )
