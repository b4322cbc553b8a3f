"""Build small source tables from Python rows. Dates, timestamps and decimals may be passed as strings."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import SOURCE_SCHEMAS

DAY = "2025-01-24"


def jan(day: int) -> date:
    return date(2025, 1, day)


def order(order_id: str, day: str | date | None = DAY, **overrides) -> dict:
    defaults = {
        "channel": 1,
        "final_amount": 10,
        "status": "fulfilled",
        "recorded_at": f"{day or DAY} 12:00",
    }
    return {"order_id": order_id, "order_date": day, **defaults, **overrides}


def make_item(
    item_id: str, order_id: str | None, product_id: str | None = "P1", **overrides
) -> dict:
    defaults = {"quantity": 1, "unit_price": 10, "recorded_at": f"{DAY} 12:00"}
    return {
        "item_id": item_id,
        "order_id": order_id,
        "product_id": product_id,
        **defaults,
        **overrides,
    }


def product(product_id: str, **overrides) -> dict:
    return {
        "product_id": product_id,
        "name": f"Name of {product_id}",
        "category": "Toys",
        "cost_price": 4,
        **overrides,
    }


def channel(channel_id: int, **overrides) -> dict:
    defaults = {
        "type": "web",
        "commission_rate": "0.05",
        "monthly_fixed_cost": 310,
        "avg_acquisition_cost": 2,
    }
    return {
        "channel_id": channel_id,
        "channel_name": f"Channel {channel_id}",
        **defaults,
        **overrides,
    }


def snapshots(days: Iterable[str | date], *channels: dict) -> list[dict]:
    return [{"snapshot_date": day, **row} for day in days for row in channels]


def make_change(change_id: int, changed_at: str | datetime, op: str, row: dict) -> dict:
    return {**row, "change_id": change_id, "changed_at": changed_at, "op": op}


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL or StructType schema."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every source table as Parquet. Omitted tables are written empty."""
    assert set(tables) <= set(SOURCE_SCHEMAS)
    for name in SOURCE_SCHEMAS:
        append_file(folder, name, tables.get(name, []))
    return str(folder)


def append_file(folder: Path | str, table: str, rows: list[dict]) -> None:
    """Append rows to a table as a new Parquet part file."""
    table_dir = Path(folder, f"{table}.parquet")
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(SOURCE_SCHEMAS[table], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def _to_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(schema)
    arrays = [
        pa.array(
            [_coerce_value(row.get(field.name), field.type) for row in rows], field.type
        )
        for field in arrow_schema
    ]
    return pa.table(arrays, schema=arrow_schema)


def _coerce_value(value, arrow_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_decimal(arrow_type):
        return Decimal(str(value))
    if pa.types.is_date(arrow_type):
        return date.fromisoformat(str(value))
    if pa.types.is_timestamp(arrow_type):
        return datetime.fromisoformat(str(value))
    return value
