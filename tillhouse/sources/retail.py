"""Read retail source tables with explicit schemas, deduplication, and early filtering and column pruning."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.days import ALL_DATES, Days
from tillhouse.operators.changes import apply_changes
from tillhouse.operators.copies import deduplicate_copartitioned, deduplicate_and_join
from tillhouse.operators.joins import prefilter
from tillhouse.sources.database import Database
from tillhouse.sources.folders import ParquetFolder
from tillhouse.sources.schemas import ORDER_COLUMNS, SOURCE_SCHEMAS, TIME


class TableReader(Protocol):
    """Interface for reading source tables, implemented by `ParquetFolder`, `CsvFolder` and `Database`."""

    def read(
        self, spark: SparkSession, table: str, schema: StructType
    ) -> DataFrame: ...


Location = str | os.PathLike | TableReader


def get_reader(location: Location) -> TableReader:
    """Return the reader for a location, treating a plain path as a `ParquetFolder`."""
    return (
        ParquetFolder(os.fspath(location))
        if isinstance(location, (str, os.PathLike))
        else location
    )


def is_recorded_by(cutoff: str) -> Column:
    """Return a predicate for rows recorded at or before the ISO timestamp `cutoff`."""
    return F.col("recorded_at") <= F.lit(cutoff).cast(TIME)


@dataclass(frozen=True)
class Sources:
    """Provides access to the source tables at `location`. A plain path is read as a `ParquetFolder`.

    Set `current_channels` for sources without nightly channel snapshots to use the current channel list for
    all dates. `corrected` applies the order change log, and `edited` applies the product change log.
    `applied` holds corrections to apply whether or not they are still in the source's change log.
    """

    spark: SparkSession
    location: Location
    current_channels: bool = False
    corrected: bool = False
    edited: bool = False
    recorded_through: Mapping[str, str] = field(default_factory=dict)
    applied: DataFrame | None = None

    def with_corrections(self) -> Sources:
        """Return a copy that applies the order change log when reading orders."""
        return replace(self, corrected=True)

    def as_recorded(self, cutoffs: Mapping[str, str]) -> Sources:
        """Return a copy pinned to per-table cutoff timestamps, so all steps of a run read the same data."""
        return replace(self, recorded_through=cutoffs)

    def table(self, name: str, *columns: str) -> DataFrame:
        """Read a raw table, including duplicates. Selects all declared columns if none are given."""
        schema = SOURCE_SCHEMAS[name]
        columns = tuple(dict.fromkeys(columns or schema.names))
        cutoff = self.recorded_through.get(name)
        read_columns = dict.fromkeys((*columns, "recorded_at") if cutoff else columns)
        df = get_reader(self.location).read(
            self.spark, name, StructType([schema[column] for column in read_columns])
        )
        return df.filter(is_recorded_by(cutoff)).select(*columns) if cutoff else df

    def orders(self, *columns: str) -> DataFrame:
        """Return `order_id` and `columns` for each unique order, including orders with a null date.

        Rows with the same ID are exact duplicates, so `distinct` is enough and deduplicates before the shuffle.
        """
        return self._as_corrected(
            self.table("retail_orders", "order_id", *columns).distinct()
        )

    def dated_orders(self, *columns: str, days: Days = ALL_DATES) -> DataFrame:
        """Return `order_id`, `order_date` and `columns` for each unique order placed on `days`."""
        corrected_orders = self._as_corrected(
            self.table("retail_orders", "order_id", "order_date", *columns)
        )
        (orders,) = deduplicate_copartitioned(
            "order_id", corrected_orders.filter(days.condition("order_date"))
        )
        return orders

    def last_order_date(self) -> Column:
        """Return the latest order date as a scalar subquery."""
        orders = self._as_corrected(
            self.table("retail_orders", "order_id", "order_date")
        )
        return orders.agg(F.max("order_date")).scalar()

    def items(self, *columns: str) -> DataFrame:
        """Return `item_id` and `columns` for each unique line item, including items with no matching order."""
        return self.table("order_items", "item_id", *columns).distinct()

    def lines(self, *columns: str, days: Days = ALL_DATES) -> DataFrame:
        """Return each unique line item sold on `days` with its IDs, `order_date`, and item or order `columns`."""
        return deduplicate_and_join(*self.line_parts(*columns, days=days), "order_id")

    def line_parts(
        self, *columns: str, days: Days = ALL_DATES
    ) -> tuple[DataFrame, DataFrame]:
        """Return the items and orders that `lines` joins, before deduplication."""
        order_columns = [name for name in columns if name in ORDER_COLUMNS]
        orders = self._as_corrected(
            self.table("retail_orders", "order_id", "order_date", *order_columns)
        )
        items = self._delivered_items(
            days, *(name for name in columns if name not in order_columns)
        )
        return items, orders.filter(days.condition("order_date"))

    def line_parts_of(
        self, order_ids: DataFrame, *columns: str, days: Days = ALL_DATES
    ) -> tuple[DataFrame, DataFrame]:
        """Return `line_parts` for the orders in `order_ids`. A few items from other orders may be included."""
        order_columns = [name for name in columns if name in ORDER_COLUMNS]
        headers = self.table("retail_orders", "order_id", "order_date", *order_columns)
        items = self.table(
            "order_items",
            "item_id",
            "order_id",
            *(name for name in columns if name not in order_columns),
        )
        headers, items = (
            prefilter(df, order_ids, "order_id") for df in (headers, items)
        )
        orders = self._as_corrected(headers).filter(days.condition("order_date"))
        return items, orders.join(order_ids, "order_id", "left_semi")

    def orders_and_items(
        self, order_columns: Sequence[str], item_columns: Sequence[str]
    ) -> list[DataFrame]:
        """Return deduplicated orders and items co-partitioned by `order_id`, dropping items where it is null."""
        orders = self._as_corrected(
            self.table("retail_orders", "order_id", *order_columns)
        )
        items = self.table("order_items", "item_id", "order_id", *item_columns)
        return deduplicate_copartitioned(
            "order_id", orders, items.filter(F.isnotnull("order_id"))
        )

    def products(self, *columns: str) -> DataFrame:
        """Return `product_id` and `columns` from the product catalog."""
        products = self.table("products", "product_id", *columns)
        if not self.edited:
            return products
        return apply_changes(
            products, self.table("product_changes"), "product_id"
        ).select(*products.columns)

    def channel_terms(self, days: Days = ALL_DATES) -> DataFrame:
        """Return channel snapshots for `days`, or the current list (no `snapshot_date`) if `current_channels` is set."""
        if self.current_channels:
            return self.table("channels")
        return self.table("channel_snapshots").filter(days.condition("snapshot_date"))

    def _correction_logs(self) -> list[DataFrame]:
        change_logs = [self.table("order_changes")] if self.corrected else []
        return change_logs if self.applied is None else [*change_logs, self.applied]

    def _as_corrected(self, orders: DataFrame) -> DataFrame:
        if not (change_logs := self._correction_logs()):
            return orders
        changes = reduce(DataFrame.unionByName, change_logs).withColumn(
            "recorded_at", F.col("changed_at")
        )
        return apply_changes(orders, changes, "order_id").select(*orders.columns)

    def _delivered_items(self, days: Days, *columns: str) -> DataFrame:
        """Read all items for `days`, possibly with a few extras. Items have no date, so filtering is by order ID."""
        columns = ("item_id", "order_id", *columns)
        if days == ALL_DATES:
            return self.table("order_items", *columns)
        predicate = days.condition("order_date")
        # Push the filter down to the database, unless corrections it may not have place orders on these dates.
        if isinstance(self.location, Database) and (
            self.applied is None or self.applied.filter(predicate).isEmpty()
        ):
            parent_tables = (
                ("retail_orders", "order_changes")
                if self.corrected
                else ("retail_orders",)
            )
            database = self.location.restricted(
                "order_items", "order_id", parent_tables, "order_date", days
            )
            return replace(self, location=database).table("order_items", *columns)
        headers = [
            self.table("retail_orders", "order_id", "order_date"),
            *self._correction_logs(),
        ]
        order_ids = reduce(
            DataFrame.union, (df.filter(predicate).select("order_id") for df in headers)
        )
        return prefilter(self.table("order_items", *columns), order_ids, "order_id")
