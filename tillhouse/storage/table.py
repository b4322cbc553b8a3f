"""Table definition for the storage layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


@dataclass(frozen=True)
class Table:
    """A table's name, schema, primary key and storage layout.

    `day` names the date column used to filter reads and scope overwrites. When set, the table is partitioned by
    month (or by day) and its files are sorted by that date and then by `key`. Writes reject duplicate keys
    unless `check_key` is disabled, which suits tables whose key is unique by construction. `defaults` holds SQL
    expressions for columns that a writer may omit.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    day: str | None = None
    check_key: bool = True
    defaults: Mapping[str, str] = field(default_factory=dict)
    folder_per: Literal["month", "day"] = "month"
    rows_per_file: int = 5_000_000

    @property
    def order(self) -> tuple[str, ...]:
        """The columns by which rows are sorted within files."""
        return tuple(dict.fromkeys((self.day, *self.key))) if self.day else self.key

    @property
    def id_column(self) -> str | None:
        """The first key column if it is string-typed, otherwise None."""
        return (
            self.key[0]
            if self.key and self.schema[self.key[0]].dataType == StringType()
            else None
        )

    def columns(self, *names: str) -> StructType:
        """Return a schema containing only the named columns."""
        return StructType([self.schema[name] for name in names])

    def conform(self, df: DataFrame) -> DataFrame:
        """Add defaults for missing columns and cast to the table schema. An invalid cast fails the job."""
        default_columns = {
            name: F.expr(expr)
            for name, expr in self.defaults.items()
            if name not in df.columns
        }
        return (
            df.withColumns(default_columns).select(*self.schema.names).to(self.schema)
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        return spark.range(1).drop("id").to(self.schema).limit(0)
