"""Database-specific SQL generation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql.types import DataType, StringType, StructField, StructType

from tillhouse.days import Days
from tillhouse.storage import Table


def quote_identifiers(*names: str) -> str:
    """Return comma-separated column names, quoted as in Spark's JDBC connector to preserve case."""
    return ", ".join(f'"{name}"' for name in names)


def build_day_predicate(days: Days, date_col: str) -> str:
    """Build a SQL predicate that restricts `date_col` to `days`."""
    column = quote_identifiers(date_col)
    if days.listed is None:
        bounds = [
            f"{column} {op} '{bound}'"
            for op, bound in ((">=", days.first), ("<=", days.last))
            if bound
        ]
        return " AND ".join([f"{column} IS NOT NULL", *bounds])
    dates = ", ".join(f"'{day}'" for day in sorted(days.listed - {None}))
    predicate = f"{column} IN ({dates})" if dates else "1 = 0"
    return f"{predicate} OR {column} IS NULL" if None in days.listed else predicate


class Dialect:
    """Standard SQL dialect, used when no database-specific dialect is available."""

    has_transactions = True
    # Maps Spark type names that the database does not support to their equivalents.
    type_names: Mapping[str, str] = {
        "string": "VARCHAR(32000)",
        "timestamp_ntz": "TIMESTAMP",
    }
    # SQL keyword for a table's namespace (SCHEMA or DATABASE), if it must be created explicitly.
    namespace: str | None = None
    # Unlike TRUNCATE, DELETE preserves readers' snapshots until its transaction commits.
    empty_table = "DELETE FROM {name}"
    delete_rows = "DELETE FROM {name} WHERE {condition}"

    def create_table(self, name: str, table: Table) -> list[str]:
        """Return the DDL statements to create a table with its key and column defaults."""
        qualifier, _, _ = name.rpartition(".")
        preamble = (
            [f"CREATE {self.namespace} IF NOT EXISTS {qualifier}"]
            if qualifier and self.namespace
            else []
        )
        return [*preamble, f"CREATE TABLE {name} {self._definition(table)}"]

    def create_side_table(self, name: str, schema: StructType) -> str:
        """Return the DDL for a staging table that Spark tasks write to, with no key or defaults."""
        return f"CREATE TABLE {name} {self._definition(Table(name, schema))}"

    def clear(self, name: str, table: Table, days: Days | None = None) -> str:
        """Return the SQL to delete all rows, or only those matching `days`."""
        if days is None:
            return self.empty_table.format(name=name)
        return self.delete_rows.format(
            name=name, condition=build_day_predicate(days, table.day)
        )

    def copy_distinct(self, staging_name: str, name: str, schema: StructType) -> str:
        """Return the SQL to insert a staging table's distinct rows into the target table."""
        select_list = ", ".join(map(self.comparable, schema))
        return f"INSERT INTO {name} ({quote_identifiers(*schema.names)}) SELECT DISTINCT {select_list} FROM {staging_name}"

    def comparable(self, column: StructField) -> str:
        """Return a SQL expression for the column that supports equality comparison."""
        return quote_identifiers(column.name)

    def spread(self, columns: Sequence[str]) -> str | None:
        """Return a deterministic integer expression that partitions rows evenly, or None if there is none."""
        return (
            'CAST({fn SECOND("recorded_at")} AS INTEGER)'
            if "recorded_at" in columns
            else None
        )

    def _definition(self, table: Table) -> str:
        key_clause = (
            f", PRIMARY KEY ({quote_identifiers(*table.key)})" if table.key else ""
        )
        return f"({self._columns(table)}{key_clause})"

    def _columns(self, table: Table) -> str:
        definitions = []
        for column in table.schema:
            column_type = self._declared(
                self._type(column.dataType), required=column.name in table.key
            )
            default = (
                f" DEFAULT {self._default(table.defaults[column.name])}"
                if column.name in table.defaults
                else ""
            )
            definitions.append(
                f"{quote_identifiers(column.name)} {column_type}{default}"
            )
        return ", ".join(definitions)

    def _type(self, data_type: DataType) -> str:
        name = data_type.simpleString()
        return self.type_names.get(name, name.upper())

    def _declared(self, type_name: str, required: bool) -> str:
        return f"{type_name} NOT NULL" if required else type_name

    def _default(self, expression: str) -> str:
        return expression


class Derby(Dialect):
    """Derby dialect. Spark writes strings as CLOB, which Derby can store but not compare."""

    def create_side_table(self, name: str, schema: StructType) -> str:
        return (
            super()
            .create_side_table(name, schema)
            .replace(self.type_names["string"], "CLOB")
        )

    def comparable(self, column: StructField) -> str:
        if isinstance(column.dataType, StringType):
            return f"CAST({quote_identifiers(column.name)} AS {self._type(column.dataType)})"
        return quote_identifiers(column.name)


class Postgres(Dialect):
    """PostgreSQL dialect. Any table can be read in parallel by hash partitioning on its first column."""

    type_names = {
        "string": "TEXT",
        "timestamp": "TIMESTAMPTZ",
        "timestamp_ntz": "TIMESTAMP",
    }
    namespace = "SCHEMA"

    def spread(self, columns: Sequence[str]) -> str:
        return f"get_byte(decode(md5(CAST({quote_identifiers(columns[0])} AS TEXT)), 'hex'), 0)"


class ClickHouse(Dialect):
    """ClickHouse dialect. Tables are sorted by an unenforced key and partitioned by month if they have a date column."""

    has_transactions = False
    type_names = {
        "string": "String",
        "date": "Date32",
        "timestamp": "DateTime64(6)",
        "timestamp_ntz": "DateTime64(6)",
    }
    namespace = "DATABASE"
    empty_table = "TRUNCATE TABLE {name}"
    # The delete must complete on all replicas before the new rows are counted.
    delete_rows = (
        "ALTER TABLE {name} DELETE WHERE {condition} SETTINGS mutations_sync = 2"
    )

    def spread(self, columns: Sequence[str]) -> str:
        return f"cityHash64({quote_identifiers(columns[0])})"

    def _definition(self, table: Table) -> str:
        partition = (
            f" PARTITION BY toYYYYMM({quote_identifiers(table.day)})"
            if table.day
            else ""
        )
        layout = f"{partition} ORDER BY tuple({quote_identifiers(*table.order)}) SETTINGS allow_nullable_key = 1"
        return f"({self._columns(table)}) ENGINE = MergeTree{layout}"

    def _declared(self, type_name: str, required: bool) -> str:
        return type_name if required else f"Nullable({type_name})"

    def _default(self, expression: str) -> str:
        return "now64(6)" if expression == "CURRENT_TIMESTAMP" else expression


_DIALECTS = {
    "jdbc:derby:": Derby,
    "jdbc:postgresql:": Postgres,
    "jdbc:clickhouse:": ClickHouse,
    "jdbc:ch:": ClickHouse,
}


def get_dialect(url: str) -> Dialect:
    """Return the dialect for a JDBC URL."""
    return next(
        (dialect for prefix, dialect in _DIALECTS.items() if url.startswith(prefix)),
        Dialect,
    )()
