"""Relational databases as sources and targets, through Spark's JDBC connector.

Rows are always read and written by Spark tasks. The driver-side connection opened here only runs
statements that create tables and swap rows inside the database.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, field, replace
from datetime import date
from itertools import pairwise
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.days import Days
from tillhouse.operators.constraints import require_columns
from tillhouse.session import is_local
from tillhouse.sources.dialects import (
    Dialect,
    build_day_predicate,
    get_dialect,
    quote_identifiers,
)
from tillhouse.storage import Table


@dataclass(frozen=True)
class Database:
    """A JDBC database.

    `table_names` maps this library's table names to the database's, such as `retail_orders` to
    `public.orders`. Large tables are read over `connections` parallel connections, range-partitioned on the
    indexed numeric, date or timestamp column in `range_by`. Without one, each connection scans the whole table
    and filters on an integer SQL expression modulo `connections`, using `split_by` or the dialect's default.
    `options` are passed to Spark's JDBC connector.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    connections: int = 8
    batch_rows: int = 10_000
    table_names: Mapping[str, str] = field(default_factory=dict)
    split_by: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    range_by: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database in the driver JVM, for trying out jobs in local mode.

        Executors in other processes cannot access it, so a cluster needs an external database.
        """
        if not is_local(spark):
            raise RuntimeError(
                "executors cannot reach an embedded database; configure the address of a real one"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            f"jdbc:derby:memory:db{uuid4().hex};create=true",
            jdbc_class="org.apache.derby.jdbc.EmbeddedDriver",
        )

    @property
    def dialect(self) -> Dialect:
        return get_dialect(self.url)

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Validate that the table has the columns in `schema`, then read them.

        Date and numeric predicates are pushed down to the database. String predicates are not, because its
        collation may compare strings differently and drop rows; concatenating an empty string prevents pushdown.
        """
        name = self._name(table)
        actual_schema = spark.read.jdbc(
            self.url, name, properties=self._properties
        ).schema
        require_columns(table, actual_schema, schema)
        if table in self.range_by:
            df = self._scan_ranges(
                spark, name, quote_identifiers(self.range_by[table])
            ).to(schema)
        else:
            df = self._scan(
                spark,
                name,
                self.split_by.get(table) or self.dialect.spread(actual_schema.names),
            ).to(schema)
        string_columns = [
            column.name for column in schema if isinstance(column.dataType, StringType)
        ]
        return df.withColumns(
            {column: F.concat(column, F.lit("")) for column in string_columns}
        )

    def query(
        self, spark: SparkSession, sql: str, split_by: str | None = None
    ) -> DataFrame:
        """Run a query in the database's SQL dialect, reading the result in parallel if `split_by` is given."""
        return self._scan(spark, f"({sql}) selected", split_by)

    def restricted(
        self, table: str, key: str, parents: Sequence[str], day: str, days: Days
    ) -> Database:
        """Return a copy that filters `table` to rows whose string `key` appears in a parent table on `days`."""
        key_expr = self.dialect.comparable(StructField(key, StringType()))
        day_predicate = build_day_predicate(days, day)
        predicates = (
            f"{key_expr} IN (SELECT {key_expr} FROM {self._name(parent)} WHERE {day_predicate})"
            for parent in parents
        )
        subquery = f"(SELECT * FROM {self._name(table)} WHERE {' OR '.join(predicates)}) subset"
        return replace(self, table_names={**self.table_names, table: subquery})

    def write(self, df: DataFrame, table: str, mode: str = "append") -> None:
        """Write `df` in parallel with the given Spark save mode; `overwrite` keeps the table's definition."""
        properties = {
            "numPartitions": str(self.connections),
            "truncate": "true",
            **self._properties,
        }
        df.write.jdbc(self.url, self._name(table), mode=mode, properties=properties)

    def create(self, spark: SparkSession, table: Table) -> None:
        """Create the table with its primary key and column defaults if it does not exist."""
        name = self._name(table.name)
        if not self._exists(spark, name):
            self.execute(spark, *self.dialect.create_table(name, table))

    def replace(self, table: Table, df: DataFrame, days: Days | None = None) -> None:
        """Overwrite the rows for `days`, or the whole table, with `df` in one database transaction."""
        self.replace_together(df.sparkSession, [(table, df, days)])

    def replace_together(
        self,
        spark: SparkSession,
        changes: Sequence[tuple[Table, DataFrame, Days | None]],
    ) -> None:
        """Apply several `replace` operations in one database transaction.

        Each DataFrame is written to a temporary staging table, whose distinct rows are then copied to the target.
        Readers never see a missing day or a partial update across tables, and a task retried after committing
        creates no duplicates. Columns missing from a DataFrame take their defaults.
        """
        swap_statements = []
        with ExitStack() as cleanup:
            for table, df, days in changes:
                self.create(spark, table)
                name, schema = self._name(table.name), table.columns(*df.columns)
                staging_table = f"{name}_{uuid4().hex[:12]}"
                self.execute(
                    spark, self.dialect.create_side_table(staging_table, schema)
                )
                cleanup.callback(self.execute, spark, f"DROP TABLE {staging_table}")
                self.write(
                    (df if days is None else df.filter(days.condition(table.day))).to(
                        schema
                    ),
                    staging_table,
                )
                swap_statements += [
                    self.dialect.clear(name, table, days),
                    self.dialect.copy_distinct(staging_table, name, schema),
                ]
            self.execute(spark, *swap_statements)

    def count(self, spark: SparkSession, table: Table, days: Days | None = None) -> int:
        """Count a table's rows in the database, optionally filtered to `days`."""
        where_clause = (
            "" if days is None else f" WHERE {build_day_predicate(days, table.day)}"
        )
        return int(
            self.query(
                spark,
                f"SELECT COUNT(*) AS n FROM {self._name(table.name)}{where_clause}",
            ).first()[0]
        )

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Run statements in order, atomically if the database supports transactions."""
        with self._connection(spark) as connection, self._transaction(connection):
            for statement in statements:
                connection.createStatement().execute(statement)

    def _scan(
        self, spark: SparkSession, relation: str, split_by: str | None
    ) -> DataFrame:
        predicates = [
            f"COALESCE(ABS(MOD({split_by}, {self.connections})), 0) = {n}"
            for n in range(self.connections)
        ]
        return spark.read.jdbc(
            self.url,
            relation,
            predicates=predicates if split_by else None,
            properties=self._properties,
        )

    def _scan_ranges(
        self, spark: SparkSession, relation: str, column: str
    ) -> DataFrame:
        """Read `relation` in parallel, range-partitioned on `column`.

        The outer ranges are unbounded and the first includes nulls, so rows outside the bounds are still read.
        """
        lower_bound, upper_bound = self.query(
            spark, f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {relation}"
        ).first()
        if lower_bound == upper_bound or self.connections == 1:
            return self._scan(spark, relation, None)
        boundaries = [
            lower_bound + (upper_bound - lower_bound) * n // self.connections
            for n in range(1, self.connections)
        ]
        boundaries = [
            f"'{boundary}'" if isinstance(boundary, date) else boundary
            for boundary in boundaries
        ]
        inner_predicates = (
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(boundaries)
        )
        predicates = [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *inner_predicates,
            f"{column} >= {boundaries[-1]}",
        ]
        return spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=self._properties
        )

    def _exists(self, spark: SparkSession, name: str) -> bool:
        with self._connection(spark) as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {name} WHERE 1 = 0"
                ).close()
            except Py4JJavaError:
                return False
        return True

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[Any]:
        jvm = spark._jvm
        if self.jdbc_class:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.jdbc_class
            )
        connection = jvm.java.sql.DriverManager.getConnection(
            self.url, self.user, self.password
        )
        try:
            yield connection
        finally:
            connection.close()

    @contextmanager
    def _transaction(self, connection: Any) -> Iterator[None]:
        if not self.dialect.has_transactions:
            yield
            return
        connection.setAutoCommit(False)
        try:
            yield
            connection.commit()
        except BaseException:
            connection.rollback()
            raise

    @property
    def _properties(self) -> dict[str, str]:
        connection_properties = {
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
        }
        return {
            **{
                key: value
                for key, value in connection_properties.items()
                if value is not None
            },
            "fetchsize": str(self.batch_rows),
            "batchsize": str(self.batch_rows),
            "preferTimestampNTZ": "true",
            **self.options,
        }

    def _name(self, table: str) -> str:
        return self.table_names.get(table, table)
