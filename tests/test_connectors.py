"""Tests for the CSV and JDBC connectors. JDBC tests use an embedded database in the test JVM."""

from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tests.builders import DAY, create_df, jan, order
from tests.compare import (
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tillhouse.days import Days
from tillhouse.operators.constraints import IntegrityError
from tillhouse.sources import CsvFolder, Database, Sources
from tillhouse.sources.dialects import get_dialect
from tillhouse.sources.schemas import DATE, INSTANT, TEXT, columns
from tillhouse.storage import Table


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def test_rejects_csv_header_mismatch_in_unselected_column(spark, tmp_path):
    (tmp_path / "channels").mkdir()
    header = "channel_id,channel_name,type,commission_rate,avg_acquisition_cost,monthly_fixed_cost"
    (tmp_path / "channels" / "swapped.csv").write_text(
        f"{header}\r\n1,Web,web,0,1,2\r\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        Sources(spark, CsvFolder(str(tmp_path))).table(
            "channels", "channel_id"
        ).collect()


def test_date_filter_pushdown_returns_matching_lines_with_corrections(
    spark, database, awkward_dir
):
    file_sources = Sources(spark, awkward_dir, corrected=True)
    for table in ("retail_orders", "order_items", "order_changes"):
        database.write(file_sources.table(table), table)
    lines_df = replace(file_sources, location=database).lines(
        "status", "quantity", days=Days.one(DAY)
    )
    assert collect_sorted_rows(lines_df) == collect_sorted_rows(
        file_sources.lines("status", "quantity").filter(f"order_date = '{DAY}'")
    )

    filtered_database = database.restricted(
        "order_items", "order_id", ["retail_orders"], "order_date", Days.one(DAY)
    )
    expected = fetch_sql_rows(
        awkward_dir, f"SELECT item_id FROM sold_lines WHERE order_date = '{DAY}'"
    )
    assert collect_sorted_rows(Sources(spark, filtered_database).items()) == sort_rows(
        expected
    )


def test_string_filters_run_in_spark_to_respect_trailing_spaces(spark, database):
    database.execute(
        spark,
        'CREATE TABLE codes ("code" VARCHAR(9))',
        "INSERT INTO codes VALUES 'P1', 'P1 '",
    )
    assert collect_sorted_rows(
        database.read(spark, "codes", columns(code=TEXT)).filter("code != 'P1'")
    ) == [("P1 ",)]


@pytest.mark.parametrize("column", ["order_date", "recorded_at", "channel"])
def test_jdbc_table_supports_range_partitioned_reads(
    spark, database, awkward_dir, column
):
    orders_df = Sources(spark, awkward_dir).table("retail_orders")
    database.write(orders_df, "retail_orders")
    partitioned_df = Sources(
        spark, replace(database, range_by={"retail_orders": column})
    ).table("retail_orders")
    assert collect_sorted_rows(partitioned_df) == collect_sorted_rows(orders_df)
    assert "numPartitions=8" in get_physical_plan(partitioned_df)


def test_jdbc_query_supports_partitioned_reads(spark, database):
    numbers_df = database.query(
        spark,
        "SELECT n FROM (VALUES -9, 0, 3, 8, CAST(NULL AS INT)) AS t (n)",
        split_by="n",
    )
    assert collect_sorted_rows(numbers_df) == [(None,), (-9,), (0,), (3,), (8,)]
    assert "numPartitions=8" in get_physical_plan(numbers_df)


@pytest.mark.parametrize(
    ("url", "statements"),
    [
        (
            "jdbc:postgresql://db.example/shop",
            [
                "CREATE SCHEMA IF NOT EXISTS stg",
                'CREATE TABLE stg.t ("day" DATE, "id" TEXT NOT NULL, "at" TIMESTAMPTZ DEFAULT CURRENT_TIMESTAMP,'
                ' PRIMARY KEY ("id"))',
            ],
        ),
        (
            "jdbc:clickhouse://db.example/shop",
            [
                "CREATE DATABASE IF NOT EXISTS stg",
                'CREATE TABLE stg.t ("day" Nullable(Date32), "id" String, "at" Nullable(DateTime64(6))'
                ' DEFAULT now64(6)) ENGINE = MergeTree PARTITION BY toYYYYMM("day") ORDER BY tuple("day", "id")'
                " SETTINGS allow_nullable_key = 1",
            ],
        ),
    ],
)
def test_create_table_generates_dialect_specific_ddl(url, statements):
    table = Table(
        "t",
        columns(day=DATE, id=TEXT, at=INSTANT),
        ("id",),
        "day",
        defaults={"at": "CURRENT_TIMESTAMP"},
    )
    assert get_dialect(url).create_table("stg.t", table) == statements


def test_multi_table_replace_is_atomic(spark, database):
    parent_table, child_table = (
        Table(name, columns(id=TEXT, day=DATE), key=("id",))
        for name in ("parents", "children")
    )
    valid_df, duplicate_key_df = (
        create_df(spark, parent_table.schema, [("a", jan(day)) for day in days])
        for days in ([1], [1, 2])
    )
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        database.replace_together(
            spark,
            [(parent_table, valid_df, None), (child_table, duplicate_key_df, None)],
        )
    assert database.count(spark, parent_table) == 0


def test_validates_source_columns_against_declared_schema(spark, database):
    database.execute(
        spark,
        'CREATE TABLE channels ("channel_id" VARCHAR(9), "commission_rate" DECIMAL(9, 6))',
    )
    with pytest.raises(
        IntegrityError,
        match=r"channel_id is string.*channel_name is missing.*is decimal\(9,6\)",
    ):
        Sources(spark, database).table("channels")
