import pytest

from tests.builders import (
    DAY,
    make_change,
    channel,
    append_file,
    make_item,
    jan,
    order,
    product,
    snapshots,
)
from tests.compare import collect_sorted_rows
from tillhouse.cli import main
from tillhouse.operators.versions import MissingMemberPolicy
from tillhouse.settings import CONFIG_PREFIX, Settings
from tillhouse.sources import CsvFolder, Database
from tillhouse.tables import FACT_SALES, STAR_TABLES


@pytest.fixture
def set_up(configure):
    return lambda values: configure(
        {f"{CONFIG_PREFIX}{key}": value for key, value in values.items()}
    )


def test_parses_jdbc_source_settings(spark, set_up):
    # The URL and credentials are dummy values.
    jdbc_config = {
        "source.url": "jdbc:postgresql://db.example/shop",
        "source.user": "etl",
        "source.password": "made-up",
    }
    set_up(
        {
            **jdbc_config,
            "source.table.retail_orders": "public.orders",
            "source.channels": "current",
            "target.path": "/w",
        }
    )
    settings = Settings.from_session(spark)
    assert (settings.source.user, settings.source.password) == ("etl", "made-up")
    assert settings.source.table_names == {"retail_orders": "public.orders"}
    assert settings.sources(spark).current_channels
    assert "made-up" not in repr(settings)


def test_parses_csv_source_settings(spark, set_up):
    set_up(
        {
            "source.path": "/in",
            "source.format": "csv",
            "target.path": "/w",
            "quietChannels": "keep",
        }
    )
    settings = Settings.from_session(spark)
    assert (settings.source, settings.channel_rules.absent) == (
        CsvFolder("/in"),
        MissingMemberPolicy.KEEP,
    )


@pytest.mark.parametrize(
    ("values", "named"),
    [
        ({"source.path": "/in"}, "target.path"),
        ({"target.path": "/w"}, "source.path"),
        (
            {"source.path": "/in", "target.path": "/w", "quietChannels": "drop"},
            "quietChannels",
        ),
    ],
)
def test_error_identifies_missing_or_invalid_setting(spark, set_up, values, named):
    set_up(values)
    with pytest.raises(ValueError, match=named):
        Settings.from_session(spark)


@pytest.mark.parametrize(
    "argv",
    [[], ["stage", "--date", "24.01.2025"], ["stage", "--date", DAY, "--job", "all"]],
)
def test_rejects_invalid_arguments(argv):
    with pytest.raises(SystemExit):
        main(argv)


def test_integrity_violation_exits_with_error_message(store, source_dir, set_up):
    source = source_dir(
        retail_orders=[order("A")],
        order_items=[make_item("1", "A"), make_item("1", "A", quantity=2)],
    )
    set_up({"source.path": source, "target.path": store.root})
    with pytest.raises(
        SystemExit, match="stg_sales_transactions would hold a key twice"
    ):
        main(["stage", "--date", DAY])


def test_nightly_pipeline_runs_end_to_end(spark, store, source_dir, set_up, tmp_path):
    source = source_dir(
        retail_orders=[order("A")],
        order_items=[make_item("1", "A")],
        products=[product("P1")],
        channel_snapshots=snapshots([DAY], channel(1)),
    )
    database = Database.embedded(spark)
    set_up(
        {"source.path": source, "target.path": store.root, "target.url": database.url}
    )
    main(["stage", "--date", DAY])
    main(["load", "--date", "20250124", "--no-restage"])
    main(["publish", "--first", DAY])
    main(["report", "daily_channel_sales", "--output", str(tmp_path / "report")])

    published_df = database.read(spark, FACT_SALES.name, FACT_SALES.schema)
    for result_df in (published_df, spark.read.parquet(str(tmp_path / "report"))):
        assert collect_sorted_rows(result_df, "order_date", "profit_amount") == [
            (jan(24), 6)
        ]


def test_publish_dry_run_prints_sql_without_connecting(set_up, capsys):
    set_up({"target.url": "jdbc:clickhouse://db.example/shop"})
    main(["publish", "--first", DAY, "--show"])
    assert "TRUNCATE TABLE dim_product;" in capsys.readouterr().out


def test_maintenance_commands(store, source_dir, set_up, tmp_path, capsys):
    source = source_dir(
        retail_orders=[order("A")], order_items=[make_item("1", "A", "unlisted")]
    )
    set_up({"source.path": source, "target.path": store.root})
    main(["stage", "--date", DAY])
    for table in STAR_TABLES:
        main(["load-table", table.name, "--date", DAY])
    assert collect_sorted_rows(store.read(FACT_SALES), "order_date", "product_key") == [
        (jan(24), None)
    ]

    append_file(
        source, "order_changes", [make_change(1, jan(30), "U", order("A", jan(25)))]
    )
    for command in (
        "catch-up",
        "correct",
        "repair",
        "ingest",
        "merge",
        "load-orders",
        "compact",
        "status",
    ):
        main([command])
    assert (
        "fact_sales: 1 rows on 1 days from 2025-01-25 to 2025-01-25"
        in capsys.readouterr().out
    )

    main(["unused", "--keep-releases", "1"])
    assert store.release().folders().isdisjoint(capsys.readouterr().out.splitlines())

    main(["export", "--output", str(tmp_path / "csv")])
    set_up({"source.path": str(tmp_path / "csv"), "source.format": "csv"})
    main(["extract", "--date", DAY])
    assert "order_extract" in store.release().table_names()
