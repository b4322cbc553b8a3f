import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import create_df, jan
from tests.compare import collect_sorted_rows
from tillhouse.days import Days
from tillhouse.jobs.merging import insert_new, upsert
from tillhouse.operators.constraints import IntegrityError
from tillhouse.sources.schemas import DATE, INT, TEXT, columns
from tillhouse.storage import (
    ConcurrentLoad,
    Load,
    Release,
    Store,
    Table,
    files,
    materialize,
    materialize_only,
    materialized,
)

EVENTS = Table("events", columns(day=DATE, id=TEXT), key=("id",), day="day")
NAMES = Table("names", columns(id=TEXT, rank=INT), key=("id",), defaults={"rank": "7"})
FEBRUARY = date(2025, 2, 1)


@pytest.fixture
def events(spark):
    return lambda *rows: create_df(spark, EVENTS.schema, rows)


@pytest.fixture
def names(spark):
    return lambda *ids: create_df(spark, "id string", [(value,) for value in ids])


def test_replace_days_clears_empty_dates_and_preserves_other_dates(store, events):
    store.run(
        Load.overwrite,
        EVENTS,
        events(
            (None, "u"), (jan(1), "a"), (jan(2), "b"), (jan(3), "c"), (FEBRUARY, "d")
        ),
    )
    store.run(
        Load.replace_days, EVENTS, events((jan(2), "c")), Days.between(jan(2), jan(3))
    )
    assert collect_sorted_rows(store.read(EVENTS)) == [
        (None, "u"),
        (jan(1), "a"),
        (jan(2), "c"),
        (FEBRUARY, "d"),
    ]
    assert collect_sorted_rows(store.read(EVENTS, Days.one(jan(3)))) == []

    store.run(Load.replace_days, EVENTS, events(), Days.of([None, jan(1)]))
    assert collect_sorted_rows(store.read(EVENTS)) == [(jan(2), "c"), (FEBRUARY, "d")]
    assert store.release().days(EVENTS) == {jan(2), FEBRUARY}

    store.run(Load.append, EVENTS, events((jan(2), "e")))
    assert store.release().row_counts(EVENTS) == {jan(2): 2, FEBRUARY: 1}


def test_date_filter_prunes_other_month_partitions(store, events):
    store.run(Load.overwrite, EVENTS, events((jan(1), "a"), (FEBRUARY, "b")))
    input_files = store.read(EVENTS, Days.one(FEBRUARY)).inputFiles()
    assert [Path(path).parent.name for path in input_files] == ["stored_month=2025-02"]


def test_output_file_count_scales_with_daily_row_count(spark, store):
    for day, row_count in ((jan(1), 300_000), (jan(2), 100)):
        df = spark.range(row_count, numPartitions=8).select(
            F.lit(day).alias("day"), F.uuid().alias("id")
        )
        store.run(Load.replace_days, EVENTS, df, Days.one(day))
    large_day_file_count, small_day_file_count = (
        len(store.read(EVENTS, Days.one(day)).inputFiles()) for day in (jan(1), jan(2))
    )
    assert large_day_file_count > 3
    assert small_day_file_count == 1


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([(jan(2), "b"), (jan(2), "b")], "a key twice"),
        ([(jan(2), "a")], "already holds a key"),
        ([(jan(2), None)], "null key"),
        ([(jan(3), "b")], "outside the days"),
    ],
)
def test_invalid_write_is_rejected_and_leaves_table_unchanged(
    store, events, rows, message
):
    store.run(Load.overwrite, EVENTS, events((jan(1), "a")))
    with pytest.raises(IntegrityError, match=message):
        store.run(Load.replace_days, EVENTS, events(*rows), Days.one(jan(2)))
    assert collect_sorted_rows(store.read(EVENTS)) == [(jan(1), "a")]


def test_partially_failed_load_commits_no_tables(spark, store, events, names):
    store.run(Load.overwrite, NAMES, names("old"))

    def failing_job(load):
        load.overwrite(EVENTS, events((jan(1), "a")))
        load.overwrite(
            NAMES,
            spark.range(1).select(
                F.raise_error(F.lit("disk full")).cast("string").alias("id")
            ),
        )

    with pytest.raises(PySparkException, match="disk full"):
        store.run(failing_job)
    assert collect_sorted_rows(store.read(NAMES)) == [("old", 7)]
    assert collect_sorted_rows(store.read(EVENTS)) == []


def test_self_overwrite_preserves_snapshot_isolation(store, names):
    store.run(Load.overwrite, NAMES, names("a"))
    previous_release = store.release()
    store.run(
        lambda load: load.overwrite(
            NAMES, load.read(NAMES).withColumn("rank", F.col("rank") + 1)
        )
    )
    assert collect_sorted_rows(store.read(NAMES)) == [("a", 8)]
    assert collect_sorted_rows(previous_release.read(NAMES)) == [("a", 7)]
    assert store.unused_folders() == sorted(previous_release.folders())
    assert store.unused_folders(keep_releases=2) == []


def test_create_skips_existing_table_but_validates_schema(store, names):
    store.run(Load.overwrite, NAMES, names("a"))
    store.run(Load.create, NAMES)
    assert store.release().number == 1
    with pytest.raises(IntegrityError, match="is stored as"):
        store.run(Load.create, replace(NAMES, schema=columns(id=INT)))


def test_second_commit_of_concurrent_loads_is_rejected(store, names):
    slow_load = store.begin()
    fast_load = store.begin()
    slow_load.append(NAMES, names("slow"))
    fast_load.append(NAMES, names("fast"))
    fast_load.commit()
    with pytest.raises(ConcurrentLoad):
        slow_load.commit()
    assert collect_sorted_rows(store.read(NAMES), "id") == [("fast",)]


def test_failed_load_leaves_no_files(store, events, names):
    def failing_job(load):
        load.overwrite(NAMES, names("fine"))
        load.overwrite(EVENTS, events((jan(1), "twice"), (jan(1), "twice")))

    with pytest.raises(IntegrityError, match="a key twice"):
        store.run(failing_job)
    assert [path for path in Path(store.root).rglob("*") if path.is_file()] == []
    assert not Path(store.root, EVENTS.name).exists()


def test_folders_from_uncommitted_first_load_are_listed_as_unused(store, names):
    uncommitted_load = store.begin()
    uncommitted_load.overwrite(NAMES, names("a"))
    assert store.unused_folders() == sorted(uncommitted_load.folders())


def test_insert_and_upsert_prune_partitions_by_key(store, events, monkeypatch):
    store.run(
        Load.overwrite,
        EVENTS,
        events((jan(1), "a"), (jan(2), "c"), (FEBRUARY, "m"), (FEBRUARY, "x")),
    )
    scanned_paths, original_scan = [], Release._scan
    monkeypatch.setattr(
        Release,
        "_scan",
        lambda *args: scanned_paths.extend(args[2]) or original_scan(*args),
    )
    store.run(insert_new, EVENTS, events((FEBRUARY, "m"), (FEBRUARY, "n")))
    store.run(upsert, EVENTS, events((date(2025, 2, 2), "x")))
    assert {Path(path).name for path in scanned_paths if "=" in Path(path).name} == {
        "stored_month=2025-02"
    }
    with pytest.raises(IntegrityError, match="already holds"):
        store.run(insert_new, EVENTS, events((FEBRUARY, "c")))


def test_old_key_in_batch_does_not_scan_intervening_partitions(
    store, events, monkeypatch
):
    march = date(2025, 3, 1)
    store.run(
        Load.overwrite,
        EVENTS,
        events((jan(1), "a"), (jan(2), "c"), (FEBRUARY, "m"), (march, "x")),
    )
    scanned_paths, original_scan = [], Release._scan
    monkeypatch.setattr(
        Release,
        "_scan",
        lambda *args: scanned_paths.extend(args[2]) or original_scan(*args),
    )
    store.run(insert_new, EVENTS, events((jan(1), "b"), (march, "y")))
    store.run(upsert, EVENTS, events((jan(3), "c"), (march, "z")))
    assert {Path(path).name for path in scanned_paths if "=" in Path(path).name} == {
        f"stored_month=2025-0{month}" for month in (1, 3)
    }
    expected = [
        (jan(1), "a"),
        (jan(1), "b"),
        (jan(3), "c"),
        (FEBRUARY, "m"),
        (march, "x"),
        (march, "y"),
        (march, "z"),
    ]
    assert collect_sorted_rows(store.read(EVENTS)) == expected


def test_file_system_without_exclusive_create_requires_single_writer_config(
    store, monkeypatch, configure
):
    monkeypatch.setattr(files, "_EXCLUSIVE_SCHEMES", ())
    with pytest.raises(ValueError, match="singleWriter"):
        store.run(Load.create, NAMES)
    configure({files.SINGLE_WRITER: "true"})
    store.run(Load.create, NAMES)


def test_finds_latest_release_after_each_commit(store):
    for release_number in range(1, 20):
        store.run(lambda load: load.marks.update(loads=load.number + 1))
        assert store.release().marks == {"loads": release_number}


def test_job_retries_on_latest_release_after_commit_conflict(spark, store, names):
    def conflicting_job(load):
        if load.number == 0:
            Store(spark, store.root).run(Load.append, NAMES, names("fast"))
        load.append(NAMES, names("slow"))

    store.run(conflicting_job)
    assert collect_sorted_rows(store.read(NAMES), "id") == [("fast",), ("slow",)]
    assert store.unused_folders() == []


def test_create_if_absent_succeeds_for_only_one_concurrent_writer(spark, tmp_path):
    path = str(tmp_path / "release.json")
    with ThreadPoolExecutor(8) as pool:
        outcomes = list(
            pool.map(lambda n: files.create_if_absent(spark, path, str(n)), range(8))
        )
    assert outcomes.count(True) == 1
    assert files.read_text(spark, path) == str(outcomes.index(True))
    assert files.list_names(spark, str(tmp_path)) == ["release.json"]


def test_materialize_writes_to_checkpoint_dir(spark):
    file_path, *_ = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:").strip("/") in file_path


def test_materialized_deletes_temporary_files_on_exit(spark):
    with materialized(spark.range(3)) as df:
        file_path, *_ = df.inputFiles()
        assert df.count() == 3
    assert not files.exists(spark, file_path)


def test_materialize_only_deletes_intermediate_files(spark):
    input_df = materialize(spark.range(3))
    intermediate_files = []

    def build():
        intermediate_df = materialize_only(
            lambda: materialize(input_df.union(input_df))
        )
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.distinct()

    assert materialize_only(build).count() == input_df.count() == 3
    assert intermediate_files and not any(
        files.exists(spark, path) for path in intermediate_files
    )


def test_materialize_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda _, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        materialize(spark.range(3))
