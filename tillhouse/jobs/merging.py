"""Idempotent, key-based merges into stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.days import Days, collect_distinct_dates
from tillhouse.functions.money import total
from tillhouse.operators.changes import get_latest_records
from tillhouse.operators.joins import prefilter
from tillhouse.operators.sizing import spread
from tillhouse.storage import Load, Table, materialized


def unread(
    load: Load, checkpoint_key: str, rows: DataFrame, batch_col: Column
) -> Column | None:
    """Return a filter that matches all rows not processed by earlier loads, or `None` if there are none.

    Rows can arrive out of order, so a high-water mark cannot track progress. Instead, rows are counted by
    `batch_col`, a low-cardinality integer such as the recorded date, and any batch whose count has changed is
    reprocessed. The counts are saved under `checkpoint_key` and committed together with the load's output.
    """
    previous_counts = load.marks.get(checkpoint_key, {})
    counts = {
        str(batch_id): count
        for batch_id, count in rows.groupBy(batch_col).count().collect()
    }
    changed_ids = sorted(
        int(batch_id)
        for batch_id, count in counts.items()
        if previous_counts.get(batch_id) != count
    )
    if not changed_ids:
        return None
    load.marks[checkpoint_key] = counts
    return (
        F.lit(True) if len(changed_ids) == len(counts) else batch_col.isin(changed_ids)
    )


def get_unprocessed_rows(
    load: Load, checkpoint_key: str, rows: DataFrame, batch_col: Column
) -> DataFrame:
    """Return the rows matched by `unread`. Some may already have been processed, so they must be merged by key."""
    condition = unread(load, checkpoint_key, rows, batch_col)
    return rows.limit(0) if condition is None else rows.filter(condition)


def recorded_date() -> Column:
    """Return the batch ID of an order or line: the date the source recorded it, in days since the epoch."""
    return F.coalesce(F.unix_date(F.to_date("recorded_at")), F.lit(0))


def upsert(
    load: Load, table: Table, rows: DataFrame, version: Sequence[str] = ()
) -> Days:
    """Insert new keys, update existing ones and return the affected dates.

    With `version` columns, the highest version of each key is kept, whether stored or incoming, so rows may arrive
    out of order. Otherwise, `rows` must be unique by key and replace the stored rows. In a date-partitioned table,
    only the old and new partitions of changed rows are rewritten.
    """
    key_cols = list(table.key)
    incoming = (
        get_latest_records(table.conform(rows), key_cols, version)
        if version
        else table.conform(rows)
    )
    if not load.is_loaded(table):
        load.overwrite(table, incoming)
        return Days.of(load.days(table))

    state = F.struct(*(version or table.schema.names))
    stored_date = F.col(table.day) if table.day else F.lit(None).cast("date")
    stored = prefilter(load.read(table, ids=rows), rows, key_cols[0])
    stored = stored.select(
        *key_cols, state.alias("_stored"), stored_date.alias("_stored_day")
    )
    should_update = state > F.col("_stored") if version else state != F.col("_stored")
    with materialized(
        incoming.join(stored, key_cols, "left").filter(
            F.isnull("_stored") | should_update
        )
    ) as updates:
        return _write_latest_records(load, table, updates)


def insert_new(load: Load, table: Table, rows: DataFrame) -> DataFrame:
    """Append and return the rows whose key is not yet in the table.

    `rows` must be unique by key. In a date-partitioned table a key always has the same date, so only the
    partitions present in `rows` are scanned.
    """
    if not load.is_loaded(table):
        return load.append(table, rows)
    with materialized(rows) as incoming:
        days = (
            Days.of(collect_distinct_dates(incoming, table.day)) if table.day else None
        )
        stored = prefilter(load.read(table, days), incoming, table.key[0])
        join_inputs = (incoming, stored.select(*table.key))
        row_count = sum(df.count() for df in join_inputs)
        candidates, stored_keys = (
            spread(df, row_count, *table.key) for df in join_inputs
        )
        return load.append(
            table, candidates.join(stored_keys, list(table.key), "left_anti")
        )


def add_to_totals(load: Load, table: Table, deltas: DataFrame, days: Days) -> None:
    """Add order count and revenue deltas to the totals for `days` by key. Other columns take their latest value.

    Deltas may be negative. Rows left with no orders are dropped.
    """
    if days.listed:
        other_cols = [
            name
            for name in table.schema.names
            if name not in (*table.key, "order_count", "revenue")
        ]
        latest_values = (F.max_by(name, "is_added").alias(name) for name in other_cols)
        totals = (
            load.read(table, days)
            .withColumn("is_added", F.lit(False))
            .unionByName(table.conform(deltas).withColumn("is_added", F.lit(True)))
            .groupBy(*table.key)
            .agg(
                F.sum("order_count").alias("order_count"),
                total("revenue").alias("revenue"),
                *latest_values,
            )
        )
        load.replace_days(table, totals.filter(F.col("order_count") > 0), days)


def _write_latest_records(load: Load, table: Table, updates: DataFrame) -> Days:
    def apply_updates(stored: DataFrame) -> DataFrame:
        return stored.join(updates, list(table.key), "left_anti").unionByName(
            updates.select(*table.schema.names)
        )

    if not table.day:
        if not updates.isEmpty():
            load.overwrite(table, apply_updates(load.read(table)))
        return Days.of([])
    previous_dates = updates.filter(F.isnotnull("_stored")).select("_stored_day")
    days = Days.of(
        collect_distinct_dates(
            updates.select(table.day).union(previous_dates), table.day
        )
    )
    if days.listed:
        load.replace_days(table, apply_updates(load.read(table, days)), days)
    return days
