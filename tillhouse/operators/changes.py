"""Change data capture (CDC) logs of inserts, updates and deletes, where each row holds the full after-image."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    return F.col("op") == "D"


def get_latest_records(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Return the latest record for each key according to `order`; nulls sort first.

    Uses an aggregation rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    key = [key] if isinstance(key, str) else list(key)
    values = F.struct(*(name for name in df.columns if name not in key))
    return (
        df.groupBy(*key)
        .agg(F.max_by(values, F.struct(*order)).alias("_latest"))
        .select(*key, "_latest.*")
    )


def apply_changes(target_df: DataFrame, changes_df: DataFrame, key: str) -> DataFrame:
    """Apply a change log to a table with one row per key.

    Only the latest change per key applies: a delete removes the row, and anything else upserts the full row.
    The result includes that change's `changed_at` and `change_id`, which are null for unchanged rows.
    """
    unchanged_df = target_df.join(changes_df.select(key).distinct(), key, "left_anti")
    upserts_df = (
        get_latest_records(
            changes_df.select(*target_df.columns, *CHANGE_ORDER, "op"), key
        )
        .filter(~is_delete())
        .drop("op")
    )
    return unchanged_df.unionByName(upserts_df, allowMissingColumns=True)
