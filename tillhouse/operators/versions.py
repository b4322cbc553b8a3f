"""Type 2 slowly changing dimensions (SCD2): one row per dimension member and validity period.

A version is valid from `from_date` to `to_date`, inclusive; the current version has a null `to_date`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class MissingMemberPolicy(StrEnum):
    """How to handle a member's current version when the member is missing from a daily snapshot."""

    EXPIRE = "expire"
    KEEP = "keep"


def merge_scd2_day(
    versions: DataFrame,
    snapshot: DataFrame,
    key: str,
    attributes: Sequence[str],
    day: date,
    missing_policy: MissingMemberPolicy = MissingMemberPolicy.EXPIRE,
) -> DataFrame:
    """Merge a daily `snapshot` into the dimension and return all versions.

    A current version that matches the snapshot is kept. Any other is expired as of the previous day, or dropped
    if it started on `day` and so never took effect. New and changed members get a new current version. Expired
    versions are unchanged.
    """
    is_current = F.isnull("to_date")
    current_df = versions.filter(is_current).select(
        key, F.struct(*attributes).alias("held"), "from_date"
    )
    incoming_df = snapshot.select(key, F.struct(*attributes).alias("seen"))

    keep_current = F.col("held").eqNullSafe(F.col("seen"))
    if missing_policy == MissingMemberPolicy.KEEP:
        keep_current = keep_current | F.isnull("seen")
    old_version = _build_version_struct(
        F.col("held"),
        F.col("from_date"),
        F.when(~keep_current, F.lit(day - timedelta(1))),
    )
    new_version = _build_version_struct(
        F.col("seen"), F.lit(day), F.lit(None).cast("date")
    )
    output_versions = F.array(
        F.when(keep_current | (F.col("from_date") < F.lit(day)), old_version),
        F.when(~keep_current & F.isnotnull("seen"), new_version),
    )
    merged_df = (
        current_df.join(incoming_df, key, "full")
        .select(key, F.inline(F.array_compact(output_versions)))
        .select(key, "state.*", "from_date", "to_date")
    )
    return (
        versions.filter(~is_current).select(*merged_df.columns).unionByName(merged_df)
    )


def build_scd2_from_snapshots(
    snapshots: DataFrame,
    key: str,
    date_col: str,
    attributes: Sequence[str],
    missing_policy: MissingMemberPolicy = MissingMemberPolicy.EXPIRE,
) -> DataFrame:
    """Build SCD2 history in one pass, equivalent to calling `merge_scd2_day` for every calendar day.

    `snapshots` has one row per member and day, so window size is bounded by the number of days.
    """
    history_window = Window.partitionBy(key).orderBy(date_col)
    last_day = snapshots.agg(F.max(date_col)).scalar()
    state = F.struct(*attributes)
    is_new_version = ~state.eqNullSafe(F.lag(state).over(history_window))
    if missing_policy == MissingMemberPolicy.EXPIRE:
        is_new_version = is_new_version | (
            F.datediff(date_col, F.lag(date_col).over(history_window)) > 1
        )

    versions = (
        snapshots.withColumn("_start", F.when(is_new_version, F.col(date_col)))
        .withColumn("from_date", F.max("_start").over(history_window))
        .groupBy(key, *attributes, "from_date")
        .agg(F.max(date_col).alias("to_date"))
    )
    if missing_policy == MissingMemberPolicy.KEEP:
        next_start = F.lead("from_date").over(
            Window.partitionBy(key).orderBy("from_date")
        )
        return versions.withColumn("to_date", F.date_sub(next_start, 1))
    return versions.withColumn(
        "to_date", F.when(F.col("to_date") < last_day, F.col("to_date"))
    )


def build_scd2_from_states(
    states: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build numbered SCD2 versions from rows that each hold a member's state effective from `from_date`.

    `states` has at most one row per member and day. A null `from_date` means an unbounded start, and a false
    `present` means that the member does not exist from that date on.
    """
    history_window = Window.partitionBy(key).orderBy("from_date")
    state = F.when(F.col("present"), F.struct(*attributes))
    return (
        states.withColumn(
            "_differs", ~state.eqNullSafe(F.lag(state).over(history_window))
        )
        .filter("_differs")
        .withColumn("to_date", F.date_sub(F.lead("from_date").over(history_window), 1))
        .filter("present")
        .select(
            key,
            F.row_number().over(history_window).alias("version"),
            *attributes,
            "from_date",
            "to_date",
        )
    )


def find_invalid_versions(versions: DataFrame, key: str) -> DataFrame:
    """Return versions that end before they start or overlap the member's next version."""
    history_window = Window.partitionBy(key).orderBy("from_date", "to_date")
    has_next = F.isnotnull(F.lead(F.lit(1)).over(history_window))
    ends_before_next = F.coalesce(
        F.col("to_date") < F.lead("from_date").over(history_window), F.lit(False)
    )
    violation = (
        F.when(F.col("to_date") < F.col("from_date"), "ends before it starts")
        .when(has_next & F.isnull("to_date"), "is open beside a later version")
        .when(has_next & ~ends_before_next, "overlaps the next version")
    )
    return versions.select(
        key, "from_date", "to_date", violation.alias("fault")
    ).filter(F.isnotnull("fault"))


def _build_version_struct(state: Column, from_date: Column, to_date: Column) -> Column:
    return F.struct(
        state.alias("state"), from_date.alias("from_date"), to_date.alias("to_date")
    )
