"""Load the channel, product and date dimensions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.days import DateLike, Days, parse_date
from tillhouse.functions.calendar import CALENDAR_END, CALENDAR_START
from tillhouse.functions.keys import channel_key
from tillhouse.operators.changes import is_delete, get_latest_records
from tillhouse.operators.constraints import IntegrityError, require_none
from tillhouse.operators.joins import prefilter
from tillhouse.operators.versions import (
    find_invalid_versions,
    merge_scd2_day,
    build_scd2_from_snapshots,
    build_scd2_from_states,
)
from tillhouse.settings import ChannelRules
from tillhouse.sources import Sources
from tillhouse.sources.schemas import DATE, INT, TEXT, columns
from tillhouse.storage import Load, Table
from tillhouse.tables import (
    CHANNEL_ATTRIBUTES,
    DIM_CHANNEL,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_SALES,
    PRODUCT_ATTRIBUTES,
    STG_CHANNELS,
)
from tillhouse.transforms.star import calendar, edited_catalog, product_members

PRODUCT_HISTORY = Table(
    "dim_product_history",
    columns(
        product_id=TEXT, version=INT, **PRODUCT_ATTRIBUTES, from_date=DATE, to_date=DATE
    ),
    key=("product_id", "version"),
    check_key=False,
)

CALENDAR = "calendar"
CHANNELS_WATERMARK = "channels loaded through"
CATALOG_COLUMNS = ("name", "category", "brand", "cost_price", "selling_price")
_SCD2_COLUMNS = (*CHANNEL_ATTRIBUTES, "is_active", "is_digital")


def merge_channel_day(
    load: Load, run_date: DateLike, rules: ChannelRules = ChannelRules()
) -> None:
    """Merge one day of staged channels into the SCD2 channel dimension.

    Dates must be loaded in order. The latest can be reloaded; earlier dates require `rebuild_channel_history`.
    """
    day = parse_date(run_date)
    watermark = load.marks.get(CHANNELS_WATERMARK)
    if watermark and day < parse_date(watermark):
        raise IntegrityError(
            f"{DIM_CHANNEL.name} is loaded through {watermark}, so {day} needs a backfill"
        )
    snapshot = _with_flags(load.read(STG_CHANNELS, Days.one(day)), rules)
    versions = merge_scd2_day(
        load.read(DIM_CHANNEL), snapshot, "channel_id", _SCD2_COLUMNS, day, rules.absent
    )
    _write_channel_versions(load, versions, through=day)


def rebuild_channel_history(load: Load, rules: ChannelRules = ChannelRules()) -> None:
    """Rebuild the SCD2 channel history from staging, so that it does not depend on load order."""
    snapshots = _with_flags(load.read(STG_CHANNELS), rules)
    versions = build_scd2_from_snapshots(
        snapshots, "channel_id", "order_date", _SCD2_COLUMNS, rules.absent
    )
    _write_channel_versions(
        load, versions, through=max(load.days(STG_CHANNELS), default=None)
    )


def load_products(load: Load, sources: Sources) -> None:
    """Overwrite the product dimension from the catalog.

    Products missing from the catalog are retained only if fact rows reference them, and are marked `is_delisted`.
    """
    catalog = sources.table("products", "product_id", *CATALOG_COLUMNS)
    if sources.edited:
        catalog = edited_catalog(catalog, sources.table("product_changes"))
    members = DIM_PRODUCT.conform(product_members(catalog))
    if load.is_loaded(FACT_SALES):
        delisted = load.read(DIM_PRODUCT).join(members, "product_id", "left_anti")
        members = members.unionByName(_get_referenced_members(load, delisted))
    load.overwrite(DIM_PRODUCT, members)


def load_product_history(load: Load, sources: Sources) -> None:
    """Write the SCD2 product history at daily grain. Changes reverted on the same day create no version."""
    changes = sources.table("product_changes").withColumn(
        "from_date", F.to_date("changed_at")
    )
    changes = changes.select(
        "product_id", "from_date", "changed_at", "change_id", "op", *CATALOG_COLUMNS
    )
    end_of_day_states = get_latest_records(
        changes, ["product_id", "from_date"]
    ).withColumn("present", ~is_delete())
    states = sources.table("products", "product_id", *CATALOG_COLUMNS).withColumn(
        "present", F.lit(True)
    )
    states = states.unionByName(
        end_of_day_states, allowMissingColumns=True
    ).withColumnRenamed("name", "product_name")
    load.overwrite(
        PRODUCT_HISTORY,
        build_scd2_from_states(states, "product_id", list(PRODUCT_ATTRIBUTES)),
    )
    require_none(
        find_invalid_versions(load.read(PRODUCT_HISTORY), "product_id"),
        "a product version is faulty",
    )


def load_calendar(
    load: Load, first: DateLike | None = None, last: DateLike | None = None
) -> None:
    """Load the date dimension from `first` to `last`, plus any staged or fact dates outside that range.

    An omitted bound keeps its previous value. The table is rewritten only when its dates change.
    """
    stored_state = load.marks.get(
        CALENDAR, {"first": CALENDAR_START, "last": CALENDAR_END}
    )
    date_range = Days.between(
        first or stored_state["first"], last or stored_state["last"]
    )
    extra_dates = sorted(
        day
        for day in load.days(STG_CHANNELS) | load.days(FACT_SALES)
        if day not in date_range
    )
    target_state = {
        "first": str(date_range.first),
        "last": str(date_range.last),
        "strays": list(map(str, extra_dates)),
    }
    if target_state != stored_state:
        load.overwrite(
            DIM_DATE,
            calendar(load.spark, date_range.first, date_range.last, extra_dates),
        )
        load.marks[CALENDAR] = target_state


def _get_referenced_members(load: Load, delisted: DataFrame) -> DataFrame:
    """Return the delisted products that fact rows reference. Scan the fact table only for newly delisted ones."""
    already_delisted = delisted.filter(F.col("is_delisted") == 1)
    newly_delisted = delisted.filter(F.col("is_delisted") == 0)
    if newly_delisted.isEmpty():
        return already_delisted
    fact_keys = prefilter(
        load.read(FACT_SALES).select("product_key"), newly_delisted, "product_key"
    ).distinct()
    return already_delisted.unionByName(
        newly_delisted.join(fact_keys, "product_key", "left_semi").withColumn(
            "is_delisted", F.lit(1)
        )
    )


def _with_flags(channels: DataFrame, rules: ChannelRules) -> DataFrame:
    return channels.withColumns(
        {"is_active": F.lit(rules.is_active), "is_digital": F.lit(rules.is_digital)}
    )


def _write_channel_versions(
    load: Load, versions: DataFrame, through: date | None
) -> None:
    load.marks[CHANNELS_WATERMARK] = through and str(through)
    load.overwrite(DIM_CHANNEL, versions.withColumn("channel_key", channel_key()))
    require_none(
        find_invalid_versions(load.read(DIM_CHANNEL), "channel_id"),
        "a channel version is faulty",
    )
    load.keys_checked.add(DIM_CHANNEL.name)
