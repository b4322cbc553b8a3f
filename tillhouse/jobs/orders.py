"""Order star schema: the order fact table and its customer, store and employee dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.concurrency import run_concurrently
from tillhouse.days import ALL_DATES, Days
from tillhouse.functions.calendar import date_key
from tillhouse.functions.keys import UNKNOWN
from tillhouse.functions.money import MONEY
from tillhouse.jobs.facts import dangling_keys
from tillhouse.jobs.staging import with_applied_corrections
from tillhouse.operators.constraints import require_none
from tillhouse.operators.joins import fits_broadcast, lookup_join
from tillhouse.sources import Sources
from tillhouse.sources.schemas import DATE, INT, SOURCE_SCHEMAS, TEXT, columns
from tillhouse.storage import Load, Release, Table

UNKNOWN_MEMBER_ID = "0"
# This cannot collide with a hashed key, so a real member with ID "0" stays distinct from the unknown member.
UNKNOWN_MEMBER_KEY = "unknown"


def _define_dimension(entity: str, source: str, *attributes: str) -> Table:
    fields = [SOURCE_SCHEMAS[source][name] for name in (f"{entity}_id", *attributes)]
    return Table(
        f"dim_{entity}",
        StructType([*columns(**{f"{entity}_key": TEXT}), *fields]),
        key=(f"{entity}_key",),
    )


# Dimensions keyed by source table. The first column is the surrogate key and the second is the natural key.
ORDER_DIMENSIONS = {
    "retail_customers": _define_dimension(
        "customer", "retail_customers", "name", "city", "segment", "registration_date"
    ),
    "stores": _define_dimension(
        "store", "stores", "name", "city", "region", "type", "opening_date", "area_sqm"
    ),
    "employees": _define_dimension(
        "employee", "employees", "name", "team_id", "position", "hire_date"
    ),
}
_PASSTHROUGH_COLUMNS = dict(
    status=TEXT, total_amount=MONEY, discount_amount=MONEY, final_amount=MONEY
)

FACT_ORDERS = Table(
    "fact_orders",
    columns(
        order_id=TEXT,
        order_date=DATE,
        date_key=INT,
        customer_key=TEXT,
        store_key=TEXT,
        employee_key=TEXT,
        **_PASSTHROUGH_COLUMNS,
    ),
    key=("order_id",),
    day="order_date",
)


def load_orders(load: Load, sources: Sources, days: Days = ALL_DATES) -> None:
    """Fully refresh the customer, store and employee dimensions, then overwrite the fact partitions for `days`.

    Null or unmatched IDs map to the dimension's unknown member. The load fails on any orphaned foreign key,
    for example when a member was deleted from its source but orders outside `days` still reference it.
    """
    dimensions = ORDER_DIMENSIONS.values()
    refresh_tasks = (
        partial(_refresh_dimension, load, sources.table(source), table)
        for source, table in ORDER_DIMENSIONS.items()
    )
    deletion_flags = run_concurrently(load.spark, *refresh_tasks)
    natural_keys = [table.schema.names[1] for table in dimensions]
    orders = with_applied_corrections(load, sources).dated_orders(
        *natural_keys, *_PASSTHROUGH_COLUMNS, days=days
    )
    for table, natural_key in zip(dimensions, natural_keys):
        key_lookup = (
            load.read(table)
            .select(*table.key, natural_key)
            .filter(F.col(table.key[0]) != UNKNOWN_MEMBER_KEY)
        )
        orders = lookup_join(
            orders,
            F.broadcast(key_lookup) if fits_broadcast(key_lookup) else key_lookup,
            natural_key,
        )
        orders = orders.fillna(UNKNOWN_MEMBER_KEY, table.key)
    load.replace_days(
        FACT_ORDERS, orders.withColumn("date_key", date_key("order_date")), days
    )
    dates_to_check = [
        ALL_DATES if has_deletions else days for has_deletions in deletion_flags
    ]
    run_concurrently(
        load.spark,
        *(
            partial(_check_referential_integrity, load, *args)
            for args in zip(dimensions, dates_to_check)
        ),
    )


def _refresh_dimension(load: Load, members: DataFrame, table: Table) -> bool:
    """Overwrite a dimension and return whether any member was removed."""
    surrogate_key, natural_key, *_ = table.schema.names
    text_defaults = {
        column.name: UNKNOWN for column in table.schema if column.dataType == TEXT
    }
    values = text_defaults | {
        surrogate_key: UNKNOWN_MEMBER_KEY,
        natural_key: UNKNOWN_MEMBER_ID,
    }
    unknown = load.spark.range(1, numPartitions=1).select(
        *(F.lit(value).alias(name) for name, value in values.items())
    )
    previous = load.read(table) if load.is_loaded(table) else None
    load.overwrite(
        table,
        members.withColumn(surrogate_key, F.md5(natural_key)).unionByName(
            unknown, allowMissingColumns=True
        ),
    )
    return (
        previous is not None
        and not previous.join(load.read(table), surrogate_key, "left_anti").isEmpty()
    )


def _check_referential_integrity(release: Release, table: Table, days: Days) -> None:
    orphaned_keys = dangling_keys(
        release.read(FACT_ORDERS, days), release.read(table), table.key[0]
    )
    require_none(orphaned_keys, f"{table.name} lacks a key that the order fact holds")
