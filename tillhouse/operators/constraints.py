"""Data integrity checks that fail a load before its output is published."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, StructType

from tillhouse.operators.joins import prefilter
from tillhouse.operators.sizing import spread

_EXAMPLES = 5


class IntegrityError(ValueError):
    """Raised when data violates a warehouse constraint."""


def require_none(violations_df: DataFrame, message: str) -> None:
    """Fail if `violations_df` is not empty, including its first few rows in the error.

    Sorting first scans all partitions in parallel, whereas a plain `take` would scan them in successive batches.
    """
    examples = violations_df.orderBy(*violations_df.columns).take(_EXAMPLES)
    if examples:
        raise IntegrityError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_unique(rows: DataFrame, key: Sequence[str], message: str) -> None:
    """Fail unless `key` is a valid primary key: unique and non-null."""
    key_counts = (
        spread(rows.select(*key), rows.count(), *key)
        .groupBy(*key)
        .agg(F.count("*").alias("copies"))
    )
    require_none(
        key_counts.filter(reduce(or_, map(F.isnull, key), F.col("copies") > 1)), message
    )


def require_disjoint_keys(
    new_df: DataFrame, existing_df: DataFrame, key: Sequence[str], message: str
) -> None:
    """Fail if a new key is stored already. Each side is screened by the other, so only suspects are shuffled."""
    new_df = new_df.select(*key)
    candidates = prefilter(existing_df.select(*key), new_df, key[0])
    require_none(
        candidates.join(prefilter(new_df, candidates, key[0]), list(key), "left_semi"),
        message,
    )


def require_equal_counts(
    expected: Counter[date], actual: Counter[date], message: str
) -> None:
    """Fail unless two tables have the same row count for every day."""
    mismatched_days = [day for day in expected | actual if expected[day] != actual[day]]
    if mismatched_days:
        day = min(mismatched_days)
        raise IntegrityError(
            f"{message}: expected {expected[day]} rows on {day}, found {actual[day]}"
        )


def require_columns(table: str, actual: StructType, declared: StructType) -> None:
    """Fail unless an externally written table has the declared columns, with types that can be cast safely."""
    actual_types = {field.name.lower(): field.dataType for field in actual}
    errors = []
    for name, expected in ((field.name, field.dataType) for field in declared):
        if name not in actual_types:
            errors.append(f"{name} is missing")
        elif not _is_safe_cast(actual_types[name], expected):
            errors.append(
                f"{name} is {actual_types[name].simpleString()}, not {expected.simpleString()}"
            )
    if errors:
        raise IntegrityError(
            f"{table} differs from its declared schema: {'; '.join(errors)}"
        )


def _is_safe_cast(actual: DataType, declared: DataType) -> bool:
    """Return whether values can be cast without silent data loss. Numeric overflow fails at read time."""
    if isinstance(actual, IntegralType):
        return isinstance(declared, (IntegralType, DecimalType))
    if isinstance(actual, DecimalType):
        return isinstance(declared, DecimalType) and actual.scale <= declared.scale
    return actual == declared
