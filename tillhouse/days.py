"""Run date parsing and business date filters, which define the scope of each load."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DateLike = date | str

_DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8}")


def parse_date(value: DateLike) -> date:
    """Convert a date, datetime, or `yyyy-mm-dd` or `yyyymmdd` string to a date; otherwise raise ValueError."""
    if isinstance(value, datetime):
        return value.date()
    if isinstance(value, date):
        return value
    if not isinstance(value, str) or not _DATE_TEXT.fullmatch(value):
        raise ValueError(f"expected a date as yyyy-mm-dd or yyyymmdd, got {value!r}")
    return date.fromisoformat(value)


@dataclass(frozen=True)
class Days:
    """A date range with optional bounds, or an explicit set of dates.

    A range never matches null dates. An explicit set may include `None` to match them.
    """

    first: date | None = None
    last: date | None = None
    listed: frozenset[date | None] | None = None

    @classmethod
    def one(cls, day: DateLike) -> Days:
        day = parse_date(day)
        return cls(day, day)

    @classmethod
    def between(cls, first: DateLike | None, last: DateLike | None) -> Days:
        """Create an inclusive range from `first` to `last`; `None` leaves that end unbounded."""
        first, last = (
            None if bound is None else parse_date(bound) for bound in (first, last)
        )
        if first and last and first > last:
            raise ValueError(f"the range starts on {first}, after its end on {last}")
        return cls(first, last)

    @classmethod
    def of(cls, days: Iterable[DateLike | None]) -> Days:
        return cls(
            listed=frozenset(None if day is None else parse_date(day) for day in days)
        )

    def __str__(self) -> str:
        if self.listed is not None:
            return ", ".join(sorted(map(str, self.listed)))
        return f"{self.first or 'the first day'} to {self.last or 'the last day'}"

    def __contains__(self, day: date | None) -> bool:
        if self.listed is not None:
            return day in self.listed
        return day is not None and (self.first or date.min) <= day <= (
            self.last or date.max
        )

    def condition(self, column: str) -> Column:
        """Return a predicate equivalent to `in` that can be pushed down to Parquet and JDBC sources."""
        if self.listed is not None:
            date_literals = ", ".join(
                f"DATE'{day}'" for day in sorted(self.listed - {None})
            )
            is_listed = (
                F.expr(f"{column} IN ({date_literals})")
                if date_literals
                else F.lit(False)
            )
            return is_listed | F.isnull(column) if None in self.listed else is_listed
        if self.first and self.first == self.last:
            return F.expr(f"{column} = DATE'{self.first}'")
        predicates = [f"{column} IS NOT NULL"]
        if self.first:
            predicates.append(f"{column} >= DATE'{self.first}'")
        if self.last:
            predicates.append(f"{column} <= DATE'{self.last}'")
        return F.expr(" AND ".join(predicates))


ALL_DATES = Days()


def count_rows_by_date(df: DataFrame, column: str) -> dict[date | None, int]:
    """Count rows by a date column. The result has one entry per date, so it is safe to collect at any scale."""
    return dict(df.groupBy(column).count().collect())


def collect_distinct_dates(df: DataFrame, column: str) -> set[date | None]:
    """Collect the distinct values of a date column."""
    return set(count_rows_by_date(df, column))
