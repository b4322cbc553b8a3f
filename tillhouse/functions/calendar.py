"""Calendar arithmetic on date columns. Nothing here depends on the session's time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_text

CALENDAR_START = date(2024, 1, 1)
CALENDAR_END = date(2027, 12, 31)

MONTH_NAMES = "january february march april may june july august september october november december".split()


def date_key(day: Column | str) -> Column:
    """Return the date as a yyyymmdd integer."""
    return month_key(day) * 100 + F.dayofmonth(day)


def month_key(day: Column | str) -> Column:
    """Return the date's month as a yyyymm integer."""
    return F.year(day) * 100 + F.month(day)


def month_start(day: Column | str) -> Column:
    return F.trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return a sequential index that increases by one each calendar month."""
    return F.year(day) * 12 + F.month(day)


def days_in_month(day: Column | str) -> Column:
    return F.dayofmonth(F.last_day(day))


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def month_number(name: Column | str) -> Column:
    """Map a full English month name to 1-12, ignoring case and surrounding spaces; null if unrecognized."""
    return F.nullif(
        F.array_position(F.lit(MONTH_NAMES), normalize_text(name)), F.lit(0)
    ).cast("int")


def explode_date_range(first: Column | date, last: Column | date) -> Column:
    """Generate one row per day from `first` to `last` inclusive, or no rows if the range is empty."""
    first, last = F.lit(first), F.lit(last)
    return F.explode(F.when(first <= last, F.sequence(first, last)))


def explode_reporting_periods(day: Column | str) -> Column:
    """Generate the four reporting periods that contain a date, such as 2025-01, 2025-Q1, 2025 and all."""
    labels = [
        F.date_format(day, pattern) for pattern in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")
    ]
    return F.explode(F.array(*labels, F.lit("all")))
