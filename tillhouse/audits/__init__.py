"""Data quality reports. Each takes a SparkSession and the source tables' location, and returns its findings."""

from tillhouse.audits.amounts import (
    order_total_gaps,
    reconcile_source_to_fact,
    revenue_restatement,
)
from tillhouse.audits.keys import (
    broken_references,
    daily_distinct_keys,
    quarantine_bad_lines,
    staging_key_violations,
)
from tillhouse.audits.profiles import late_arrival_profile, profile_source_columns

__all__ = [
    "broken_references",
    "daily_distinct_keys",
    "late_arrival_profile",
    "order_total_gaps",
    "profile_source_columns",
    "quarantine_bad_lines",
    "reconcile_source_to_fact",
    "revenue_restatement",
    "staging_key_violations",
]
