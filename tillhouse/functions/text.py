"""Normalization of manually entered text."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(text: Column | str) -> Column:
    """Trim spaces, lowercase ASCII letters and convert empty results to null.

    Non-ASCII letters are unchanged, so the result does not depend on the locale or Unicode version.
    """
    return F.translate(
        F.nullif(F.trim(text), F.lit("")), ascii_uppercase, ascii_lowercase
    )


def phone_digits(phone: Column | str) -> Column:
    """Extract a phone number's digits without leading zeros; return null if none remain."""
    return F.nullif(
        F.ltrim(F.regexp_replace(phone, "[^0-9]", ""), F.lit("0")), F.lit("")
    )


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of letters; return an empty array for null."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )
