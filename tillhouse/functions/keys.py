"""Surrogate keys and placeholders for unknown dimension members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default values for a missing name, channel or product.
UNKNOWN = "UNKNOWN"
UNKNOWN_CHANNEL_ID = 0
UNKNOWN_PRODUCT_ID = "0"


def or_unknown(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))


def channel_key() -> Column:
    """Return the surrogate key of the channel version that starts on `from_date`.

    Keys are hashes of natural keys, so task retries and reruns reproduce the keys in existing fact rows.
    """
    return F.md5(
        F.concat_ws(
            "#", F.col("channel_id").cast("string"), F.col("from_date").cast("string")
        )
    )


def product_key(product_id: Column | str = "product_id") -> Column:
    """Return a product's surrogate key, which is stable across dimension refreshes."""
    return F.md5(product_id)
