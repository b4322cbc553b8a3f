"""CSV feeds from franchise POS systems and suppliers, validated line by line against a declared schema.

Spark's CSV parser tolerates unescaped quotes and extra decimal places. These errors must be reported,
so lines are validated with regular expressions instead. All quantifiers are possessive, which keeps matching
time linear in the line length.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.money import MONEY
from tillhouse.sources.schemas import (
    DATE,
    INT,
    ORDER_COLUMNS,
    PRODUCT_COLUMNS,
    TEXT,
    columns,
)

# A field either contains no commas or quotes, or is fully quoted with embedded quotes doubled.
_ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_MISSING_ID_PATTERN = r'\A(?:"")?,'
_VALUE_PATTERNS = {
    DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    MONEY: r"-?+[0-9]{1,16}+(?:\.[0-9]{1,2}+)?+",
    INT: r"-?+[0-9]{1,9}+",
}


@dataclass(frozen=True)
class Feed:
    """A CSV feed definition. The first field is the record ID; empty fields are parsed as null."""

    name: str
    schema: StructType

    def accepted(self, export_lines: DataFrame) -> DataFrame:
        """Parse the feed's valid lines into typed records, keeping `line_id`."""
        fields = F.regexp_extract_all(
            F.concat("text", F.lit(",")), F.lit(f"({_ANY_FIELD_PATTERN}),"), 1
        )
        valid_df = (
            self._records(export_lines)
            .filter(self._is_faultless())
            .select("line_id", fields.alias("fields"))
        )
        typed_columns = (
            _unquote_field(F.col("fields")[position])
            .cast(column.dataType)
            .alias(column.name)
            for position, column in enumerate(self.schema)
        )
        return valid_df.select(*typed_columns, "line_id")

    def rejected(self, export_lines: DataFrame) -> DataFrame:
        """Return the feed's invalid lines, with the first validation error in `reason`."""
        text = F.col("text")
        reason = (
            F.when(text == "", "blank")
            .when(
                ~text.rlike(
                    _build_line_pattern(_ANY_FIELD_PATTERN for _ in self.schema)
                ),
                "shape",
            )
            .when(text.rlike(_MISSING_ID_PATTERN), "no_id")
            .otherwise("bad_value")
        )
        return (
            self._records(export_lines)
            .filter(~self._is_faultless())
            .withColumn("reason", reason)
            .drop("text")
        )

    def _records(self, export_lines: DataFrame) -> DataFrame:
        """Return the feed's non-header lines, adding a `text` column without the trailing carriage return."""
        raw = F.col("raw_line")
        text = F.when(raw.endswith("\r"), F.left(raw, F.length(raw) - 1)).otherwise(raw)
        return export_lines.filter(
            (F.col("feed") == self.name) & (F.col("line_no") != 1)
        ).withColumn("text", text)

    def _is_faultless(self) -> Column:
        text = F.col("text")
        value_patterns = (
            _VALUE_PATTERNS.get(column.dataType) for column in self.schema
        )
        field_patterns = (
            f'(?:"(?:{p})?+"|(?:{p})?+)' if p else _ANY_FIELD_PATTERN
            for p in value_patterns
        )
        is_valid = text.rlike(
            f"(?!{_MISSING_ID_PATTERN}){_build_line_pattern(field_patterns)}"
        )
        for position, column in enumerate(self.schema):
            if column.dataType == DATE:
                date_str = F.regexp_extract(
                    text, rf'\A(?:{_ANY_FIELD_PATTERN},){{{position}}}"?+([0-9-]*+)', 1
                )
                is_valid = is_valid & (
                    (date_str == "") | F.isnotnull(date_str.try_cast(DATE))
                )
        return is_valid


def _build_line_pattern(field_patterns: Iterable[str]) -> str:
    return rf"\A{','.join(field_patterns)}\z"


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


# POS exports contain the channel name, whereas the orders table stores the channel ID.
_POS_COLUMNS = [
    ("channel_name", TEXT) if name == "channel" else (name, dtype)
    for name, dtype in ORDER_COLUMNS.items()
]

ORDERS_FEED = Feed("orders", columns(**dict(_POS_COLUMNS)))
PRODUCTS_FEED = Feed("products", columns(**PRODUCT_COLUMNS))
