"""Fuzz tests for both CSV formats. All inputs, valid or malformed, are synthetic."""

import csv
import random
import re
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import create_df
from tests.compare import collect_sorted_rows
from tillhouse.functions.money import MONEY
from tillhouse.sources import CsvFolder, Sources
from tillhouse.sources.feeds import ORDERS_FEED, PRODUCTS_FEED
from tillhouse.sources.schemas import DATE, INT, SOURCE_SCHEMAS, TEXT

TEXT_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\\",
    "\\N",
    " ",
    "\t",
    "\r",
    "\n",
    "\r\n",
    "#",
    "'",
    "\0",
    "\ufeff",
    "\u2028",
    "null",
    "é",
]
VALUES = {
    TEXT: ["", "A1", " a ", "a,b", 'a"b', "é\\"],
    DATE: ["", "2024-02-29", "2025-12-31", "1582-10-10"],
    MONEY: ["", "0", "-1.5", "007.25", "9" * 16],
    INT: ["", "-0", "12", "9" * 9],
}
PARSERS = {
    TEXT: (r"(?s).*", str),
    DATE: (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    MONEY: (r"-?\d{1,16}(\.\d\d?)?", Decimal),
    INT: (r"-?\d{1,9}", int),
}


def in_quotes(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'


def reference_parse_line(line: str, data_types: list) -> str | tuple:
    """Return a line's typed values or first rejection reason. A line is well formed if its fields round-trip to it."""
    line = line.removesuffix("\r")
    if not line:
        return "blank"
    fields = next(csv.reader([line]))
    quoting_variants = (
        [in_quotes(field)] + ([] if re.search('[",]', field) else [field])
        for field in fields
    )
    line_pattern = ",".join(
        f"(?:{'|'.join(map(re.escape, choices))})" for choices in quoting_variants
    )
    if len(fields) != len(data_types) or not re.fullmatch(line_pattern, line):
        return "shape"
    if not fields[0]:
        return "no_id"
    try:
        return tuple(
            parse_value(field, *PARSERS[data_type])
            for field, data_type in zip(fields, data_types)
        )
    except ValueError:
        return "bad_value"


def parse_value(field: str, pattern: str, convert):
    if field and not re.fullmatch(pattern, field, re.ASCII):
        raise ValueError(field)
    return convert(field) if field else None


@pytest.mark.parametrize(
    "feed", [ORDERS_FEED, PRODUCTS_FEED], ids=lambda feed: feed.name
)
def test_feed_parsing_matches_reference_parser(spark, feed):
    rng = random.Random(11)
    data_types = [column.dataType for column in feed.schema]
    lines = []
    for _ in range(3000):
        line = ",".join(
            rng.choice([str, in_quotes, in_quotes])(rng.choice(VALUES[data_type]))
            for data_type in data_types
        )
        position = rng.randrange(len(line))
        mutated_line = (
            line[:position]
            + rng.choice(["", '"', ",", " ", "9", ".", "-"])
            + line[position + rng.randrange(2) :]
        )
        lines.append(mutated_line + rng.choice(["", "\r"]))
    lines_df = create_df(
        spark,
        SOURCE_SCHEMAS["export_lines"],
        [(n, feed.name, "f", 2, line) for n, line in enumerate(lines)],
    )

    accepted = {
        row[-1]: row[:-1] for row in collect_sorted_rows(feed.accepted(lines_df))
    }
    rejected = dict(collect_sorted_rows(feed.rejected(lines_df), "line_id", "reason"))
    assert min(len(accepted), len(rejected)) > 300
    assert len(accepted) + len(rejected) == len(lines)
    assert accepted | rejected == {
        n: reference_parse_line(line, data_types) for n, line in enumerate(lines)
    }


def test_csv_export_round_trips_arbitrary_text_in_any_string_column(spark, tmp_path):
    rng = random.Random(12)
    schema = SOURCE_SCHEMAS["products"]

    def generate_text() -> str | None:
        return rng.choice(
            [None, *["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(5)))] * 9]
        )

    products = [
        [generate_text() if column.dataType == TEXT else None for column in schema]
        for _ in range(3000)
    ]
    products_df = create_df(spark, schema, products)
    folder = CsvFolder(str(tmp_path), rows_per_file=500)
    folder.write(products_df, "products")
    assert collect_sorted_rows(
        Sources(spark, folder).table("products")
    ) == collect_sorted_rows(products_df)
