"""Detect license notices with ordered signature rules. All of it is one projection of built-in functions."""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.expressions import (
    ascii_lower,
    nested_literal,
    let,
    or_empty,
    prefix_scan,
)
from tillhouse.llm.license_rules import SIGNATURES, Signature

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_SCHEMA = "array<struct<label:string,priority:int,keyword:string,pattern:string,pinned:boolean,order:int>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """For every row `doc_id`, `n_words`, the `detections`, their distinct sorted `labels`, and a `score`.

    A detection has `start` and `end` (in words from 0, end exclusive), `label`, `priority` and `pinned`. A rule's
    pattern is run only on documents that have its keyword. Overlaps are then resolved in two steps:

    1. A match inside another goes; of matches on the same words, the higher priority and then the earlier rule stays.
    2. Of the matches that are left, one that overlaps a higher priority goes.

    Matches of pinned rules always stay, and those of rules without a label only suppress others. `score` is the
    highest priority found over 100, or 0. A null or empty text has no words and no detections. Repeated rows are
    each scanned. There is no shuffle, join or Python.
    """
    rules = nested_literal(
        [rule._asdict() | {"order": order} for order, rule in enumerate(signatures)],
        _RULES_SCHEMA,
    )
    keywords = nested_literal(
        sorted({rule.keyword for rule in signatures}), "array<string>"
    )
    # Full lower-casing is faster and leaves the same word boundaries, so it serves for counting and gating.
    rough_words = F.array_remove(
        F.split(F.lower(or_empty("text")), _SEPARATOR_PATTERN), ""
    )
    gated = docs.select("doc_id", "text", rough_words.alias("words")).select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.array_intersect("words", keywords).alias("keywords"),
    )
    spaced = F.regexp_replace(
        F.concat(F.lit(" "), ascii_lower("text"), F.lit(" ")), _SEPARATOR_PATTERN, " "
    )
    armed = F.filter(rules, lambda rule: F.array_contains("keywords", rule["keyword"]))
    matches = let(
        spaced,
        lambda words: F.flatten(
            F.transform(armed, lambda rule: _find_rule_matches(words, rule))
        ),
    )
    detections = F.when(F.size("keywords") > 0, _resolve_overlaps(matches)).otherwise(
        F.array()
    )
    return gated.select(
        "doc_id", "n_words", detections.alias("detections")
    ).withColumns(
        {
            "labels": F.sort_array(F.array_distinct("detections.label")),
            "score": F.coalesce(F.array_max("detections.priority") / 100, F.lit(0.0)),
        }
    )


def _find_rule_matches(spaced: Column, rule: Column) -> Column:
    """A rule's matches in words that stand between single spaces, as structs that sort widest and strongest first.

    Marking the matches and splitting at the marks gives stretches that are by turns outside and inside a match.
    The spaces before a mark tell at which word it stands.
    """
    marked = F.regexp_replace(
        spaced, F.concat(F.lit(" ("), rule["pattern"], F.lit(")(?= )")), F.lit(" |$1|")
    )
    spaces = F.transform(F.split(marked, r"\|"), _count_spaces)

    def match(passed: Column, at: Column) -> Column:
        start, end = passed[at - 1] - 1, passed[at]
        rank = F.array(start, -end, -rule["priority"], rule["order"])
        of_rule = (rule[name].alias(name) for name in ("label", "priority", "pinned"))
        detection = F.struct(start.alias("start"), end.alias("end"), *of_rule)
        return F.struct(rank.alias("rank"), detection.alias("detection"))

    def inside(passed: Column) -> Column:
        return F.array_compact(
            F.transform(passed, lambda _, at: F.when(at % 2 == 1, match(passed, at)))
        )

    return let(prefix_scan(spaces, operator.add), inside)


def _count_spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))


def _resolve_overlaps(matches: Column) -> Column:
    def resolve(ordered: Column) -> Column:
        outermost = let(
            prefix_scan(ordered["end"], F.greatest),
            lambda reached: F.filter(
                ordered,
                lambda match, at: (at == 0) | (match["end"] > F.get(reached, at - 1)),
            ),
        )
        winners = F.filter(
            let(outermost, _filter_dominated_matches),
            lambda match: match["label"].isNotNull() & ~match["pinned"],
        )
        return F.sort_array(
            F.concat(winners, F.filter(ordered, lambda match: match["pinned"]))
        )

    return let(F.sort_array(matches)["detection"], resolve)


def _filter_dominated_matches(matches: Column) -> Column:
    """Starts and ends both rise, so a match of n words can overlap only the n - 1 matches on either side of it."""

    def beaten(match: Column, at: Column) -> Column:
        width = match["end"] - match["start"]
        near = F.slice(matches, F.greatest(at - width + 2, F.lit(1)), 2 * width)
        return F.exists(
            near,
            lambda other: (other["priority"] > match["priority"])
            & (other["start"] < match["end"])
            & (match["start"] < other["end"]),
        )

    return F.filter(matches, lambda match, at: ~beaten(match, at))
