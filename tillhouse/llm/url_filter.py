"""Allow or block URLs by host and path rules, using Bloom filter cascades instead of joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.bloom import BloomCascade
from tillhouse.llm.expressions import ascii_lower, nested_literal, or_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def judge_urls(
    pages_df: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Match each row's `url` against `rules`, adding `host`, `path`, the matched `rule` and its `verdict`.

    `rules` has `host`, `path` and `verdict` (allow or block). A rule matches its host and all subdomains when its
    path is a prefix of the URL's path, and the longest match wins. All lookup keys for `pages_df` are known in
    advance, so a cascade built over that universe tests rule membership exactly, and a second cascade identifies
    the block rules. Evaluation is then a projection with no join, shuffle or Python UDF. `pages_df` must not change
    between building the cascades and evaluating the result.

    - A null URL, or one without `://`, has an empty host and path. If no rule matches, the verdict is `default`.
    - Ties on rule length go to the longer host. A rule listed with both verdicts blocks.
    - A rule without a path covers its whole host; one without a host or a known verdict is ignored.
    - Duplicate rows are preserved, and existing columns with the output names are replaced.
    """
    rules = _build_rule_keys(rules)
    rule_shapes = [
        row.asDict()
        for row in rules.select("labels", "path_length").distinct().collect()
    ]
    parsed_df = pages_df.drop("host", "path", "rule", "verdict").withColumns(
        {
            "host": ascii_lower(
                F.regexp_extract(or_empty("url"), _HOST_AND_PATH_PATTERN, 1)
            ),
            "path": F.regexp_extract(or_empty("url"), _HOST_AND_PATH_PATTERN, 2),
        }
    )
    candidates = _build_candidate_keys(F.col("host"), F.col("path"), rule_shapes)
    rule_filter = BloomCascade.of(
        rules, universe=parsed_df.select(F.inline(candidates))
    )
    block_filter = BloomCascade.of(
        rules.filter(F.col("verdict") == BLOCK), universe=rules
    )
    longest_match = F.array_max(
        F.filter(candidates, lambda candidate: rule_filter.contains(candidate["key"]))
    )
    verdict = (
        F.when(F.isnull("rule"), default)
        .when(block_filter.contains(F.col("rule")), BLOCK)
        .otherwise(ALLOW)
    )
    return parsed_df.withColumn("rule", longest_match["key"]).withColumn(
        "verdict", verdict
    )


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return each valid rule's lookup key, shape (host label count and path length) and verdict.

    Keys are unambiguous because paths start with a slash and hosts never contain one.
    """
    path = F.regexp_replace(or_empty("path"), "^(?=[^/])", "/")
    return rules.filter(
        F.col("host").rlike("^[^/]+$") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        F.concat(ascii_lower("host"), path).alias("key"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )


def _build_candidate_keys(
    host: Column, path: Column, rule_shapes: list[dict]
) -> Column:
    """Build one candidate lookup key per rule shape, as structs that sort by key length, then host length."""

    def build_candidate(shape: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -shape["labels"])
        key = F.concat(domain, F.left(path, shape["path_length"]))
        return F.struct(
            F.length(key).alias("length"),
            F.length(domain).alias("host_length"),
            key.alias("key"),
        )

    return F.transform(
        nested_literal(rule_shapes, "array<struct<labels:int,path_length:int>>"),
        build_candidate,
    )
