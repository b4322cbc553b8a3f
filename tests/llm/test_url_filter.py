import random
import re

from pyspark.sql import functions as F

from tests.builders import create_df
from tests.compare import get_physical_plan, collect_sorted_rows
from tillhouse.llm import bloom
from tillhouse.llm.bloom import BloomCascade
from tillhouse.llm.url_filter import judge_urls

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
]


def apply_url_rules(spark, urls, rules=RULES, **options):
    pages_df = create_df(spark, "page_id long, url string", enumerate(urls)).withColumn(
        "host", F.lit("theirs")
    )
    return judge_urls(
        pages_df,
        create_df(spark, "host string, path string, verdict string", rules),
        **options,
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "HTTPS://Blog.Example.COM/en/A?x=/y#z": (
            "blog.example.com",
            "/en/A",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
        "http://example.com?next=http://a.com/": ("example.com", "", None, "block"),
        "http://É.org#/en/": ("É.org", "", None, "block"),
        "http://example.com/en/"
        + "x"
        * 100_000: ("example.com", "/en/" + "x" * 100_000, "example.com/en/", "block"),
        "example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    result_df = apply_url_rules(spark, [*expected, None], default="block")
    assert [row[2:] for row in collect_sorted_rows(result_df)] == [
        *expected.values(),
        expected[None],
    ]
    assert not re.search("Join|Exchange|Python|Arrow", get_physical_plan(result_df))


def test_breaks_ties_and_handles_edge_case_rules(spark):
    rules = [
        *[("A.org", "x", "allow"), ("a.org", "/x", "block")] * 2,
        ("net", "/abc", "block"),
        ("b.net", "/a", "allow"),
        ("c.io", None, "block"),
        (None, "/", "block"),
        ("d.io", "/", None),
    ]
    result_df = apply_url_rules(
        spark, ["x://a.org/x", "x://b.net/abc", "x://c.io", "x://d.io/"], rules
    )
    expected = [
        ("a.org/x", "block"),
        ("b.net/a", "allow"),
        ("c.io", "block"),
        (None, "allow"),
    ]
    assert [row[4:] for row in collect_sorted_rows(result_df)] == expected


def test_handles_empty_input_and_empty_rules(spark):
    assert apply_url_rules(spark, []).collect() == []
    assert collect_sorted_rows(
        apply_url_rules(spark, ["x://a.com/"], []), "rule", "verdict"
    ) == [(None, "allow")]


def test_large_rule_set_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(400)
    }
    pages = [generate_host_and_path() for _ in range(2000)]

    def get_expected_verdict(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "allow")
        )

    result_df = apply_url_rules(
        spark,
        [f"http://{host}{path}" for host, path in pages],
        [(*key, rules[key]) for key in rules],
    )
    assert [row[4:] for row in collect_sorted_rows(result_df)] == [
        get_expected_verdict(*page) for page in pages
    ]


def test_bloom_cascade_is_exact_with_undersized_levels(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_WORDS", 80)
    universe_df = spark.range(6000).withColumn("key", F.col("id").cast("string"))
    cascade = BloomCascade.of(universe_df.filter("id % 6 = 0"), universe_df)
    assert len(cascade.levels) > 2
    assert (
        universe_df.filter(
            cascade.contains(F.col("key")) != (F.col("id") % 6 == 0)
        ).count()
        == 0
    )
