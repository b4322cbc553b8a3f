"""Generate synthetic training sentences for the PII tagger when no hand-annotated data is available.

All values are randomly generated. Entities and hard negatives are embedded among words sampled from the target
corpus, so the tagger learns to treat that corpus's ordinary text as background.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.pii_segments import CUES
from tillhouse.llm.rows import sample_uniformly

SPANS_SCHEMA = "array<struct<kind:string,start:bigint,end:bigint>>"
ARROW_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

# Maps each kind to (context templates, value templates). In a context template, "~" is the value placeholder.
# In both, "<9:3>" expands to three random digits and "<9:2-5>" to between two and five.
# See `_ALPHABETS` and `_CHOICES` for the other placeholders.
_ENTITY_TEMPLATES = {
    "secret": (
        (
            '<key> = "~"',
            "<key> = '~'",
            "<key>=~",
            "<key>: ~",
            '"<key>": "~"',
            "the <key> is ~",
            "Bearer ~",
        ),
        (
            "<h:32-40>",
            "<h:16-64>",
            "<m:12-48>",
            "<x:2-4>_<m:20-36>",
            "<U:16-32>",
            "<x:4-9><9:2-4>",
            "<Name><9:2-4>",
        ),
    ),
    "local_phone": (
        ("~", "<phone> ~", "<phone>: ~", "<phone>. ~", "<phone> us at ~"),
        (
            "(<n><9:2>) <9:3>-<9:4>",
            "<n><9:2>-<9:3>-<9:4>",
            "<n><9:2>.<9:3>.<9:4>",
            "0<9:2-4> <9:3-4> <9:4>",
        ),
    ),
    "spelled_email": (
        ("~", "write to ~", "contact: ~"),
        (
            "<x:3-9> at <x:3-9> dot <tld>",
            "<x:3-9> dot <x:3-9> at <x:3-9> dot <tld>",
            "<x:3-9> [at] <x:3-9> [dot] <tld>",
            "<x:3-9>(at)<x:3-9>(dot)<tld>",
            "<x:3-9> @ <x:3-9>.<tld>",
        ),
    ),
    "national_id": (
        ("~", "SSN ~", "SSN: ~", "social security number ~"),
        ("<9:3>-<9:2>-<9:4>",),
    ),
    "bank_account": (
        ("~", "IBAN ~", "IBAN: ~", "account ~"),
        (
            "<X:2><9:2> <9:4> <9:4> <9:4> <9:4> <9:2-4>",
            "<X:2><9:2> <X:4> <9:4> <9:4> <9:4> <9:2>",
        ),
    ),
    "name": (
        ("<title>. ~", "<title> ~", "Dear ~,", "my name is ~", "Name: ~"),
        ("<Name>", "<Name> <Name>"),
    ),
    "street_address": (
        ("~", "lives at ~", "address: ~"),
        ("<n><9:0-3> <Name> <street>", "<n><9:0-3> <Name> <Name> <street>"),
    ),
    "birth_date": (
        ("born ~", "born on ~", "DOB: ~", "date of birth: ~", "geboren am ~"),
        (
            "19<9:2>-<9:2>-<9:2>",
            "<9:1-2>/<9:1-2>/19<9:2>",
            "<9:2>.<9:2>.19<9:2>",
            "<9:1-2> <month> 19<9:2>",
        ),
    ),
}
_HARD_NEGATIVE_TEMPLATES = (
    "<9:1-20>",
    "<9:1-5> <9:1-5> <9:1-5>",
    "<9:4> <9:4> <9:4> <9:4>",
    "<9:4>-<9:4>-<9:4>-<9:4>",
    "<9:1-4>.<9:1-3>",
    "<n><9:2>.<9:1-3>.<9:1-3>.<9:1-3>",
    "$<9:1-3>,<9:3>.<9:2>",
    "<9:1-2>:<9:2>",
    "<9:1-3>%",
    "+<9:1-3> <9:1-4>",
    "(<9:1-4>)",
    "<9:1-4>-<9:1-4>",
    "20<9:2>-<9:2>-<9:2>",
    "on <9:1-2>/<9:1-2>/20<9:2>",
    "<9:2>.<9:2>.20<9:2>",
    "<9:1-2> <month> 20<9:2>",
    "<month> <9:1-2>, 20<9:2>",
    "<Name> <Name>, Version <n>.<9:1>.",
    "version <n>.",
    "v<n>.<9:1-2>.<9:1-2>",
    "<X:2-4> <X:2>-<X:2> <n>.<9:1>.",
    "ISBN 978-<9:1>-<9:3>-<9:5>-<9:1>",
    "order <X:1-3>-<9:4-9>",
    "commit <h:7-40>",
    "<h:8-64>",
    '<x:2-8> = "<h:8-40>"',
    "<x:2-8>=<9:1-5>",
    "<x:2-8><9:1-3>",
    "<X:1-3><9:1-4>",
    "<9:1-4> <Name> <Name>",
    "@<x:3-10>",
    "<x:3-8>@<x:3-8>",
    "<x:3-8>.<9:2>@<x:3-8><9:1>.<x:3-8>.<tld>",
    "+1 (<9:3>) <9:3>-<9:4>",
    "https://<x:3-8>.<tld>/<x:2-8>/<9:2-7>",
    "the dot <x:3-8>",
    "at the dot",
    "<key> <x:2-9>",
    "the <key> is <x:3-9>",
    "<key> <Name>",
    "<key>. <Name> <x:2-6>",
    "the name of <Name>",
    "name <x:2-9>",
    "name. <Name> <x:2-6>",
    "dear <x:3-8>",
    "<9:1-3> ms",
    "<phone> <9:1-4> <x:2-8>",
)
_ALPHABETS = {
    "9": string.digits,
    "n": "23456789",
    "h": "0123456789abcdef",
    "x": string.ascii_lowercase,
    "X": string.ascii_uppercase,
    "U": string.ascii_uppercase + string.digits,
    "m": string.ascii_letters + string.digits,
}
_CHOICES = {
    "key": CUES["secret"].split(),
    "phone": CUES["phone"].split(),
    "street": CUES["street"].title().split(),
    "month": CUES["month"].title().split(),
    "title": [
        title
        for title in CUES["title"].title().split()
        if title not in ("Dear", "Name")
    ],
    "tld": ["com", "org", "net", "edu", "de", "fr", "es", "io"],
    "Name": ["<X><x:2-9>"],
}
_COMMON_WORDS = "the of and to in is it was for with on at by as we they The It In A or, then. too; said: so!".split()


def generate_synthetic_examples(
    docs: DataFrame, count: int = 8000, background_docs: int = 200
) -> DataFrame:
    """Generate `count` rows of `text` and `spans`, padded with frequent words from at most `background_docs` ids."""
    words = sample_uniformly(docs, background_docs).select(
        F.explode(F.split("text", r"\s+")).alias("word")
    )
    word_counts = (
        words.filter(F.col("word").rlike(r"^\p{L}{1,30}\p{P}{0,3}$"))
        .groupBy("word")
        .count()
    )
    background_words = [
        row["word"] for row in word_counts.orderBy(F.desc("count"), "word").take(2000)
    ]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(
                *(
                    _generate_sentence(random.Random(seed), background_words)
                    for seed in batch["id"].to_pylist()
                )
            )
            yield pa.record_batch(
                [pa.array(texts), pa.array(spans, ARROW_SPANS_TYPE)],
                names=["text", "spans"],
            )

    seeds = docs.sparkSession.range(count, numPartitions=1 + count // 2500)
    return seeds.mapInArrow(generate_batches, f"text string, spans {SPANS_SCHEMA}")


def _generate_sentence(
    rng: random.Random, background_words: list[str]
) -> tuple[str, list[tuple[str, int, int]]]:
    def generate_filler() -> str:
        words = rng.choice([background_words or _COMMON_WORDS, _COMMON_WORDS])
        return "".join(f"{word} " for word in rng.choices(words, k=rng.randint(0, 4)))

    text, spans = generate_filler(), []
    for _ in range(2):
        if rng.random() < 0.5:
            text += _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
        else:
            kind = rng.choice(list(_ENTITY_TEMPLATES))
            context, value = (
                _fill_template(rng.choice(templates), rng)
                for templates in _ENTITY_TEMPLATES[kind]
            )
            start = len(text) + context.index("~")
            spans.append((kind, start, start + len(value)))
            text += context.replace("~", value)
        text += rng.choice([" ", " ", ". ", ", "]) + generate_filler()
    return text.rstrip(), spans


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        name, min_len, max_len = match.groups()
        if name in _CHOICES:
            return _fill_template(rng.choice(_CHOICES[name]), rng)
        return "".join(
            rng.choices(
                _ALPHABETS[name],
                k=rng.randint(int(min_len or 1), int(max_len or min_len or 1)),
            )
        )

    return re.sub(r"<(\w+)(?::(\d+)(?:-(\d+))?)?>", expand_placeholder, template)
