"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row given hash content rank key keeper kept text_hash fingerprint found words score _salt _range".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate sentences of random pseudo-words. Each seed produces different text."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vi on el dra po ni".split()

    def generate_word(position: int) -> str:
        word = "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        return {0: f"{word.title()} ", 9: word + rng.choice([". ", ".\n"])}.get(
            position % 10, f"{word} "
        )

    return "".join(map(generate_word, range(num_words))).strip()


LONG_TEXT = generate_text(99, 400_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (None, generate_text(1)),
    (None, None),
    (4, generate_text(2)),
    (4, generate_text(2)),
    (4, generate_text(3)),
    (5, generate_text(1)),
    (6, LONG_TEXT),
    (7, "x" * 100_000),
    (8, "İstanbul \u212aelvin \U0001f600 e\u0301\x00\u00a0<|endoftext|>"),
]


def create_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows, plus columns that collide with the operators' internal names."""
    docs = create_df(spark, "doc_id long, text string", rows)
    return docs.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def create_corpus_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return create_corpus(spark, enumerate(texts))
