"""Tokenize documents and split the token IDs into chunks that fit a training sequence."""

from __future__ import annotations

import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillhouse.llm.words import (
    ChunkTransform,
    WordCache,
    EncodedWords,
    array_from_buffers,
    array_to_buffers,
    map_texts,
    offsets_of,
)

TOKEN_ID_BYTES = 4

_WORDS_PER_ENCODING = 128


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def encode_token_ids(
    spark: SparkSession,
    text: Column | str,
    tokenizer_file: Path | str,
    by_word: bool = False,
) -> Column:
    """Tokenize `text` into a binary column of little-endian uint32 token IDs, without adding special tokens.

    `tokenizer_file` uses the JSON format of the `tokenizers` library and is read only on the driver.
    Set `by_word` for tokenizers that discard whitespace: each worker then caches token IDs per word, which
    produces the same IDs several times faster.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def init_worker() -> ChunkTransform:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        cache = WordCache(lambda words: _encode_words(tokenizer, words))
        return lambda texts: (
            _concat_word_token_ids(EncodedWords.split(texts), cache)
            if by_word
            else _encode_texts(tokenizer, texts)
        )

    return map_texts(text, "binary", init_worker)


def split_into_chunks(
    docs_df: DataFrame, token_ids: Column, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per chunk: `doc_id`, `piece` (zero-based index), `start` (token offset), `length` and `ids`.

    `end_id` is appended to each document's `token_ids`, so a null or empty text yields one chunk of length 1. Only
    documents longer than `capacity` are split, into full chunks plus a remainder. Duplicate rows are each chunked.
    """
    tokenized_df = docs_df.select(
        "doc_id",
        F.concat(token_ids, F.lit(end_id.to_bytes(TOKEN_ID_BYTES, "little"))).alias(
            "all_ids"
        ),
    )
    chunk_bytes = capacity * TOKEN_ID_BYTES
    chunk_starts = F.sequence(F.lit(1), F.octet_length("all_ids"), F.lit(chunk_bytes))
    chunks = F.transform(
        chunk_starts, lambda start: F.substring("all_ids", start, chunk_bytes)
    )
    return tokenized_df.select(
        "doc_id", F.posexplode(chunks).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / TOKEN_ID_BYTES).cast("long").alias("length"),
        "ids",
    )


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        for text in texts.to_pylist()
    )
    return pa.array(
        [np.array(encoding.ids, "<u4").tobytes() for encoding in encodings], pa.binary()
    )


def _encode_words(tokenizer: Tokenizer, words: list[bytes]) -> pa.Array:
    batches = list(batched(map(bytes.decode, words), _WORDS_PER_ENCODING))
    encodings = tokenizer.encode_batch(
        batches, is_pretokenized=True, add_special_tokens=False
    )
    token_ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), "<u4"
    )
    token_counts = [
        np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        for encoding, batch in zip(encodings, batches)
    ]
    return array_from_buffers(
        token_ids.tobytes(),
        TOKEN_ID_BYTES * offsets_of(np.concatenate(token_counts)),
        pa.binary(),
    )


def _concat_word_token_ids(words: EncodedWords, cache: WordCache) -> pa.Array:
    data, offsets = array_to_buffers(cache(words).take(words.codes))
    return array_from_buffers(data, offsets[words.bounds], pa.binary())
