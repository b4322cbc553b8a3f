"""Winnowing fingerprints of word sequences (Schleimer, Wilkerson and Aiken, 2003).

Winnowing selects the k-gram with the smallest hash in each sliding window of words. The selection depends only
on the window, so two texts that share a window select the same k-gram at the same offset within it.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa

from tillhouse.llm.words import ASCII_LOWER, HASH_MULTIPLIER, EncodedWords

FINGERPRINTED = "struct<n_words:bigint,seeds:array<struct<hash:bigint,window:int,start:bigint,context:array<string>>>>"

# Words are runs of ASCII letters, digits and non-ASCII characters.
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_WORD_BYTES = bytes(
    ASCII_LOWER[byte] if byte in _ALPHANUMERIC or byte > 127 else ord(" ")
    for byte in range(256)
)


def extract_normalized_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on non-alphanumeric ASCII characters, lowercasing A-Z."""
    return EncodedWords.split(texts, _WORD_BYTES)


def fingerprint(
    words: EncodedWords,
    window_masks: Mapping[int, np.ndarray],
    max_ngram_size: int,
    hash_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> pa.Array:
    """Return one `FINGERPRINTED` struct per text.

    `window_masks` maps each window length to a boolean mask of the texts it applies to. A seed is a selected
    k-gram whose hash passes `hash_filter`, if given. Its `context` holds the words of every window containing the
    k-gram, null-padded beyond the text boundaries, and `start` is the word offset at which that context begins.
    """
    word_hashes = words.hashes()[words.codes]
    text_ids = words.owners()
    words_remaining = words.bounds[1:][text_ids] - np.arange(len(text_ids))
    seeds, seed_text_ids = [], []
    for window, text_mask in window_masks.items():
        ngram_size = min(max_ngram_size, window)
        ngram_hashes = _hash_ngrams(word_hashes, ngram_size, seed=window)
        positions = _find_window_minima(
            ngram_hashes,
            window - ngram_size + 1,
            (words_remaining >= window) & text_mask[text_ids],
        )
        if hash_filter:
            positions = positions[hash_filter(ngram_hashes[positions])]
        seeds.append(
            _build_match_seeds(
                words,
                ngram_hashes[positions],
                positions - (window - ngram_size),
                text_ids[positions],
                window,
                2 * window - ngram_size,
            )
        )
        seed_text_ids.append(text_ids[positions])
    seed_text_ids = np.concatenate(seed_text_ids)
    sort_order = np.argsort(seed_text_ids, kind="stable")
    offsets = np.searchsorted(
        seed_text_ids[sort_order], np.arange(len(words.bounds))
    ).astype(np.int32)
    seed_lists = pa.ListArray.from_arrays(
        offsets, pa.concat_arrays(seeds).take(sort_order)
    )
    return pa.StructArray.from_arrays([words.counts, seed_lists], ["n_words", "seeds"])


def _hash_ngrams(word_hashes: np.ndarray, ngram_size: int, seed: int) -> np.ndarray:
    ngram_hashes = np.full(max(len(word_hashes) - ngram_size + 1, 0), seed, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= HASH_MULTIPLIER
        ngram_hashes ^= word_hashes[offset : offset + len(ngram_hashes)]
    return ngram_hashes


def _find_window_minima(
    ngram_hashes: np.ndarray, width: int, is_window_start: np.ndarray
) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum in each valid window of `width` consecutive hashes."""
    num_windows = max(len(ngram_hashes) - width + 1, 0)
    min_hashes = ngram_hashes[:num_windows].copy()
    min_offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, width):
        candidates = ngram_hashes[offset : offset + num_windows]
        np.maximum(
            min_offsets, (candidates <= min_hashes) * np.int32(offset), out=min_offsets
        )
        np.minimum(min_hashes, candidates, out=min_hashes)
    starts = np.flatnonzero(is_window_start[:num_windows])
    is_selected = np.zeros(len(ngram_hashes), bool)
    is_selected[starts + min_offsets[starts]] = True
    return np.flatnonzero(is_selected)


def _build_match_seeds(
    words: EncodedWords,
    hashes: np.ndarray,
    starts: np.ndarray,
    text_ids: np.ndarray,
    window: int,
    context_size: int,
) -> pa.Array:
    positions = starts[:, None] + np.arange(context_size)
    out_of_bounds = (positions < words.bounds[text_ids, None]) | (
        positions >= words.bounds[text_ids + 1, None]
    )
    codes = pa.array(
        words.codes[np.where(out_of_bounds, 0, positions)].ravel(),
        mask=out_of_bounds.ravel(),
    )
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * context_size
    contexts = pa.ListArray.from_arrays(offsets, words.vocabulary.take(codes))
    columns = [
        hashes.view(np.int64),
        np.full(len(starts), window, np.int32),
        starts - words.bounds[text_ids],
        contexts,
    ]
    return pa.StructArray.from_arrays(columns, ["hash", "window", "start", "context"])
