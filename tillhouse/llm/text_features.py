"""Language-independent document features that distinguish prose from lists, all-caps text, noise and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.words import ASCII_LOWER, EncodedWords, array_to_buffers

_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "other_letters": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops_and_commas": b".,",
    "other_punctuation": b"!?;:'\"()-",
    "symbols": bytes(range(256)),
}
_BYTE_CLASS_LOOKUP = bytes(
    [byte in members for members in _BYTE_CLASSES.values()].index(True)
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3

FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "doubled_words",
    "distinct_words",
    "commonest_word",
    "distinct_trigrams",
    "commonest_trigram",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All except counts and lengths are ratios, which are 0 for empty text."""
    data, offsets = array_to_buffers(texts)
    num_texts = len(texts)
    text_sizes = np.diff(offsets)
    bin_indices = np.repeat(
        np.arange(num_texts) * len(_BYTE_CLASSES), text_sizes
    ) + np.frombuffer(data.translate(_BYTE_CLASS_LOOKUP), np.uint8)
    byte_ratios = (
        np.bincount(bin_indices, minlength=num_texts * len(_BYTE_CLASSES)).reshape(
            num_texts, -1
        )
        / np.maximum(text_sizes, 1)[:, None]
    )

    words = EncodedWords.split(texts, ASCII_LOWER)
    lines = EncodedWords.from_lists(pc.split_pattern(texts, "\n"))
    word_text_ids = words.owners()
    line_text_ids = lines.owners()
    word_lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    has_end_punctuation = pc.match_substring_regex(
        lines.vocabulary, r"[.!?\"]\s*$"
    ).to_numpy(zero_copy_only=False)
    # Dictionary-encode bigrams first to avoid overflow in trigram codes, so features do not depend on chunking.
    vocab_size = len(words.vocabulary)
    codes = words.codes.astype(np.int64)
    bigrams = (
        pa.array(codes[:-2] * vocab_size + codes[1:-1])
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )
    in_same_text = word_text_ids[:-2] == word_text_ids[2:]
    return np.column_stack(
        [
            byte_ratios,
            words.counts,
            _mean_per_text(word_lengths, word_text_ids, num_texts),
            _mean_per_text(word_lengths <= _SHORT_WORD_BYTES, word_text_ids, num_texts),
            _mean_per_text(
                (np.diff(codes, prepend=-1) == 0)
                & (np.diff(word_text_ids, prepend=-1) == 0),
                word_text_ids,
                num_texts,
            ),
            *_compute_diversity_ratios(codes, word_text_ids, num_texts),
            *_compute_diversity_ratios(
                (bigrams * vocab_size + codes[2:])[in_same_text],
                word_text_ids[2:][in_same_text],
                num_texts,
            ),
            words.counts / np.maximum(lines.counts, 1),
            _compute_diversity_ratios(lines.codes, line_text_ids, num_texts)[0],
            _mean_per_text(has_end_punctuation[lines.codes], line_text_ids, num_texts),
        ]
    )


def _mean_per_text(
    values: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    return np.bincount(text_ids, values, num_texts) / np.maximum(
        np.bincount(text_ids, minlength=num_texts), 1
    )


def _compute_diversity_ratios(
    codes: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct codes and the relative frequency of its most common code."""
    num_codes = int(codes.max(initial=0)) + 1
    pair_keys, counts = np.unique(text_ids * num_codes + codes, return_counts=True)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, pair_keys // num_codes, counts)
    totals = np.maximum(np.bincount(text_ids, minlength=num_texts), 1)
    return (
        np.bincount(pair_keys // num_codes, minlength=num_texts) / totals,
        max_counts / totals,
    )
